"""Parse landed HTTP responses into typed records.

Responses are shuffled by page while they are still compact text. That shuffle removes duplicates,
distributes a large download across tasks and co-locates a primary response with its fallback. Parsing and
failover then need no further shuffle. Pagination is checked with a prefix scan over only the page outcomes
and sizes, and the result is joined back to the pages after the first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroloom.catalog import COUNTRY_RISK
from macroloom.functions import (
    allow_repeated_keys,
    json_at,
    let,
    parse_date,
    parse_json,
    parse_json_as,
)
from macroloom.operators.clean import parse_record_fields, with_pushdown_barrier

DOWNLOAD_KEY = ("entity", "run_id", "feed")
RESPONSE_KEY = ("entity", "source", "feed", "run_id", "page_offset")

# A page has at most one distinct response per source.
PAGE_KEY = (*DOWNLOAD_KEY, "page_offset")

TEXT_RECORDS = "array<struct<date_text: string, value_text: string>>"


@dataclass(frozen=True)
class PaginationConfig:
    """Pagination settings. Full pages are fetched in order until the data ends or `max_rows` is reached."""

    page_size: int = 3000
    max_rows: int | None = None

    def asks_for(self, offset: Column) -> Column:
        """Return whether a download may request the page at `offset`."""
        is_page_start = (offset >= 0) & (offset % self.page_size == 0)
        return (
            is_page_start
            if self.max_rows is None
            else is_page_start & (offset < self.max_rows)
        )


@dataclass(frozen=True)
class ResponseShape:
    """The location and layout of the records in the responses of a source, or of one of its feeds.

    `path` locates an array by field names and indices. Its records are objects with the two named
    fields or, if `matrix` is set, arrays following a header array. Other elements are not treated as records.
    """

    source: str
    path: tuple[str | int, ...]
    date_field: str
    value_field: str
    feed: str | None = None
    matrix: bool = False

    @property
    def records_schema(self) -> str:
        """The DDL schema of the array at `path`."""
        record_schema = (
            f"struct<`{self.date_field}`: string, `{self.value_field}`: string>"
        )
        return "array<array<string>>" if self.matrix else f"array<{record_schema}>"

    @property
    def json_path(self) -> str:
        """`path` as a JSON path string for `json_at`."""
        return "$" + "".join(
            f"[{step}]" if isinstance(step, int) else f"['{step}']"
            for step in self.path
        )


ALL_PAGES = PaginationConfig()

# The row limit used by the built-in queries. Jobs report every valid page that it excludes.
FIVE_PAGES = PaginationConfig(max_rows=15000)

# The field names of the standard feeds. The first shape that matches a response is used.
STANDARD_SHAPES = (
    ResponseShape("paged", ("results", 0, "detalle"), "fecha", "valor"),
    ResponseShape("primary", (), "fecha", "valor", feed=COUNTRY_RISK),
    ResponseShape("primary", (), "fecha", "venta"),
    ResponseShape("fallback", (), "Fecha", "Valor", feed=COUNTRY_RISK, matrix=True),
    ResponseShape("fallback", (), "Fecha", "Venta", matrix=True),
    ResponseShape("envelope", ("refRates",), "effectiveDate", "percentRate"),
)


def get_source_shapes(*sources: str) -> list[ResponseShape]:
    """Return the standard response shapes for the given sources."""
    return [shape for shape in STANDARD_SHAPES if shape.source in sources]


def parse_responses(
    payloads: DataFrame, shapes: Sequence[ResponseShape] = STANDARD_SHAPES
) -> DataFrame:
    """Return one row per distinct response from the sources in `shapes`, replacing `body` with parsed columns.

    `records` holds the date and value strings in body order, and `n_records` counts them. `outcome` is
    `no_answer`, `http_error`, `unreadable`, `empty` or `ok`. `has_fields` indicates whether both of
    the shape's fields are present in a primary response.
    """
    allow_repeated_keys(payloads.sparkSession)
    payloads = payloads.filter(
        F.col("source").isin(sorted({shape.source for shape in shapes}))
    )
    parsed = with_pushdown_barrier(
        _deduplicate_responses(payloads),
        regular=_dispatch_by_shape(shapes, _parse_regular_records),
    )
    # Fall back to the slower, lenient parser only for bodies that do not match the expected schema.
    parsed = with_pushdown_barrier(
        parsed, document=F.when(F.isnull("regular"), parse_json("body"))
    )
    parsed = with_pushdown_barrier(
        parsed,
        records=F.coalesce(
            "regular", _dispatch_by_shape(shapes, _parse_records_lenient)
        ),
    )
    n_records = F.coalesce(F.array_size("records"), F.lit(0))
    outcome = (
        F.when(F.isnull("status"), "no_answer")
        .when(F.col("status") != 200, "http_error")
        .when(F.isnull("regular") & F.isnull("document"), "unreadable")
        .when(n_records == 0, "empty")
        .otherwise("ok")
    )
    has_fields = _dispatch_by_shape(
        [shape for shape in shapes if shape.source == "primary"], _has_fields
    )
    annotated = parsed.withColumns(
        {"n_records": n_records, "outcome": outcome, "has_fields": has_fields}
    )
    return annotated.drop("body", "regular", "document")


def page_is_reached(
    pagination: PaginationConfig = ALL_PAGES, landed: Column | None = None
) -> Column:
    """Return whether every page before a parsed response is present, valid and full.

    Always true for first pages, and therefore for unpaginated responses. If `landed` is given, only pages
    that satisfy it count as present. Offsets are 32-bit integers, which bounds the number of pages that a
    download can request; a page at any other offset gets its own window partition.
    """
    is_full = (F.col("outcome") == "ok") & (F.col("n_records") >= pagination.page_size)
    unexpected_offset = F.when(
        ~pagination.asks_for(F.col("page_offset")), F.col("page_offset")
    )
    page_window = Window.partitionBy(*DOWNLOAD_KEY, unexpected_offset).orderBy(
        "page_offset"
    )
    preceding_window = page_window.rangeBetween(Window.unboundedPreceding, -1)
    n_full_pages = F.count_if(is_full if landed is None else is_full & landed).over(
        preceding_window
    )
    return n_full_pages * pagination.page_size == F.col("page_offset")


def mark_reached_pages(
    responses: DataFrame, pagination: PaginationConfig = ALL_PAGES
) -> DataFrame:
    """Drop `records` and flag each parsed response as `reached` by its download, and as `used` if also valid.

    A download stops before a missing, failed or empty page and after a partial one. Pages up to
    that point are used; later pages are not, even if they are valid.
    """
    return (
        responses.drop("records")
        .withColumn("reached", page_is_reached(pagination))
        .withColumn("used", is_used())
    )


def first_pages(responses: DataFrame) -> DataFrame:
    """Return unpaginated responses and first pages. They are always `reached`, so their records need no shuffle."""
    return responses.filter(F.col("page_offset") == 0).withColumn(
        "reached", F.lit(True)
    )


def later_pages(responses: DataFrame, **window_exprs: Column) -> DataFrame:
    """Return the parsed responses at nonzero offsets, adding per-download `window_exprs` such as `page_is_reached`.

    The windows are computed without the records and joined back by page, so no task receives a whole download.
    `responses` is read twice and should be materialized.
    """
    is_later_page = F.col("page_offset") != 0
    windowed = responses.select(
        *RESPONSE_KEY, *(expr.alias(name) for name, expr in window_exprs.items())
    ).filter(is_later_page)
    # Records are far smaller on disk than in memory, so hint a shuffle hash join to stop Spark broadcasting them.
    return responses.filter(is_later_page).join(
        windowed.hint("shuffle_hash"), list(RESPONSE_KEY)
    )


def reached_pages(
    responses: DataFrame, pagination: PaginationConfig = ALL_PAGES
) -> DataFrame:
    """Filter materialized responses to the pages that their download reached, keeping the records."""
    return first_pages(responses).unionByName(
        later_pages(responses, reached=page_is_reached(pagination)).filter("reached")
    )


def is_used() -> Column:
    """Return whether a response is `reached` and valid."""
    return F.col("reached") & (F.col("outcome") == "ok")


def is_unreached_valid_page() -> Column:
    """Return whether a response from `mark_reached_pages` is a valid page that its download did not reach."""
    return (F.col("outcome") == "ok") & ~F.col("reached")


def pages_left_out(responses: DataFrame) -> DataFrame:
    """Return the valid but unreached pages, with the number of records that each would have added."""
    return responses.filter(is_unreached_valid_page()).select(
        *RESPONSE_KEY, "n_records"
    )


def has_local_notation() -> Column:
    """Return whether a response uses day-first dates and decimal commas."""
    return F.col("source") == "fallback"


def dates_are_well_formed() -> Column:
    """Return whether every non-null date in a parsed response is an ISO date."""
    return F.forall(
        "records",
        lambda record: record.date_text.isNull()
        | parse_date(record.date_text).isNotNull(),
    )


def arrival_order() -> Column:
    """Return a record's sequence number within its download, derived from `page_offset` and `record_no`."""
    return F.shiftleft(F.col("page_offset").cast("long"), 32) + F.col("record_no") - 1


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per record, with nullable `obs_date` and `value` columns.

    `record_no` is 1-based within the response, and `seq` orders records across pages.
    """
    records = responses.select("*", F.posexplode("records").alias("position", "record"))
    numbered = records.select(
        *(name for name in responses.columns if name != "records"),
        (F.col("position") + 1).alias("record_no"),
        "record.*",
    )
    return parse_record_fields(
        numbered.withColumn("seq", arrival_order()), has_local_notation()
    )


def _deduplicate_responses(payloads: DataFrame) -> DataFrame:
    responses = F.collect_set(F.struct("source", "fetched_at", "status", "body")).alias(
        "responses"
    )
    return (
        payloads.groupBy(*PAGE_KEY)
        .agg(responses)
        .select(*PAGE_KEY, F.inline("responses"))
    )


def _dispatch_by_shape(
    shapes: Sequence[ResponseShape], build_expr: Callable[[ResponseShape], Column]
) -> Column:
    result = F.when(F.lit(False), None)
    for shape in shapes:
        matches_shape = F.col("source") == shape.source
        if shape.feed is not None:
            matches_shape &= F.col("feed") == shape.feed
        result = result.when(matches_shape, build_expr(shape))
    return result


def _parse_regular_records(shape: ResponseShape) -> Column:
    return _as_text_records(
        _extract_at_path(shape, shape.records_schema, parse_json_as), shape
    )


def _parse_records_lenient(shape: ResponseShape) -> Column:
    raw_records = json_at("document", shape.json_path, shape.records_schema)
    if shape.matrix:
        # A variant drops the ".0" of 840.0, which matters with decimal commas, so use it only to identify the rows.
        json_rows = _extract_at_path(shape, "array<string>", F.from_json)
        raw_records = F.zip_with(
            raw_records,
            json_rows,
            lambda row, text: F.when(
                row.isNotNull(), F.from_json(text, "array<string>")
            ),
        )
    return _as_text_records(raw_records, shape)


def _extract_at_path(
    shape: ResponseShape, schema: str, parser: Callable[[str, str], Column]
) -> Column:
    for step in reversed(shape.path):
        schema = (
            f"array<{schema}>"
            if isinstance(step, int)
            else f"struct<`{step}`: {schema}>"
        )
    node = parser("body", schema)
    for step in shape.path:
        node = F.get(node, step) if isinstance(step, int) else node[step]
    return node


def _as_text_records(raw_records: Column, shape: ResponseShape) -> Column:
    def extract_by_header(rows: Column) -> Column:
        header = F.get(rows, 0)
        data_rows = F.array_compact(F.slice(rows, 2, F.array_size(rows)))
        date_index, value_index = (
            F.array_position(header, name).cast("int") - 1
            for name in (shape.date_field, shape.value_field)
        )
        pairs = F.transform(
            data_rows,
            lambda row: F.struct(F.get(row, date_index), F.get(row, value_index)),
        )
        return F.when((date_index >= 0) & (value_index >= 0), pairs)

    return (let(raw_records, extract_by_header) if shape.matrix else raw_records).cast(
        TEXT_RECORDS
    )


def _has_fields(shape: ResponseShape) -> Column:
    records = json_at(
        parse_json("body"), shape.json_path, "array<map<string, variant>>"
    )

    def has_field(field: str) -> Column:
        return F.exists(records, lambda record: F.map_contains_key(record, field))

    # Only responses with no complete record need reparsing, to distinguish null fields from missing ones.
    has_complete_record = F.expr(
        "exists(records, r -> r.date_text IS NOT NULL AND r.value_text IS NOT NULL)"
    )
    return F.when(has_complete_record, True).otherwise(
        has_field(shape.date_field) & has_field(shape.value_field)
    )
