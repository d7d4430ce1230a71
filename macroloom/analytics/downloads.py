"""Audit downloads for failures, silent truncation, misread records and missing log entries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import Catalog
from macroloom.functions import (
    coerce_number,
    parse_date,
    parse_date_dmy,
    parse_locale_number,
)
from macroloom.operators.resample import (
    ordered_value_struct,
    filter_valid_observations,
    with_month,
)
from macroloom.sources.feeds import read_catalog_records
from macroloom.sources.responses import (
    ALL_PAGES,
    DOWNLOAD_KEY,
    RESPONSE_KEY,
    PaginationConfig,
    mark_reached_pages,
    has_local_notation,
    is_unreached_valid_page,
    parse_responses,
    get_source_shapes,
)
from macroloom.sources.workbooks import select_input_files


def feed_outcomes(payloads: DataFrame) -> DataFrame:
    """Return one row per distinct response with its outcome and, for `ok` responses, invalid record counts."""
    n_valid_dates = F.when(
        has_local_notation(), _count_valid_records("date_text", parse_date_dmy)
    )
    n_valid_values = F.when(
        has_local_notation(), _count_valid_records("value_text", parse_locale_number)
    )
    n_records = F.col("n_records")
    counts = {
        "n_records": n_records,
        "n_bad_dates": n_records
        - n_valid_dates.otherwise(_count_valid_records("date_text", parse_date)),
        "n_bad_values": n_records
        - n_valid_values.otherwise(_count_valid_records("value_text", coerce_number)),
    }
    is_ok = F.col("outcome") == "ok"
    return parse_responses(payloads).select(
        *RESPONSE_KEY,
        "outcome",
        *(
            F.when(is_ok, count).otherwise(0).cast("long").alias(name)
            for name, count in counts.items()
        ),
    )


def paging_audit(
    payloads: DataFrame, pagination: PaginationConfig = ALL_PAGES
) -> DataFrame:
    """Return one row per paginated download with its stop reason, record count, and used and unused page counts.

    Only `short` indicates normal completion. After `missing`, `failed`, `empty` or `cap`, the series may be truncated.
    """
    pages = mark_reached_pages(
        parse_responses(payloads, get_source_shapes("paged")), pagination
    )
    is_used = F.col("used")
    return pages.groupBy(*DOWNLOAD_KEY).agg(
        _stop_reason(pagination).alias("stop_reason"),
        F.count_if(is_used).alias("pages_used"),
        F.sum(F.when(is_used, F.col("n_records")).otherwise(0)).alias("n_records"),
        F.count_if(~is_used).alias("pages_unused"),
    )


def build_feed_report(
    responses: DataFrame, cells: DataFrame, pagination: PaginationConfig = ALL_PAGES
) -> DataFrame:
    """Build a report with one row per download, from the output of `mark_accepted` and each download's cells.

    The `outcome` is `ignored` (not in the catalog), `failed` (no dates), `failover`, `cut_short` or `loaded`.
    """
    source = F.col("source")
    status = (
        F.when(F.count("series") == 0, "ignored")
        .when(F.bool_or(F.col("counts") & (source == "fallback")), "failover")
        .when(
            F.bool_or(source == "paged")
            & _stop_reason(pagination).isin("missing", "failed", "cap"),
            "cut_short",
        )
    )
    keys = ["entity", F.col("run_id").alias("input_id"), F.col("feed").alias("name")]
    inputs = responses.groupBy(*keys).agg(
        status.alias("remark"),
        F.count_if(F.col("outcome") == "unreadable").alias("n_unreadable"),
        F.count_if(is_unreached_valid_page()).alias("pages_left_out"),
    )
    return _build_input_report(inputs, "feed", cells, keys)


def build_file_report(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Build a report with one row per workbook: `failed` or `loaded` if it was selected, otherwise `ignored`."""
    selected = select_input_files(files).select(
        "file_id", F.lit(True).alias("is_selected")
    )
    inputs = files.join(selected, "file_id", "left").select(
        "entity",
        F.col("file_id").alias("input_id"),
        F.col("folder").alias("name"),
        F.when(F.isnull("is_selected"), "ignored").alias("remark"),
        *(
            F.lit(0).cast("long").alias(name)
            for name in ("n_unreadable", "pages_left_out")
        ),
    )
    return _build_input_report(
        inputs, "file", cells, [F.col("sheet_id").alias("input_id")]
    )


def audit_arrival_order(
    payloads: DataFrame, catalog: Catalog, pagination: PaginationConfig = ALL_PAGES
) -> DataFrame:
    """Find months, per run and paginated series, where the last record to arrive is not the latest by date.

    These months are loaded with `loaded_value` instead of `closing_value`. For a feed sorted newest
    first, every month is reported.
    """
    records = with_month(
        filter_valid_observations(read_catalog_records(payloads, catalog, pagination))
    )
    monthly = records.groupBy(*DOWNLOAD_KEY, "series", "period").agg(
        F.max(ordered_value_struct("value", ["seq", "obs_date"])).alias("loaded"),
        F.max(ordered_value_struct("value", ["obs_date", "seq"])).alias("closing"),
    )
    return monthly.filter("loaded.obs_date < closing.obs_date").select(
        "entity",
        "run_id",
        "series",
        "period",
        F.col("loaded.obs_date").alias("loaded_date"),
        F.col("loaded.value").alias("loaded_value"),
        F.col("closing.obs_date").alias("closing_date"),
        F.col("closing.value").alias("closing_value"),
    )


def reconcile_attempts(observations: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find requests whose log entry does not match the rows received, which can cause incorrect failover decisions.

    The `problem` is `not_logged`, `nothing_delivered` or `delivered_despite_failure`.
    """
    request_key = ["entity", "run_id", "series", "source"]
    row_counts = (
        observations.filter(F.col("source").isin("primary", "fallback"))
        .groupBy(*request_key)
        .count()
    )
    requests = row_counts.join(
        attempts.groupBy(*request_key).agg(F.max("outcome").alias("outcome")),
        request_key,
        "full",
    )
    n_rows = F.coalesce("count", F.lit(0))
    is_ok = F.col("outcome") == "ok"
    problem = (
        F.when(F.isnull("outcome"), "not_logged")
        .when(is_ok & (n_rows == 0), "nothing_delivered")
        .when(~is_ok & (n_rows > 0), "delivered_despite_failure")
    )
    reconciled = requests.select(
        *request_key, "outcome", n_rows.alias("n_rows"), problem.alias("problem")
    )
    return reconciled.filter(F.isnotnull("problem"))


def _stop_reason(pagination: PaginationConfig) -> Column:
    """Return an aggregate expression over a download's pages that gives the reason pagination stopped."""
    page_reason = (
        F.when(F.col("outcome") == "empty", "empty")
        .when(F.col("outcome") != "ok", "failed")
        .when(F.col("n_records") < pagination.page_size, "short")
    )
    default_reason = F.when(
        pagination.asks_for(F.count_if("used") * pagination.page_size), "missing"
    ).otherwise("cap")
    return F.coalesce(F.max(F.when(F.col("reached"), page_reason)), default_reason)


def _build_input_report(
    inputs: DataFrame, kind: str, cells: DataFrame, keys: list[Column | str]
) -> DataFrame:
    date_bounds = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    monthly = (
        cells.filter("grain = 'month'")
        .groupBy(*keys, "period")
        .agg(F.bit_or("days").alias("days"), *date_bounds)
    )
    join_keys = monthly.columns[: len(keys)]
    date_stats = monthly.groupBy(*join_keys).agg(
        F.sum(F.bit_count("days")).alias("n_dates"), *date_bounds
    )
    is_failed = F.isnull("n_dates") & ~F.col("remark").eqNullSafe("ignored")
    return inputs.join(date_stats, join_keys, "left").select(
        "entity",
        F.lit(kind).alias("kind"),
        "input_id",
        "name",
        F.coalesce(F.when(is_failed, "failed"), "remark", F.lit("loaded")).alias(
            "outcome"
        ),
        F.zeroifnull("n_dates").alias("n_dates"),
        "first_date",
        "last_date",
        "n_unreadable",
        "pages_left_out",
    )


def _count_valid_records(field: str, parse: Callable[[Column], Column]) -> Column:
    return F.array_size(
        F.filter("records", lambda record: parse(record[field]).isNotNull())
    )
