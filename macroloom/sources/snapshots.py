"""Read and write published snapshots: one JSON document per entity, holding both panels as column arrays.

    {"entity": "...", "mensual": {"fecha": ["2025-05", "2025-06"], "us_cpi": [null, 181.2]}, "diario": {}}

A document is far smaller than the rows that it explodes into, so any required shuffle is
done before exploding it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import DATE_FIELD, NOMINAL_SUFFIX, Catalog
from macroloom.functions import (
    allow_repeated_keys,
    constant,
    format_period,
    json_at,
    json_numbers,
    lookup,
    month_bucket,
    nan_to_null,
    parse_date,
    parse_json,
)
from macroloom.operators.clean import drop_null_keys, with_pushdown_barrier
from macroloom.operators.history import CELL_KEY
from macroloom.operators.resample import dedup_keep_last, last_valid
from macroloom.operators.skew import rebalance_by_size
from macroloom.storage import Folder

# The sections of a document and the grain of each.
SECTION_GRAINS = {"mensual": "month", "diario": "day"}
SAVE_ORDER = ("saved_at", "doc_id")

GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def get_latest_documents(docs: DataFrame) -> DataFrame:
    """Return the latest document for each entity, even if malformed. It is selected without reading `body`."""
    latest = dedup_keep_last(docs.select("entity", *SAVE_ORDER), ["entity"], SAVE_ORDER)
    return rebalance_by_size(docs.join(latest, "doc_id", "left_semi"), "doc_id")


def parse_sections(docs: DataFrame) -> DataFrame:
    """Replace each document's `body` with one row per section that has content or a `problem`.

    `fecha` holds the section's dates as strings, and `lists` maps each measure to its values. Unquoted
    NaN and Infinity, which older documents contain, are accepted.
    """
    allow_repeated_keys(docs.sparkSession)
    sections = (
        F.struct(
            F.lit(name).alias("section"),
            json_at("document", f"$.{name}", "map<string, variant>").alias("fields"),
        )
        for name in SECTION_GRAINS
    )
    parsed = with_pushdown_barrier(docs, document=parse_json("body", allow_nan=True))
    parsed = parsed.select(
        "*", F.isnull("document").alias("is_invalid"), F.inline(F.array(*sections))
    )

    measures = F.transform_values(
        "fields", lambda name, field: F.when(name != DATE_FIELD, json_numbers(field))
    )
    parsed = with_pushdown_barrier(
        parsed.filter(F.col("is_invalid") | (F.size("fields") > 0)),
        dates=F.try_variant_get(F.col("fields")[DATE_FIELD], "$", "array<string>"),
        lists=F.map_filter(measures, lambda _, values: values.isNotNull()),
    )
    has_length_mismatch = F.exists(
        F.map_values("lists"), lambda values: F.size(values) != F.size("dates")
    )
    problem = (
        F.when(F.col("is_invalid"), "not valid JSON")
        .when(F.isnull("dates"), "no date list")
        .when(has_length_mismatch, "lists of unequal length")
    )
    return parsed.select(
        *docs.drop("body").columns,
        "section",
        problem.alias("problem"),
        F.col("dates").alias(DATE_FIELD),
        "lists",
    )


def unreadable_sections(sections: DataFrame) -> DataFrame:
    """Return the parsed sections that produce no rows because they or their documents are malformed."""
    return sections.filter(F.isnotnull("problem")).drop(DATE_FIELD, "lists")


def read_snapshot(sections: DataFrame) -> DataFrame:
    """Explode valid sections into one row per measure and array position with a valid date. `element_no` is 1-based."""
    id_cols = sections.drop("problem", DATE_FIELD, "lists").columns
    measures = _with_periods(sections).select(
        *id_cols, "periods", F.explode("lists").alias("measure", "elements")
    )
    return _explode_lists(measures, [*id_cols, "measure"], value=F.col("elements"))


def extract_nominal_cells(sections: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per catalog series and array position with a valid date, reversing the publishing adjustments.

    `value` comes from the nominal array if there is one, and a lagged series is shifted back.
    `shown` is the value published under the series' own name at that position.
    """
    id_cols = sections.drop("section", "problem", DATE_FIELD, "lists").columns
    series = _with_periods(sections).withColumn(
        "series", F.explode(_listed_series(catalog))
    )

    published = F.col("lists")[F.col("series")]
    nominal = F.coalesce(
        F.col("lists")[F.concat("series", F.lit(NOMINAL_SUFFIX))], published
    )
    lag = F.coalesce(lookup("series", catalog.lags), F.lit(0))
    return _explode_lists(
        series.withColumn("grain", lookup("section", SECTION_GRAINS)),
        [*id_cols, "grain", "series"],
        value=F.slice(nominal, lag + 1, F.size("periods")),
        shown=F.coalesce(published, F.array()),
    )


def sections_with_cells(sections: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the sections for which `extract_nominal_cells` produces at least one row."""
    has_cells = F.exists("periods", lambda period: period.isNotNull()) & (
        F.size(_listed_series(catalog)) > 0
    )
    return _with_periods(sections).filter(has_cells).drop("periods")


def import_snapshot(
    sections: DataFrame, catalog: Catalog, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Rebuild nominal, unshifted history from the parsed sections of one document per entity.

    The last values of a lagged series were never published, so they are imported as null.
    `passthrough_cols` are copied from each document to its cells.
    """
    cells = extract_nominal_cells(sections.repartition("entity"), catalog)
    return last_valid(cells, [*CELL_KEY, *passthrough_cols], ["value"], ["element_no"])


def render_documents(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """Render one strictly valid JSON `body` per entity. Retention bounds a panel's row count, and therefore its size."""
    joined = _render_section(monthly, "mensual").join(
        _render_section(daily, "diario"), "entity", "full"
    )
    sections = (
        F.concat(F.lit(f'"{name}":'), F.coalesce(name, F.lit("{}")))
        for name in SECTION_GRAINS
    )
    return joined.select(
        "entity",
        _json_object(_json_members(F.struct("entity")), *sections).alias("body"),
    )


def write_documents(documents: DataFrame, folder: Folder) -> None:
    """Write documents as gzipped JSON Lines into a new folder."""
    documents.select("body").write.options(**GZIP_OPTIONS).text(folder.path)


def export_documents(documents: DataFrame, folder: Folder) -> None:
    """Write each document to its own file under `entity=<name>` in a new folder, to be served as is.

    The folder can also be used as the `snapshot_docs` input of a later run.
    """
    documents.select("entity", "body").write.partitionBy("entity").text(folder.path)


def read_documents(folder: Folder) -> DataFrame:
    """Read the `entity` and `body` of the documents written by `write_documents`."""
    lines = folder.spark.read.text(folder.path)
    return lines.select(
        F.get_json_object("value", "$.entity").alias("entity"),
        F.col("value").alias("body"),
    )


def describe_lists(sections: DataFrame) -> DataFrame:
    """Profile each measure's array (length, null count, first and last entries) to check the published data."""
    measures = sections.select(
        "entity", "section", DATE_FIELD, F.explode("lists").alias("measure", "elements")
    )
    n_elements = F.array_size("elements").cast("long")
    return measures.select(
        "entity",
        "section",
        "measure",
        n_elements.alias("n_elements"),
        (n_elements - F.array_size(F.array_compact("elements"))).alias("n_null"),
        F.try_element_at(DATE_FIELD, F.lit(1)).alias("first_fecha"),
        F.try_element_at(DATE_FIELD, F.lit(-1)).alias("last_fecha"),
        nan_to_null(F.try_element_at("elements", F.lit(1))).alias("first_element"),
        nan_to_null(F.try_element_at("elements", F.lit(-1))).alias("last_element"),
    )


def _listed_series(catalog: Catalog) -> Column:
    """Return the catalog series at a section's grain that appear in it, with or without the nominal suffix."""
    base_names = F.transform(
        F.map_keys("lists"),
        lambda name: F.regexp_replace(name, rf"{NOMINAL_SUFFIX}\z", ""),
    )
    series_by_section = {
        name: constant(catalog.at_grain(grain).names, "array<string>")
        for name, grain in SECTION_GRAINS.items()
    }
    return F.array_intersect(base_names, lookup("section", series_by_section))


def _with_periods(sections: DataFrame) -> DataFrame:
    """Filter to valid sections and parse their dates into `periods`, once for all measures."""
    days = F.transform(DATE_FIELD, lambda text: parse_date(text))
    is_monthly = lookup("section", SECTION_GRAINS) == "month"
    periods = F.transform(
        days, lambda day: F.when(is_monthly, month_bucket(day)).otherwise(day)
    )
    return with_pushdown_barrier(sections.filter(F.isnull("problem")), periods=periods)


def _explode_lists(df: DataFrame, keys: Sequence[str], **arrays: Column) -> DataFrame:
    """Return one row per non-null element of `periods`, with each array's finite value at that position or null."""
    zipped = F.arrays_zip(
        F.col("periods").alias("period"),
        *(array.alias(name) for name, array in arrays.items()),
    )
    cells = df.select(*keys, F.posexplode(zipped).alias("position", "cell"))
    value_cols = (nan_to_null(f"cell.{name}").alias(name) for name in arrays)
    numbered = cells.select(
        *keys, (F.col("position") + 1).alias("element_no"), "cell.period", *value_cols
    )
    return drop_null_keys(numbered, "period")


def _render_section(panel: DataFrame, section: str) -> DataFrame:
    measures = panel.drop("entity", "period").columns
    # Collect whole rows and then transpose them, because collect_list on a single column would drop its nulls.
    row = F.struct("period", F.array(*measures).alias("cells"))
    entities = panel.groupBy("entity").agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )

    names = constant(measures, "array<string>")
    arrays = F.transform(
        names,
        lambda _, index: F.transform("rows", lambda row: nan_to_null(row.cells[index])),
    )
    dates = F.transform(
        "rows", lambda row: format_period(row.period, SECTION_GRAINS[section])
    )
    members = _json_members(F.struct(dates.alias(DATE_FIELD))), _json_members(
        F.map_from_arrays(names, arrays)
    )
    return entities.select("entity", _json_object(*members).alias(section))


def _json_members(struct_or_map: Column) -> Column:
    return F.btrim(F.to_json(struct_or_map), F.lit("{}"))


def _json_object(*members: Column) -> Column:
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
