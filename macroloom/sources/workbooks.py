"""Workbook sources: real exchange rate indices, exchange rate bands and US CPI."""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macroloom.catalog import (
    CPI_RULES,
    LOWER_BAND,
    UPPER_BAND,
    US_PRICE_LEVEL,
    HeaderRule,
)
from macroloom.functions import ISO, parse_date
from macroloom.operators.clean import drop_null_keys
from macroloom.operators.history import merge_history, series_from_history
from macroloom.operators.resample import dedup_keep_first, last_valid
from macroloom.operators.sheets import (
    header_row,
    require_columns,
    extract_sheet_records,
    extract_sheet_rows,
    unpivot_months,
)
from macroloom.operators.skew import rebalance_by_size
from macroloom.sources import xlsx

# Pickle the module by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(xlsx)

# Only the first sheet of a file is read, so its `sheet_id` is the `file_id`.
FILE_KEY = ("sheet_id", "entity", "modified_at")
NEWEST_FILE_ORDER = ("modified_at", "sheet_id")

# The file name pattern of CPI workbooks, and the two folders searched for them.
CPI_PREFIX, CPI_SUFFIX = "SeriesReport", ".xlsx"
PREFERRED_FOLDER = "downloads"
SECOND_FOLDER = "project"


def is_cpi_file() -> Column:
    """Return whether a file name matches the CPI pattern. Matching is case-sensitive only in the preferred folder."""
    name, folder = F.col("file_name"), F.col("folder")
    case_sensitive_match = name.startswith(CPI_PREFIX) & name.endswith(CPI_SUFFIX)
    case_insensitive_match = name.ilike(f"{CPI_PREFIX}%{CPI_SUFFIX}")
    return ((folder == PREFERRED_FOLDER) & case_sensitive_match) | (
        (folder == SECOND_FOLDER) & case_insensitive_match
    )


def has_layout() -> Column:
    """Return whether a file's folder and name identify it as an index, band or CPI workbook."""
    return F.col("folder").isin("real_fx", "bands") | is_cpi_file()


def pick_latest_file(files: DataFrame) -> DataFrame:
    """Select the latest CPI workbook for each entity, from the preferred folder if it has any.

    `n_candidates` counts the workbooks in the selected folder. File contents are not read.
    """
    is_preferred = F.col("folder") == PREFERRED_FOLDER
    best_candidate = F.max(
        F.struct(is_preferred, "modified_at", "file_id", "folder", "file_name")
    )
    n_candidates = F.when(F.bool_or(is_preferred), F.count_if(is_preferred)).otherwise(
        F.count("*")
    )
    selected = (
        files.filter(is_cpi_file())
        .groupBy("entity")
        .agg(best_candidate.alias("best"), n_candidates.alias("n_candidates"))
    )
    return selected.select(
        "entity",
        "best.file_id",
        "best.folder",
        "best.file_name",
        "best.modified_at",
        "n_candidates",
    )


def get_latest_cpi_files(files: DataFrame) -> DataFrame:
    """Return the full rows of the files selected by `pick_latest_file`."""
    return files.filter(is_cpi_file()).join(
        pick_latest_file(files), "file_id", "left_semi"
    )


def select_input_files(files: DataFrame) -> DataFrame:
    """Select the panels' input files: all index and band workbooks, and each entity's latest CPI workbook."""
    return files.filter(F.col("folder").isin("real_fx", "bands")).unionByName(
        get_latest_cpi_files(files)
    )


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode the non-empty cells of each file's first sheet. An unreadable file produces one row with a `problem`.

    Decoding is expensive and the cells are read several times, so callers should materialize the result.
    """
    layout = F.when(
        F.col("folder").isin("real_fx", "bands"), F.col("folder")
    ).otherwise("cpi")
    sheets = rebalance_by_size(files, "file_id").select(
        F.col("file_id").alias("sheet_id"),
        "entity",
        "modified_at",
        layout.alias("layout"),
        "content",
    )
    schema = StructType(
        [*sheets.drop("content").schema, *StructType.fromDDL(xlsx.CELL_SCHEMA)]
    )
    return sheets.mapInArrow(xlsx.decode_batches, schema)


def unreadable_files(cells: DataFrame) -> DataFrame:
    """Return the files that produced no cells, with the reason."""
    errors = cells.filter(F.isnotnull("problem"))
    return errors.select(
        F.col("sheet_id").alias("file_id"), "entity", "layout", "problem"
    )


def rejected_files(cells: DataFrame, rules: Sequence[HeaderRule]) -> DataFrame:
    """Return the files that are unreadable or missing a required column, with the reason."""
    rejected = require_columns(cells, rules, ["sheet_id", "entity", "problem"]).filter(
        "not accepted"
    )
    missing_cols_message = F.concat(F.lit("missing columns: "), "missing")
    return unreadable_files(
        rejected.withColumn("problem", F.coalesce("problem", missing_cols_message))
    )


def undated_rows(
    cells: DataFrame, rules: Sequence[HeaderRule], date_patterns: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of accepted sheets that contain values but are dropped because they have no valid date."""
    records = extract_sheet_records(cells, rules, [ISO, *date_patterns]).withColumn(
        "n_values", F.size("cells")
    )
    dropped = records.filter(~F.col("is_dated") & (F.col("n_values") > 0))
    return dropped.select(
        F.col("sheet_id").alias("file_id"), "entity", "row_no", "date_text", "n_values"
    )


def extract_typed_cells(cells: DataFrame) -> DataFrame:
    """Return the cells below the header row, each with its column header and typed value."""

    def text_if_type(cell_type: str) -> Column:
        return F.when(F.col("cell_type") == cell_type, F.col("cell_text"))

    headers = cells.filter(F.col("row_no") == header_row()).select(
        "sheet_id", "col_no", text_if_type("text").alias("header")
    )
    data_cells = cells.filter(F.col("row_no") > header_row()).join(
        headers, ["sheet_id", "col_no"], "left"
    )
    return data_cells.select(
        F.col("sheet_id").alias("file_id"),
        "row_no",
        "col_no",
        "header",
        text_if_type("text").alias("text_value"),
        parse_date(text_if_type("date")).alias("date_value"),
        text_if_type("number").try_cast("double").alias("number_value"),
    )


def real_fx_indices(
    cells: DataFrame, rules: Sequence[HeaderRule], date_patterns: Sequence[str] = ()
) -> DataFrame:
    """Return the dated rows of real exchange rate sheets, with one column per index. Duplicate dates are kept.

    Here and in `fx_bands`, a date may be a date cell, an ISO string or a string matching one of the `date_patterns`.
    """
    return drop_null_keys(
        extract_sheet_rows(
            cells, "real_fx", rules, FILE_KEY, date_patterns=[ISO, *date_patterns]
        )
    )


def fx_bands(
    cells: DataFrame, rules: Sequence[HeaderRule], date_patterns: Sequence[str] = ()
) -> DataFrame:
    """Return the bands of each accepted sheet, deduplicated by date. The first row for each date is kept in full."""
    rows = drop_null_keys(
        extract_sheet_rows(
            cells, "bands", rules, FILE_KEY, date_patterns=[ISO, *date_patterns]
        )
    )
    deduplicated = dedup_keep_first(rows, [*FILE_KEY, "obs_date"], ["row_no"])
    return deduplicated.select(*FILE_KEY, "obs_date", LOWER_BAND, UPPER_BAND)


def extract_monthly_cpi(cells: DataFrame) -> DataFrame:
    """Return the monthly CPI of each accepted sheet. For duplicate years, keep each month's last non-null value."""
    months = unpivot_months(
        extract_sheet_rows(cells, "cpi", CPI_RULES, FILE_KEY), [*FILE_KEY, "row_no"]
    )
    return last_valid(months, [*FILE_KEY, "period"], ["value"], ["row_no"])


def cpi_history(cells: DataFrame, history: DataFrame) -> DataFrame:
    """Merge one workbook per entity into the stored US CPI history. Workbook values take precedence."""

    def select_cpi(df: DataFrame, origin: str) -> DataFrame:
        return df.select(
            "entity",
            "period",
            F.col("value").alias(US_PRICE_LEVEL),
            F.lit(origin).alias("origin"),
        )

    stored_cpi = series_from_history(history, US_PRICE_LEVEL)
    return merge_history(
        select_cpi(extract_monthly_cpi(cells), "workbook"),
        select_cpi(stored_cpi, "history"),
        ["entity", "period"],
    )
