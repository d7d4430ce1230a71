"""Load workbooks and transform sheets that are already stored as cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom.catalog import CPI_RULES, HeaderRule
from macroloom.jobs.workbook_store import SHEET_DATE_PATTERNS, WorkbookStore
from macroloom.operators import sheets
from macroloom.sources import workbooks
from macroloom.sources.tables import Tables
from macroloom.storage import Versions, job_output


def scan_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode every workbook's first sheet into typed cells, and report the unreadable files."""
    with job_output(spark, out_dir, "scan_workbooks").new() as version:
        cells = version.save(
            "cells",
            workbooks.decode_workbooks(Tables(spark, data_dir).read("workbooks")),
        )
        version.report("unreadable_files", workbooks.unreadable_files(cells))
    return workbooks.extract_typed_cells(cells)


def ingest_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_patterns: Sequence[str] = SHEET_DATE_PATTERNS,
) -> DataFrame:
    """Load new workbooks of all layouts into one table, quarantine undated rows, and return row counts per file."""
    tables = Tables(spark, data_dir)
    store = WorkbookStore(job_output(spark, out_dir, "ingest_workbooks"), date_patterns)
    store.load(tables.read("workbooks"), tables.header_rules())
    return store.files().drop("problem")


def pick_latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest CPI workbook for each entity, preferring the `downloads` folder."""
    return workbooks.pick_latest_file(Tables(spark, data_dir).read("workbooks"))


def real_fx_indices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_patterns: Sequence[str] = (),
) -> DataFrame:
    """Load the real exchange rate indices from every workbook, and report rejected files and undated rows."""
    tables = Tables(spark, data_dir)
    files = tables.read("workbooks").filter(F.col("folder") == "real_fx")
    rules = tables.header_rules()
    cells = _decode_files(
        files, rules, job_output(spark, out_dir, "real_fx_indices"), date_patterns
    )
    return _key_by_file_id(workbooks.real_fx_indices(cells, rules, date_patterns))


def fx_bands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_patterns: Sequence[str] = (),
) -> DataFrame:
    """Load the exchange rate bands from every workbook, and report rejected files and undated rows."""
    tables = Tables(spark, data_dir)
    files = tables.read("workbooks").filter(F.col("folder") == "bands")
    rules = tables.header_rules()
    cells = _decode_files(
        files, rules, job_output(spark, out_dir, "fx_bands"), date_patterns
    )
    return _key_by_file_id(workbooks.fx_bands(cells, rules, date_patterns))


def cpi_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge stored US CPI history with each entity's latest workbook, and report rejected files."""
    tables = Tables(spark, data_dir)
    files = workbooks.get_latest_cpi_files(tables.read("workbooks"))
    cells = _decode_files(files, CPI_RULES, job_output(spark, out_dir, "cpi_history"))
    return workbooks.cpi_history(cells, tables.history())


def map_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the headers of the stored index and band sheets to target column names using the header rules."""
    tables = Tables(spark, data_dir)
    return sheets.map_headers(
        tables.read("sheet_cells").filter(F.col("layout") != "cpi"),
        tables.header_rules(),
    )


def require_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate required columns, split stored cells into accepted and rejected, and return the result per sheet."""
    tables = Tables(spark, data_dir)
    cells = tables.read("sheet_cells")
    n_data_rows = F.count_distinct(
        F.when(F.col("row_no") > sheets.header_row(), F.col("row_no"))
    )
    with job_output(spark, out_dir, "require_columns").new() as version:
        validation_df = version.save(
            "sheets",
            sheets.require_columns(
                cells, tables.header_rules(), n_data_rows=n_data_rows
            ),
        )
        version.save(
            "accepted_cells",
            sheets.filter_cells_by_sheet(cells, validation_df.filter("accepted")),
        )
        version.report(
            "rejected_cells",
            sheets.filter_cells_by_sheet(cells, validation_df.filter("not accepted")),
        )
    return validation_df


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored year-by-month CPI sheets to one row per sheet row and month."""
    year_rows = sheets.extract_sheet_rows(
        Tables(spark, data_dir).read("sheet_cells"),
        "cpi",
        CPI_RULES,
        accepted_only=False,
    )
    return sheets.unpivot_months(year_rows, ["sheet_id", "entity", "row_no"])


def _decode_files(
    files: DataFrame,
    rules: Sequence[HeaderRule],
    output: Versions,
    date_patterns: Sequence[str] = (),
) -> DataFrame:
    with output.new() as version:
        cells = version.save("cells", workbooks.decode_workbooks(files))
        version.report("rejected_files", workbooks.rejected_files(cells, rules))
        version.report(
            "undated_rows", workbooks.undated_rows(cells, rules, date_patterns)
        )
    return cells


def _key_by_file_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("sheet_id", "file_id").drop("modified_at")
