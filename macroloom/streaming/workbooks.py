"""Streaming jobs that maintain the US price level or the full panels from workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from macroloom.catalog import CPI_RULES, US_PRICE_LEVEL, Catalog, HeaderRule
from macroloom.jobs.incremental import refresh_from_stores
from macroloom.jobs.publish import Publication
from macroloom.jobs.workbook_store import SHEET_DATE_PATTERNS, WorkbookStore
from macroloom.operators.clean import conform_schema
from macroloom.operators.history import series_from_history
from macroloom.sources.workbooks import (
    extract_monthly_cpi,
    decode_workbooks,
    is_cpi_file,
    rejected_files,
)
from macroloom.storage import UpsertTable, Versions
from macroloom.streaming.runtime import StreamOptions, start

WORKBOOKS = "workbooks"
PRICE_LEVEL_SCHEMA = f"entity string, period date, {US_PRICE_LEVEL} double, file_id bigint, modified_at timestamp_ntz"


def price_level_table(output: Versions) -> UpsertTable:
    """Return the table of price levels by entity and month, each from the latest file that contains it.

    Levels seeded from history have no source file.
    """
    return UpsertTable(output, ["entity", "period"], order=["modified_at", "file_id"])


def start_cpi_workbooks(
    files: DataFrame,
    output: Versions,
    history: DataFrame,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain `price_level_table`, seeded with the levels in `history`.

    Each version also includes a `rejected_files` report for its batch.
    """
    table = price_level_table(output)
    if not output.last():
        table.upsert(
            _to_price_levels(series_from_history(history, US_PRICE_LEVEL)), batch_id=-1
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with output.staging() as staging_folder:
            cells_df = staging_folder.save("cells", decode_workbooks(batch_df))
            table.upsert(
                _to_price_levels(extract_monthly_cpi(cells_df)),
                batch_id,
                rejected_files=rejected_files(cells_df, CPI_RULES),
            )

    return start(files.filter(is_cpi_file()), output, process_batch, options)


def workbook_store(
    output: Versions, date_patterns: Sequence[str] = SHEET_DATE_PATTERNS
) -> WorkbookStore:
    """Return the store a workbook refresh uses for parsed values, quarantined data and per-file outcomes."""
    return WorkbookStore(Versions(output.root / WORKBOOKS), date_patterns)


def start_refresh_from_workbooks(
    files: DataFrame,
    output: Versions,
    catalog: Catalog,
    rules: Sequence[HeaderRule],
    initial_history: DataFrame,
    date_patterns: Sequence[str] = SHEET_DATE_PATTERNS,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Load each batch of index, band and price level workbooks and republish the affected entities."""
    store = workbook_store(output, date_patterns)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.load(batch_df, rules)
        refresh_from_stores(
            Publication(output), {WORKBOOKS: store}, catalog, initial_history
        )

    return start(files, output, process_batch, options)


def _to_price_levels(monthly_df: DataFrame) -> DataFrame:
    renamed_df = monthly_df.withColumnsRenamed(
        {"value": US_PRICE_LEVEL, "sheet_id": "file_id"}
    )
    return conform_schema(renamed_df, PRICE_LEVEL_SCHEMA)
