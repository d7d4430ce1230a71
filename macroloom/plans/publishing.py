"""Building and publishing the panels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom.catalog import Catalog
from macroloom.jobs.incremental import refresh, refresh_from_stores
from macroloom.jobs.parallel import run_in_parallel
from macroloom.jobs.publish import DOCUMENTS, Publication, read_published_sections
from macroloom.jobs.rebuild import rebuild
from macroloom.operators import panels
from macroloom.operators.history import CELL_KEY, upsert_history
from macroloom.sources import snapshots
from macroloom.sources.responses import FIVE_PAGES
from macroloom.sources.sizing import size_tasks
from macroloom.sources.tables import Tables
from macroloom.storage import Folder, job_output
from macroloom.streaming.backfill import backfill, prepare_stream_source
from macroloom.streaming.payloads import (
    RESPONSES,
    response_store,
    start_refresh_from_responses,
)
from macroloom.streaming.workbooks import WORKBOOKS, workbook_store

# Target bytes of parsed sections for each task to explode, merge and render.
SECTION_BYTES_PER_TASK = 4 << 20


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest 600 months of all series, forward-filled and deflated, with derived indicators."""
    return panels.monthly_panel(*_current_history(spark, data_dir))


def daily_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each entity's latest 1,000 days of the daily series."""
    with job_output(spark, out_dir, "daily_panel").new() as version:
        return version.save(
            "daily_panel", panels.daily_panel(*_current_history(spark, data_dir))
        )


def daily_panel_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily panel, forward-filling each series on dates where only other series have data."""
    return panels.daily_panel(*_current_history(spark, data_dir), fill=True)


def write_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one JSON document per entity, then read the documents back and return a summary of each array."""
    with job_output(spark, out_dir, "write_snapshot").new() as version:
        _write_documents(version, *_current_history(spark, data_dir))
    return snapshots.describe_lists(read_published_sections(version))


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep: Mapping[str, int] = panels.RETENTION,
) -> DataFrame:
    """Merge the observations into the state in `out_dir`, publish the changed entities, and return the new state.

    The input history table provides the initial state for the first run.
    """
    tables = Tables(spark, data_dir)
    output = Publication(job_output(spark, out_dir, "incremental_refresh"), keep)
    refresh(output, tables.observations(), tables.catalog(), tables.initial_history())
    return output.history().select(*CELL_KEY, "value")


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep: Mapping[str, int] = panels.RETENTION,
    carry: bool = False,
) -> DataFrame:
    """Publish new documents from responses, workbooks and the last documents, and return their figures.

    Only with `carry` does the state in `out_dir` count too.
    """
    output = Publication(job_output(spark, out_dir, "full_refresh"), keep)
    return _read_published_values(
        rebuild(Tables(spark, data_dir), output, FIVE_PAGES, carry)
    )


def refresh_from_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the panels per batch of responses, applying pagination, failover and date filters; return the state."""
    tables = Tables(spark, data_dir)
    output = job_output(spark, out_dir, "refresh_from_responses")
    files = prepare_stream_source(tables, "payloads", output)
    catalog = tables.catalog()
    backfill(
        start_refresh_from_responses,
        files,
        "payloads",
        output,
        catalog,
        tables.initial_history(),
        FIVE_PAGES,
    )
    return Publication(output).history().select(*CELL_KEY, "value", "run_id")


def refresh_from_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the panels from unprocessed workbooks; return the state with each value's source file and sheet row."""
    tables = Tables(spark, data_dir)
    output = Publication(job_output(spark, out_dir, "refresh_from_workbooks"))
    store = workbook_store(output.versions)
    store.load(tables.read("workbooks"), tables.header_rules())
    refresh_from_stores(
        output, {WORKBOOKS: store}, tables.catalog(), tables.initial_history()
    )
    lineage_columns = F.col("run_id").alias("file_id"), F.col("seq").cast("int").alias(
        "row_no"
    )
    return output.history().select(*CELL_KEY, "value", *lineage_columns)


def refresh_from_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new responses and workbooks into a single publication of all series; return the state.

    Only unprocessed inputs are decoded, and only the affected entities are republished. A missing table is treated
    as empty.
    """
    tables = Tables(spark, data_dir)
    output = Publication(job_output(spark, out_dir, "refresh_from_sources"))
    catalog = tables.catalog()
    rules = tables.header_rules()
    responses = response_store(output.versions, FIVE_PAGES)
    workbooks = workbook_store(output.versions)
    run_in_parallel(
        spark,
        lambda: responses.load(tables.read_or_empty("payloads"), catalog),
        lambda: workbooks.load(tables.read_or_empty("workbooks"), rules),
    )
    refresh_from_stores(
        output,
        {RESPONSES: responses, WORKBOOKS: workbooks},
        catalog,
        tables.initial_history(),
    )
    return output.history().select(*CELL_KEY, "value", "obs_date")


def refresh_from_published(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish history, then upsert observations using only that snapshot as state; return the republished values."""
    tables = Tables(spark, data_dir)
    output = job_output(spark, out_dir, "refresh_from_published")
    catalog = tables.catalog()
    with output.new() as base_version:
        _write_documents(base_version, tables.history(), catalog)
    with output.staging() as staging_dir, output.new() as new_version:
        sections = staging_dir.save("sections", read_published_sections(base_version))
        size_tasks(spark, (staging_dir / "sections").size(), SECTION_BYTES_PER_TASK)
        new_version.report(
            "unreadable_sections", snapshots.unreadable_sections(sections)
        )
        restored = snapshots.import_snapshot(sections, catalog)
        _write_documents(
            new_version,
            upsert_history(restored, tables.observations(), catalog, "entity"),
            catalog,
        )
    return _read_published_values(new_version)


def _write_documents(version: Folder, history: DataFrame, catalog: Catalog) -> None:
    documents = snapshots.render_documents(
        panels.monthly_panel(history, catalog), panels.daily_panel(history, catalog)
    )
    snapshots.write_documents(documents, version / DOCUMENTS)


def _read_published_values(version: Folder) -> DataFrame:
    cells = snapshots.read_snapshot(read_published_sections(version))
    return cells.filter(F.isnotnull("value")).select(
        "entity", "section", "period", "measure", "value"
    )


def _current_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Catalog]:
    tables = Tables(spark, data_dir)
    catalog = tables.catalog()
    return upsert_history(tables.history(), tables.observations(), catalog), catalog
