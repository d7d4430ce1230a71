"""Streaming job backfills. Each replays a stored table in micro-batches and returns the job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from macroloom.jobs.ingest import ObservationStore, summarise_deliveries
from macroloom.jobs.publish import Publication
from macroloom.operators.history import CELL_KEY
from macroloom.sources.responses import FIVE_PAGES
from macroloom.sources.tables import Tables
from macroloom.storage import Versions, job_output
from macroloom.streaming import observations, payloads, workbooks
from macroloom.streaming.backfill import backfill, prepare_stream_source


def stream_ingest_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest responses as they arrive, in any order, and return a summary of each run's observations."""
    tables = Tables(spark, data_dir)
    output = job_output(spark, out_dir, "stream_ingest_payloads")
    _replay_table(
        payloads.start_ingest, tables, "payloads", output, tables.catalog(), FIVE_PAGES
    )
    return summarise_deliveries(ObservationStore(output).observations())


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily response and failure counts per feed."""
    output = job_output(spark, out_dir, "stream_feed_health")
    _replay_table(
        payloads.start_feed_health, Tables(spark, data_dir), "payloads", output
    )
    return payloads.feed_health_table(output).read()


def stream_month_close(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain monthly closing values, accounting for late-arriving and revised observations."""
    output = job_output(spark, out_dir, "stream_month_close")
    _replay_table(
        observations.start_month_close, Tables(spark, data_dir), "observations", output
    )
    return observations.month_close_table(output).read()


def stream_latest_premiums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each entity's latest exchange rates and parallel market premiums."""
    output = job_output(spark, out_dir, "stream_latest_premiums")
    _replay_table(
        observations.start_latest_premiums,
        Tables(spark, data_dir),
        "observations",
        output,
    )
    return observations.exchange_rate_premium_table(output).read()


def stream_cpi_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each incoming CPI workbook into the stored US CPI history."""
    tables = Tables(spark, data_dir)
    output = job_output(spark, out_dir, "stream_cpi_workbooks")
    _replay_table(
        workbooks.start_cpi_workbooks,
        tables,
        "workbooks",
        output,
        tables.initial_history(),
    )
    return workbooks.price_level_table(output).read().drop("modified_at")


def stream_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh history, panels and documents after every micro-batch of observations, and return the history."""
    tables = Tables(spark, data_dir)
    output = job_output(spark, out_dir, "stream_refresh")
    _replay_table(
        observations.start_refresh,
        tables,
        "observations",
        output,
        tables.catalog(),
        tables.initial_history(),
    )
    return Publication(output).history().select(*CELL_KEY, "value")


def _replay_table(
    start: Callable, tables: Tables, table_name: str, output: Versions, *args: object
) -> None:
    backfill(
        start,
        prepare_stream_source(tables, table_name, output),
        table_name,
        output,
        *args
    )
