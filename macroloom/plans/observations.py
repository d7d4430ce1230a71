"""Filtering, deduplicating, resampling and aligning observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom.analytics import revisions
from macroloom.operators import align, clean, failover, resample
from macroloom.operators.history import MONTH_CELL_KEY, filter_catalog_series
from macroloom.operators.resample import ARRIVAL_ORDER, SERIES_KEY
from macroloom.sources.tables import Tables

RECORD_COLUMNS = ("entity", "run_id", "seq", "series", "source", "obs_date", "value")
STACKED_SCHEMA = (
    "origin string, entity string, series string, grain string, period date, value double, "
    "source string, run_id bigint, seq bigint"
)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all observations and stored history into one long-format table."""
    tables = Tables(spark, data_dir)
    incoming = (
        tables.observations()
        .withColumnRenamed("obs_date", "period")
        .withColumn("origin", F.lit("observations"))
    )
    stored = tables.history().withColumn("origin", F.lit("history"))
    return clean.conform_schema(clean.union_by_name([incoming, stored]), STACKED_SCHEMA)


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct observations within the date range requested from their source."""
    in_range = clean.filter_date_range(
        Tables(spark, data_dir).observations(), as_of=F.col("landed_at")
    )
    return in_range.select(*RECORD_COLUMNS).distinct()


def source_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct observations from the source that the failover rules select for each run and series."""
    tables = Tables(spark, data_dir)
    observations = tables.observations().select(*RECORD_COLUMNS).distinct()
    return failover.source_failover(observations, tables.read("fetch_attempts")).select(
        *RECORD_COLUMNS
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by entity, series and date within each run, keeping the first row in arrival order."""
    keys = ["entity", "run_id", "series", "obs_date"]
    records = clean.drop_null_keys(Tables(spark, data_dir).observations()).select(
        *keys, "seq", "source", "value"
    )
    return resample.dedup_keep_first(records, keys, ["seq"])


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by entity, series and date across runs, keeping the last row in arrival order."""
    keys = [*SERIES_KEY, "obs_date"]
    records = clean.drop_null_keys(Tables(spark, data_dir).observations())
    return resample.dedup_keep_last(
        records.select(*keys, *ARRIVAL_ORDER, "source", "value"), keys, ARRIVAL_ORDER
    )


def resample_day_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null value and the distinct record count per series and day."""
    observations = Tables(spark, data_dir).observations()
    keys = [*SERIES_KEY, "obs_date"]
    value = resample.last_value("value", ARRIVAL_ORDER)
    records = (
        clean.drop_null_keys(observations)
        .select(*keys, *ARRIVAL_ORDER, "value")
        .distinct()
    )
    return records.groupBy(*keys).agg(
        value.alias("value"), F.count("*").alias("n_records")
    )


def resample_month_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' monthly close by observation date and the month's last value by arrival order."""
    observations = Tables(spark, data_dir).observations()
    last_arrived = resample.last_value("value", ARRIVAL_ORDER)
    by_month = resample.with_month(observations).groupBy(*MONTH_CELL_KEY)
    closes = by_month.agg(
        F.max(resample.ordered_value_struct()).alias("close"),
        last_arrived.alias("last_arrived"),
    )
    return closes.select(
        *MONTH_CELL_KEY,
        "close.value",
        F.col("close.obs_date").alias("close_date"),
        "last_arrived"
    )


def month_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' monthly mean, total and range, since a closing value misrepresents flow variables."""
    return resample.month_averages(Tables(spark, data_dir).observations())


def align_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monthly closes of all catalog series to wide format, without merging history or forward-filling."""
    tables = Tables(spark, data_dir)
    observations = tables.observations()
    catalog = tables.catalog()
    closes = resample.resample_month_last(filter_catalog_series(observations, catalog))
    # Repartition before the pivot: narrow rows are cheaper to shuffle than sparse wide rows with one value each.
    return align.align_outer(closes.repartition("entity", "period"), catalog.names)


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming monthly closes with history, labelling each cell with the outcome a refresh would produce."""
    tables = Tables(spark, data_dir)
    return revisions.merge_outcomes(tables.observations(), tables.history())
