"""Data quality reports on coverage, consistency and revisions."""

from pyspark.sql import DataFrame, SparkSession

from macroloom.analytics import downloads, quality, revisions
from macroloom.sources.tables import Tables


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' date range, latest value and staleness."""
    return quality.series_coverage(Tables(spark, data_dir).observations())


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between observation date and first arrival for each series."""
    return quality.publication_lag(Tables(spark, data_dir).observations())


def attempt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetch attempts whose logged outcome is inconsistent with the observations received."""
    tables = Tables(spark, data_dir)
    return downloads.reconcile_attempts(
        tables.observations(), tables.read("fetch_attempts")
    )


def approx_series_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' row count and approximate distinct counts of entities and data points."""
    return quality.approx_series_cardinality(Tables(spark, data_dir).observations())


def cell_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fresh, restored, forward-filled and missing values in each monthly panel column."""
    tables = Tables(spark, data_dir)
    return quality.cell_provenance(
        tables.observations(), tables.history(), tables.catalog()
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive months that have no rows in an entity's panel."""
    tables = Tables(spark, data_dir)
    return quality.calendar_gaps(
        tables.observations(), tables.history(), tables.catalog()
    )


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the primary and fallback sources for each series."""
    return quality.source_disagreement(Tables(spark, data_dir).observations())


def flag_scale_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag market quotes that are several times larger than the median of neighbouring quotes."""
    return quality.flag_scale_errors(Tables(spark, data_dir).observations())


def revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value revised by a later run."""
    return revisions.revision_log(Tables(spark, data_dir).observations())


def panel_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time monthly closes as of the end of each past month."""
    return revisions.panel_as_of(Tables(spark, data_dir).observations())


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's inserts and updates, and the entity's resulting month count and price level."""
    tables = Tables(spark, data_dir)
    return revisions.replay_runs(
        tables.observations(), tables.history(), tables.catalog()
    )
