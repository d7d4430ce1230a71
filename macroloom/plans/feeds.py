"""Queries and jobs that load and audit landed JSON responses. Pagination is limited to five pages per download."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom.analytics import downloads
from macroloom.jobs.ingest import ObservationStore
from macroloom.jobs.rebuild import Deliveries
from macroloom.operators.clean import drop_null_keys
from macroloom.sources import feeds
from macroloom.sources.responses import DOWNLOAD_KEY, FIVE_PAGES, get_source_shapes
from macroloom.sources.tables import Tables
from macroloom.storage import Versions, job_output


def scan_paged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse paginated responses into typed records, up to each download's stop condition."""
    records_df = feeds.read_paged_records(
        Tables(spark, data_dir).read("payloads"), FIVE_PAGES
    )
    return records_df.select(
        *DOWNLOAD_KEY, "page_offset", "record_no", "obs_date", "value"
    )


def scan_record_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the primary source's responses (arrays of objects) into typed records."""
    return feeds.scan_unpaged(
        Tables(spark, data_dir).read("payloads"), get_source_shapes("primary")
    )


def scan_header_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fallback source's responses (a header row followed by data rows) into typed records."""
    return feeds.scan_unpaged(
        Tables(spark, data_dir).read("payloads"), get_source_shapes("fallback")
    )


def scan_envelope_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse responses wrapped in a JSON envelope into typed records."""
    return feeds.scan_unpaged(
        Tables(spark, data_dir).read("payloads"), get_source_shapes("envelope")
    )


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each download's series in the catalog. The series is null for unmatched IDs."""
    tables = Tables(spark, data_dir)
    downloads_df = tables.read("payloads").select(*DOWNLOAD_KEY, "source").distinct()
    return feeds.catalog_lookup(downloads_df, tables.catalog())


def catalog_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each run's central bank series by month, and report records dropped for invalid dates."""
    return _load_series(
        Tables(spark, data_dir),
        job_output(spark, out_dir, "catalog_series"),
        "month",
        "period",
    )


def catalog_series_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each run's daily central bank series by day, and report records dropped for invalid dates."""
    return _load_series(
        Tables(spark, data_dir),
        job_output(spark, out_dir, "catalog_series_daily"),
        "day",
        "obs_date",
    )


def fx_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's three parallel exchange rates by date, with source failover per rate."""
    return feeds.fx_quotes(Tables(spark, data_dir).read("payloads"))


def country_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's country risk by date, using the fallback source on any primary source failure."""
    return feeds.country_risk(Tables(spark, data_dir).read("payloads"))


def overnight_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's overnight dollar interest rate by month."""
    return feeds.overnight_rate(Tables(spark, data_dir).read("payloads"))


def ingest_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load new responses into the observation table, quarantining invalid data."""
    tables = Tables(spark, data_dir)
    store = ObservationStore(
        job_output(spark, out_dir, "ingest_payloads"), paging=FIVE_PAGES
    )
    store.load(tables.read("payloads"), tables.catalog())
    return store.observations()


def feed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome and its counts of invalid dates and values."""
    return downloads.feed_outcomes(Tables(spark, data_dir).read("payloads"))


def paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paginated download's stop reason, to identify truncated series."""
    return downloads.paging_audit(Tables(spark, data_dir).read("payloads"), FIVE_PAGES)


def arrival_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months where a feed's record order causes the load to miss the closing value."""
    tables = Tables(spark, data_dir)
    return downloads.audit_arrival_order(
        tables.read("payloads"), tables.catalog(), FIVE_PAGES
    )


def source_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a report of date coverage, failures, failover and truncation for each download and workbook."""
    tables = Tables(spark, data_dir)
    output = job_output(spark, out_dir, "source_report")
    with output.staging() as stage, output.new() as version:
        deliveries = Deliveries.load(tables, tables.catalog(), FIVE_PAGES, stage)
        return version.save("source_report", deliveries.source_report())


def _load_series(
    tables: Tables, output: Versions, grain: str, date_column: str
) -> DataFrame:
    with output.staging() as stage, output.new() as version:
        periods_df = feeds.catalog_series(
            tables.read("payloads"), tables.catalog(), grain, FIVE_PAGES
        )
        periods_df = stage.save("periods", periods_df)
        version.report(
            "undated_records",
            periods_df.filter(F.isnull("period")).drop("period", "value"),
            count="n_records",
        )
        dated_df = drop_null_keys(periods_df, "period").drop("n_records")
        return version.save("series", dated_df.withColumnRenamed("period", date_column))
