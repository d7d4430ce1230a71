"""Read JSON feeds and select the accepted responses and records for each group of series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroloom.catalog import COUNTRY_RISK, OVERNIGHT_RATE, PARALLEL_RATES, Catalog
from macroloom.functions import constant, lookup, month_bucket
from macroloom.operators.align import series_value
from macroloom.operators.clean import drop_incomplete, filter_date_range
from macroloom.operators.failover import ON_ANY_FAILURE, chosen_source, outcome_at
from macroloom.operators.resample import (
    last_value,
    resample_day_last,
    resample_month_last,
)
from macroloom.sources.responses import (
    ALL_PAGES,
    DOWNLOAD_KEY,
    PAGE_KEY,
    PaginationConfig,
    ResponseShape,
    dates_are_well_formed,
    explode_records,
    mark_reached_pages,
    has_local_notation,
    is_used,
    parse_responses,
    reached_pages,
    get_source_shapes,
)
from macroloom.storage import checkpointed


def scan_unpaged(payloads: DataFrame, shapes: Sequence[ResponseShape]) -> DataFrame:
    """Extract all records from successful responses in record array, header matrix or envelope format."""
    responses = parse_responses(payloads.filter(F.col("status") == 200), shapes)
    return explode_records(responses).select(
        *DOWNLOAD_KEY, "record_no", "obs_date", "value"
    )


def read_paged_records(
    payloads: DataFrame, pagination: PaginationConfig = ALL_PAGES
) -> DataFrame:
    """Read records from every page reached during pagination. Pages are parsed once and eagerly checkpointed."""
    pages = checkpointed(
        parse_responses(
            payloads.filter(F.col("status") == 200), get_source_shapes("paged")
        )
    )
    return explode_records(reached_pages(pages, pagination).filter(is_used()))


def catalog_lookup(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `series`: the catalog name for paginated feeds (null if unknown), or the feed name for other sources."""
    catalog_name = constant(catalog.feeds, "map<string, string>")[F.col("feed")]
    return df.withColumn(
        "series",
        F.when(F.col("source") == "paged", catalog_name).otherwise(F.col("feed")),
    )


def read_catalog_records(
    payloads: DataFrame, catalog: Catalog, pagination: PaginationConfig = ALL_PAGES
) -> DataFrame:
    """Read records from the paginated feeds listed in the catalog."""
    catalog_payloads = payloads.filter(F.col("feed").isin(list(catalog.feeds)))
    return catalog_lookup(read_paged_records(catalog_payloads, pagination), catalog)


def catalog_series(
    payloads: DataFrame,
    catalog: Catalog,
    grain: str,
    pagination: PaginationConfig = ALL_PAGES,
) -> DataFrame:
    """Resample each run's paginated series by `month` or `day`, taking the last value in arrival order.

    `n_records` is the record count per period. Records without a valid date are grouped under a null period.
    """
    records = read_catalog_records(payloads, catalog.at_grain(grain), pagination)
    period = month_bucket("obs_date") if grain == "month" else F.col("obs_date")
    by_period = records.groupBy(*DOWNLOAD_KEY, "series", period.alias("period"))
    aggregated_df = by_period.agg(
        last_value("value", ["seq"]).alias("value"), F.count("*").alias("n_records")
    )
    return aggregated_df.select(
        "entity", "run_id", "series", "period", "value", "n_records"
    )


def with_validity(responses: DataFrame) -> DataFrame:
    """Add the `sound` flag, which is true for successful responses that pass validation.

    Primary and envelope responses must have no malformed dates. Primary responses must also have both required fields.
    """
    checks = {
        "primary": F.col("has_fields") & dates_are_well_formed(),
        "envelope": dates_are_well_formed(),
    }
    return responses.withColumn(
        "sound",
        (F.col("outcome") == "ok") & F.coalesce(lookup("source", checks), F.lit(True)),
    )


def with_eligibility(
    responses: DataFrame, on_any_failure: Sequence[str] = ON_ANY_FAILURE
) -> DataFrame:
    """Flag responses as `eligible` for history based on their `series`, validity and the failover rules."""
    is_eligible = lookup(
        "source",
        {"paged": F.col("sound") & F.isnotnull("series"), "envelope": F.col("sound")},
    )
    return responses.withColumn(
        "eligible", F.coalesce(is_eligible, _is_selected_source(on_any_failure))
    )


def mark_accepted(
    responses: DataFrame, pagination: PaginationConfig = ALL_PAGES
) -> DataFrame:
    """Return responses without their records, setting `counts` if they are `eligible` and pagination reached them."""
    return mark_reached_pages(responses, pagination).withColumn(
        "counts", F.col("eligible") & F.col("reached")
    )


def filter_accepted_records(records: DataFrame) -> DataFrame:
    """Filter accepted responses' records to valid dates in the requested range. Fallback records require a value."""
    return filter_date_range(
        drop_incomplete(records, needs_value=has_local_notation()),
        as_of=F.col("fetched_at"),
    )


def read_quote_records(
    payloads: DataFrame,
    feeds: Sequence[str],
    on_any_failure: Sequence[str] = ON_ANY_FAILURE,
) -> DataFrame:
    """Read accepted records from feeds with a primary and a fallback source, using one source per feed and run.

    A valid primary response takes precedence. Feeds in `on_any_failure` also fail over on HTTP errors,
    but only accept a fallback response with status 200.
    """
    responses = parse_responses(
        payloads.filter(F.col("feed").isin(list(feeds))),
        get_source_shapes("primary", "fallback"),
    )
    selected_df = (
        with_validity(responses)
        .withColumn("counts", _is_selected_source(on_any_failure))
        .filter("counts")
    )
    return filter_accepted_records(explode_records(selected_df)).withColumn(
        "series", F.col("feed")
    )


def _is_selected_source(on_any_failure: Sequence[str]) -> Column:
    failover_on_any_failure = F.col("feed").isin(list(on_any_failure))
    is_accepted = F.col("sound") | (
        (F.col("source") == "fallback") & ~failover_on_any_failure
    )
    outcome = (
        F.when(is_accepted, "ok")
        .when(F.col("outcome") == "http_error", "http_error")
        .otherwise("error")
    )
    page_window = Window.partitionBy(*PAGE_KEY)
    primary_outcome, fallback_outcome = (
        outcome_at(source, outcome).over(page_window)
        for source in ("primary", "fallback")
    )
    return F.col("source").eqNullSafe(
        chosen_source(primary_outcome, fallback_outcome, failover_on_any_failure)
    )


def fx_quotes(payloads: DataFrame) -> DataFrame:
    """Pivot the three parallel exchange rates to one row per entity, run and date."""
    records = read_quote_records(payloads, PARALLEL_RATES).withColumns(
        {name: series_value(name) for name in PARALLEL_RATES}
    )
    return resample_day_last(
        records, ["entity", "run_id"], PARALLEL_RATES, order=["seq"]
    )


def country_risk(payloads: DataFrame) -> DataFrame:
    """Return each run's daily country risk series and its source."""
    daily_df = resample_day_last(
        read_quote_records(payloads, [COUNTRY_RISK]),
        [*PAGE_KEY, "source"],
        order=["seq"],
    )
    return daily_df.select(
        "entity", "run_id", "obs_date", F.col("value").alias(COUNTRY_RISK), "source"
    )


def read_overnight_records(payloads: DataFrame) -> DataFrame:
    """Read overnight rate records in the requested date range, rejecting any response with a malformed date."""
    envelopes = parse_responses(
        payloads.filter(F.col("status") == 200), get_source_shapes("envelope")
    )
    records = explode_records(envelopes.filter(dates_are_well_formed()))
    return filter_date_range(records, as_of=F.col("fetched_at")).withColumn(
        "series", F.col("feed")
    )


def overnight_rate(payloads: DataFrame) -> DataFrame:
    """Resample each run's overnight dollar rate by month, taking the last value in arrival order."""
    monthly_df = resample_month_last(
        read_overnight_records(payloads), PAGE_KEY, order=["seq"]
    )
    return monthly_df.select(
        "entity", "run_id", "period", F.col("value").alias(OVERNIGHT_RATE)
    )
