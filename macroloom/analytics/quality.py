"""Data quality reports that surface issues hidden by forward filling and source failover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroloom.catalog import COUNTRY_RISK, PARALLEL_RATES, Catalog
from macroloom.functions import month_number, premium_pct
from macroloom.operators.history import (
    filter_catalog_series,
    panel_months,
    merge_monthly_cells,
)
from macroloom.operators.resample import (
    SERIES_KEY,
    get_daily_values,
    last_ordered_value,
    resample_day_last,
    filter_valid_observations,
)
from macroloom.operators.skew import salted_join_by_entity, collect_salts
from macroloom.operators.windows import unbounded_window, ordered_window

# 2^14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def series_coverage(observations: DataFrame) -> DataFrame:
    """Return each series' record counts, date range, latest value and staleness as of the entity's last delivery.

    To deduplicate the counts without shuffling every row, each record sets the bit for its `seq` in a
    64-bit word of a per-run bitmap.
    """
    bit_position = F.col("seq").bitwiseAND(63)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_position.cast("int")
    )
    records = observations.withColumn(
        "value", F.when(F.isnotnull("obs_date"), F.col("value"))
    )
    count_conditions = {
        "n_records": F.lit(True),
        "n_undated": F.isnull("obs_date"),
        "n_values": F.isnotnull("value"),
    }
    bitmaps = records.groupBy(*SERIES_KEY, "run_id", F.shiftright("seq", 6)).agg(
        *(
            F.bit_or(F.when(condition, bit_mask).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        last_ordered_value(
            F.unix_date("obs_date").cast("long") * 64 + bit_position
        ).alias("latest"),
    )
    series_stats = bitmaps.groupBy(*SERIES_KEY).agg(
        *(F.sum(F.bit_count(name)).alias(name) for name in count_conditions),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("latest").alias("latest"),
    )
    ingestion_times = observations.groupBy(*SERIES_KEY).agg(
        F.max("landed_at").alias("landed_at")
    )
    ingestion_times = ingestion_times.groupBy("entity").agg(
        F.max("landed_at").alias("last_landed"), collect_salts("series")
    )
    series_stats = salted_join_by_entity(series_stats, ingestion_times, "series")
    freshness_columns = {
        "latest_value": F.col("latest.value"),
        "latest_date": F.col("latest.obs_date"),
        "days_stale": F.datediff(F.col("last_landed").cast("date"), "latest.obs_date"),
    }
    return series_stats.withColumns(freshness_columns).drop("latest", "last_landed")


def publication_lag(observations: DataFrame) -> DataFrame:
    """Summarize, per series, the lag in days between an observation date and the ingestion of its first value.

    The median indicates the series' normal staleness; backfills only affect the maximum.
    """
    first_arrivals = (
        filter_valid_observations(observations)
        .groupBy(*SERIES_KEY, "obs_date")
        .agg(F.min("landed_at").alias("first_landed"))
    )
    lag = F.datediff(F.col("first_landed").cast("date"), "obs_date")
    return first_arrivals.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_dates"),
        F.min(lag).alias("min_days"),
        F.median(lag).alias("median_days"),
        F.max(lag).alias("max_days"),
    )


def approx_series_cardinality(observations: DataFrame) -> DataFrame:
    """Return each series' row count and HyperLogLog estimates of its distinct entities and data points."""

    def estimate_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    by_series = filter_valid_observations(observations).groupBy("series")
    return by_series.agg(
        F.count("*").alias("n_rows"),
        estimate_distinct("entity").alias("n_entities"),
        estimate_distinct("entity", "obs_date").alias("n_points"),
    )


def cell_provenance(
    observations: DataFrame, history: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count the fresh, restored, forward-filled and missing cells in each monthly panel column.

    Fills are counted from the distance between non-null rows, so the full grid is never materialized.
    """
    cells = merge_monthly_cells(
        filter_catalog_series(observations, catalog),
        filter_catalog_series(history, catalog),
    )
    cells = cells.withColumn(
        "row_no", F.dense_rank().over(ordered_window()).cast("long")
    )
    cells = cells.withColumn("n_rows", F.max("row_no").over(unbounded_window()))

    non_null_row = F.when(F.isnotnull("value"), F.col("row_no"))
    lookahead_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.desc("period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_non_null_row = F.coalesce(
        F.min(non_null_row).over(lookahead_window), F.col("n_rows") + 1
    )
    cells = cells.withColumn(
        "fills", F.coalesce(next_non_null_row - non_null_row - 1, F.lit(0))
    )
    return cells.groupBy(*SERIES_KEY).agg(
        F.count("fresh_value").alias("n_fresh"),
        (F.count("value") - F.count("fresh_value")).alias("n_restored"),
        F.sum("fills").alias("n_filled"),
        F.coalesce(F.min(non_null_row) - 1, F.max("n_rows")).alias("n_missing"),
        F.max("fills").alias("longest_fill"),
        F.coalesce(F.max("n_rows") - F.max(non_null_row), F.lit(0)).alias(
            "trailing_fill"
        ),
    )


def calendar_gaps(
    observations: DataFrame, history: DataFrame, catalog: Catalog
) -> DataFrame:
    """Find ranges of months missing from a monthly panel. Lags and compounding skip these months."""
    months = panel_months(observations, history, catalog).withColumn(
        "previous", F.lag("period").over(ordered_window())
    )
    gaps = months.select(
        "entity",
        F.add_months("previous", 1).alias("gap_start"),
        F.add_months("period", -1).alias("gap_end"),
        (month_number("period") - month_number("previous") - 1).alias("n_months"),
    )
    return gaps.filter(F.col("n_months") > 0)


def source_disagreement(observations: DataFrame) -> DataFrame:
    """Compare each series' primary and fallback sources: date coverage and value differences on overlapping days."""
    sources = ["primary", "fallback"]
    records = filter_valid_observations(observations).filter(
        F.col("source").isin(sources)
    )
    records = records.withColumns(
        {
            source: F.when(F.col("source") == source, F.col("value"))
            for source in sources
        }
    )
    daily_values = resample_day_last(records, columns=sources)

    primary = F.col("primary")
    fallback = F.col("fallback")
    abs_diff_pct = F.abs(premium_pct(fallback, primary))
    return daily_values.groupBy(*SERIES_KEY).agg(
        F.count_if(primary.isNotNull() & fallback.isNotNull()).alias("n_both"),
        F.count_if(fallback.isNull()).alias("n_primary_only"),
        F.count_if(primary.isNull()).alias("n_fallback_only"),
        F.count_if(primary != fallback).alias("n_different"),
        F.avg(abs_diff_pct).alias("mean_gap_pct"),
        F.max(abs_diff_pct).alias("max_gap_pct"),
    )


def flag_scale_errors(
    observations: DataFrame,
    window_radius: int = 5,
    min_neighbours: int = 3,
    max_ratio: float = 5.0,
) -> DataFrame:
    """Return market quotes above `max_ratio` times the median of the `window_radius` daily values on either side.

    Such outliers are typical of a decimal point being parsed as a thousands separator.
    """
    window = ordered_window(SERIES_KEY, "obs_date")
    preceding = F.collect_list("value").over(window.rowsBetween(-window_radius, -1))
    following = F.collect_list("value").over(window.rowsBetween(1, window_radius))
    daily_values = get_daily_values(observations, [*PARALLEL_RATES, COUNTRY_RISK])
    daily_values = daily_values.withColumn(
        "neighbours", F.sort_array(F.concat(preceding, following))
    )

    n = F.array_size("neighbours")
    median = (
        F.get("neighbours", F.shiftright(n - 1, 1))
        + F.get("neighbours", F.shiftright(n, 1))
    ) / 2
    flagged = daily_values.filter(
        (n >= min_neighbours) & (median > 0) & (F.col("value") > max_ratio * median)
    )
    return flagged.select(
        *SERIES_KEY,
        "obs_date",
        "value",
        median.alias("neighbour_median"),
        F.try_divide("value", median).alias("ratio"),
    )
