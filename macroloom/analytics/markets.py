"""Exchange rate analyses.

As-of rate lookups align a few series by date and forward-fill them, which avoids a range join.
Observations are reduced to one row per day before any window is applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import (
    LOWER_BAND,
    PARALLEL_RATES,
    RETAIL_RATE,
    UPPER_BAND,
    WHOLESALE_RATE,
    Catalog,
)
from macroloom.functions import premium_pct
from macroloom.operators.align import align_days
from macroloom.operators.history import MONTH_CELL_KEY, merge_monthly_cells
from macroloom.operators.resample import SERIES_KEY, with_month
from macroloom.operators.windows import (
    ENTITY_KEY,
    forward_fill,
    ordered_window,
    cumulative_window,
)

# Name of the multilateral real exchange rate index, and name prefix of the bilateral indices.
MULTILATERAL_INDEX = "itcrm"
BILATERAL_PREFIX = "tcr_"

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The relative rank error of `percentile_approx` is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def daily_premiums(observations: DataFrame) -> DataFrame:
    """Return daily parallel market quotes with their premium over the official retail rate as of that date."""
    daily = align_days(observations, [RETAIL_RATE, *PARALLEL_RATES])
    daily = daily.withColumn(
        "official_date", F.when(F.isnotnull(RETAIL_RATE), F.col("obs_date"))
    )
    quotes = _stack_quotes(
        forward_fill(daily, [RETAIL_RATE, "official_date"], period="obs_date")
    )
    return quotes.select(
        "entity",
        "series",
        "obs_date",
        "quote",
        F.col(RETAIL_RATE).alias("official"),
        "official_date",
        "premium_pct",
    )


def approx_premium_quantiles(observations: DataFrame) -> DataFrame:
    """Compute approximate quantiles of same-day premiums across all entities, per parallel rate and month."""
    quotes = _stack_quotes(align_days(observations, [RETAIL_RATE, *PARALLEL_RATES]))
    quantiles = F.percentile_approx(
        "premium_pct", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_month = with_month(quotes.filter(F.isnotnull("premium_pct"))).groupBy(
        "series", "period"
    )
    return by_month.agg(
        F.count("*").alias("n_premiums"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def band_position(observations: DataFrame) -> DataFrame:
    """Return the contiguous intervals when the wholesale rate was `below`, `inside` or `above` the bands in effect."""
    series_names = [WHOLESALE_RATE, LOWER_BAND, UPPER_BAND]
    daily = forward_fill(
        align_days(observations, series_names),
        [LOWER_BAND, UPPER_BAND],
        period="obs_date",
    )
    rate = F.col(WHOLESALE_RATE)
    zone = (
        F.when(rate < F.col(LOWER_BAND), "below")
        .when(rate > F.col(UPPER_BAND), "above")
        .otherwise("inside")
    )
    daily = daily.dropna(subset=series_names).withColumn("zone", zone)
    daily = daily.withColumn(
        "moved",
        F.col("zone") != F.lag("zone").over(ordered_window(ENTITY_KEY, "obs_date")),
    )
    daily = daily.withColumn(
        "spell", F.count_if("moved").over(cumulative_window(ENTITY_KEY, "obs_date"))
    )
    intervals = daily.groupBy("entity", "spell", "zone").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count("*").alias("n_days"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
    )
    return intervals.select(
        "entity", "first_date", "last_date", "zone", "n_days", "min_rate", "max_rate"
    )


def real_fx_misalignment(
    observations: DataFrame, history: DataFrame, catalog: Catalog
) -> DataFrame:
    """Compare each month of every real exchange rate index with that index's history.

    Returns the ratio to the running mean, the number of earlier months with a lower value, and the latest such
    month. The size of the collected history is bounded by the number of calendar months.
    """
    series_names = [
        name
        for name in catalog.names
        if name == MULTILATERAL_INDEX or name.startswith(BILATERAL_PREFIX)
    ]
    is_index = F.col("series").isin(series_names)
    monthly = merge_monthly_cells(
        observations.filter(is_index), history.filter(is_index)
    ).filter(F.isnotnull("value"))
    window = cumulative_window(SERIES_KEY)
    monthly = monthly.withColumns(
        {
            "past": F.collect_list(F.struct("period", "value")).over(window),
            "mean": F.avg("value").over(window),
        }
    )
    lower_periods = F.filter("past", lambda month: month.value < F.col("value")).period
    return monthly.select(
        *MONTH_CELL_KEY,
        "value",
        F.size("past").cast("long").alias("n_months"),
        F.try_divide("value", "mean").alias("ratio_to_mean"),
        F.size(lower_periods).cast("long").alias("n_lower"),
        F.array_max(lower_periods).alias("last_lower"),
    )


def _stack_quotes(daily: DataFrame) -> DataFrame:
    quotes = daily.unpivot(
        daily.drop(*PARALLEL_RATES).columns, list(PARALLEL_RATES), "series", "quote"
    )
    return quotes.filter(F.isnotnull("quote")).withColumn(
        "premium_pct", premium_pct("quote", RETAIL_RATE)
    )
