"""Inflation metrics and inflation-adjusted amounts and interest rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import (
    ANNUAL_INFLATION,
    EXPECTED_INFLATION,
    LOCAL_INTEREST_RATES,
    MONTHLY_INFLATION,
    US_PRICE_LEVEL,
    Catalog,
)
from macroloom.functions import deflate, growth_factor, real_rate
from macroloom.operators.align import unpivot_present_series, series_value
from macroloom.operators.clean import union_by_name
from macroloom.operators.history import (
    MONTH_CELL_KEY,
    at_grain,
    filter_catalog_series,
    merge_monthly_cells,
)
from macroloom.operators.panels import (
    forward_fill_months,
    fill_months_with_presence,
    align_observed_months,
)
from macroloom.operators.prices import level_divisor
from macroloom.operators.resample import (
    get_daily_values,
    ordered_value_struct,
    with_month,
)
from macroloom.operators.windows import (
    chain_index_to_last,
    ever_observed,
    forward_fill,
    lag_months,
    month_range_window,
    with_month_no,
)


def real_daily_values(
    observations: DataFrame, history: DataFrame, catalog: Catalog
) -> DataFrame:
    """Deflate daily local currency values, using the monthly panel's last month as the base period."""
    stored = at_grain(history, "month").select(*MONTH_CELL_KEY, "value")
    cells = filter_catalog_series(
        union_by_name([with_month(observations), stored]), catalog
    )
    # Stored rates have no observation date, so observed rates always take precedence.
    monthly = cells.groupBy("entity", "period").agg(
        F.max(ordered_value_struct(series_value(MONTHLY_INFLATION))).value.alias("rate")
    )
    price_index = forward_fill(monthly, ["rate"]).withColumn(
        "price_index", chain_index_to_last("rate")
    )

    daily = with_month(get_daily_values(observations, catalog.deflated_by("local")))
    return daily.join(
        price_index.select("entity", "period", "price_index"), ["entity", "period"]
    ).select(
        "entity",
        "series",
        "obs_date",
        F.col("value").alias("nominal"),
        "price_index",
        deflate("value", "price_index").alias("real_value"),
    )


def real_dollar_values(
    observations: DataFrame, history: DataFrame, catalog: Catalog
) -> DataFrame:
    """Deflate daily USD amounts to the latest observed or stored price level.

    Missing monthly price levels are forward-filled. Amounts before an entity's first price level are
    null, and amounts for entities with no price level stay nominal.
    """
    is_price_level = F.col("series") == US_PRICE_LEVEL
    price_levels = merge_monthly_cells(
        observations.filter(is_price_level), history.filter(is_price_level)
    )
    price_levels = price_levels.select(
        "entity", "period", F.col("value").alias("level")
    )
    daily = get_daily_values(observations, catalog.deflated_by("us"))
    # A month's price level must sort before its first day so the forward fill gives each day the applicable level.
    timeline = union_by_name([price_levels, with_month(daily)]).withColumn(
        "period", F.struct("period", "obs_date")
    )
    indexed = forward_fill(timeline, ["level"]).withColumn(
        "divisor", level_divisor("level")
    )
    return indexed.filter(F.isnotnull("obs_date")).select(
        "entity",
        "series",
        "obs_date",
        F.col("value").alias("nominal"),
        deflate("value", "divisor").alias("real_value"),
    )


def inflation_surprise(history: DataFrame) -> DataFrame:
    """Summarize, per entity, the error between annual inflation and expectations from 12 calendar months earlier."""
    monthly = align_observed_months(history, ANNUAL_INFLATION, EXPECTED_INFLATION)
    surprise = F.col(ANNUAL_INFLATION) - lag_months(EXPECTED_INFLATION, 12)
    pairs = monthly.withColumn("surprise", surprise).filter(F.isnotnull("surprise"))
    return pairs.groupBy("entity").agg(
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("surprise") > 0).alias("n_underestimated"),
        F.avg(F.abs("surprise")).alias("mean_abs_error"),
        F.sqrt(F.avg(F.col("surprise") ** 2)).alias("rmse"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def annual_inflation_check(history: DataFrame) -> DataFrame:
    """Compare published annual inflation with the rate implied by twelve consecutive monthly rates."""
    year_window = month_range_window(11, 0)
    monthly = align_observed_months(
        history, MONTHLY_INFLATION, ANNUAL_INFLATION
    ).withColumns(
        {
            "n_rates": F.count(MONTHLY_INFLATION).over(year_window),
            "implied": (
                F.product(growth_factor(MONTHLY_INFLATION)).over(year_window) - 1
            )
            * 100,
        }
    )
    published = F.col(ANNUAL_INFLATION)
    return monthly.filter(F.col("n_rates") == 12).select(
        "entity",
        "period",
        "implied",
        published.alias("published"),
        F.try_divide(100 + F.col("implied"), 100 + published).alias("level_ratio"),
    )


def real_growth(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute year-on-year growth factors for monetary series, nominal and adjusted for their currency's inflation."""
    local_series = catalog.deflated_by("local")
    usd_series = catalog.deflated_by("us")
    monetary_series = [*local_series, *usd_series]
    panel = fill_months_with_presence(
        history, monetary_series, MONTHLY_INFLATION, US_PRICE_LEVEL
    )
    panel = with_month_no(panel.withColumn("has_level", ever_observed(US_PRICE_LEVEL)))
    factors = panel.select(
        "entity",
        "period",
        "held",
        lag_months("period", 12).alias("base_period"),
        F.product(growth_factor(MONTHLY_INFLATION))
        .over(month_range_window(11, 0))
        .alias("local_prices"),
        F.when(F.col("has_level"), _year_on_year(US_PRICE_LEVEL))
        .otherwise(1.0)
        .alias("dollar_prices"),
        *(_year_on_year(name).alias(name) for name in monetary_series),
    )
    return unpivot_present_series(
        factors.filter(F.isnotnull("base_period")),
        monetary_series,
        nominal_factor=lambda name: name,
        real_factor=lambda name: deflate(
            name, "local_prices" if name in local_series else "dollar_prices"
        ),
    )


def real_interest_rates(history: DataFrame) -> DataFrame:
    """Compute real local interest rates using both trailing and expected annual inflation."""
    inflation_cols = [ANNUAL_INFLATION, EXPECTED_INFLATION]
    panel = forward_fill_months(history, [*LOCAL_INTEREST_RATES, *inflation_cols])
    rates = panel.unpivot(
        ["entity", "period", *inflation_cols],
        list(LOCAL_INTEREST_RATES),
        "series",
        "nominal_rate",
    )
    return rates.filter(F.isnotnull("nominal_rate")).select(
        "entity",
        "series",
        "period",
        "nominal_rate",
        real_rate("nominal_rate", ANNUAL_INFLATION).alias("real_past"),
        real_rate("nominal_rate", EXPECTED_INFLATION).alias("real_expected"),
    )


def _year_on_year(column: str) -> Column:
    return F.try_divide(column, lag_months(column, 12))
