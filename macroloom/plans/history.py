"""Monthly panel transformations, each applied independently to stored history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom.catalog import (
    LOCAL_PRICE_INDEX,
    MONTHLY_INFLATION,
    PARALLEL_RATES,
    RETAIL_RATE,
    US_PRICE_INDEX,
    US_PRICE_LEVEL,
    WHOLESALE_CHANGE,
    WHOLESALE_RATE,
)
from macroloom.operators import history as history_ops
from macroloom.operators import prices, resample, series, windows
from macroloom.operators.align import unpivot_present_series
from macroloom.operators.clean import select_rename
from macroloom.operators.history import at_grain
from macroloom.operators.panels import forward_fill_months, fill_months_with_presence
from macroloom.sources.tables import Tables
from macroloom.storage import job_output


def series_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored US CPI series, used as a fallback when no workbook is available."""
    return history_ops.series_from_history(
        Tables(spark, data_dir).history(), US_PRICE_LEVEL
    )


def last_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each stored series, used as the base for rebasing."""
    return resample.last_valid(
        Tables(spark, data_dir).history(),
        ["entity", "grain", "series"],
        ["value"],
        ["period"],
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each monthly series across its entity's months, recording the source month of each value."""
    return series.fill_series(at_grain(Tables(spark, data_dir).history(), "month"))


def chain_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each entity's stored monthly inflation rates into a chained price index."""
    inflation = at_grain(Tables(spark, data_dir).history(), "month").filter(
        F.col("series") == MONTHLY_INFLATION
    )
    rates = select_rename(
        inflation, {"entity": "entity", "period": "period", "value": "rate"}
    )
    return rates.withColumn("chained", windows.chain_index("rate"))


def rebase_to_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each stored series so that its latest value is 1."""
    return series.rebase_series(Tables(spark, data_dir).history())


def deflate_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflate local currency series to constant prices, using each entity's latest month as the base."""
    tables = Tables(spark, data_dir)
    history = tables.history()
    names = tables.catalog().deflated_by("local")
    panel = prices.deflate_by_rate(
        fill_months_with_presence(history, names, MONTHLY_INFLATION), names
    )
    return _unpivot_deflated(panel, names, LOCAL_PRICE_INDEX)


def deflate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflate USD series to constant prices, using the latest US CPI value as the base."""
    tables = Tables(spark, data_dir)
    history = tables.history()
    names = tables.catalog().deflated_by("us")
    panel = prices.deflate_by_level(
        fill_months_with_presence(history, names, US_PRICE_LEVEL), names
    )
    return _unpivot_deflated(panel, names, US_PRICE_INDEX)


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly percent change of the nominal wholesale exchange rate."""
    panel = forward_fill_months(Tables(spark, data_dir).history(), [WHOLESALE_RATE])
    return panel.withColumn(WHOLESALE_CHANGE, windows.pct_change(WHOLESALE_RATE))


def premium_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly premiums of the parallel exchange rates over the official retail rate."""
    panel = forward_fill_months(
        Tables(spark, data_dir).history(), [RETAIL_RATE, *PARALLEL_RATES]
    )
    return prices.with_premiums(panel).drop(*PARALLEL_RATES)


def lag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the catalog's lags to align series such as expected inflation with their reference month."""
    tables = Tables(spark, data_dir)
    history = tables.history()
    lags = tables.catalog().lags
    names = list(lags)
    lagged_columns = {
        f"{name}_{suffix}": windows.lag_rows(source_column, offset)
        for name, offset in lags.items()
        for suffix, source_column in (("lagged", name), ("lagged_from", "period"))
    }
    return unpivot_present_series(
        fill_months_with_presence(history, names).withColumns(lagged_columns),
        names,
        value=lambda name: name,
        lagged=lambda name: f"{name}_lagged",
        lagged_from=lambda name: f"{name}_lagged_from",
    )


def keep_last_n(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history within the retention window, sorted by period. The stored history is not modified."""
    retained = series.apply_retention(Tables(spark, data_dir).history())
    with job_output(spark, out_dir, "keep_last_n").new() as version:
        return version.save("retained", windows.sort_by_period(retained))


def _unpivot_deflated(
    panel: DataFrame, names: Sequence[str], index_column: str
) -> DataFrame:
    return unpivot_present_series(
        panel,
        names,
        nominal=prices.nominal_name,
        price_index=lambda _: index_column,
        real_value=lambda name: name,
    )
