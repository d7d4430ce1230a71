"""Analyses of exchange rates, inflation and real values."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from macroloom.analytics import carry, inflation, markets, models, money
from macroloom.operators.history import upsert_history
from macroloom.sources.tables import Tables
from macroloom.storage import job_output

HELD_OUT_FROM = datetime.date(2024, 7, 1)


def daily_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parallel quote's daily premium over the official retail rate as of that date."""
    return markets.daily_premiums(Tables(spark, data_dir).observations())


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles of the parallel rate premiums across all entities."""
    return markets.approx_premium_quantiles(Tables(spark, data_dir).observations())


def band_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which the wholesale exchange rate stayed below, inside or above its bands."""
    return markets.band_position(Tables(spark, data_dir).observations())


def carry_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dollar value of a local deposit, rolled over daily, with its running peak and a dollar deposit."""
    return carry.carry_returns(Tables(spark, data_dir).observations())


def real_fx_misalignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each real exchange rate index with its history: ratio to the mean, rank, and when it was last lower."""
    tables = Tables(spark, data_dir)
    return markets.real_fx_misalignment(
        tables.observations(), tables.history(), tables.catalog()
    )


def money_and_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly loan and deposit totals, deposit dollarisation, the money multiplier and reserve coverage."""
    tables = Tables(spark, data_dir)
    catalog = tables.catalog()
    return money.money_and_credit(
        upsert_history(tables.history(), tables.observations(), catalog), catalog
    )


def real_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily local currency values to constant prices of each entity's latest month."""
    tables = Tables(spark, data_dir)
    return inflation.real_daily_values(
        tables.observations(), tables.history(), tables.catalog()
    )


def inflation_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the forecast error of each entity's inflation expectations against actual inflation."""
    return inflation.inflation_surprise(Tables(spark, data_dir).history())


def annual_inflation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare twelve compounded monthly inflation rates with the published annual rate."""
    return inflation.annual_inflation_check(Tables(spark, data_dir).history())


def real_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nominal and real year-on-year growth for every monetary series."""
    tables = Tables(spark, data_dir)
    return inflation.real_growth(tables.history(), tables.catalog())


def real_interest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local real interest rates using both past and expected inflation."""
    return inflation.real_interest_rates(Tables(spark, data_dir).history())


def fx_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's pass-through from the previous month's depreciation to monthly inflation."""
    return models.fx_passthrough(Tables(spark, data_dir).history())


def inflation_nowcast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_from: datetime.date = HELD_OUT_FROM,
    plausible: tuple[float, float] = models.PLAUSIBLE_CHANGE,
) -> DataFrame:
    """Predict inflation for the held-out months, and write the model and its score against a last-value baseline."""
    with job_output(spark, out_dir, "inflation_nowcast").new() as version:
        predictions_df, model = models.inflation_nowcast(
            Tables(spark, data_dir).history(), held_out_from, plausible
        )
        predictions_df = version.save("predictions", predictions_df)
        version.create_json("model.json", vars(model))
        version.create_json(
            "score.json", models.nowcast_score(predictions_df).first().asDict()
        )
    return predictions_df
