"""Carry trade returns: the USD return on a local currency deposit.

Rates change infrequently, but interest accrues daily. Each observation date accrues interest up to the next one, so
no date spine is needed and the windows process at most one row per entity and day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroloom.catalog import OVERNIGHT_RATE, WHOLESALE_RATE
from macroloom.operators.align import align_days
from macroloom.operators.resample import SERIES_KEY
from macroloom.operators.windows import (
    ENTITY_KEY,
    forward_fill,
    ordered_window,
    cumulative_window,
)

# Effective annual rates on large local currency time deposits.
DEPOSIT_RATES = ("badlar_tea", "tamar_tea")
DAYS_PER_YEAR = 365


def carry_returns(
    observations: DataFrame, deposit_rates: Sequence[str] = DEPOSIT_RATES
) -> DataFrame:
    """Compute the value of a unit deposit, rolled over daily, for each deposit rate.

    Returns a row for each day with a wholesale exchange rate; the deposit opens on the first such day.
    `growth` is in local currency, and `dollar_value` adjusts it for the exchange rate change since that day.
    `peak_ratio` compares `dollar_value` with its running maximum. `excess_ratio` compares it with a deposit at the
    overnight USD rate, if that rate was available on the first day. Non-positive exchange rates and interest rates
    of -100 or less are ignored.
    """
    interest_rates = [*deposit_rates, OVERNIGHT_RATE]
    lower_bounds = {WHOLESALE_RATE: 0} | dict.fromkeys(interest_rates, -100)
    daily = align_days(observations, list(lower_bounds))
    daily = daily.withColumns(
        {
            name: F.when(F.col(name) > bound, F.col(name))
            for name, bound in lower_bounds.items()
        }
    )
    year_fraction = (
        F.date_diff(
            F.lead("obs_date").over(ordered_window(ENTITY_KEY, "obs_date")), "obs_date"
        )
        / DAYS_PER_YEAR
    )
    daily = forward_fill(
        daily.withColumn("years", year_fraction), interest_rates, period="obs_date"
    )

    deposits = F.array(
        *(
            F.struct(F.lit(name).alias("series"), F.col(name).alias("rate"))
            for name in deposit_rates
        )
    )
    daily = daily.select("*", F.inline(deposits)).filter(F.isnotnull("rate"))
    running_window = cumulative_window(SERIES_KEY, "obs_date")
    opening_rates = F.when(
        F.isnotnull(WHOLESALE_RATE), F.struct(WHOLESALE_RATE, OVERNIGHT_RATE)
    )
    daily = daily.withColumn(
        "start", F.first(opening_rates, ignorenulls=True).over(running_window)
    ).filter(F.isnotnull("start"))
    daily = daily.withColumns(
        {
            "growth": _cumulative_growth("rate"),
            "dollar_growth": _cumulative_growth(OVERNIGHT_RATE),
        }
    )

    start = F.col("start")
    dollar_value = F.col("dollar_value")
    quoted = daily.filter(F.isnotnull(WHOLESALE_RATE))
    return quoted.withColumn(
        "dollar_value", F.col("growth") * start[WHOLESALE_RATE] / F.col(WHOLESALE_RATE)
    ).select(
        *SERIES_KEY,
        "obs_date",
        "growth",
        dollar_value,
        F.try_divide(dollar_value, F.max(dollar_value).over(running_window)).alias(
            "peak_ratio"
        ),
        F.when(
            start[OVERNIGHT_RATE].isNotNull(),
            F.try_divide(dollar_value, "dollar_growth"),
        ).alias("excess_ratio"),
    )


def _cumulative_growth(rate_col: str) -> Column:
    """Return the compound growth factor over all preceding rows, applying each row's rate for its `years`."""
    preceding_window = ordered_window(SERIES_KEY, "obs_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.exp(
        F.zeroifnull(
            F.sum(F.col("years") * F.log1p(F.col(rate_col) / 100)).over(
                preceding_window
            )
        )
    )
