"""Linear models of monthly inflation, fitted from moments aggregated in Spark."""

import datetime
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroloom.catalog import MONTHLY_INFLATION, RETAIL_RATE, WHOLESALE_RATE
from macroloom.functions import premium_pct
from macroloom.operators.panels import align_observed_months
from macroloom.operators.windows import lag_months, month_range_window

# Relative tolerances for detecting constant and collinear regressors. Smaller variances are rounding noise.
NO_VARIANCE = 1e-20
NO_INDEPENDENT_VARIANCE = 1e-12

# Monthly percent changes outside this range are more likely data errors than real events.
PLAUSIBLE_CHANGE = (-50.0, 100.0)

FEATURES = ("constant", "last_rate", "year_average", "last_depreciation")


def fx_passthrough(history: DataFrame, min_examples: int = 12) -> DataFrame:
    """Fit a per-entity OLS regression of inflation on the previous month's inflation and depreciation.

    The coefficients and `rmse` are null when there is no unique solution, e.g. under a fixed exchange rate.
    """
    monthly = _with_depreciation_rate(
        align_observed_months(history, MONTHLY_INFLATION, WHOLESALE_RATE),
        WHOLESALE_RATE,
    )
    examples = monthly.select(
        "entity",
        F.col(MONTHLY_INFLATION).alias("y"),
        lag_months(MONTHLY_INFLATION, 1).alias("a"),
        lag_months("depreciation", 1).alias("d"),
    ).dropna()

    entity_window = Window.partitionBy("entity")
    means = {f"mean_{name}": F.avg(name).over(entity_window) for name in "yad"}
    covariances = {
        pair: F.covar_pop(*pair).over(entity_window)
        for pair in ("aa", "ad", "dd", "ay", "dy")
    }
    mean_y, mean_a, mean_d, var_a, cov_ad, var_d, cov_ay, cov_dy = map(
        F.col, [*means, *covariances]
    )
    determinant = var_a * var_d - cov_ad * cov_ad
    has_unique_solution = (
        (var_a > NO_VARIANCE * (1 + mean_a**2))
        & (var_d > NO_VARIANCE * (1 + mean_d**2))
        & (determinant > NO_INDEPENDENT_VARIANCE * var_a * var_d)
    )
    inertia = F.when(
        has_unique_solution, F.try_divide(cov_ay * var_d - cov_dy * cov_ad, determinant)
    )
    passthrough = F.when(
        has_unique_solution, F.try_divide(cov_dy * var_a - cov_ay * cov_ad, determinant)
    )
    fitted = examples.withColumns(means | covariances).withColumns(
        {
            "intercept": mean_y - inertia * mean_a - passthrough * mean_d,
            "inertia": inertia,
            "passthrough": passthrough,
        }
    )

    fits = fitted.groupBy("entity").agg(
        F.count("*").alias("n_examples"),
        *(F.max(name).alias(name) for name in ("intercept", "inertia", "passthrough")),
        F.sqrt(
            F.avg(F.expr("y - intercept - inertia * a - passthrough * d") ** 2)
        ).alias("rmse"),
    )
    return fits.filter(F.col("n_examples") >= min_examples)


def nowcast_examples(
    history: DataFrame, plausible: tuple[float, float] = PLAUSIBLE_CHANGE
) -> DataFrame:
    """Build monthly examples with `actual` inflation, the previous month's rate (`carried`) and `FEATURES`.

    Features use earlier months only. Values that are missing or outside the `plausible` range are imputed
    with the trailing 12-month average inflation, and stay null if that average is also missing.
    """
    monthly = align_observed_months(
        history, MONTHLY_INFLATION, WHOLESALE_RATE, RETAIL_RATE
    )
    monthly = _with_depreciation_rate(monthly, WHOLESALE_RATE, RETAIL_RATE)
    monthly = monthly.withColumn(
        "depreciation", _null_outside_bounds("depreciation", plausible)
    )
    monthly = monthly.withColumn(
        "rate", _null_outside_bounds(MONTHLY_INFLATION, plausible)
    )
    year_average = F.avg("rate").over(month_range_window(12, 1))
    examples = monthly.select(
        "entity",
        "period",
        F.col(MONTHLY_INFLATION).alias("actual"),
        lag_months(MONTHLY_INFLATION, 1).alias("carried"),
        F.lit(1.0).alias("constant"),
        F.coalesce(lag_months("rate", 1), year_average).alias("last_rate"),
        year_average.alias("year_average"),
        F.coalesce(lag_months("depreciation", 1), year_average).alias(
            "last_depreciation"
        ),
    )
    return examples.dropna(subset=["actual", "carried"])


@dataclass(frozen=True)
class Nowcast:
    """Ridge regression of the change in inflation on `FEATURES`, pooled across all entities.

    Regularization shrinks it towards the naive forecast of repeating the last rate, which is also its prediction
    without training data. `n_damped` counts examples with an implausible rate, which are down-weighted by their
    distance from the last rate. `n_left_out` counts examples excluded because their features are missing.
    """

    weights: tuple[float, ...]
    n_examples: int
    n_damped: int
    n_left_out: int

    @classmethod
    def fit(
        cls, examples: DataFrame, plausible: tuple[float, float], penalty: float = 1.0
    ) -> "Nowcast":
        """Fit the model on the output of `nowcast_examples` in a single pass."""
        labeled = examples.withColumn("change", F.col("actual") - F.col("last_rate"))
        is_used = F.isnotnull("change")
        is_outlier = ~F.col("actual").between(*plausible)
        sample_weight = F.when(
            is_used, F.when(is_outlier, 1 / (1 + F.abs("change"))).otherwise(1.0)
        )
        columns = [F.col(name) for name in (*FEATURES, "change")]
        index_pairs = list(combinations_with_replacement(range(len(columns)), 2))[:-1]
        # Decimal sums are exact, so the model does not depend on the order in which tasks finish.
        products = (
            (sample_weight * columns[j] * columns[i]).cast("decimal(28, 9)")
            for i, j in index_pairs
        )
        counts = map(F.count_if, (is_used, is_used & is_outlier, ~is_used))
        n_used, n_damped, n_left_out, *sums = labeled.agg(
            *counts, *map(F.sum, products)
        ).first()
        moments = np.zeros((len(columns), len(columns)))
        for (i, j), total in zip(index_pairs, sums):
            moments[i, j] = moments[j, i] = total or 0
        weights = np.linalg.solve(
            moments[:-1, :-1] + penalty * np.eye(len(FEATURES)), moments[:-1, -1]
        )
        return cls(tuple(weights.tolist()), n_used, n_damped, n_left_out)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the `predicted` rate to the output of `nowcast_examples` and drop the feature columns."""
        change = sum(
            F.col(name) * weight for name, weight in zip(FEATURES, self.weights)
        )
        return examples.withColumn(
            "predicted", F.coalesce(F.col("last_rate") + change, "carried")
        ).drop(*FEATURES)


def inflation_nowcast(
    history: DataFrame,
    holdout_start: datetime.date,
    plausible: tuple[float, float] = PLAUSIBLE_CHANGE,
) -> tuple[DataFrame, Nowcast]:
    """Train on the months before `holdout_start`, and return predictions for the remaining months and the model.

    Monthly percent changes outside `plausible` have little effect on the fit, but those months are still predicted.
    """
    model = Nowcast.fit(
        nowcast_examples(history.filter(F.col("period") < holdout_start), plausible),
        plausible,
    )
    return (
        model.predict(
            nowcast_examples(history, plausible).filter(
                F.col("period") >= holdout_start
            )
        ),
        model,
    )


def nowcast_score(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of the naive baseline that repeats the last rate."""
    return predictions.agg(
        F.count("*").alias("n_months"),
        *(
            F.avg(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
            for name in ("predicted", "carried")
        ),
    )


def _with_depreciation_rate(monthly: DataFrame, *rate_cols: str) -> DataFrame:
    """Add `depreciation`, the first non-null month-on-month percent change among the given exchange rates."""
    cleaned = monthly.withColumns(
        {name: F.when(F.col(name) > 0, F.col(name)) for name in rate_cols}
    )
    return cleaned.withColumn(
        "depreciation",
        F.coalesce(*(premium_pct(name, lag_months(name, 1)) for name in rate_cols)),
    )


def _null_outside_bounds(column: str, bounds: tuple[float, float]) -> Column:
    return F.when(F.col(column).between(*bounds), F.col(column))
