"""Window functions over panel data.

Inputs have one row per key and `period`, so the calendar bounds every window partition, regardless
of the number of underlying observations. Row-based lags skip periods that are absent from every series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macroloom.functions import growth_factor, month_number, premium_pct

ENTITY_KEY = ("entity",)


def ordered_window(
    keys: Sequence[str] = ENTITY_KEY, period: str = "period"
) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by `period`."""
    return Window.partitionBy(*keys).orderBy(period)


def cumulative_window(
    keys: Sequence[str] = ENTITY_KEY, period: str = "period"
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    return ordered_window(keys, period).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def unbounded_window(keys: Sequence[str] = ENTITY_KEY) -> WindowSpec:
    """Return a window over the entire partition, ordered by period."""
    return ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def month_range_window(
    start_lag: int, end_lag: int, keys: Sequence[str] = ENTITY_KEY
) -> WindowSpec:
    """Return a range window from `start_lag` through `end_lag` calendar months before the current row."""
    return (
        Window.partitionBy(*keys).orderBy("month_no").rangeBetween(-start_lag, -end_lag)
    )


def lag_months(column: str, months: int, keys: Sequence[str] = ENTITY_KEY) -> Column:
    """Return a column's value exactly `months` calendar months earlier, or null if there is no such row."""
    return F.max(column).over(month_range_window(months, months, keys))


def with_month_no(panel_df: DataFrame) -> DataFrame:
    """Add the `month_no` column required by `month_range_window` and `lag_months`."""
    return panel_df.withColumn("month_no", month_number("period"))


def forward_fill(
    panel_df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ENTITY_KEY,
    period: str = "period",
) -> DataFrame:
    """Forward-fill nulls in each column, with no gap limit. Leading nulls remain and no rows are added."""
    window = cumulative_window(keys, period)
    return panel_df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in columns}
    )


def chain_index(rate_col: str, keys: Sequence[str] = ENTITY_KEY) -> Column:
    """Compound percentage rates into an index that starts at 1, ignoring the first row's rate."""
    return F.product(_chain_link(rate_col, keys)).over(cumulative_window(keys))


def chain_index_to_last(rate_col: str, keys: Sequence[str] = ENTITY_KEY) -> Column:
    """Return `chain_index` rebased to 1 on the last row."""
    return F.try_divide(
        chain_index(rate_col, keys),
        F.product(_chain_link(rate_col, keys)).over(unbounded_window(keys)),
    )


def rebase_to_last(column: str, keys: Sequence[str] = ENTITY_KEY) -> Column:
    """Divide a column by its latest non-null value so that it ends at 1. Return null if that value is zero."""
    return F.try_divide(
        column, F.last(column, ignorenulls=True).over(unbounded_window(keys))
    )


def ever_observed(column: str, keys: Sequence[str] = ENTITY_KEY) -> Column:
    """Return whether a column has any non-null value in the partition."""
    return F.count(column).over(unbounded_window(keys)) > 0


def lag_rows(column: str, offset: int, keys: Sequence[str] = ENTITY_KEY) -> Column:
    """Return a column's value `offset` rows earlier."""
    return F.lag(column, offset).over(ordered_window(keys))


def pct_change(column: str, keys: Sequence[str] = ENTITY_KEY) -> Column:
    """Return a column's percent change from the previous row."""
    return premium_pct(column, lag_rows(column, 1, keys))


def recency(keys: Sequence[str] = ENTITY_KEY) -> Column:
    """Rank rows from latest (1) to oldest. Uses ascending date order to reuse the other windows' sort."""
    return (
        F.count("*").over(unbounded_window(keys))
        - F.row_number().over(ordered_window(keys))
        + 1
    ).cast("int")


def keep_last_n(
    panel_df: DataFrame, n: int | Column, keys: Sequence[str] = ENTITY_KEY
) -> DataFrame:
    """Keep the latest `n` rows per key and add their `recency` rank."""
    return panel_df.withColumn("recency", recency(keys)).filter(F.col("recency") <= n)


def sort_by_period(df: DataFrame, keys: Sequence[str] = ENTITY_KEY) -> DataFrame:
    """Sort by key and period. Range partitioning includes the period, so a large key spans several tasks."""
    return df.orderBy(*keys, "period")


def _chain_link(rate_col: str, keys: Sequence[str]) -> Column:
    return F.when(
        F.row_number().over(ordered_window(keys)) > 1, growth_factor(rate_col)
    ).otherwise(1.0)
