"""Resampling and deduplication operators.

All of these use aggregates rather than ranking windows. Partial aggregation runs before the
shuffle, so even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.functions import ColumnLike, as_column, month_bucket
from macroloom.operators.clean import drop_null_keys

SERIES_KEY = ("entity", "series")
ARRIVAL_ORDER = ("run_id", "seq")
DATE_ORDER = ("obs_date", *ARRIVAL_ORDER)


def last_value(value: ColumnLike, order: Sequence[ColumnLike]) -> Column:
    """Aggregate to the last non-null value by `order`."""
    value = as_column(value)
    sort_key = F.struct(*order) if len(order) > 1 else as_column(order[0])
    return F.max_by(value, F.when(value.isNotNull(), sort_key))


def ordered_value_struct(
    value: ColumnLike = "value", order: Sequence[str] = DATE_ORDER
) -> Column:
    """Return a struct of the `order` columns and `value`, or null if the value is null.

    The maximum struct holds the latest value along with its ordering columns. Unlike the value
    alone, it can be compared against late-arriving rows.
    """
    value = as_column(value)
    return F.when(value.isNotNull(), F.struct(*order, value.alias("value")))


def last_ordered_value(rank: Column) -> Column:
    """Aggregate to the `ordered_value_struct` of the row with the highest numeric `rank`, ignoring null values."""
    rank = F.when(F.isnotnull("value"), rank)
    fields = (F.max_by(name, rank).alias(name) for name in (*DATE_ORDER, "value"))
    return F.when(F.count("value") > 0, F.struct(*fields))


def last_valid(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[ColumnLike],
) -> DataFrame:
    """Return one row per key with the last non-null value of each column, selected independently."""
    return df.groupBy(*keys).agg(
        *(last_value(column, order).alias(column) for column in columns)
    )


def resample_day_last(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    columns: Sequence[str] = ("value",),
    order: Sequence[ColumnLike] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the last non-null values per key and `obs_date`. Days with only null values are kept."""
    return last_valid(drop_null_keys(df), [*keys, "obs_date"], columns, order)


def resample_month_last(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    columns: Sequence[str] = ("value",),
    order: Sequence[ColumnLike] = DATE_ORDER,
) -> DataFrame:
    """Return the last non-null values per key and month (`period`). Months with only null values are kept.

    By default, a late-arriving correction to a mid-month day does not replace the month's closing value.
    """
    return last_valid(with_month(df), [*keys, "period"], columns, order)


def with_month(df: DataFrame) -> DataFrame:
    """Drop rows with a null date and add the observation month as `period`."""
    return drop_null_keys(df).withColumn("period", month_bucket("obs_date"))


def filter_valid_observations(
    observations: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Keep observations with a non-null date and value, optionally limited to the named series."""
    valid_rows = drop_null_keys(observations).filter(F.col("value").isNotNull())
    return (
        valid_rows
        if names is None
        else valid_rows.filter(F.col("series").isin(list(names)))
    )


def get_daily_values(observations: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the most recently ingested non-null value per entity and day for each named series."""
    return resample_day_last(filter_valid_observations(observations, names))


def month_averages(observations: DataFrame) -> DataFrame:
    """Aggregate daily values to a monthly count, mean, total, low, high and close.

    For flow series, such as daily foreign currency purchases, the total is more meaningful than the close.
    """
    daily_values = with_month(
        resample_day_last(filter_valid_observations(observations))
    )
    return daily_values.groupBy(*SERIES_KEY, "period").agg(
        F.count("*").alias("n_days"),
        F.avg("value").alias("mean"),
        F.sum("value").alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.max_by("value", "obs_date").alias("close"),
    )


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row by `order`, including any nulls."""
    return _deduplicate_by_key(df, keys, order, F.min)


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire last row by `order`, including any nulls."""
    return _deduplicate_by_key(df, keys, order, F.max)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Keep one row per key. The remaining columns break ties in `order`, so the result is independent of partitioning."""
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_columns)).alias("chosen")
    )
    return deduplicated.select(
        *(name if name in keys else f"chosen.{name}" for name in df.columns)
    )
