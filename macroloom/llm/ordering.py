"""Range partitioning and prefix sums over a global order, without shuffling all rows to a single partition."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroloom.functions import constant
from macroloom.llm.scratch import keep
from macroloom.llm.tasks import shuffle_partitions

SAMPLES_PER_PARTITION = 64


def sample_range_bounds(df: DataFrame, key: Column) -> list:
    """Return ascending bounds on a non-null key that split `df` into even ranges, at most one per shuffle partition.

    The first bound is the minimum key. The rest come from a bounded, hash-based sample, so they are deterministic.
    """
    keys = df.select(key.alias("key"))
    n_ranges = shuffle_partitions(df.sparkSession)
    n_rows, min_key = keys.agg(F.count("*"), F.min("key")).first()
    if not n_rows:
        return []
    n_samples = n_ranges * SAMPLES_PER_PARTITION
    sample = (
        keys.filter(F.xxhash64("key") % ceil(n_rows / n_samples) == 0)
        .distinct()
        .orderBy(F.xxhash64("key"))
    )
    sorted_keys = sorted({min_key, *(row.key for row in sample.take(n_samples))})
    return sorted_keys[:: ceil(len(sorted_keys) / n_ranges)]


def range_partition_id(key: Column, lower_bounds: list, key_type: str) -> Column:
    """Return the zero-based index of the range containing `key`, using binary search."""
    bounds = constant(lower_bounds, f"array<{key_type}>")
    steps = constant(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))],
        "array<int>",
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(F.get(bounds, i + step) <= key, i + step).otherwise(i),
    )


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total column, including the current row, for each named expression in `totals`.

    Totals follow `order_by`, which must have no ties, and restart for each group of the non-null columns `within`.
    Rows are range-partitioned and summed within each partition, then offset by the totals of preceding partitions. A
    skewed group simply spans many partitions. The partitioned rows are materialized because Spark resamples the range
    bounds on every run.
    """
    partitioned = keep(
        "ranges",
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
    )
    keys = [*within, "_range"]
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    partition_totals = partitioned.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = F.struct(
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in totals
        )
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    return (
        local_totals.join(
            partition_totals.select(*keys, offsets.alias("_before")), keys
        )
        .withColumns({name: F.col(name) + F.col("_before")[name] for name in totals})
        .select(*df.columns, *totals)
    )
