"""Skew-resistant alternatives to window functions over unbounded partitions.

A window sends all rows of a key to one task. That is safe when the calendar bounds the row count, but
not for an entity's runs, documents or free-form series, which can be a large share of a table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroloom.storage import checkpointed

NUM_SALTS = 1024
STEPS_PER_BLOCK = 100_000

# An aggregate function that can also merge its own partial results, such as `F.max` or `F.sum`.
Combiner = Callable[[str], Column]


def collect_salts(spread_by: str) -> Column:
    """Collect an entity's distinct salts, hashed from the `spread_by` column, for `salted_join_by_entity`."""
    return F.collect_set(_salt(spread_by)).alias("salts")


def salted_join_by_entity(
    df: DataFrame, summary_df: DataFrame, spread_by: str
) -> DataFrame:
    """Join one summary per entity to its rows, salting the join key to spread large entities across tasks.

    `summary_df` must include `collect_salts(spread_by)`. Each summary is replicated only for the salts
    in use, which keeps the overhead low for small entities.
    """
    replicated_df = summary_df.withColumn("salt", F.explode("salts")).drop("salts")
    return (
        df.withColumn("salt", _salt(spread_by))
        .join(replicated_df, ["entity", "salt"])
        .drop("salt")
    )


def _salt(spread_by: str) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS))


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate back to its rows so that Spark can split a hot key across tasks.

    AQE skew join optimization requires a shuffle on both sides. An aggregate is already partitioned
    by its key and would skip the shuffle, so the join key is recomputed to force one.
    """
    return df.join(
        summary_df.withColumn(join_key, F.explode(F.array(join_key))), join_key, how
    )


@dataclass(frozen=True)
class Timeline:
    """Computes ordered running aggregates, partitioning each entity's steps into blocks.

    A step, such as a run, is a distinct value of `order`, and a key has at most one row per step.
    `cuts` holds the block boundaries: the steps at which an entity starts a new block. Most entities
    have none. Boundaries only affect how work is distributed, never the result.
    """

    order: Sequence[str]
    cuts: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_cols: Sequence[str],
        steps_per_block: int = STEPS_PER_BLOCK,
    ) -> "Timeline":
        """Build a timeline by hash-sampling one in `steps_per_block` steps as a block boundary.

        This needs neither counts nor quantiles. Boundaries are computed eagerly from the key columns and
        checkpointed, so Spark knows their size and broadcasts them. Only above the broadcast threshold
        does it shuffle the rows by entity, splitting skewed partitions.
        """
        sampled_df = df.filter(
            F.pmod(F.xxhash64(*order_cols), F.lit(steps_per_block)) == 0
        )
        return cls(
            order_cols,
            checkpointed(
                sampled_df.groupBy("entity").agg(
                    F.collect_set(F.struct(*order_cols)).alias("cuts")
                )
            ),
        )

    def in_blocks(self, df: DataFrame, how: str) -> DataFrame:
        """Add each row's `block`. It is null for entities without boundaries, whose rows an `inner` join drops."""
        block = F.array_size(
            F.filter("cuts", lambda boundary: boundary <= F.struct(*self.order))
        )
        return df.join(self.cuts, "entity", how).withColumn("block", block).drop("cuts")

    def with_earlier(
        self, df: DataFrame, keys: Sequence[str], **aggregates: tuple[Combiner, Column]
    ) -> DataFrame:
        """Add aggregates over the preceding rows of the same key; they are null on a key's first row.

        Each block is seeded with a carry-in row that aggregates all preceding blocks, so the
        blocks of one key can be processed in parallel. Computing the carry-in rows requires
        a second scan of entities with multiple blocks.
        """
        combiners = {name: agg_func for name, (agg_func, _) in aggregates.items()}
        df = df.withColumns({name: column for name, (_, column) in aggregates.items()})
        blocks_df = self._with_carried(df, keys, combiners)
        running_df = _aggregate_preceding_rows(
            blocks_df, [*keys, "block"], ["is_own", *self.order], combiners
        )
        return running_df.filter("is_own").drop("block", "is_own")

    def by_step(
        self, df: DataFrame, keys: Sequence[str], **aggregates: tuple[Combiner, Column]
    ) -> DataFrame:
        """Aggregate to one row per key and step, adding aggregates over preceding steps as `earlier_<name>`.

        This takes one shuffle, whereas grouping before `with_earlier` would take three.
        """
        combiners = {name: agg_func for name, (agg_func, _) in aggregates.items()}
        df = df.select(
            *keys,
            *self.order,
            *(column.alias(name) for name, (_, column) in aggregates.items()),
        )
        partition_cols = [*keys, "block"]
        order_cols = ["is_own", *self.order]
        steps = (
            self._with_carried(df, keys, combiners)
            .repartition(*partition_cols)
            .groupBy(*partition_cols, *order_cols)
        )
        steps = steps.agg(
            *(agg_func(name).alias(name) for name, agg_func in combiners.items())
        )
        steps = steps.withColumns(
            {f"earlier_{name}": F.col(name) for name in combiners}
        )
        preceding_combiners = {
            f"earlier_{name}": agg_func for name, agg_func in combiners.items()
        }
        return (
            _aggregate_preceding_rows(
                steps, partition_cols, order_cols, preceding_combiners
            )
            .filter("is_own")
            .drop("block", "is_own")
        )

    def _with_carried(
        self, df: DataFrame, keys: Sequence[str], combiners: dict[str, Combiner]
    ) -> DataFrame:
        block_totals = self.in_blocks(df, "inner").groupBy(*keys, "block")
        block_totals = block_totals.agg(
            *(agg_func(name).alias(name) for name, agg_func in combiners.items())
        )
        carry_in_df = _aggregate_preceding_rows(
            block_totals, keys, ["block"], combiners
        ).withColumn("is_own", F.lit(False))
        source_df = self.in_blocks(df, "left").withColumn("is_own", F.lit(True))
        return source_df.unionByName(carry_in_df, allowMissingColumns=True)


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    combiners: dict[str, Combiner],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg_func(name).over(preceding_window)
            for name, agg_func in combiners.items()
        }
    )


def rebalance_by_size(df: DataFrame, key: str) -> DataFrame:
    """Rebalance rows before expensive decoding, while they are still compact. Spark sizes partitions by bytes."""
    return df.hint("rebalance", key)
