"""Tables partitioned by hash bucket of `entity`, so that reading a few entities scans only a few partitions.

An entity hashes to one of `NUM_SLOTS` slots, and its bucket is that slot modulo the bucket count. A reader that knows
its slots can therefore prune partitions for any bucket count, so the count can change between versions.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.storage.folders import Folder

NUM_SLOTS = 1 << 16
DEFAULT_NUM_BUCKETS = 64
BUCKETS_SETTING = "spark.macroloom.buckets"
SHARES_PER_TASK = 3

# The hash slots to read; None means all slots.
Slots = Collection[int] | None


def slots_in_use() -> Column:
    """Aggregate the entities' distinct hash slots. There are at most `NUM_SLOTS`, regardless of the entity count."""
    return F.collect_set(_entity_hash_mod(NUM_SLOTS))


def slots_of(df: DataFrame) -> list[int]:
    """Collect the distinct hash slots of the entities in `df`."""
    return df.agg(slots_in_use()).first()[0]


def get_num_buckets(folder: Folder) -> int:
    """Return the session's configured bucket count for new tables."""
    n_buckets = int(folder.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_NUM_BUCKETS)))
    if n_buckets < 1 or NUM_SLOTS % n_buckets:
        raise ValueError(f"{BUCKETS_SETTING} must be a power of two up to {NUM_SLOTS}")
    return n_buckets


def bucket_share(folder: Folder, salt_col: str, n_tasks: int) -> Column:
    """Return a row's salted bucket ID. `salt_col` splits the buckets into enough sub-buckets to balance `n_tasks`."""
    n_buckets = get_num_buckets(folder)
    n_salts = math.ceil(SHARES_PER_TASK * n_tasks / n_buckets)
    return _entity_hash_mod(n_buckets) * n_salts + F.pmod(
        F.xxhash64("entity", salt_col), F.lit(n_salts)
    )


def save_bucketed(
    folder: Folder, name: str, df: DataFrame, is_prepartitioned: bool = False
) -> DataFrame:
    """Write a new table in buckets, each sorted by entity, and read it back. A large bucket spans multiple files.

    Set `is_prepartitioned` to skip the shuffle if `df` is already partitioned by `bucket_share`.
    """
    n_buckets = get_num_buckets(folder)
    bucket_col = f"bucket_of_{n_buckets}"
    bucketed = df.withColumn(bucket_col, _entity_hash_mod(n_buckets))
    partitioned = (
        bucketed if is_prepartitioned else bucketed.hint("rebalance", bucket_col)
    )
    partitioned.sortWithinPartitions(bucket_col, "entity").write.parquet(
        (folder / name).path, partitionBy=bucket_col
    )
    return folder.load(name, df.schema)


def get_bucket_paths(table: Folder, slots: Slots) -> list[str]:
    """Return the table's partition paths that may contain `slots`. The bucket count is parsed from the folder names."""
    bucket_dirs = (
        []
        if slots is None
        else [name for name in table.names() if name.startswith("bucket_of_")]
    )
    if not bucket_dirs:
        return [table.path]
    bucket_col = bucket_dirs[0].partition("=")[0]
    requested_dirs = {
        f"{bucket_col}={slot % int(bucket_col.removeprefix('bucket_of_'))}"
        for slot in slots
    }
    return [(table / name).path for name in bucket_dirs if name in requested_dirs]


def _entity_hash_mod(divisor: int) -> Column:
    return F.pmod(F.xxhash64("entity"), F.lit(divisor))
