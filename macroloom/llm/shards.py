"""Sharded lookups against a table that is too large to broadcast.

Entries and lookups are shuffled as packed arrays, one row per batch and shard, which takes far fewer bytes than one
row per item. Each task loads one shard of the table into memory and streams its lookups.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.llm.tasks import Columns

SHARD_BLOCK_SCHEMA = "shard int, keys binary, values binary"

# Parallel arrays with one 64-bit key and one 8-byte value per item.
KeyValueArrays = tuple[np.ndarray, np.ndarray]


def pack_shard_blocks(
    shards: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> Columns:
    """Pack items into `SHARD_BLOCK_SCHEMA` rows. Values are byte-transposed so their zero high bytes compress well."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(shards.astype(np.int64))
    groups = [group for group in np.split(order, np.cumsum(sizes)) if len(group)]
    return {
        "shard": np.flatnonzero(sizes),
        "keys": [keys[group].tobytes() for group in groups],
        "values": [
            values.take(group, axis=0).view(np.uint8).T.tobytes() for group in groups
        ],
    }


def cogroup_shards(
    entries: DataFrame,
    lookups: DataFrame,
    n_shards: int,
    func: Callable[[KeyValueArrays, Iterator[KeyValueArrays]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each shard's entries and an iterator over its lookup blocks, and return the rows it yields."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        entry_blocks = [_unpack_shard_block({"keys": b"", "values": b""})]
        for row in rows:
            if row["is_lookup"]:
                table = tuple(map(np.concatenate, zip(*entry_blocks)))
                yield from map(
                    pa.record_batch,
                    func(table, map(_unpack_shard_block, chain([row], rows))),
                )
            else:
                entry_blocks.append(_unpack_shard_block(row))

    blocks = entries.withColumn("is_lookup", F.lit(False)).union(
        lookups.withColumn("is_lookup", F.lit(True))
    )
    return (
        blocks.repartitionById(n_shards, F.col("shard"))
        .sortWithinPartitions("is_lookup")
        .mapInArrow(process_shard, schema)
    )


def _unpack_shard_block(parcel: dict) -> KeyValueArrays:
    keys = np.frombuffer(parcel["keys"], np.uint64)
    return (
        keys,
        np.frombuffer(parcel["values"], np.uint8).reshape(8, len(keys)).T.copy(),
    )
