"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is indexed by its (coordinate, value) pairs. Two nodes that collide in T of n coordinates must share one
   of the n - T + 1 shortest posting lists of each, so only this *prefix* is merged. The T - 1 longest lists, which
   come from common phrases, are skipped: their collisions are counted only for candidate pairs from the prefix.
3. Pairs with T collisions are verified against their full sets (`posting_join`) in two passes. The first compares each
   list's members only with a pivot, which connects a group of near-duplicates in linear time. The second compares all
   pairs still in different groups, so no edge between components is missed. Where that would produce many pairs, as
   with templated text, `crowds` first prunes those that cannot match.
4. Connected components assign the group ids.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroloom.llm.arrays import to_binary_array, lengths_to_offsets
from macroloom.llm.components import connected_components
from macroloom.llm.crowds import apply_prefix_filter
from macroloom.llm.minhash import VALUE_BITS, MinHash
from macroloom.llm.posting_join import BLOCK_SHINGLES, SKETCH_TYPE, find_links
from macroloom.llm.scratch import keep, store
from macroloom.llm.tasks import (
    Columns,
    map_batches,
    text_key,
    temp_column_name,
    to_utf8_bytes,
)
from macroloom.operators.skew import join_summary
from macroloom.storage import Folder, staging

SIGNATURES = "doc_id long, key struct<id: long, digest: long>, n_shingles long, fingerprint binary, tokens array<long>"
SETS = "node long, size long, tokens array<long>, sketch binary, text binary"

# A posting list is oversized if more than this many members are outside its largest group. Does not affect results.
CROWD = 64


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each document.

    Word comparison ignores ASCII case. `block_shingles` bounds task memory and does not affect results.

    Texts that are null or have no words match nothing, and long texts are shingled in full. The threshold is inclusive.
    Every row gets a result based on its own text: duplicate rows get the same result, and sharing an id does not link
    rows. `component_id` is null only if every id in the component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    return _assign_components(docs, minhash, block_shingles).drop("key", "root")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document per component of `find_near_duplicates`, with its columns unchanged.

    The document with the smallest id is kept. If several rows share that id, even exact duplicates, only one is kept.
    """
    retained = _assign_components(docs, minhash, BLOCK_SHINGLES).filter("kept")
    representatives = retained.groupBy("root").agg(
        F.min("key.id").alias("id"), F.min("key.digest").alias("digest")
    )
    key = temp_column_name()
    keys = representatives.select(F.struct("id", "digest").alias(key))
    return (
        docs.withColumn(key, text_key())
        .join(keys, key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )


def _assign_components(
    docs: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_key().alias("key"),
        to_utf8_bytes().alias("text"),
    )
    with staging(docs.sparkSession) as folder:
        signatures = map_batches(
            texts, partial(_fingerprint_batch, minhash), SIGNATURES
        )
        rows = store(
            folder,
            "signatures",
            signatures.withColumn("row", F.monotonically_increasing_id()),
        )
        grouped = rows.filter("n_shingles > 0").groupBy("fingerprint")
        nodes = store(
            folder,
            "nodes",
            grouped.agg(
                F.min("row").alias("node"), F.any_value("tokens").alias("tokens")
            ),
        )

        prefixes = store(folder, "prefixes", _prefixes(nodes, minhash))
        keyed_prefixes = prefixes.join(
            rows.select(F.col("row").alias("node"), "key"), "node"
        )
        node_texts = (
            keyed_prefixes.join(texts, "key")
            .dropDuplicates(["key"])
            .select("node", "coordinates", "text")
        )
        sets = store(
            folder,
            "sets",
            map_batches(node_texts, partial(_compute_node_signatures, minhash), SETS),
        )
        roots = connected_components(
            _find_links(folder, sets, minhash, block_shingles), folder
        )

        assignments = rows.join(
            nodes.join(roots, "node", "left"), "fingerprint", "left"
        ).select(
            "doc_id",
            "key",
            "n_shingles",
            F.coalesce("root", "node", "row").alias("root"),
        )
        assignments = keep("near-duplicates", assignments)
    component_ids = assignments.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return join_summary(assignments, component_ids, "root").select(
        "doc_id", "n_shingles", "component_id", is_kept, "key", "root"
    )


def _prefixes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (node, coordinates) for the prefix posting lists each node shares with others. Most nodes have none."""
    postings = nodes.select("node", F.explode("tokens").alias("token"))
    lengths = (
        postings.groupBy("token").agg(F.count("*").alias("length")).filter("length > 1")
    )
    rank = F.col("length") * minhash.n_hashes + F.shiftright("token", VALUE_BITS)
    # A task holds only a few postings per node, so map-side aggregation would only increase the shuffle size.
    ranked = (
        join_summary(postings, lengths, "token")
        .select("node", rank.alias("rank"))
        .repartition("node")
    )
    node_ranks = ranked.groupBy("node").agg(
        F.sort_array(F.collect_list("rank")).alias("ranks")
    )
    prefix_length = F.size("ranks") - minhash.min_matches + 1
    coordinates = F.transform(
        F.slice("ranks", 1, prefix_length), lambda rank: rank % minhash.n_hashes
    )
    return node_ranks.filter(prefix_length > 0).select(
        "node", coordinates.alias("coordinates")
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Return the members of each posting list with its pivot, the member with the fewest unshared values.

    Near-duplicates share dozens of lists, so lists with identical members are deduplicated, keeping the first.
    """
    postings = sets.select(
        "node",
        "size",
        F.size("tokens").alias("n_lists"),
        F.explode("tokens").alias("token"),
    )
    list_stats = postings.groupBy("token").agg(
        F.min_by("node", F.struct(-F.col("n_lists"), "node")).alias("pivot"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
        F.count("*").alias("length"),
    )
    distinct_lists = (
        list_stats.filter("length > 1")
        .groupBy("pivot", "members")
        .agg(F.min("token").alias("token"))
    )
    return postings.join(distinct_lists, "token").select(
        "token", "node", "size", "pivot"
    )


def _find_links(
    folder: Folder, sets: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    postings = store(folder, "postings", _build_postings(sets))
    # Merge all posting lists with the same pivot, so each member is compared with it only once.
    pivot_postings = postings.select(
        F.col("pivot").alias("token"), "node", "size"
    ).distinct()
    pivot_postings = pivot_postings.withColumns(
        {
            "earlier": F.array().cast("array<long>"),
            "group": F.col("node"),
            "is_probe": F.col("node") == F.col("token"),
        }
    )
    pivot_links = store(
        folder, "stars", find_links(pivot_postings, sets, minhash, block_shingles)
    )

    unresolved = store(folder, "unsettled", _unresolved_postings(postings, pivot_links))
    oversized = unresolved.filter(
        F.isnotnull("crowd") & (F.size("earlier") == 0)
    ).select("node", "group", "crowd")
    filtered = apply_prefix_filter(oversized, sets, minhash, folder)
    remaining = _with_probes(unresolved, filtered.nodes).unionByName(
        filtered.postings, allowMissingColumns=True
    )
    cross_group_links = find_links(
        store(folder, "remaining", remaining), sets, minhash, block_shingles
    )
    return pivot_links.union(store(folder, "bridges", cross_group_links))


def _unresolved_postings(postings: DataFrame, pivot_links: DataFrame) -> DataFrame:
    """Return the posting lists that span multiple groups after `pivot_links`, with their `length` and `n_outsiders`.

    Each posting also has its node's `earlier` tokens and `crowd`, the length of the node's longest oversized list.
    """
    endpoints = pivot_links.select(F.explode(F.array("a", "b")).alias("node"), "a")
    groups = endpoints.groupBy("node").agg(F.min("a").alias("group"))
    grouped = postings.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    list_stats = (
        grouped.groupBy("token", "group")
        .count()
        .groupBy("token")
        .agg(
            F.max_by("group", F.struct("count", "group")).alias("largest"),
            F.sum("count").alias("length"),
            (F.sum("count") - F.max("count")).alias("n_outsiders"),
        )
    )
    node_window = Window.partitionBy("node").orderBy("token")
    preceding_tokens = F.collect_list("token").over(
        node_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_length = F.max(F.when(F.col("n_outsiders") > CROWD, F.col("length"))).over(
        Window.partitionBy("node")
    )
    unresolved = join_summary(grouped, list_stats.filter("n_outsiders > 0"), "token")
    return unresolved.withColumns({"earlier": preceding_tokens, "crowd": max_length})


def _with_probes(unresolved: DataFrame, filtered_nodes: DataFrame) -> DataFrame:
    """Flag the probe side of each posting list.

    Every pair left to compare has a member outside the largest group and a member not in `filtered_nodes`. The smaller
    of these two sets is used as the probe side.
    """
    flagged = unresolved.join(
        filtered_nodes.withColumn("is_thinned", F.lit(True)), "node", "left"
    )
    is_unfiltered = F.isnull("is_thinned")
    outside_largest = F.col("group") != F.col("largest")
    list_stats = (
        flagged.filter(is_unfiltered).groupBy("token").agg(F.count("*").alias("n_open"))
    )
    is_probe = (
        F.when(F.col("n_open") < F.col("n_outsiders"), is_unfiltered)
        .otherwise(outside_largest)
        .alias("is_probe")
    )
    return join_summary(flagged, list_stats, "token").select(
        "token", "node", "size", "group", is_probe, "earlier"
    )


def _signature_tokens(signatures: np.ndarray) -> np.ndarray:
    """Pack each (coordinate, value) pair into one integer."""
    return signatures | np.arange(signatures.shape[1]) << VALUE_BITS


def _fingerprint_batch(minhash: MinHash, batch: pa.RecordBatch) -> Iterator[Columns]:
    sets = minhash.shingle_sets(batch["text"])
    tokens = _signature_tokens(minhash.signatures(sets))
    yield {
        "doc_id": batch["doc_id"],
        "key": batch["key"],
        "n_shingles": [len(shingles) for shingles in sets],
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
        ],
        "tokens": pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * minhash.n_hashes, tokens.ravel()
        ),
    }


def _compute_node_signatures(
    minhash: MinHash, batch: pa.RecordBatch
) -> Iterator[Columns]:
    sets = minhash.shingle_sets(batch["text"])
    coordinates = batch["coordinates"]
    signatures = minhash.signatures(sets)
    in_prefix = np.zeros(signatures.shape, bool)
    in_prefix[
        coordinates.value_parent_indices().to_numpy(), coordinates.flatten().to_numpy()
    ] = True
    sketches = signatures.astype(SKETCH_TYPE)
    yield {
        "node": batch["node"],
        "size": [len(shingles) for shingles in sets],
        "tokens": pa.ListArray.from_arrays(
            lengths_to_offsets(in_prefix.sum(axis=1)),
            _signature_tokens(signatures)[in_prefix],
        ),
        "sketch": to_binary_array(
            sketches.ravel(), np.arange(len(sets) + 1) * minhash.n_hashes
        ),
        "text": batch["text"],
    }
