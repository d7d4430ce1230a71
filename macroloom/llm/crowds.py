"""Prefix filtering that replaces oversized posting lists with short ones without losing any matches.

Texts built from the same template collide in most MinHash coordinates even when they are below the similarity
threshold, so their posting lists are long and would need pairwise comparison. For these texts, a second, exact prefix
filter is applied to their shingles, ordered rarest first. With a threshold t, the overlap of a matching pair covers at
least 2t / (1 + t) of the smaller set and at least t of the larger. The two must therefore share a shingle in the
prefixes that those bounds define. A text whose prefix shingles are unique to it has no candidates to compare.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroloom.llm.minhash import MinHash
from macroloom.llm.scratch import store
from macroloom.llm.tasks import Columns, map_batches
from macroloom.operators.skew import join_summary
from macroloom.storage import Folder

NODE_COLUMNS = ("node", "group", "crowd")


class PrefixFilterResult(NamedTuple):
    """Selected `nodes` and short posting lists (token, node, size, group, is_probe) covering all matches among them."""

    nodes: DataFrame
    postings: DataFrame


def apply_prefix_filter(
    hot_nodes: DataFrame, sets: DataFrame, minhash: MinHash, folder: Folder
) -> PrefixFilterResult:
    """Select the `hot_nodes` (node, group, crowd) that have fewer than `crowd` candidates after prefix filtering."""
    texts = hot_nodes.join(sets.select("node", "text"), "node")
    schema = ", ".join(f"{name} long" for name in ("shingle", "size", *NODE_COLUMNS))
    shingles = store(
        folder,
        "shingles",
        map_batches(texts, partial(_explode_shingles, minhash), schema),
    )
    postings = store(
        folder, "rarest", _rarest_shingle_postings(shingles, minhash.percent)
    )
    is_cheaper = F.col("meetings") < F.col("crowd")
    nodes = hot_nodes.select("node").join(
        postings.filter(~is_cheaper), "node", "left_anti"
    )
    return PrefixFilterResult(
        nodes,
        postings.filter(is_cheaper).select(
            "token", "node", "size", "group", "is_probe"
        ),
    )


def _rarest_shingle_postings(shingles: DataFrame, threshold_pct: int) -> DataFrame:
    """Return postings for each node's rarest shingles, with `meetings`: the total length of the lists it probes.

    Shingles confined to one group count as the rarest and need no posting list. Shingles from a shared passage
    occur in the same nodes, so they share a single list.
    """
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("length"),
        F.bit_xor(F.xxhash64("node")).alias("token"),
        (F.min("group") < F.max("group")).alias("spans_groups"),
    )
    # The rank of a pair's rarest shared shingle is an upper bound on the pair's overlap.
    frequency_window = Window.partitionBy("node").orderBy(F.desc("length"), "token")
    is_last_for_token = (
        ~F.lead("token").over(frequency_window).eqNullSafe(F.col("token"))
    )
    ranked = join_summary(
        shingles, shingle_stats.filter("spans_groups"), "shingle"
    ).withColumns(
        {
            "rank": F.row_number().over(frequency_window).cast("long"),
            "ends_list": is_last_for_token,
        }
    )
    rank, size = F.col("rank"), F.col("size")
    is_probe = (100 + threshold_pct) * rank >= 2 * threshold_pct * size
    n_candidates = F.sum(F.when(is_probe, F.col("length")).otherwise(0)).over(
        Window.partitionBy("node")
    )
    postings = ranked.filter(F.col("ends_list") & (100 * rank >= threshold_pct * size))
    return postings.select(
        "token",
        "size",
        *NODE_COLUMNS,
        is_probe.alias("is_probe"),
        n_candidates.alias("meetings"),
    )


def _explode_shingles(minhash: MinHash, batch: pa.RecordBatch) -> Iterator[Columns]:
    shingle_sets = minhash.shingle_sets(batch["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    node_columns = {
        name: np.repeat(batch[name].to_numpy(), sizes) for name in NODE_COLUMNS
    }
    yield {
        "shingle": np.concatenate(shingle_sets).view(np.int64),
        "size": np.repeat(sizes, sizes),
        **node_columns,
    }
