"""Compute document frequencies of the links between two tokenizers' ids, and use them to score each document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroloom.llm.alignment import LINKS_TYPE
from macroloom.llm.arrays import lengths_to_offsets
from macroloom.llm.scratch import keep, store
from macroloom.llm.tasks import Columns, temp_column_name, with_computed_columns
from macroloom.storage import staging

# At 17 bytes per pair, this caps the broadcast at 2.2 MB.
MAX_FREQUENT_PAIRS = 1 << 17


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the `align_tokens` rows that link each id pair, returning (a, b, count, is_best).

    `is_best` marks the pairs with the highest count for their A id. B's vocabulary size bounds each window partition.
    """
    counts = aligned.select(F.inline("links")).groupBy("a", "b").count()
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("a"))
    )


def score_links(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_FREQUENT_PAIRS
) -> DataFrame:
    """Replace `links` with `n_best` (number of `is_best` links) and `count_sum` (sum of all links' `count_links` counts).

    Up to `max_broadcast_pairs` of the most frequent pairs are broadcast for a map-side lookup, and the rest are joined.
    This bounds the broadcast size and keeps hot keys out of the shuffle. The limit does not affect the results.

    Every row counts as a document, including duplicates and rows without an id. Pairs tied for the highest count are
    all best. Rows without links get zeros, and empty input gives empty output. Existing columns with these names are
    overwritten.
    """
    row_id = temp_column_name()
    rare_col = temp_column_name()
    with staging(aligned.sparkSession) as folder:
        docs = store(
            folder, "links", aligned.withColumn(row_id, F.monotonically_increasing_id())
        )
        counts = store(folder, "counts", count_links(docs))
        frequent_pairs = counts.filter(
            F.col("count") > _count_threshold(counts, max_broadcast_pairs)
        ).toArrow()
        partial_df = store(folder, "partly", _score_frequent(docs, frequent_pairs))

        rare_links = partial_df.select(row_id, F.inline("links")).join(
            counts, ["a", "b"]
        )
        terms = {
            "n_best": F.when(F.col("is_best"), F.col("n")),
            "count_sum": F.col("n") * F.col("count"),
        }
        sums = F.struct(*(F.sum(term).alias(name) for name, term in terms.items()))
        rare_df = rare_links.groupBy(row_id).agg(sums.alias(rare_col))
        totals = {
            name: F.col(name) + F.zeroifnull(F.col(rare_col)[name]) for name in terms
        }
        return keep(
            "link-scores",
            partial_df.drop("links")
            .join(rare_df, row_id, "left")
            .withColumns(totals)
            .drop(row_id, rare_col),
        )


def _count_threshold(counts: DataFrame, n_pairs: int) -> int:
    """Return a count threshold that at most `n_pairs` pairs exceed, using a histogram with power-of-two buckets."""
    histogram = counts.groupBy(F.length(F.bin("count"))).agg(
        F.max("count").alias("top"), F.count("*").alias("size")
    )
    for bucket_max, bucket_size in sorted(
        histogram.select("top", "size").collect(), reverse=True
    ):
        n_pairs -= bucket_size
        if n_pairs < 0:
            return bucket_max
    return 0


def _score_frequent(docs: DataFrame, frequent_pairs: pa.Table) -> DataFrame:
    """Compute `n_best` and `count_sum` over the frequent pairs, leaving only the unmatched pairs in `links`."""
    ordered = frequent_pairs.sort_by([("a", "ascending"), ("b", "ascending")])
    # Append a sentinel key so that every binary search result is in bounds.
    keys = np.append(_pair_keys(ordered["a"], ordered["b"]), np.iinfo(np.int64).max)
    table = (
        keys,
        np.append(ordered["count"].to_numpy(), 0),
        np.append(ordered["is_best"].to_numpy(), False),
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(table)

    def score_batch(links: pa.Array) -> Columns:
        sorted_keys, counts, is_best = broadcast_table.value
        flat_links = links.flatten()
        offsets = lengths_to_offsets(links.value_lengths().fill_null(0).to_numpy())
        lookup_keys = _pair_keys(flat_links.field("a"), flat_links.field("b"))
        slots = np.searchsorted(sorted_keys, lookup_keys)
        is_rare = sorted_keys[slots] != lookup_keys
        n_matched = np.where(is_rare, 0, flat_links.field("n").to_numpy())
        return {
            "n_best": np.diff(lengths_to_offsets(n_matched * is_best[slots])[offsets]),
            "count_sum": np.diff(
                lengths_to_offsets(n_matched * counts[slots])[offsets]
            ),
            "links": pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[offsets], flat_links.filter(is_rare)
            ),
        }

    return with_computed_columns(
        docs,
        score_batch,
        f"n_best long, count_sum long, links {LINKS_TYPE}",
        F.col("links"),
    )


def _pair_keys(a: pa.Array, b: pa.Array) -> np.ndarray:
    return a.to_numpy().astype(np.int64) << 32 | b.to_numpy()
