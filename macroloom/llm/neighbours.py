"""Approximate maximum inner product search over the quantised codes from `one_bit_codes`.

Query blocks are crossed with vector blocks to form tiles, which hold only codes and scalars. A first scan finds each
query's top estimates across all tiles, and their exact scores set its score threshold (`bar`). A second scan keeps the
vectors whose upper bound reaches the threshold. Full vectors are fetched by id, and only for pairs that are reranked.

When vectors are densely clustered, many pairs reach the threshold. They are therefore reranked in candidate batches of
bounded size (`lot`). Each batch fetches a full vector only once and returns only each query's top pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroloom.llm.arrays import lengths_to_offsets, run_offsets
from macroloom.llm.one_bit_codes import CODES_SCHEMA, Quantiser, estimate_products
from macroloom.llm.scratch import keep
from macroloom.llm.tasks import (
    Columns,
    map_groups,
    shuffle_partitions,
    with_computed_columns,
)

MARGIN = 3.0
BLOCK_ROWS, SMALL_BLOCK_ROWS = 1 << 16, 1 << 11
QUERIES_AT_ONCE = 64
CODE_COLUMNS = ("row", "vec_id", "dimensions", "code", "scale", "shift", "error")

# A candidate batch is flushed once it reaches this many pairs.
LOT_PAIRS = 1 << 21

ESTIMATES = "query long, row long, vec_id long, estimate double"
SCORES = "query long, query_id long, row long, vec_id long, score double"

# A candidate batch has one row per query and per vector. A query's `candidates` index the vectors, sorted by `row`.
LOTS = "tile long, lot long, is_query boolean, row long, candidates array<int>"

# Takes a tile's vectors, a batch of queries and their estimate matrix; returns the matrix indices of the pairs to keep.
PairSelector = Callable[
    [pa.RecordBatch, pa.RecordBatch, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class VectorIndex:
    """A materialized index of quantised vectors.

    `rows` holds every valid vector with its `CODES_SCHEMA` columns, and `centres` holds one (dimensions, centre) row
    per dimensionality.
    """

    rows: DataFrame
    centres: DataFrame
    quantiser: Quantiser


def build_index(vectors: DataFrame, quantiser: Quantiser = Quantiser()) -> VectorIndex:
    """Index a table of (vec_id, embedding). Any dimensionality is supported, and each is indexed separately.

    Rows with a null id are dropped, as are vectors that are null, all zero, or have a null or non-finite component.
    Duplicate rows are kept. Other columns are ignored, and empty input returns an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    components = valid_vectors.select("dimensions", F.posexplode("embedding"))
    means = components.groupBy("dimensions", "pos").agg(F.avg("col").alias("x"))
    centre = F.sort_array(F.collect_list(F.struct("pos", "x")))["x"].alias("centre")
    centres = keep("vector-centres", means.groupBy("dimensions").agg(centre))
    encoded = _encode_vectors(
        valid_vectors.hint("rebalance"), centres, quantiser.encode_vectors
    )
    return VectorIndex(keep("vector-index", encoded), centres, quantiser)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    margin: float = MARGIN,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` inner products, breaking ties by smaller id.

    `queries` has the same columns and validity rules as the indexed table. Scores are exact, in double precision.
    `margin` is the width of the error bounds in standard errors: larger values improve recall but take longer.
    `block_rows` is the approximate maximum number of queries or vectors per block.

    A query's candidates are the vectors of the same dimensionality, excluding rows with its own id. Duplicate rows
    count as one query but as separate candidates, and different vectors sharing an id are ranked separately. If there
    are fewer than `k` candidates, all are returned.
    """
    reranked = reranked_pairs(index, queries, k, margin, block_rows, best_per_lot=k)
    return reranked.select(
        "query_id", _rank("score").alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def reranked_pairs(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    margin: float = MARGIN,
    block_rows: int = BLOCK_ROWS,
    best_per_lot: int | None = None,
) -> DataFrame:
    """Return the pairs that `search` scores exactly, each with its `query_id`, `vec_id` and `score`.

    If `best_per_lot` is set, all pairs are still scored, but each batch returns only that many top pairs per query.
    """
    encoded_queries = keep(
        "vector-queries",
        _encode_vectors(
            _filter_valid_vectors(queries).distinct(),
            index.centres,
            index.quantiser.encode_queries,
        ),
    )
    codes = keep("vector-codes", _drop_excess_duplicates(index.rows, k))
    grid = keep("vector-grid", _plan_tile_grid(encoded_queries, codes, block_rows))
    query_codes = encoded_queries.select(*CODE_COLUMNS)

    candidates = _map_tiles(
        query_codes,
        codes,
        grid,
        partial(_scan_tile, partial(_select_top_k, 2 * k)),
        ESTIMATES,
    )
    candidates = candidates.withColumn("rank", _rank("estimate")).filter(
        F.col("rank") <= 2 * k
    )
    seeds = keep("vector-seeds", _score_pairs(candidates, encoded_queries, index.rows))
    threshold = F.get(F.sort_array(F.collect_list("score"), asc=False), k - 1).alias(
        "bar"
    )
    thresholds = seeds.groupBy(F.col("query").alias("row")).agg(
        threshold, F.collect_list(seeds.row).alias("seeds")
    )

    batch_candidates = partial(
        _batch_tile_candidates, partial(_select_by_upper_bound, margin)
    )
    batches = _map_tiles(
        query_codes.join(thresholds.dropna(), "row"),
        codes,
        grid,
        batch_candidates,
        LOTS,
    )
    return seeds.union(
        _score_candidate_batches(batches, encoded_queries, index.rows, best_per_lot)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _encode_vectors(
    vectors: DataFrame,
    centres: DataFrame,
    encode: Callable[[np.ndarray, np.ndarray], Columns],
) -> DataFrame:
    """Add the `CODES_SCHEMA` columns and a `row` id, which is stable only once the result is materialized."""

    def encode_batch(embeddings: pa.Array, row_centres: pa.Array) -> Columns:
        lengths = embeddings.value_lengths().to_numpy()
        groups = [np.flatnonzero(lengths == length) for length in np.unique(lengths)]
        parts = (
            encode(
                _flatten_vectors(embeddings.take(rows)).reshape(len(rows), -1),
                _flatten_vectors(row_centres.take(rows[:1])),
            )
            for rows in groups
        )
        codes = pa.concat_batches(list(map(pa.record_batch, parts))).take(
            np.argsort(np.concatenate(groups))
        )
        return dict(zip(codes.column_names, codes.columns))

    encoded = with_computed_columns(
        vectors.join(centres, "dimensions"),
        encode_batch,
        CODES_SCHEMA,
        F.col("embedding"),
        F.col("centre"),
    )
    return encoded.drop("centre").withColumn("row", F.monotonically_increasing_id())


def _drop_excess_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids among identical vectors. Their scores tie, so the rest can never be in a top k."""
    window = Window.partitionBy("digest", "code", "scale").orderBy("vec_id")
    codes = rows.select(*CODE_COLUMNS, F.xxhash64("embedding").alias("digest"))
    return (
        codes.withColumn("copy", F.dense_rank().over(window))
        .filter(F.col("copy") <= k + 1)
        .select(*CODE_COLUMNS)
    )


def _plan_tile_grid(
    queries: DataFrame, vectors: DataFrame, block_rows: int
) -> DataFrame:
    """Compute `query_blocks` and `vector_blocks` per dimensionality, to bound tile size and give every task a tile."""
    grid_side = isqrt(shuffle_partitions(queries.sparkSession)) + 1
    n_rows = F.count("*")
    n_blocks = F.greatest(
        F.ceil(n_rows / block_rows),
        F.least(F.lit(grid_side), F.ceil(n_rows / SMALL_BLOCK_ROWS)),
    )
    query_blocks = queries.groupBy("dimensions").agg(n_blocks.alias("query_blocks"))
    return query_blocks.join(
        vectors.groupBy("dimensions").agg(n_blocks.alias("vector_blocks")), "dimensions"
    )


def _map_tiles(
    queries: DataFrame, vectors: DataFrame, grid: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to each tile and return the rows it yields."""

    def process_tiles(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
            yield from func(batch.slice(start, end - start))

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        assigned = rows.join(grid, "dimensions").withColumn(
            f"{side}_block", F.pmod(F.xxhash64("row"), f"{side}_blocks")
        )
        assigned = assigned.withColumn(
            f"{other_side}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
        )
        tile = F.xxhash64("dimensions", "query_block", "vector_block").alias("tile")
        return assigned.select(
            tile,
            F.lit(side == "query").alias("is_query"),
            *rows.drop("dimensions").columns,
        )

    tiles = assign_tiles(queries, "query", "vector").unionByName(
        assign_tiles(vectors, "vector", "query"), allowMissingColumns=True
    )
    return map_groups(tiles, "tile", process_tiles, schema)


def _scan_tile(choose: PairSelector, tile: pa.RecordBatch) -> Iterator[Columns]:
    """Yield `ESTIMATES` rows for the pairs selected by `choose`, grouped by query."""
    is_query = tile["is_query"].to_numpy(False)
    all_queries = tile.filter(is_query)
    vectors = tile.filter(~is_query).sort_by("row")
    for start in range(0, len(all_queries) if len(vectors) else 0, QUERIES_AT_ONCE):
        queries = all_queries.slice(start, QUERIES_AT_ONCE)
        estimates = estimate_products(vectors, queries)
        estimates[
            queries["vec_id"].to_numpy()[:, None] == vectors["vec_id"].to_numpy()
        ] = -np.inf
        query_idx, vector_idx = choose(vectors, queries, estimates)
        vector_cols = {
            name: vectors[name].take(vector_idx) for name in ("row", "vec_id")
        }
        yield {
            "query": queries["row"].take(query_idx),
            **vector_cols,
            "estimate": estimates[query_idx, vector_idx],
        }


def _batch_tile_candidates(
    choose: PairSelector, tile: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the pairs selected by `choose` in batches with the `LOTS` schema, each keyed by its first query."""

    def build_batch(parts: list[Columns]) -> Columns:
        query_rows, vector_rows = (
            np.concatenate([part[name].to_numpy() for part in parts])
            for name in ("query", "row")
        )
        query_offsets = run_offsets(query_rows)
        vectors = np.unique(vector_rows)
        rows = np.concatenate([query_rows[query_offsets[:-1]], vectors])
        offsets = np.pad(query_offsets, (0, len(vectors)), "edge")
        indices = np.searchsorted(vectors, vector_rows)
        return {
            "tile": np.full(len(rows), tile["tile"][0].as_py()),
            "lot": np.full(len(rows), rows[0]),
            "is_query": np.arange(len(rows)) < len(query_offsets) - 1,
            "row": rows,
            "candidates": pa.ListArray.from_arrays(
                offsets.astype(np.int32), indices.astype(np.int32)
            ),
        }

    buffer, n_pairs = [], 0
    for pairs in _scan_tile(choose, tile):
        buffer.append(pairs)
        n_pairs += len(pairs["row"])
        if n_pairs >= LOT_PAIRS:
            yield build_batch(buffer)
            buffer, n_pairs = [], 0
    if n_pairs:
        yield build_batch(buffer)


def _select_top_k(
    count: int, vectors: pa.RecordBatch, queries: pa.RecordBatch, estimates: np.ndarray
) -> tuple:
    """Return the indices of each query's `count` largest estimates."""
    count = min(count, len(vectors))
    query_idx = np.arange(len(queries)).repeat(count)
    vector_idx = np.argpartition(estimates, -count)[:, -count:].ravel()
    is_candidate = estimates[query_idx, vector_idx] > -np.inf
    return query_idx[is_candidate], vector_idx[is_candidate]


def _select_by_upper_bound(
    margin: float,
    vectors: pa.RecordBatch,
    queries: pa.RecordBatch,
    estimates: np.ndarray,
) -> tuple:
    """Return the indices of pairs whose upper bound reaches the query's threshold, excluding already scored seeds."""
    thresholds = queries["bar"].to_numpy()[:, None]
    rows = vectors["row"].to_numpy()
    upper_bounds = estimates + np.outer(
        margin * queries["error"].to_numpy(), vectors["error"].to_numpy()
    )
    seeds = queries["seeds"].flatten().to_numpy()
    query_idx = np.repeat(
        np.arange(len(queries)), queries["seeds"].value_lengths().to_numpy()
    )
    vector_idx = np.searchsorted(rows[:-1], seeds)
    in_tile = rows[vector_idx] == seeds
    upper_bounds[query_idx[in_tile], vector_idx[in_tile]] = -np.inf
    return np.nonzero(upper_bounds >= thresholds - 1e-9 * np.abs(thresholds))


def _score_pairs(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return (query, query_id, row, vec_id, score) with the exact inner product of each pair."""

    def compute_inner_products(left: pa.Array, right: pa.Array) -> Columns:
        # Sum each pair separately, so identical vectors get identical scores regardless of their position.
        starts = lengths_to_offsets(left.value_lengths().to_numpy())[:-1]
        return {
            "score": np.add.reduceat(
                _flatten_vectors(left) * _flatten_vectors(right), starts
            )
        }

    query_embeddings = queries.selectExpr(
        "row AS query", "vec_id AS query_id", "embedding AS question"
    )
    joined = pairs.join(vectors.select("row", "embedding"), "row").join(
        query_embeddings, "query"
    )
    scored = with_computed_columns(
        joined,
        compute_inner_products,
        "score double",
        F.col("question"),
        F.col("embedding"),
    )
    return scored.select("query", "query_id", "row", "vec_id", "score")


def _score_candidate_batches(
    batches: DataFrame, queries: DataFrame, vectors: DataFrame, best: int | None
) -> DataFrame:
    """Return exact `SCORES` rows for all pairs or, if `best` is set, for that many top pairs per query and batch."""

    def score_batch(batch: pa.Table) -> pa.Table:
        is_query = batch["is_query"].to_numpy()
        query_rows = batch.filter(is_query)
        vector_rows = batch.filter(~is_query).sort_by("row")
        query_matrix, vector_matrix = (
            side["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(side), -1)
            for side in (query_rows, vector_rows)
        )
        ids = vector_rows["vec_id"].to_numpy()
        top_indices = []
        top_scores = []
        for query, candidates in zip(query_matrix, query_rows["candidates"]):
            indices = candidates.values.to_numpy()
            terms = (vector_matrix[indices] * query.astype(np.float64)).ravel()
            scores = np.add.reduceat(terms, np.arange(0, len(terms), len(query)))
            order = np.lexsort((ids[indices], -scores))[:best]
            top_indices.append(indices[order])
            top_scores.append(scores[order])
        left = query_rows.select(["row", "vec_id"]).take(
            np.arange(len(query_rows)).repeat(list(map(len, top_indices)))
        )
        right = vector_rows.select(["row", "vec_id"]).take(np.concatenate(top_indices))
        names = ["query", "query_id", "row", "vec_id", "score"]
        return pa.table(
            [*left.columns, *right.columns, np.concatenate(top_scores)], names
        )

    def tag_side(rows: DataFrame, is_query: bool) -> DataFrame:
        return rows.select(
            F.lit(is_query).alias("is_query"), "row", "vec_id", "embedding"
        )

    joined = batches.join(
        tag_side(queries, True).union(tag_side(vectors, False)), ["is_query", "row"]
    )
    return joined.groupBy("tile", "lot").applyInArrow(score_batch, SCORES)


def _rank(score_col: str) -> Column:
    return F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc(score_col), "vec_id")
    )


def _flatten_vectors(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64)
