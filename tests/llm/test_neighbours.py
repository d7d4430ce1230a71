"""Tests for nearest-neighbour search with one-bit quantisation, checked against exact search."""

import re

import numpy as np
import pyarrow as pa
import pytest

from macroloom.llm import neighbours, queries
from macroloom.llm.neighbours import build_index, reranked_pairs, search
from macroloom.llm.one_bit_codes import Quantiser, estimate_products
from tests.llm.inputs import read_sample_rows, table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(results, rows, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float64)
    exact_scores = {}
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[query_idx]
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        exact_scores |= {(ids[query_idx], ids[idx]): scores[idx] for idx in top_k}
    hits = [row for row in results if (row.query_id, row.vec_id) in exact_scores]
    assert len(results) == len(exact_scores)
    assert [row.score for row in hits] == pytest.approx(
        [exact_scores[row.query_id, row.vec_id] for row in hits], rel=1e-12
    )
    return len(hits) / len(exact_scores)


def test_multi_block_search_has_high_recall_without_scanning_raw_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (
        (rng.standard_normal((1500, 50)) + 0.5) * rng.lognormal(0, 0.3, (1500, 1))
    ).astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    index = build_index(table(spark, rows, SCHEMA))
    queries_df = table(spark, rows[::20], SCHEMA)
    result_df = search(index, queries_df, k=5, block_rows=60)
    udf_inputs = re.findall(
        r"MapInArrow \w+\(([^)]*)\)",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert udf_inputs and all(
        "code#" in columns and "embedding" not in columns for columns in udf_inputs
    )
    assert compute_recall(result_df.collect(), rows, 5) >= 0.99
    assert reranked_pairs(
        index, queries_df, k=5, block_rows=500
    ).count() < 0.03 * queries_df.count() * len(rows)


@pytest.mark.parametrize("dimensions", [50, 600])
def test_estimates_are_unbiased_and_match_reported_standard_error(dimensions):
    vectors = np.random.default_rng(0).standard_normal((1510, dimensions)) + 0.5
    query_vectors = vectors[:10]
    index_vectors = vectors[10:]
    centroid = vectors.mean(axis=0)
    codes = Quantiser().encode_vectors(index_vectors, centroid)
    query_codes = Quantiser().encode_queries(query_vectors, centroid)
    estimates = estimate_products(pa.record_batch(codes), pa.record_batch(query_codes))
    z_scores = (estimates - query_vectors @ index_vectors.T) / np.outer(
        query_codes["error"], codes["error"]
    )
    assert abs(np.mean(z_scores)) < 0.1 and 0.9 < np.std(z_scores) < 1.1


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0, 0.0]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    vectors_df = table(
        spark,
        [*rows, (None, [9.0, 9.0]), *((20, vector) for vector in invalid_vectors)],
        SCHEMA,
    )
    vectors_df = with_conflicting_columns(vectors_df, "code", "score", "tile")
    results = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k=20
    ).collect()
    assert [row[:4] for row in sorted(results)] == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
        (0, 4, 3, -1.0),
    ]


def test_search_only_compares_vectors_of_equal_dimension(spark):
    rows = [
        (0, [1.0]),
        (1, [2.0]),
        (2, [3.0]),
        (3, [1.0] * 5000),
        (4, [0.5] * 5000),
        (5, [1.0, 1.0]),
    ]
    vectors_df = table(spark, rows, SCHEMA)
    results = (
        search(build_index(vectors_df), vectors_df, k=1)
        .select("query_id", "vec_id", "score")
        .collect()
    )
    assert sorted(results) == [
        (0, 2, 3.0),
        (1, 2, 6.0),
        (2, 1, 6.0),
        (3, 4, 2500.0),
        (4, 3, 2500.0),
    ]


def test_reranks_only_smallest_ids_among_duplicate_vectors(spark):
    vectors_df = table(spark, [(n, [0.1, 0.2, 0.7]) for n in range(300)], SCHEMA)
    results = reranked_pairs(
        build_index(vectors_df), vectors_df.filter("vec_id = 1"), k=3, block_rows=100
    ).collect()
    assert sorted(row.vec_id for row in results) == [0, 2, 3]


def test_dense_cluster_search_is_exact_without_materialising_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "LOT_PAIRS", 1000)
    rng = np.random.default_rng(0)
    clustered_vectors = rng.standard_normal((2, 20)).repeat(
        800, axis=0
    ) + 0.001 * rng.standard_normal((1600, 20))
    rows = list(enumerate(clustered_vectors.astype(np.float32).tolist()))
    index = build_index(table(spark, rows, SCHEMA))
    queries_df = table(spark, rows[::20], SCHEMA)
    assert reranked_pairs(index, queries_df, k=5).count() > 80 * 700
    assert reranked_pairs(index, queries_df, k=5, best_per_lot=5).count() <= 80 * 15
    assert compute_recall(search(index, queries_df, k=5).collect(), rows, 5) == 1


def test_empty_input_returns_no_rows(spark):
    vectors_df = table(spark, [], SCHEMA)
    assert search(build_index(vectors_df), vectors_df, k=3).collect() == []


def test_recall_on_sample(spark, sample_dir):
    results = queries.nearest_embeddings(spark, sample_dir).collect()
    assert (
        compute_recall(
            results,
            read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding"),
            20,
        )
        >= 0.99
    )
