"""Tests for suffix sorting and exact substring deduplication."""

import hashlib
import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm import queries
from macroloom.llm.repeats import _split_into_runs, find_repeats, remove_repeats
from macroloom.llm.suffix_array import sort_suffixes
from tests.llm.inputs import (
    documents,
    generate_text,
    read_sample_rows,
    count_values,
    with_conflicting_columns,
)


def brute_force(rows, length):
    """Yield the expected (doc_id, n_bytes, n_removed, spans, kept_bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[pos : pos + length])
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if window_counts[hash(text[pos : pos + length])] > 1:
                removed_mask[pos : pos + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = bytes(itertools.compress(text, ~removed_mask))
        yield doc_id, len(text), int(removed_mask.sum()), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), kept_bytes


def assert_matches_brute_force(spark, rows, length, **options):
    results = find_repeats(documents(spark, rows), length, **options).collect()
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.spans)),
            bytes(r.kept_bytes),
        )
        for r in results
    ]
    assert Counter(actual) == Counter(brute_force(rows, length))


def assert_suffixes_sorted(data, depth):
    suffixes = sort_suffixes(np.frombuffer(data, np.uint8), depth).tolist()
    prefixes = [data[pos : pos + depth] for pos in suffixes if pos + depth <= len(data)]
    assert sorted(suffixes) == list(range(len(data))) and prefixes == sorted(prefixes)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"a" * 17, b"ab" * 20]), min_size=1),
    st.integers(8, 70),
)
def test_suffixes_are_sorted(parts, depth):
    assert_suffixes_sorted(b"".join(parts), depth)


def test_suffixes_stay_sorted_when_slices_reuse_refined_pointers():
    parts = np.random.default_rng(0).choice(
        [generate_text(seed, 8) for seed in range(4)], 4000
    )
    assert_suffixes_sorted("".join(parts).encode(), 200)


def test_task_retry_produces_same_runs_regardless_of_batching():
    texts = [
        generate_text(1, 20_000),
        "",
        "xyz" * 20_000,
        "short",
        generate_text(2, 40),
        "a" * 200,
    ]
    rows = [
        {"key": n, "start": 0, "copies": 1, "data": text.encode()}
        for n, text in enumerate(texts)
    ]

    def collect_runs(*batches):
        outputs = (
            output
            for batch in batches
            for output in _split_into_runs(
                200, 32, True, pa.RecordBatch.from_pylist(batch)
            )
        )
        return sorted(
            tuple(run.values())
            for output in outputs
            for run in pa.table(output).to_pylist()
        )

    assert (
        collect_runs(rows)
        == collect_runs(rows[::-1])
        == collect_runs(*([row] for row in rows))
    )
    assert sum(run[2] for run in collect_runs(rows)) == sum(
        max(len(row["data"]) - 199, 0) for row in rows
    )


@pytest.mark.parametrize("max_bucket_runs", [2, 2048])
def test_edge_case_rows_match_brute_force(spark, max_bucket_runs):
    digits = "".join(f"{n:03}" for n in range(400))
    texts = [
        None,
        "",
        "a" * 200,
        "b" * 201,
        "xyz" * 3000,
        "q" + "01234" * 41 + "r",
        generate_text(1, 30_000) + generate_text(1, 100),
    ]
    texts += [
        f"<{digits[:199]}>",
        f"[{digits[:199]}]",
        f"<{digits[300:500]}>",
        f"[{digits[300:500]}]",
    ]
    texts += [
        digits[600:750],
        digits[750:900],
        digits[600:900],
        "é" * 20 + generate_text(1, 60),
    ]
    texts += [
        generate_text(seed, seed % 7)
        + generate_text(2, 60)[: 150 + 7 * seed]
        + generate_text(seed + 100, 30)
        for seed in range(3, 40)
    ]
    rows = [
        *enumerate(texts),
        (100, generate_text(50, 60)),
        (100, generate_text(50, 60)),
        (100, generate_text(51, 60)),
        (None, generate_text(52, 60)),
    ]
    assert_matches_brute_force(spark, rows, 200, max_bucket_runs=max_bucket_runs)


def test_small_alphabet_texts_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, "".join(rng.choice(["a" * 9, "ab" * 4, "b", "é"], rng.integers(0, 40))))
        for n in range(200)
    ]
    assert_matches_brute_force(spark, rows, 45, max_bucket_runs=8)


def test_removal_preserves_valid_utf8_and_drops_fully_duplicated_documents(spark):
    shared_text = generate_text(1, 60)
    unique_text = generate_text(2, 60)
    rows = [
        (1, f"one {shared_text}é two"),
        (2, f"three_{shared_text}è four"),
        (3, shared_text),
        (4, unique_text),
        (5, None),
        (6, ""),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "key", "spans", "cut_text", "n_removed"
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, "one  two"),
        (2, "three_ four"),
        (4, unique_text),
        (5, None),
        (6, ""),
    ]
    assert count_values(deduplicated_df, "doc_id", "text", "spans") == Counter(
        (*row, "mine") for row in expected
    )


def test_empty_input_with_conflicting_columns(spark):
    result_df = find_repeats(
        with_conflicting_columns(documents(spark, []), "key", "intervals", "n_bytes")
    )
    assert (
        result_df.select("key", "intervals", "n_bytes").collect() == []
        and dict(result_df.dtypes)["n_bytes"] == "bigint"
    )


def test_sample_matches_brute_force(spark, sample_dir):
    expected = Counter(
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"), 200
        )
    )
    assert count_values(queries.repeated_spans(spark, sample_dir), "*") == expected
