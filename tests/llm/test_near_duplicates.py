"""Tests for the MinHash inverted-index join, checked against exact all-pairs Jaccard similarity."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from macroloom.llm import near_duplicates, queries
from macroloom.llm.components import connected_components
from macroloom.llm.minhash import MinHash
from macroloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from macroloom.storage import staging
from tests.llm.inputs import (
    documents,
    generate_text,
    read_sample_rows,
    table,
    count_values,
    with_conflicting_columns,
    words,
)


def brute_force(rows, width):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[pos : pos + width])
                for pos in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    labels = list(range(len(rows)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            a
            and labels[i] != labels[j]
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        ):
            if 180 * len(a & b) >= 80 * (len(a) + len(b)):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    group_ids = {}
    for label, doc_id in sorted(
        (label, row[0]) for label, row in zip(labels, rows) if row[0] is not None
    ):
        group_ids.setdefault(label, doc_id)
    return Counter(
        (doc_id, len(shingles), group_ids.get(label), doc_id == group_ids.get(label))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    )


def apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = f"w{rng.random()}"
    return edited


def test_match_threshold_depends_on_miss_rate():
    assert (
        MinHash().min_matches
        == 82
        < MinHash(miss_rate=0.01).min_matches
        < MinHash(percent=100).min_matches
        == 128
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((199, n) for n in range(100, 200)),
        (300, 300),
    ]
    with staging(spark) as staging_dir:
        roots = dict(
            connected_components(
                table(spark, edges, "a long, b long"), staging_dir
            ).collect()
        )
    assert roots == {n: 0 for n in range(1, 40)} | {n: 100 for n in range(101, 200)}


@pytest.mark.parametrize("width", [2, 5])
def test_edge_cases_chains_and_sparse_cluster_with_small_blocks(spark, width):
    rng = random.Random(width)
    tokens = [f"n{n}" for n in range(99 + width)]
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "b a",
        generate_text(1, 20_000),
        generate_text(1, 19_000),
    ]
    texts += [" ".join(tokens), " ".join(tokens[:-20]), " ".join(tokens[21:])]
    chain = itertools.accumulate(
        range(12),
        lambda text, _: apply_random_edits(text, 3, rng),
        initial=words(2, 200),
    )
    texts += [" ".join(text) for text in chain]
    texts += [
        " ".join(apply_random_edits(words(3, 40 * width), rng.randint(0, 9), rng))
        for _ in range(150)
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (500, "x y"),
        (500, "x y"),
        (500, "ONE"),
        (None, "one"),
        (None, "alone"),
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), MinHash(shingle_words=width), block_shingles=20_000
    )
    assert count_values(result_df, "*") == brute_force(rows, width)


def test_links_pair_despite_hash_collision_in_earlier_posting_lists(spark):
    def make_tokens(prefix, count):
        return [f"{prefix}{n}" for n in range(count)]

    # At an early MinHash coordinate, the first two texts are indexed under different values with the same low 15 bits.
    shared = make_tokens("c", 181)
    texts = [
        shared + make_tokens("v1162x", 15),
        shared + make_tokens("v2683x", 15),
        ["v1162x2 v1162x3"],
        ["v2683x10 v2683x11"],
    ]
    for group in range(6):
        group_tokens = make_tokens(f"w{group}x", 60)
        texts += [shared + group_tokens, *([*group_tokens, f"f{n}"] for n in range(12))]
    rows = list(enumerate(map(" ".join, texts)))
    actual = count_values(
        find_near_duplicates(documents(spark, rows), MinHash(shingle_words=2)), "*"
    )
    assert actual == brute_force(rows, 2) and (1, 195, 0, False) in actual


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, template = random.Random(0), words(0, 250)
    texts = [template + words(n, 50) for n in range(1, 601)]
    texts += [apply_random_edits(text, rng.randint(1, 20), rng) for text in texts[:150]]
    rows = list(enumerate(map(" ".join, texts)))
    pair_counts = []
    original_find_links = near_duplicates.find_links

    def find_links_spy(postings_df, *args):
        counts_df = postings_df.groupBy("token").agg(
            F.expr("count_if(is_probe) * count(*) AS pairs")
        )
        pair_counts.append(counts_df.agg(F.sum("pairs")).first()[0] or 0)
        return original_find_links(postings_df, *args)

    monkeypatch.setattr(near_duplicates, "find_links", find_links_spy)
    assert count_values(
        find_near_duplicates(documents(spark, rows), MinHash(shingle_words=2)), "*"
    ) == brute_force(rows, 2)
    assert sum(pair_counts) < 60 * len(rows)


def test_pruning_every_posting_list_preserves_links(spark, monkeypatch):
    rng, template = random.Random(1), words(0, 80)
    texts = [
        apply_random_edits(template, rng.randint(2, 7), rng)
        + words(n % 40, rng.randint(0, 25))
        for n in range(300)
    ]
    rows = list(
        enumerate(
            map(" ".join, texts + [apply_random_edits(text, 5, rng) for text in texts])
        )
    )
    monkeypatch.setattr(near_duplicates, "CROWD", 0)
    assert count_values(
        find_near_duplicates(documents(spark, rows), MinHash(shingle_words=2)), "*"
    ) == brute_force(rows, 2)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, generate_text(1, 100)),
        (1, generate_text(1, 100)),
        (2, generate_text(1, 99)),
        (3, generate_text(2, 50)),
        (4, None),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "key", "kept", "node", "root"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_values(deduplicated_df, "doc_id", "kept") == Counter(
        (doc_id, "mine") for doc_id in (1, 3, 4, None)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 2
    )
    assert (
        count_values(queries.near_duplicate_groups(spark, sample_dir), "*") == expected
    )
