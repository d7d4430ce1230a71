"""Tests for matching spelling variants by trie-node pairs, checked against brute-force single-edit enumeration."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from macroloom.llm import queries
from macroloom.llm.spelling import count_vocabulary, group_variants, extract_words
from macroloom.llm.tries import START_LENGTH, assign_node_ids
from tests.llm.inputs import (
    documents,
    read_sample_rows,
    table,
    count_values,
    with_conflicting_columns,
)

VOCABULARY_SCHEMA = "word string, n long"


def runs_of(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def brute_force(counts):
    alphabet = {"", *"".join(counts)}
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        edit_spans = itertools.product(range(len(word) + 1), (0, 1))
        edits = {
            word[:pos] + letter + word[pos + skip :]
            for pos, skip in edit_spans
            for letter in alphabet
        }
        neighbours[word] = (edits & counts.keys()) - {word}
        most_frequent = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            most_frequent if counts.get(most_frequent, 0) >= 2 * n else None
        )

    def find_root(word):
        return word if corrections[word] is None else find_root(corrections[word])

    return Counter(
        (
            w,
            corrections[w],
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections[w]),
        )
        for w, n in counts.items()
    )


def test_node_ids_map_one_to_one_to_prefixes(spark):
    rng = random.Random(0)
    stems = ["", "ab", "c" * (START_LENGTH + 5)]
    words = {
        rng.choice(stems) + "".join(rng.choices("ab～😀", k=rng.randrange(6)))
        for _ in range(600)
    }
    nodes_df = assign_node_ids(
        table(spark, zip(words), "word string"), F.col("word"), "nodes", "rank"
    )
    rows = nodes_df.withColumn("task", F.spark_partition_id()).collect()
    prefix_node_pairs = {
        (row.word[:depth], node) for row in rows for depth, node in enumerate(row.nodes)
    }
    prefixes = {word[:depth] for word in words for depth in range(len(word) + 1)}
    assert (
        len(prefix_node_pairs)
        == len(prefixes)
        == len({node for _, node in prefix_node_pairs})
    )
    assert [row.word for row in sorted(rows, key=lambda row: row.rank)] == sorted(words)
    assert len({row.task for row in rows}) > 2


def test_dense_vocabulary_with_ties_and_repeated_letters_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [
        ("".join(rng.choices("abé😀", k=rng.randrange(7))), rng.choice([1, 1, 2, 4, 9]))
        for _ in range(1500)
    ]
    counts = sum((Counter({word: n}) for word, n in rows), Counter())
    vocabulary_df = with_conflicting_columns(
        table(spark, [*rows, (None, 5), ("zz", None), ("zzz", 0)], VOCABULARY_SCHEMA),
        "id",
        "form",
        "root",
    )
    assert count_values(group_variants(vocabulary_df), "*") == brute_force(counts)


def test_handles_long_variant_chain_and_very_long_words(spark):
    chain = [("x" * length, 2**length) for length in range(1, 20)]
    long_word = "ab" * 20_000
    rows = [
        *chain,
        (long_word, 10),
        (long_word[:777] + long_word[778:], 5),
        (long_word[:-1] + "c", 6),
    ]
    variants = {
        row.word: row
        for row in group_variants(table(spark, rows, VOCABULARY_SCHEMA)).collect()
    }
    assert {variants[word].root for word, _ in chain} == {"x" * 19}
    assert [(variants[word].form, variants[word].n_near) for word, _ in rows[-3:]] == [
        (None, 2),
        (long_word, 1),
        (None, 1),
    ]


def test_counts_words_across_full_texts(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "Élans x-RAYED"),
        *[(3, "rayed élans, four")] * 2,
    ]
    rows.append((4, "word " * 50_000 + "élans"))
    vocabulary_df = count_vocabulary(
        extract_words(with_conflicting_columns(documents(spark, rows), "word", "n"))
    )
    assert dict(vocabulary_df.collect()) == {"rayed": 3, "élans": 3}


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    assert group_variants(table(spark, [], VOCABULARY_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="circle"):
        group_variants(table(spark, [], VOCABULARY_SCHEMA), min_ratio=1)


def test_sample_matches_brute_force(spark, sample_dir):
    counts = Counter(
        word
        for (text,) in read_sample_rows(sample_dir, "documents", "text")
        for word in runs_of(text)
    )
    expected = brute_force(
        {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    )
    assert count_values(queries.spelling_variants(spark, sample_dir), "*") == expected
