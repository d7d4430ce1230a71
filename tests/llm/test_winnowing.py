"""Tests for winnowing against a brute-force reference that hashes every k-gram from scratch and scans every window."""

import random
from collections import Counter
from functools import reduce

import pytest
import regex
import xxhash

from macroloom.llm import queries
from macroloom.llm.winnowing import (
    CODE_POINT_PATTERN,
    WinnowingConfig,
    add_fingerprints,
    format_fingerprint,
    find_matches,
    jaccard_similarity,
)
from tests.llm.inputs import (
    documents,
    generate_text,
    read_sample_rows,
    table,
    count_values,
    with_conflicting_columns,
    words,
)

UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u2e80-\u9fff"


def brute_force(text, winnowing=WinnowingConfig()):
    def update_hash(acc, token):
        return (acc << 1 | acc >> 63) % (1 << 64) ^ xxhash.xxh64_intdigest(
            token.encode(), 42
        )

    pattern = (
        "(?s)."
        if winnowing.symbol == CODE_POINT_PATTERN
        else f"[^ \t-\r{UNSPACED_SCRIPT_RANGES}]+|[{UNSPACED_SCRIPT_RANGES}]"
    )
    tokens = regex.findall(pattern, text or "")
    k = winnowing.gram
    window_size = winnowing.window
    if not tokens:
        return []
    hashes = [
        reduce(update_hash, tokens[start : start + k], 0) >> 14
        for start in range(max(len(tokens) - k + 1, 1))
    ]
    windows = (
        range(start, min(start + window_size, len(hashes)))
        for start in range(max(len(hashes) - window_size + 1, 1))
    )
    return [
        (pos, hashes[pos])
        for pos in sorted(
            {min(reversed(positions), key=hashes.__getitem__) for positions in windows}
        )
    ]


def collect_fingerprints(df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.fingerprint))) for row in df.collect()
    )


@pytest.mark.parametrize(
    "winnowing",
    [
        WinnowingConfig(),
        WinnowingConfig(3, 7, block=5),
        WinnowingConfig(1, 1, CODE_POINT_PATTERN, 50),
    ],
)
def test_edge_case_rows_match_brute_force(spark, winnowing):
    texts = [
        None,
        "",
        " \n",
        "😀",
        "a b " * 40,
        "x " * 60,
        "天地玄黄 宇宙洪荒 and more",
        generate_text(1, 9000),
    ]
    texts += [generate_text(2, length) for length in range(1, 40)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    result_df = add_fingerprints(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "hash"),
        winnowing,
    )
    assert collect_fingerprints(result_df) == Counter(
        (doc_id, tuple(brute_force(text, winnowing))) for doc_id, text in rows
    )


def test_hash_ties_select_rightmost_position(spark):
    fingerprint = (
        add_fingerprints(documents(spark, [(1, "x " * 10)])).first().fingerprint
    )
    assert [entry.position for entry in fingerprint] == [3, 4, 5]


def test_finds_guaranteed_length_matches_and_ignores_those_shorter_than_k(spark):
    rng = random.Random(0)
    winnowing = WinnowingConfig()
    passages = [
        [f"p{n}x{pos}" for pos in range(winnowing.guarantee)] for n in range(100)
    ]
    offsets = [(rng.randrange(30), rng.randrange(30)) for _ in passages]
    docs = [
        (n, " ".join(words(n, offset) + passages[n] + words(-n - 1, 9)))
        for n, (offset, _) in enumerate(offsets)
    ]
    docs += [
        (100 + n, " ".join(["before", *passages[n][: winnowing.gram - 1], "after"]))
        for n in range(100)
    ]
    probes = [
        (n, " ".join(words(500 + n, offset) + passages[n]))
        for n, (_, offset) in enumerate(offsets)
    ]

    probes = add_fingerprints(table(spark, probes, "probe_id long, text string"))
    matches = find_matches(add_fingerprints(documents(spark, docs)), probes).collect()
    shifts = {
        (row.doc_id, row.probe_id, row.positions[0] - row.probe_positions[0])
        for row in matches
    }
    assert shifts == {
        (n, n, doc_offset - probe_offset)
        for n, (doc_offset, probe_offset) in enumerate(offsets)
    }


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 2000)
    winnowing = WinnowingConfig()
    pairs = [
        (text, text.replace(" ", "\n ")),
        (text, generate_text(1, 1000)),
        (text, generate_text(2, 2000)),
        (text, ""),
        (None, ""),
    ]
    similarity_col = jaccard_similarity(
        winnowing.fingerprint("a"), winnowing.fingerprint("b")
    )
    result_df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    ).select("n", similarity_col)
    assert [similarity for _, similarity in sorted(result_df.collect())] == [
        1,
        pytest.approx(0.5, abs=0.03),
        0,
        0,
        1,
    ]


def test_formats_fingerprint_as_string(spark):
    result_df = documents(spark, [(1, generate_text(1, 30)), (2, None)]).select(
        format_fingerprint(WinnowingConfig().fingerprint("text")).alias("x")
    )
    expected = " ".join(
        f"{pos}:{hash_value:X}" for pos, hash_value in brute_force(generate_text(1, 30))
    )
    assert count_values(result_df, "x") == Counter([(expected,), ("",)])


def test_handles_empty_table_and_rejects_invalid_config(spark):
    assert add_fingerprints(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="gram"):
        WinnowingConfig(gram=0)


def test_sample_matches_brute_force_without_python_udf_or_shuffle(spark, sample_dir):
    result_df = queries.document_fingerprints(spark, sample_dir)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_fingerprints(result_df) == Counter(
        (doc_id, tuple(brute_force(text))) for doc_id, text in rows
    )
    assert not regex.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
