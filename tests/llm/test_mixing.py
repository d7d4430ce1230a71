"""Tests for source mixing with weighted fair queueing."""

import itertools
import math
from collections import Counter, deque
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from macroloom.llm import queries
from macroloom.llm.mixing import mix_sources, plan_mix, round_robin_weights
from macroloom.llm.ordering import with_running_totals
from tests.llm.inputs import table, count_values, with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def reference_budget_targets(sizes, weights, budget):
    """Allocate the budget by weight, capping each source at twice its size and redistributing the excess."""
    capped = {}
    while True:
        active = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (budget - sum(capped.values()))
            * active[source]
            / sum(active.values())
            for source in active
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in active
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def reference_fair_queue(queues, weights, targets):
    """Dequeue documents by earliest virtual finish time and return (position, doc_id, n_words) tuples."""
    served, mix = Counter(), []

    def peek_size(source):
        return (
            min(
                queues[source][0][1],
                math.floor(targets[source] + 1e-6) - served[source],
            )
            if queues[source]
            else 0
        )

    while active := [source for source in sorted(queues) if peek_size(source)]:
        source = min(
            active,
            key=lambda source: (served[source] + peek_size(source)) / weights[source],
        )
        n_words = peek_size(source)
        mix.append((served.total(), queues[source].popleft()[0], n_words))
        served[source] += n_words
    return mix


def test_running_totals_reset_per_group_across_range_partitions(spark):
    rows = [(int(n >= 280), n, n % 7) for n in range(300)]
    totals_df = with_running_totals(
        table(spark, rows, "part int, n int, size int"),
        {"total": F.col("size")},
        ["n"],
        ["part"],
    )
    sizes = [size for _, _, size in rows]
    expected = [*itertools.accumulate(sizes[:280]), *itertools.accumulate(sizes[280:])]
    assert [row.total for row in totals_df.orderBy("n").collect()] == expected


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "\uff5e", "😀", None]
    docs_df = table(spark, [(1, "", source) for source in sources * 2], SCHEMA)
    assert dict(round_robin_weights(docs_df, (3, 1, 2)).collect()) == dict(
        zip(sources, itertools.cycle([3, 1, 2]))
    )


def test_mix_plan_is_deterministic_and_fair_at_every_position(spark):
    sources = ["big"] * 6 + ["mid"] * 3 + ["small", None]
    rows = [(n, "w " * (1 + n % 9), sources[n % 11]) for n in range(400)]
    rows += [(0, "w ", "big")] * 50 + [
        (None, "a b", None),
        (500, None, "mid"),
        (501, " ", "void"),
    ]
    weights = {"big": 1.0, "mid": 1.0, "small": 5.0, None: 0.1, "void": 2.0}
    weights_df = table(spark, weights.items(), "source string, weight double")
    plan = plan_mix(table(spark, rows, SCHEMA), weights_df, 1.2, 2).collect()
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)

    sizes = {
        source: sum(len((text or "").split()) for _, text, s in rows if s == source)
        for source in weights
    }
    budget = 1.2 * sum(sizes.values())
    targets = reference_budget_targets(sizes, weights, budget)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert len(row.positions) == math.ceil(row.taken / max(row.size, 1)) <= 2

    served, finish_times = Counter(), []
    copies = [
        (pos, min(r.size, r.taken - n * r.size), r.source)
        for r in plan
        for n, pos in enumerate(r.positions)
    ]
    for position, size, source in sorted(copies):
        assert position == served.total()
        served[source] += size
        finish_times.append(served[source] / weights[source])
    assert finish_times == sorted(finish_times) and 0 <= budget - served.total() < len(
        weights
    )
    assert all(abs(served[source] - targets[source]) < 1 for source in weights)

    rerun_plan = plan_mix(
        table(spark, reversed(rows), SCHEMA).repartition(5), weights_df, 1.2, 2
    ).collect()
    assert Counter(map(repr, rerun_plan)) == Counter(map(repr, plan))


def test_mix_matches_sequential_fair_queue_and_truncates_long_text(spark):
    texts = {
        "a": ["one\ttwo  " * (1 + n % 99) for n in range(150)],
        "b": [" é\n" * 10_000],
        "c": ["w " * 100] * 100,
    }
    rows = [
        (n, *pair)
        for n, pair in enumerate(
            (text, source) for source in texts for text in texts[source]
        )
    ]
    docs_df = table(spark, rows, SCHEMA)
    weights = {"a": 3, "b": 1, "c": 2}
    sizes = {source: len(" ".join(texts[source]).split()) for source in texts}
    targets = reference_budget_targets(sizes, weights, 1.5 * sum(sizes.values()))

    queues = {source: deque() for source in texts}
    for epoch in (1, 2):
        for row in docs_df.orderBy(
            F.xxhash64(F.lit(0), F.lit(epoch), F.xxhash64("doc_id", "text"))
        ).collect():
            queues[row.source].append((row.doc_id, len(row.text.split())))
    mixed_df = mix_sources(docs_df, round_robin_weights(docs_df, (3, 1, 2)), 1.5, 2)
    mix = sorted(mixed_df.select("mix_position", "doc_id", "text").collect())
    assert [
        (pos, doc_id, len(text.split())) for pos, doc_id, text in mix
    ] == reference_fair_queue(queues, weights, targets)
    assert all(rows[doc_id][1].startswith(text) for _, doc_id, text in mix)
    assert [text for _, doc_id, text in mix if doc_id == 150] == [
        (" é\n" * int(targets["b"])).rstrip()
    ]
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_mix_upsamples_full_rows_with_conflicting_columns(spark):
    rows = [(1, "w " * 100_000, "a"), (2, "one two", "unweighted"), (3, None, "a")]
    docs_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "size", "row", "queue", "positions", "mix_position"
    )
    mixed_df = mix_sources(
        docs_df,
        table(spark, [("a", 1), ("a", None)], "source string, weight int"),
        5,
        3,
    )
    assert mixed_df.columns == docs_df.columns
    assert count_values(mixed_df, "doc_id", "size", "mix_position") == Counter(
        (1, "mine", n * 100_000) for n in range(3)
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [], SCHEMA)
    assert plan_mix(docs_df, round_robin_weights(docs_df, (1,)), 1.5, 2).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_sample_sources_are_within_one_word_of_targets(spark, sample_dir, name):
    mix_pdf = queries.source_mix(
        spark, str(Path(sample_dir).with_name(name))
    ).toPandas()
    sizes = mix_pdf.groupby("source")["size"].sum().to_dict()
    targets = reference_budget_targets(
        sizes,
        dict(zip(sorted(sizes), itertools.cycle([3, 1, 2]))),
        1.5 * mix_pdf["size"].sum(),
    )
    for source, source_pdf in mix_pdf.groupby("source"):
        assert source_pdf.target.iloc[0] == pytest.approx(targets[source])
        assert abs(source_pdf.taken.sum() - targets[source]) < 1
