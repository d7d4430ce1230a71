"""Tests for the Kneser-Ney toxicity models. All toxic terms are synthetic."""

import itertools
import math
import pickle
import random
from collections import Counter

import pytest
from pyspark import Broadcast, SparkContext
from pyspark.sql import functions as F

from macroloom.llm import kneser_ney, queries
from macroloom.llm.kneser_ney import LIKELIHOODS, MAX_BROADCAST_ENTRIES, Smoothing
from macroloom.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.llm.inputs import (
    documents,
    generate_text,
    table,
    count_values,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_terms(seed, terms):
    tokens = words(seed, 80) + terms
    random.Random(seed).shuffle(tokens)
    return " ".join(tokens)


def pairs_of(text):
    return list(itertools.pairwise(["<start>", *text.split()]))


def reference_kneser_ney(class_texts, other_texts, discount):
    """Return a function that computes P(word | context) directly from the Kneser-Ney definition."""

    def stem(word):
        return word.encode()[:5]

    def interpolate(counts, key, lower_order_prob):
        discounted_mass = sum(min(n, discount) for n in counts.values())
        return (
            (max(counts[key] - discount, 0) + discounted_mass * lower_order_prob)
            / counts.total()
            if counts
            else lower_order_prob
        )

    def witten_bell_probability(counts, key):
        return (
            counts.get(key, len(counts)) / (counts.total() + len(counts))
            if counts
            else 1
        )

    class_bigrams, other_bigrams = (
        Counter(bigram for text in texts for bigram in set(pairs_of(text)))
        for texts in (class_texts, other_texts)
    )
    class_continuations = [word for _, word in class_bigrams]
    all_continuations = [word for _, word in [*class_bigrams, *other_bigrams]]

    def probability(context, word):
        stem_prob = witten_bell_probability(
            Counter(map(stem, all_continuations)), stem(word)
        )
        stem_prob = interpolate(
            Counter(map(stem, class_continuations)), stem(word), stem_prob
        )
        suffix_prob = witten_bell_probability(
            Counter(token for token in all_continuations if stem(token) == stem(word)),
            word,
        )
        next_word_counts = Counter(
            {
                next_word: n
                for (prev_word, next_word), n in class_bigrams.items()
                if prev_word == context
            }
        )
        return interpolate(
            next_word_counts,
            word,
            interpolate(Counter(class_continuations), word, stem_prob * suffix_prob),
        )

    return probability


@pytest.fixture(scope="module")
def model(spark):
    non_toxic = [
        generate_text_with_terms(n, ["get", "lost", "get there", "get home"] * 2)
        for n in range(150)
    ]
    toxic = [
        generate_text_with_terms(
            n, [["blorg"] * 3, [f"snarf{n}"] * 3, ["get lost"] * 3][n % 3]
        )
        for n in range(150, 240)
    ]
    rows = [
        *enumerate(non_toxic + toxic),
        (500, None),
        (None, "blorg"),
        *[(200, toxic[50])] * 50,
    ]
    labels = [(n, int(n >= 150)) for n in range(240)] + [
        (200, 0),
        (500, 1),
        (None, 1),
        (3, None),
        (4, 7),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, rows), "toxic", "label"),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_detects_toxic_words_stems_and_phrases_in_unseen_text(spark, model):
    cases = [
        (["BLORG!"] * 3, 1),
        (["snarfed"] * 3, 1),
        (["Get, lost."] * 3, 1),
        (["lost", "get there"], 0),
        ([], 0),
    ]
    rows = [
        (label, generate_text_with_terms(1000 + n, terms))
        for n, (terms, label) in enumerate(cases)
    ]
    assert all(
        row.predicted == row.doc_id
        for row in score_toxicity(documents(spark, rows), model).collect()
    )


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (None, "?!"),
        (3, generate_text(1, 100_000) + " blorg" * 10_000),
    ]
    scored_rows = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert (
        all(
            0 <= row.score <= 1 and row.predicted == (row.doc_id == 3)
            for row in scored_rows
        )
        and len(scored_rows) == 5
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_score_is_zero_without_labels(spark):
    docs_df = documents(spark, [(1, "a b")])
    assert (
        score_toxicity(docs_df, fit_toxicity(docs_df, table(spark, [], LABELS_SCHEMA)))
        .first()
        .score
        == 0
    )


def test_log_likelihoods_match_reference_for_broadcast_and_join(spark):
    non_toxic = [generate_text(n, 40) for n in range(20)]
    toxic = [generate_text_with_terms(n, ["blorg", "get lost"]) for n in range(20, 28)]
    labels_df = table(spark, [(n, int(n >= 20)) for n in range(28)], LABELS_SCHEMA)
    smoothing = Smoothing(discounts=(0.75, 1.5), toxic_share=0.4)
    fitted_model = fit_toxicity(
        documents(spark, enumerate(non_toxic + toxic)),
        labels_df,
        TrainingConfig(smoothing=smoothing),
    )

    p_non_toxic = reference_kneser_ney(non_toxic, toxic, 0.75)
    p_toxic = reference_kneser_ney(toxic, non_toxic, 1.5)
    texts = [
        "",
        non_toxic[0],
        toxic[0],
        generate_text(99, 60),
        "blorg blorg blorged unheard get lost",
    ]
    expected = []
    for bigrams in map(pairs_of, texts):
        expected.append(
            sum(math.log(p_non_toxic(*bigram)) / len(bigrams) for bigram in bigrams)
        )
        expected.append(
            sum(
                math.log(0.6 * p_non_toxic(*bigram) + 0.4 * p_toxic(*bigram))
                / len(bigrams)
                for bigram in bigrams
            )
        )
    for broadcast_limit in (MAX_BROADCAST_ENTRIES, 0):
        docs_df = with_conflicting_columns(
            documents(spark, enumerate(texts)), "word", "n", *LIKELIHOODS
        )
        scored_rows = sorted(
            score_toxicity(docs_df, fitted_model, broadcast_limit)
            .select("doc_id", *LIKELIHOODS)
            .collect()
        )
        assert [value for row in scored_rows for value in row[1:]] == pytest.approx(
            expected, rel=1e-6
        )


def test_fit_uses_all_labelled_documents(spark):
    ids_df = spark.range(10_400).withColumnRenamed("id", "doc_id")
    docs_df = ids_df.selectExpr("*", "concat('w', doc_id) AS text")
    labels_df = ids_df.selectExpr("*", "int(doc_id < 200) AS toxic")
    scored_df = score_toxicity(
        docs_df.where("doc_id >= 200"), fit_toxicity(docs_df, labels_df)
    )
    # Each document is a single unique word, so one omitted from training would have a lower likelihood than the rest.
    min_log_likelihood, max_log_likelihood = scored_df.agg(
        F.min(LIKELIHOODS[0]), F.max(LIKELIHOODS[0])
    ).first()
    assert (
        math.log(0.25 * 1.75 / 10_200)
        < min_log_likelihood
        <= max_log_likelihood
        < math.log(1 / 10_200)
    )


def test_sharded_bigram_lookup_matches_broadcast(spark, model):
    texts = [
        None,
        "",
        "unheard snarfed",
        *(generate_text_with_terms(n, ["get lost", "blorg"]) for n in range(140, 300)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (5, texts[5])]), "owner", "n", *LIKELIHOODS
    )
    broadcast_scores, sharded_scores = (
        sorted(
            score_toxicity(docs_df, model, broadcast_limit)
            .select("doc_id", "score", *LIKELIHOODS)
            .collect()
        )
        for broadcast_limit in (
            MAX_BROADCAST_ENTRIES,
            model.languages.vocabulary.count(),
        )
    )
    assert list(itertools.chain(*sharded_scores)) == pytest.approx(
        list(itertools.chain(*broadcast_scores)), rel=1e-9
    )


def test_sharded_lookup_matches_broadcast_for_out_of_vocabulary_context(spark, model):
    docs_df = documents(spark, [(1, " unheard ".join(words(1, 80)))])
    broadcast_scores, sharded_scores = (
        tuple(
            score_toxicity(docs_df, model, broadcast_limit).select(*LIKELIHOODS).first()
        )
        for broadcast_limit in (
            MAX_BROADCAST_ENTRIES,
            model.languages.vocabulary.count(),
        )
    )
    assert broadcast_scores == pytest.approx(sharded_scores, rel=1e-9)


@pytest.fixture
def broadcasts(monkeypatch):
    """Record the serialized size in bytes of each broadcast variable."""
    sizes = {}
    original_broadcast = SparkContext.broadcast

    def record_broadcast(sc, value):
        broadcast_var = original_broadcast(sc, value)
        sizes[broadcast_var] = len(pickle.dumps(value))
        return broadcast_var

    monkeypatch.setattr(SparkContext, "broadcast", record_broadcast)
    return sizes


def test_chunked_model_broadcast_bounds_size_and_preserves_scores(
    spark, model, broadcasts, monkeypatch
):
    docs_df = documents(
        spark,
        enumerate(
            [
                None,
                "unheard snarfed",
                *(generate_text_with_terms(n, ["blorg"]) for n in range(140, 160)),
            ]
        ),
    )
    expected = sorted(score_toxicity(docs_df, model).collect())
    broadcasts.clear()
    entries_per_chunk = (
        model.languages.vocabulary.count() + model.languages.pairs.count()
    ) // 6
    monkeypatch.setattr(kneser_ney, "PIECE_ENTRIES", entries_per_chunk, raising=False)
    assert sorted(score_toxicity(docs_df, model).collect()) == expected
    assert len(broadcasts) >= 6 and max(broadcasts.values()) < 20 * entries_per_chunk


def test_fit_destroys_broadcasts_and_persists_only_final_model(
    spark, broadcasts, monkeypatch
):
    destroyed = set()
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast_var: (
            destroyed.add(broadcast_var),
            original_destroy(broadcast_var),
        ),
    )
    labels_df = table(spark, [(n, n % 2) for n in range(12)], LABELS_SCHEMA)
    fitted_model = fit_toxicity(
        documents(spark, [(n, generate_text(n, 20)) for n in range(12)]), labels_df
    )
    assert broadcasts and destroyed == set(broadcasts)
    assert spark.read.parquet(*fitted_model.languages.pairs.inputFiles()).columns == [
        "key",
        "ordinary",
        "toxic",
    ]


def test_non_toxic_phrases_lower_the_score(spark, model):
    texts = [
        generate_text_with_terms(2000, ["blorg", *[phrase] * 10])
        for phrase in ("get there", "quux zork")
    ]
    non_toxic_row, unseen_row = sorted(
        score_toxicity(documents(spark, enumerate(texts)), model).collect()
    )
    assert non_toxic_row.score < unseen_row.score
    assert (
        score_toxicity(documents(spark, [(1, "get there")]), model).first().log_ratio
        < 0
    )


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return queries.toxicity_scores(spark, sample_dir)


def test_held_out_precision_and_recall_on_sample(spark, sample_dir, sample_scores):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_pdf = sample_scores.where("held_out").join(labels_df, "doc_id").toPandas()
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        true_positives >= 0.8 * held_out_pdf.predicted.sum()
        and true_positives >= 0.7 * held_out_pdf.toxic.sum()
    )


def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, sample_scores, tmp_path
):
    labels_df = queries.read_table(spark, sample_dir, "labels").join(
        sample_scores.select("doc_id", "held_out"), "doc_id"
    )
    flipped_df = labels_df.select(
        "doc_id", F.expr("if(held_out, 1 - toxic, toxic) AS toxic")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert count_values(
        queries.toxicity_scores(spark, str(tmp_path)), "*"
    ) == count_values(sample_scores, "*")
