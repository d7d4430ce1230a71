"""Score toxicity using the class-conditional language models in `kneser_ney`.

Logistic calibration maps the difference between a text's toxic and ordinary per-word log-likelihoods to a score. The
language models overestimate the likelihood of their training texts, so calibration is fitted on a labelled holdout set.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.llm.kneser_ney import (
    CLASSES,
    MAX_BROADCAST_ENTRIES,
    ROLES,
    SLICES,
    LanguageModels,
    Smoothing,
    estimate,
    with_log_likelihoods,
    word_pairs,
)
from macroloom.llm.scratch import keep, short_lived, store
from macroloom.llm.tasks import to_utf8_bytes
from macroloom.operators.clean import union_by_name
from macroloom.storage import Folder, staging

# Prior slope and intercept, which apply when the holdout set is empty, and the strength of regularisation towards them.
PRIOR_CURVE, PRIOR_WEIGHT = (4.0, -3.0), 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Holdout and smoothing settings for training.

    One in `hold_back_one_in` texts is held out of an initial fit and used for calibration. The final models are trained
    on all labelled texts.
    """

    hold_back_one_in: int = 4
    smoothing: Smoothing = Smoothing()


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration that maps their log-likelihood ratio to a score."""

    languages: LanguageModels
    slope: float = 0.0
    intercept: float = -np.inf


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the models on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Other labels and null ids are ignored, an id with both labels is treated as toxic, and texts are deduplicated. Each
    word pair is counted once per text, so a long or repetitive text cannot dominate a model. Other columns are ignored.
    If either class has no texts, as with empty input, the model scores every text 0.
    """
    spark = docs.sparkSession
    smoothing = config.smoothing
    is_holdout = F.xxhash64("text") % config.hold_back_one_in == 0
    count_cols = [
        f"{split}_{name}" for split in ("rest", "held_back") for name in CLASSES
    ]

    def sum_class_counts(pairs: DataFrame, *splits: int) -> DataFrame:
        """Sum each class's counts over the given splits: 0 is training and 1 is holdout."""
        by_class = {
            name: sum(F.col(count_cols[2 * split + label]) for split in splits)
            for label, name in enumerate(CLASSES)
        }
        return pairs.withColumns(by_class).drop(*count_cols)

    def count_slice(texts: DataFrame, slice_id: int) -> DataFrame:
        tagged = texts.withColumn("kind", 2 * is_holdout.cast("int") + F.col("label"))
        count_exprs = (
            F.count_if(F.col("kind") == kind).alias(name)
            for kind, name in enumerate(count_cols)
        )
        pair_counts = (
            word_pairs(tagged, "kind", smoothing.stem_bytes, slice_id)
            .groupBy(*ROLES)
            .agg(*count_exprs)
        )
        return pair_counts.sortWithinPartitions("word")

    def fit_calibration(
        texts: DataFrame, pairs: DataFrame, folder: Folder
    ) -> list[float]:
        if texts.select("label").distinct().count() < len(CLASSES):
            return []
        with short_lived(spark):
            holdout = with_log_likelihoods(
                texts.filter(is_holdout),
                estimate(sum_class_counts(pairs, 0), smoothing),
            )
            samples = holdout.groupBy("doc_id", "label").agg(
                F.max(_scaled_log_ratio(smoothing)).alias("evidence")
            )
            return _fit_logistic_regression(store(folder, "points", samples))

    # The staged texts and counts are larger than the models, so delete each as soon as it is no longer needed.
    with staging(spark) as counts_folder:
        with staging(spark) as folder:
            texts = _labelled_texts(docs, labels, folder)
            pairs = union_by_name(
                [
                    store(counts_folder, f"pairs-{n}", count_slice(texts, n))
                    for n in range(SLICES)
                ]
            )
            calibration = fit_calibration(texts, pairs, folder)
        language_models = estimate(sum_class_counts(pairs, 0, 1), smoothing)
        return ToxicityModel(
            replace(language_models, pairs=keep("word-pairs", language_models.pairs)),
            *calibration,
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Append both per-word log-likelihoods, their `log_ratio`, `score` (0 to 1) and `predicted` (1 if score >= 0.5).

    Texts are never truncated. A text that is null or has no words gets a log-ratio of 0, like most ordinary text. Rows
    are scored independently, so duplicates and nulls in other columns have no effect, and empty input returns no rows.
    Existing columns with these names are replaced.
    """
    scored = with_log_likelihoods(docs, model.languages, max_broadcast_entries)
    score = 1 / (
        1
        + F.exp(
            -(
                model.slope * _scaled_log_ratio(model.languages.smoothing)
                + model.intercept
            )
        )
    )
    return scored.withColumns(
        {
            "log_ratio": _log_ratio(),
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
        }
    )


def _labelled_texts(docs: DataFrame, labels: DataFrame, folder: Folder) -> DataFrame:
    """Store and return one row per (label, text). The join is materialised first to free the shuffle of all texts."""
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .dropna()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    with staging(docs.sparkSession) as stage:
        joined = store(
            stage,
            "joined",
            docs.select("doc_id", to_utf8_bytes().alias("text")).join(
                doc_labels, "doc_id"
            ),
        )
        return store(
            folder,
            "texts",
            joined.groupBy("label", "text").agg(F.min("doc_id").alias("doc_id")),
        )


def _log_ratio() -> Column:
    return F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")


def _scaled_log_ratio(smoothing: Smoothing) -> Column:
    """Scale the log-ratio with asinh so that a few short texts with extreme values cannot dominate the calibration."""
    return F.asinh(_log_ratio() / smoothing.toxic_share)


def _fit_logistic_regression(samples: DataFrame) -> list[float]:
    """Fit a ridge logistic regression of `label` on `evidence` by Newton's method and return [slope, intercept]."""
    x, coefs = F.col("evidence"), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + F.exp(-(x * float(coefs[0]) + float(coefs[1]))))
        error, weight = F.col("label") - p, p * (1 - p)
        # Decimal sums are exact, so the fit does not depend on how the samples are partitioned.
        sums = (
            F.sum(term.cast("decimal(28, 15)"))
            for term in (error * x, error, weight * x * x, weight * x, weight)
        )
        totals = np.array([float(total or 0) for total in samples.agg(*sums).first()])
        hessian = np.stack([totals[2:4], totals[3:]]) + PRIOR_WEIGHT * np.eye(2)
        step = np.linalg.solve(
            hessian, totals[:2] + PRIOR_WEIGHT * (PRIOR_CURVE - coefs)
        )
        coefs += step
        if np.abs(step).max() < 1e-6:
            break
    return coefs.tolist()
