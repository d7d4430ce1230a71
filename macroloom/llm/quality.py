"""Document quality filtering based on compression ratio.

The compression ratio of prose depends mostly on its length. Text far below the expected band is repetitive, and text
above it is noise, such as encoded binary data. Fixed-size chunks are also checked, because a repetitive half and
a noisy half can average out to a normal ratio.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.llm.arrays import GOLDEN_RATIO_64, flatten_binary, ranges
from macroloom.llm.tasks import (
    Columns,
    temp_column_name,
    to_utf8_bytes,
    with_computed_columns,
)
from macroloom.llm.words import WordHashes, hash_words

SYMBOLS = b"#*$%&|<>"

# Whitespace and UTF-8 continuation bytes.
NON_WORD_CHAR_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

REPEAT_WINDOW = 8

# Size of the zstandard frame and block headers, which would otherwise dominate the ratio of a short text.
FRAME_BYTES = 9

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, min_ratio double, max_ratio double, repetitive_share double, incompressible_share double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    `bands` lists (bytes, min ratio, max ratio) in ascending order of length. Limits are interpolated over log length
    and clamped outside that range. The defaults are wide enough for prose in any language at compression `level` 3.
    `max_chunk_share` is the maximum fraction of a document's bytes allowed in chunks outside their band.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (128, 0.32, 1.00),
        (256, 0.30, 0.95),
        (1024, 0.26, 0.76),
        (4096, 0.22, 0.68),
        (65536, 0.16, 0.60),
    )
    level: int = 3
    chunk_bytes: int = 2048
    max_chunk_share: float = 0.3
    min_words: int = 20
    max_repeat_percent: int = 30

    def limits(self, n_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratio allowed for each length."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_bytes, np.log(lengths), min_ratios), np.interp(
            log_bytes, np.log(lengths), max_ratios
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail result to each document, in one pass without a shuffle.

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
      earlier line) and `n_repeat_words` (words in 8-word windows that occur more than once in the text);
    - `ratio` (compressed bytes / raw bytes), its band `min_ratio` to `max_ratio`, and the fractions of bytes in chunks
      below and above their own band, `repetitive_share` and `incompressible_share`;
    - `base_failed` (too few words, or too many repeated words), `reason` (the first failed rule, or null) and `kept`.

    A null or empty text has zero counts and ratio 1, and fails as too short. Long texts are not truncated, and ratio
    limits are inclusive. Rows are evaluated independently, so duplicate rows and nulls in other columns have no
    effect. Empty input gives empty output. Input columns with the names above are overwritten.
    """
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    too_many_bad_chunks = (
        F.col("repetitive_share") + F.col("incompressible_share")
        > rules.max_chunk_share
    )
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(
            too_many_bad_chunks
            & (F.col("repetitive_share") >= F.col("incompressible_share")),
            "repetitive_chunks",
        )
        .when(too_many_bad_chunks, "incompressible_chunks")
    )
    metrics = with_computed_columns(
        docs, partial(_compute_metrics, rules), METRICS_SCHEMA, to_utf8_bytes()
    )
    return metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their columns unchanged."""
    row_col = temp_column_name()
    return (
        evaluate_quality(docs.select(F.struct("*").alias(row_col), "text"), rules)
        .filter("kept")
        .select(f"{row_col}.*")
    )


def _compute_metrics(rules: QualityRules, column: pa.Array) -> Columns:
    texts = column.to_pylist()
    words = hash_words(column)
    return {
        "n_words": words.counts(),
        "word_chars": [
            len(text.translate(None, NON_WORD_CHAR_BYTES)) for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_repeated_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_words(words),
        **_compression_metrics(rules, column),
    }


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordHashes) -> np.ndarray:
    doc_indices = words.owners()
    hashes, window_starts = words.windows(REPEAT_WINDOW)
    hashes += doc_indices[window_starts].astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = window_starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(doc_indices), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(words.offsets) - 1)


def _compression_metrics(rules: QualityRules, column: pa.Array) -> Columns:
    data, offsets = flatten_binary(column)
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress

    def compute_ratios(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        slices = zip(starts.tolist(), lengths.tolist())
        return np.array(
            [
                (len(compress(data[start : start + n])) - FRAME_BYTES) / n if n else 1.0
                for start, n in slices
            ]
        )

    n_bytes = np.diff(offsets)
    n_chunks = -(-n_bytes // rules.chunk_bytes)
    doc_indices = np.repeat(np.arange(len(column)), n_chunks)
    chunk_starts = offsets[doc_indices] + rules.chunk_bytes * ranges(0, n_chunks)
    chunk_bytes = np.minimum(offsets[doc_indices + 1] - chunk_starts, rules.chunk_bytes)
    chunk_ratios, (chunk_min, chunk_max) = compute_ratios(
        chunk_starts, chunk_bytes
    ), rules.limits(chunk_bytes)

    def compute_byte_share(chunk_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            doc_indices, chunk_bytes * chunk_mask, len(column)
        ) / np.maximum(n_bytes, 1)

    min_ratio, max_ratio = rules.limits(n_bytes)
    return {
        "ratio": compute_ratios(offsets[:-1], n_bytes),
        "min_ratio": min_ratio,
        "max_ratio": max_ratio,
        "repetitive_share": compute_byte_share(chunk_ratios < chunk_min),
        "incompressible_share": compute_byte_share(chunk_ratios > chunk_max),
    }
