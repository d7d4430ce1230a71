"""Exact substring deduplication across a corpus, using suffix arrays built by bucket-pointer refinement.

A *window* is the substring of `length` bytes at a given position. A single suffix array would be eight times the size
of the corpus, so the windows are first partitioned into buckets that can be sorted independently:

1. Each window is bucketed by its minimizer (smallest q-gram), so equal windows always share a bucket. Adjacent windows
   usually have the same minimizer and are shuffled together as one *run*. A run that is alone in its bucket needs no
   further work, and its bytes are never fetched. The remaining runs are duplicate *candidates*.
2. An oversized bucket, such as one for a licence text, has its identical runs deduplicated. If it is still oversized,
   it is repartitioned by longer q-grams. The last q is the full window length, so no bucket stays oversized.
3. Tasks sort the suffixes of their buckets (`suffix_array`) and mark windows that equal no neighbour as *unique*.

Candidates not marked unique are the repeated windows. Hashes are only used for partitioning; equality is checked on
the bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    flatten_binary,
    ranges,
    run_offsets,
    mix64,
)
from macroloom.llm.scratch import keep, store
from macroloom.llm.suffix_array import GRAM_BYTES, repeated_windows
from macroloom.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    text_key,
    temp_column_name,
    to_utf8_bytes,
    with_computed_columns,
)
from macroloom.llm.words import WORD_PATTERN
from macroloom.operators.skew import join_summary
from macroloom.storage import Folder, staging

# Long enough that unrelated texts rarely share a q-gram, but short enough to produce long runs.
FIRST_GRAM_BYTES = 32
MAX_RUN_WINDOWS = 512
SCAN_WINDOWS = 1 << 15
RUN_BATCH_SIZE = 1 << 15

# `copies` is the number of occurrences a run represents. `overlaps` flags a run whose windows may equal each other.
INTERVAL_SCHEMA = "key struct<id: long, digest: long>, start long, n_windows int"
RUN_SCHEMA = (
    f"{INTERVAL_SCHEMA}, bucket long, copies long, overlaps boolean, data binary"
)
CANDIDATE_SCHEMA = (
    f"{INTERVAL_SCHEMA}, bucket long, copies long, bucket_runs long, data binary"
)
REMOVAL_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept_bytes binary, cut_text string"


def find_repeats(
    docs: DataFrame, length: int = 200, max_bucket_runs: int = 2048
) -> DataFrame:
    """Find every `length`-byte substring that occurs more than once, and add columns for each text with these removed.

    Adds `n_bytes`, `n_removed`, `spans` (the maximal removed byte ranges, end exclusive), `kept_bytes`, and
    `cut_text`, which has the complete characters in `kept_bytes`, or is null if nothing was removed.
    All occurrences are removed, including overlapping ones and those within one document. Matches never span document
    boundaries. `max_bucket_runs` bounds task memory and does not affect the result.

    Null text is treated as empty, text shorter than `length` is unchanged, and long text is searched in full.
    Duplicate rows count as repeats regardless of their ids, including null ids. Empty input gives empty output.
    Input columns with the names above are overwritten.
    """
    if length < FIRST_GRAM_BYTES:
        raise ValueError(f"length must be at least {FIRST_GRAM_BYTES}")
    texts = docs.select(text_key().alias("key"), to_utf8_bytes().alias("data"))
    with staging(docs.sparkSession) as folder:
        intervals = keep(
            "repeats", _classify_windows(folder, texts, length, max_bucket_runs)
        )
    match_col = temp_column_name()
    joined = docs.join(
        intervals.select(F.struct("*").alias(match_col)),
        text_key() == F.col(match_col)["key"],
        "left",
    )
    return with_computed_columns(
        joined,
        partial(_remove_spans, length),
        REMOVAL_SCHEMA,
        to_utf8_bytes(),
        F.col(match_col)["intervals"],
    ).drop(match_col)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, leaving other columns unchanged.

    A character partly covered by a span is removed entirely. Documents left with no words after removal are dropped.
    Documents without repeats are returned unchanged, even if their text is null or empty.
    """
    row_col = temp_column_name()
    row_without_text = F.struct("*").withField("text", F.lit(""))
    repeats = find_repeats(
        docs.select(row_without_text.alias(row_col), "doc_id", "text"), length
    )
    retained = repeats.filter(
        F.isnull("cut_text") | F.col("cut_text").rlike(WORD_PATTERN)
    )
    return retained.select(
        F.col(row_col).withField("text", F.coalesce("cut_text", "text")).alias(row_col)
    ).select(f"{row_col}.*")


def _classify_windows(
    folder: Folder, texts: DataFrame, length: int, max_bucket_runs: int
) -> DataFrame:
    """Return (key, intervals) for texts with candidates: window ranges with `change` 1 (candidate) or -1 (unique)."""
    full_texts = texts.withColumns({"start": F.lit(0), "copies": F.lit(1)})
    runs = store(
        folder,
        "runs",
        map_batches(
            full_texts,
            partial(_split_into_runs, length, FIRST_GRAM_BYTES, False),
            RUN_SCHEMA,
        ),
    )
    # Count a run twice if it may contain internal repeats.
    bucket_sizes = runs.groupBy("bucket").agg(
        F.sum(1 + F.col("overlaps").cast("int")).alias("bucket_runs")
    )
    colliding_runs = join_summary(
        runs, bucket_sizes.filter("bucket_runs > 1"), "bucket"
    )
    candidates = store(folder, "suspects", _with_bytes(colliding_runs, texts, length))

    is_oversized = F.col("bucket_runs") > max_bucket_runs
    sortable = [candidates.filter(~is_oversized)]
    oversized = candidates.filter(is_oversized)
    for gram in (length - length // 8, length):
        distinct_runs = store(folder, f"distinct-{gram}", _deduplicate_runs(oversized))
        large_buckets = store(
            folder,
            f"large-{gram}",
            distinct_runs.groupBy("bucket")
            .count()
            .filter(f"count > {max_bucket_runs}"),
        )
        sortable.append(distinct_runs.join(large_buckets, "bucket", "left_anti"))
        oversized = map_batches(
            distinct_runs.join(large_buckets, "bucket", "left_semi"),
            partial(_split_into_runs, length, gram, True),
            RUN_SCHEMA,
        )
    sortable.append(_deduplicate_runs(oversized))

    buckets = reduce(
        DataFrame.union,
        (df.select("bucket", "key", "start", "copies", "data") for df in sortable),
    )
    unique_ranges = map_groups(
        buckets, "bucket", partial(_unique_windows, length), INTERVAL_SCHEMA
    ).withColumn("change", F.lit(-1))
    deltas = candidates.select(
        "key", "start", "n_windows", F.lit(1).alias("change")
    ).unionByName(unique_ranges)
    return deltas.groupBy("key").agg(
        F.collect_set(F.struct("start", "n_windows", "change")).alias("intervals")
    )


def _with_bytes(runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    run = F.struct("start", "n_windows", "bucket", "bucket_runs")
    runs_by_key = runs.groupBy("key").agg(F.collect_set(run).alias("runs"))
    # Avoid Spark's substring, which would copy the full text once per run.
    return map_batches(
        join_summary(texts, runs_by_key, "key"),
        partial(_slice_runs, length),
        CANDIDATE_SCHEMA,
    )


def _slice_runs(length: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    data, offsets = flatten_binary(batch["data"])
    runs = batch["runs"].flatten()
    parent_rows = batch["runs"].value_parent_indices().to_numpy()
    starts = offsets[parent_rows] + runs.field("start").to_numpy()
    for chunk in _iter_chunks(np.argsort(starts)):
        run_columns = {
            field.name: runs.field(field.name).take(chunk) for field in runs.type
        }
        yield run_columns | {
            "key": batch["key"].take(parent_rows[chunk]),
            "copies": np.ones(len(chunk), np.int64),
            "data": _slice_bytes(
                data, starts[chunk], run_columns["n_windows"].to_numpy() + length - 1
            ),
        }


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Merge identical runs into one row. Position only matters for single-copy runs, as others are never unique."""
    merged = runs.groupBy("bucket", "data").agg(
        F.sum("copies").alias("copies"),
        F.min("key.id").alias("id"),
        F.min("key.digest").alias("digest"),
        F.min("start").alias("start"),
    )
    return merged.select(
        "bucket", F.struct("id", "digest").alias("key"), "start", "copies", "data"
    )


def _split_into_runs(
    length: int, gram: int, with_bytes: bool, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Split each row's windows into runs that share a minimizer.

    Run boundaries depend only on the row, so a retried task produces the same runs regardless of batching.
    """
    data, offsets = flatten_binary(batch["data"])
    n_positions = len(data) - length + 1
    if n_positions < 1:
        return
    scans = (
        _scan_minimizers(data, offsets, start, length, gram)
        for start in range(0, n_positions, SCAN_WINDOWS)
    )
    run_starts, buckets, minimizer_exits = map(np.concatenate, zip(*scans))
    run_ends, rows = (
        np.append(run_starts[1:], n_positions),
        np.searchsorted(offsets, run_starts, "right") - 1,
    )
    n_parts = np.where(
        run_starts + length <= offsets[rows + 1],
        -((run_starts - run_ends) // MAX_RUN_WINDOWS),
        0,
    )
    run_starts, run_ends, rows, buckets = (
        np.repeat(values, n_parts) for values in (run_starts, run_ends, rows, buckets)
    )
    starts = run_starts + MAX_RUN_WINDOWS * ranges(0, n_parts)
    sizes = np.minimum(run_ends - starts, MAX_RUN_WINDOWS)

    # Two windows in a run can be equal only if the run continues after its minimizer slides out of the window.
    overlaps = np.searchsorted(minimizer_exits, starts) < np.searchsorted(
        minimizer_exits, starts + sizes - 1
    )
    for chunk in _iter_chunks(np.arange(len(starts))):
        yield {
            "key": batch["key"].take(rows[chunk]),
            "start": (batch["start"].to_numpy() - offsets[:-1])[rows[chunk]]
            + starts[chunk],
            "n_windows": sizes[chunk],
            "bucket": buckets[chunk].view(np.int64),
            "copies": batch["copies"].to_numpy()[rows[chunk]],
            "overlaps": overlaps[chunk],
            "data": (
                _slice_bytes(data, starts[chunk], sizes[chunk] + length - 1)
                if with_bytes
                else pa.nulls(len(chunk))
            ),
        }


def _scan_minimizers(
    data: np.ndarray, offsets: np.ndarray, start: int, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Compute the minimizers of SCAN_WINDOWS windows beginning at `start`.

    Returns the run start positions, their buckets, and the positions of windows that begin with their minimizer.
    """
    origin = max(start - 1, 0)
    segment = data[origin : start + SCAN_WINDOWS + length - 1]
    base_hashes = mix64(
        sliding_uint64_view(segment)[: len(segment) - GRAM_BYTES + 1].copy()
    )
    gram_hashes = _sliding_reduce(
        base_hashes,
        GRAM_BYTES,
        gram,
        lambda left, right: (left ^ (left >> 29)) * GOLDEN_RATIO_64 + right,
    )
    minimizers = _sliding_reduce(gram_hashes, 1, length - gram + 1, np.minimum)
    bounds = np.unique(
        np.concatenate(
            [run_offsets(minimizers), offsets - origin, offsets - length + 1 - origin]
        )
    )
    bounds = bounds[(bounds >= start - origin) & (bounds < len(minimizers))]
    return (
        origin + bounds,
        minimizers[bounds],
        origin + np.flatnonzero(gram_hashes[: len(minimizers)] == minimizers),
    )


def _iter_chunks(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + RUN_BATCH_SIZE]
        for start in range(0, len(indices), RUN_BATCH_SIZE)
    )


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    return [
        data[start:end].tobytes()
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _unique_windows(length: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the ranges of windows that occur exactly once. The batch must contain complete buckets."""
    content_ids = batch["data"].dictionary_encode().indices.to_numpy()
    is_single_copy = (
        np.bincount(content_ids, batch["copies"].to_numpy())[content_ids] == 1
    )
    buckets = batch["bucket"].to_numpy()
    rows = np.unique(content_ids, return_index=True)[1]
    rows = rows[np.isin(buckets[rows], buckets[is_single_copy])]
    if not len(rows):
        return
    data, offsets = flatten_binary(batch["data"].take(rows))
    is_start = np.zeros(len(data), bool)
    is_start[ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    is_unique = (
        is_start
        & ~repeated_windows(data, is_start, length)
        & np.repeat(is_single_copy[rows], np.diff(offsets))
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_unique, prepend=False, append=False)).reshape(-1, 2).T
    )
    run_indices = np.searchsorted(offsets, starts, "right") - 1
    yield {
        "key": batch["key"].take(rows[run_indices]),
        "start": batch["start"].to_numpy()[rows[run_indices]]
        + starts
        - offsets[run_indices],
        "n_windows": ends - starts,
    }


def _remove_spans(length: int, texts: pa.Array, intervals: pa.Array) -> Columns:
    kept_bytes = texts.to_pylist()
    spans = [[]] * len(texts)
    cleaned_texts = [None] * len(texts)
    n_bytes = np.array([len(text) for text in kept_bytes])
    for row in np.flatnonzero(intervals.is_valid()):
        spans[row] = _removed_spans(
            *(field.to_numpy() for field in intervals[row].values.flatten()), length
        )
        bounds = [0, *(bound for span in spans[row] for bound in span), None]
        parts = [
            kept_bytes[row][start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ]
        kept_bytes[row], cleaned_texts[row] = b"".join(parts), "".join(
            part.decode(errors="ignore") for part in parts
        )
    n_removed = n_bytes - [len(text) for text in kept_bytes]
    return {
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "spans": spans,
        "kept_bytes": kept_bytes,
        "cut_text": cleaned_texts,
    }


def _removed_spans(
    starts: np.ndarray, sizes: np.ndarray, deltas: np.ndarray, length: int
) -> list[tuple[int, int]]:
    """Return the maximal byte ranges covered by candidate windows that were not marked unique."""
    bounds, bound_indices = np.unique(
        np.concatenate([starts, starts + sizes]), return_inverse=True
    )
    repeated = np.flatnonzero(
        np.cumsum(np.bincount(bound_indices, np.concatenate([deltas, -deltas]))) > 0
    )
    if not len(repeated):
        return []
    span_starts = bounds[repeated]
    span_ends = bounds[repeated + 1] + length - 1
    has_gap = span_starts[1:] > span_ends[:-1]
    return list(
        zip(
            span_starts[np.append(True, has_gap)].tolist(),
            span_ends[np.append(has_gap, True)].tolist(),
        )
    )
