"""Build the suffix array of a block of bytes by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from macroloom.llm.arrays import sliding_uint64_view, run_offsets

GRAM_BYTES = 8

# Suffixes refined per slice: large enough to amortise NumPy overhead, and small enough to fit in the CPU cache.
SLICE_SUFFIXES = 1 << 15


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first `depth` bytes.

    Suffixes are bucketed by their first q-gram, and each position points to the first slot of its bucket. A bucket
    whose members share their first `offset` bytes is split by sorting on the pointer `offset` bytes ahead. Pointers
    are updated in place, so later splits, including those in the same pass, use the refined values. Each pass at least
    doubles the sorted depth. The order of ties is undefined for suffixes shorter than `depth`.
    """
    grams = sliding_uint64_view(data, ">").astype(np.uint64)
    suffixes = np.argsort(grams)
    pointers = np.full(len(data) + depth, -1, np.int64)
    tied_slots = _assign_buckets(
        suffixes, pointers, np.arange(len(data)), grams[suffixes]
    )
    _refine_buckets(suffixes, pointers, tied_slots, GRAM_BYTES, depth)
    return suffixes


def repeated_windows(data: np.ndarray, is_start: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the `is_start` positions whose `length`-byte window also occurs at another such position."""
    suffixes = sort_suffixes(data, length)
    starts = suffixes[is_start[suffixes]]
    left, right = starts[:-1], starts[1:]
    grams = sliding_uint64_view(data)
    for offset in (length - GRAM_BYTES, *range(0, length - GRAM_BYTES, GRAM_BYTES)):
        is_match = grams[left + offset] == grams[right + offset]
        left, right = left[is_match], right[is_match]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[left] = is_repeated[right] = True
    return is_repeated


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    tied_slots: np.ndarray,
    offset: int,
    depth: int,
) -> None:
    """Recursively split the buckets in `tied_slots`, whose members share their first `offset` bytes."""
    if offset >= depth or not len(tied_slots):
        return
    remaining_ties = []
    split_points = np.searchsorted(
        tied_slots, np.unique(pointers[suffixes[tied_slots[::SLICE_SUFFIXES]]])[1:]
    )
    for slots in np.split(tied_slots, split_points):
        members = suffixes[slots]
        keys = pointers[members] * len(pointers) + pointers[members + offset]
        order = np.argsort(keys)
        suffixes[slots] = members[order]
        remaining_ties.append(_assign_buckets(suffixes, pointers, slots, keys[order]))
    _refine_buckets(
        suffixes, pointers, np.concatenate(remaining_ties), 2 * offset, depth
    )


def _assign_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Assign a bucket to each run of equal keys, and return the slots of buckets with more than one member."""
    offsets = run_offsets(keys)
    sizes = np.diff(offsets)
    pointers[suffixes[slots]] = np.repeat(slots[offsets[:-1]], sizes)
    return slots[np.repeat(sizes > 1, sizes)]
