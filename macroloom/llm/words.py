"""Word tokenization: Spark expressions for word counts, and vectorized batch hashing within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from macroloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    flatten_binary,
    lengths_to_offsets,
    ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Mask n selects the first n bytes of a little-endian integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def count_words(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def first_words(text: Column, n_words: Column) -> Column:
    """Truncate text to its first `n_words` words, or return null if it has fewer."""
    return F.regexp_substr(
        text,
        F.concat(
            F.lit(rf"\A(?>[\x20\x09-\x0D]*{WORD_PATTERN}){{"), n_words, F.lit("}+")
        ),
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class WordHashes(NamedTuple):
    """A 64-bit hash of each word in a batch of texts, and the offsets of each text's words."""

    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of each word n-gram. N-grams never cross text boundaries."""
        n_windows = max(len(self.hashes) - ngram_size + 1, 0)
        combined = np.zeros(n_windows, np.uint64)
        for shift in range(ngram_size):
            combined *= GOLDEN_RATIO_64
            combined += self.hashes[shift : shift + n_windows]
        starts = ranges(
            self.offsets[:-1], np.maximum(self.counts() - ngram_size + 1, 0)
        )
        return mix64(combined[starts]), starts


def hash_words(
    texts: pa.Array, lower: bool = False, prefix_bytes: int | None = None
) -> WordHashes:
    """Hash the words of UTF-8 texts, optionally lowercasing A-Z or hashing only each word's first `prefix_bytes` bytes."""
    data, offsets = flatten_binary(texts)
    if lower:
        data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
    starts, lengths = word_spans(data, offsets)
    lengths = lengths if prefix_bytes is None else np.minimum(lengths, prefix_bytes)
    return WordHashes(
        hash_slices(data, starts, lengths), np.searchsorted(starts, offsets)
    )


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and length of each word in a buffer of concatenated texts."""
    in_word = np.concatenate([[False], ~is_space(data), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return starts, ends - starts


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash slices in 8-byte chunks. Most words fit in one; extra chunks are mixed with their offset and added."""
    chunks = sliding_uint64_view(data)
    hashes = mix64(
        chunks[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        n_extra = (lengths[long_idx] - 1) // 8
        slice_idx = np.repeat(long_idx, n_extra)
        offsets = 8 * ranges(1, n_extra)
        extra_chunks = (
            chunks[starts[slice_idx] + offsets]
            & BYTE_MASKS[np.minimum(lengths[slice_idx] - offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(extra_chunks ^ offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_extra)[:-1],
        )
    return hashes
