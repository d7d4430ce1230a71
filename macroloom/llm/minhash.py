"""Compute shingle sets and MinHash signatures for a batch of texts."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from macroloom.llm.arrays import GOLDEN_RATIO_64, run_offsets, mix64
from macroloom.llm.words import hash_words

# A posting holds a coordinate and this many bits of its min-hash shingle, so chance collisions stay rare at 1e10 sets.
VALUE_BITS = 40
SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters that set the similarity threshold and recall of near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least `percent`%.
    The false negative rate is at most `miss_rate` for a pair exactly at that threshold, and it drops sharply at
    higher similarities.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 128
    miss_rate: float = 2e-5
    seed: int = 0

    @property
    def min_matches(self) -> int:
        """The matching coordinates a candidate pair needs: the most that keeps the binomial tail within `miss_rate`."""
        n, p = self.n_hashes, self.percent / 100
        tails = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(tail <= self.miss_rate for tail in tails), 1)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than `shingle_words` words yields a single shingle, and a text with no words yields none.
        """
        words = hash_words(texts, lower=True)
        shingles, starts = words.windows(self.shingle_words)
        per_text = np.split(shingles, np.searchsorted(starts, words.offsets[1:-1]))
        for row in np.flatnonzero(
            (words.counts() > 0) & (words.counts() < self.shingle_words)
        ):
            tokens = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            per_text[row] = mix64(
                tokens + np.arange(len(tokens), dtype=np.uint64) * GOLDEN_RATIO_64
            ).sum(keepdims=True)
        return [_sorted_unique(hashes) for hashes in per_text]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set. Each coordinate identifies the minimum shingle under its random permutation."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(self.n_hashes, 1), dtype=np.uint32
            )
            | 1
        )

        def select_min_shingles(shingles: np.ndarray) -> np.ndarray:
            return shingles[(multipliers * shingles.astype(np.uint32)).argmin(axis=1)]

        signatures = np.zeros((len(shingle_sets), self.n_hashes), np.uint64)
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + SHINGLE_BATCH_SIZE]
                signature[:] = select_min_shingles(
                    np.concatenate([signature, batch]) if start else batch
                )
        return (signatures >> (64 - VALUE_BITS)).astype(np.int64)


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return (
        sorted_hashes[run_offsets(sorted_hashes)[:-1]]
        if len(sorted_hashes)
        else sorted_hashes
    )
