"""One-bit quantisation with random rotation (Gao and Long, 2024), for batches of vectors of equal dimensionality.

Each vector is centred and randomly rotated, and its code is the sign bits of the result, packed into bytes. Together
with three scalars, the code gives an unbiased estimate of any inner product, and that estimate's standard error.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from macroloom.llm.arrays import to_binary_array, flatten_binary
from macroloom.llm.tasks import Columns

# The estimate for a query and a vector is the dot product of their codes times both `scale`s, plus both `shift`s. Its
# standard error is the product of their `error`s. Vector codes use one bit per coordinate; query codes use one byte.
CODES_SCHEMA = "code binary, scale double, shift double, error double"

ROTATION_PASSES = 3
QUERY_LEVELS = 127

# Lookup table: row b holds the eight signs encoded by byte b.
BYTE_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)
    * 2
    - 1
)


@dataclass(frozen=True)
class Quantiser:
    """Quantises vectors to one bit per dimension, padded to a power of two and to at least `min_bits`."""

    min_bits: int = 256
    seed: int = 0

    def encode_vectors(self, vectors: np.ndarray, centre: np.ndarray) -> Columns:
        """Return the `CODES_SCHEMA` columns for vectors to be indexed."""
        directions, norms = self._directions(vectors - centre)
        n_bits = directions.shape[1]
        cosines = np.where(
            norms > 0, np.abs(directions).sum(axis=1) / np.sqrt(n_bits), 1
        ).clip(max=1)
        return {
            "code": _codes_to_binary(np.packbits(directions > 0, axis=1)),
            "scale": norms / cosines / np.sqrt(n_bits),
            "shift": ((vectors - centre) * centre).sum(axis=1),
            "error": norms * np.sqrt((1 - cosines**2) / (n_bits - 1)) / cosines,
        }

    def encode_queries(self, queries: np.ndarray, centre: np.ndarray) -> Columns:
        """Return the `CODES_SCHEMA` columns for queries. Rounding to int8 adds about 1% of the one-bit error."""
        directions, norms = self._directions(queries - centre)
        step_sizes = (
            np.where(norms > 0, np.abs(directions).max(axis=1), 1) / QUERY_LEVELS
        )
        return {
            "code": _codes_to_binary(
                np.rint(directions / step_sizes[:, None]).astype(np.int8)
            ),
            "scale": norms * step_sizes,
            "shift": (queries * centre).sum(axis=1),
            "error": norms,
        }

    def _directions(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the residuals as randomly rotated unit vectors, along with their original norms.

        The rotation uses random sign flips and Hadamard transforms, so no rotation matrix is needed.
        """
        norms = np.linalg.norm(residuals, axis=1)
        dimensions = residuals.shape[1]
        levels = (max(dimensions, self.min_bits, 8) - 1).bit_length()
        rotated = np.zeros((1 << levels, len(residuals)), np.float32)
        rotated[:dimensions] = residuals.T / np.where(norms > 0, norms, 1)
        for signs in np.random.default_rng(self.seed).choice(
            [-1, 1], (ROTATION_PASSES, len(rotated), 1)
        ):
            rotated *= (signs / np.sqrt(len(rotated))).astype(np.float32)
            for level in range(levels):
                halves = rotated.reshape(1 << level, 2, -1)
                halves[:, 0], halves[:, 1] = (
                    halves[:, 0] + halves[:, 1],
                    halves[:, 0] - halves[:, 1],
                )
        return np.ascontiguousarray(rotated.T), norms


def estimate_products(vectors: pa.RecordBatch, queries: pa.RecordBatch) -> np.ndarray:
    """Estimate inner products for a small batch of queries, one row per query, using only the `CODES_SCHEMA` columns.

    The bits stay packed: for each byte position, a lookup table holds the dot product of every possible byte value
    with the corresponding query coordinates.
    """
    codes = flatten_binary(vectors["code"])[0].reshape(len(vectors), -1)
    coordinates = (
        flatten_binary(queries["code"])[0]
        .view(np.int8)
        .reshape(len(queries), -1, 8)
        .astype(np.float32)
    )
    sums = np.zeros(
        (len(vectors), len(queries)),
        np.min_scalar_type(-QUERY_LEVELS * 8 * codes.shape[1]),
    )
    for byte_idx, column in enumerate(codes.T):
        sums += (
            (BYTE_SIGNS @ coordinates[:, byte_idx].T)
            .astype(sums.dtype)
            .take(column, axis=0)
        )
    estimates = np.ascontiguousarray(sums.T) * vectors["scale"].to_numpy()
    estimates *= queries["scale"].to_numpy()[:, None]
    estimates += vectors["shift"].to_numpy()
    estimates += queries["shift"].to_numpy()[:, None]
    return estimates


def _codes_to_binary(codes: np.ndarray) -> pa.Array:
    return to_binary_array(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])
