"""Pack documents into training sequences along a space-filling curve.

Each document's hashed word counts are randomly projected to a few dimensions, where similar documents are close. A
Hilbert curve maps that space to a sort order that mostly preserves locality. The documents' tokens are concatenated
in this order and split into sequences, so only the final sequence needs padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    ranges,
    mix64,
)
from macroloom.llm.hilbert import hilbert_keys
from macroloom.llm.ordering import with_running_totals
from macroloom.llm.scratch import keep
from macroloom.llm.tasks import (
    Columns,
    map_batches,
    to_utf8_bytes,
    with_computed_columns,
)
from macroloom.llm.tokens import ID_TYPE, Encoder
from macroloom.llm.words import hash_words

ENCODED_SCHEMA = "curve_key long, doc_tokens long, ids binary"
PIECE_SCHEMA = (
    "doc_id long, doc_tokens long, curve_key long, doc_position long, "
    "start long, length long, sequence_id long, offset long, ids binary"
)

FEATURE_BITS = 20
DIMENSIONS = 4
CELL_BITS = 15

# With this slope, the logistic function is within 0.01 of the standard normal CDF.
LOGISTIC_SLOPE = 1.702


def pack_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split at sequence boundaries, returning one row per piece.

    - `doc_id`, `doc_tokens`, `curve_key`, and `doc_position`, the number of tokens that precede the document;
    - `start` (the piece's token offset in the document), `length` and `ids` (little-endian unsigned 32-bit integers);
    - `sequence_id`, zero-based in curve order, and the piece's `offset` within that sequence.

    A null or empty text encodes to just `end_id`, and a long text spans as many sequences as needed. Ties in curve key
    are broken by id and then by content, so results are deterministic. Duplicate rows and null ids are packed normally
    and distinguished by `doc_position`. Other columns are ignored, and empty input returns no pieces.
    """
    stored_type = np.min_scalar_type(max(encoder.vocabulary_size - 1, end_id))
    encode = partial(_encode, encoder, end_id, stored_type)
    encoded = with_computed_columns(
        docs.select("doc_id", "text"), encode, ENCODED_SCHEMA, to_utf8_bytes()
    ).drop("text")
    tokens = keep(
        "tokens",
        encoded.withColumns(
            {"row": F.monotonically_increasing_id(), "digest": F.hash("ids")}
        ),
    )

    # Sort only the token counts. The token ids are shuffled once, in the join with their positions.
    order = ["curve_key", "doc_id", "digest", "row"]
    ends = with_running_totals(
        tokens.select(*order, "doc_tokens"), {"end": F.col("doc_tokens")}, order
    ).select("row", "end")
    positioned = tokens.join(ends, "row").select("doc_id", "curve_key", "end", "ids")
    return map_batches(
        positioned,
        partial(_split_into_pieces, sequence_length, stored_type),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into (sequence_id, n_tokens, ids), padding each sequence unless `n_tokens` is a power of two.

    Expects the output of `pack_documents`, which has no nulls in `sequence_id`, `offset`, `length` or `ids`, no ties
    and no duplicates. Other columns are ignored, and empty input returns no sequences.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = F.rpad("ids", F.lit(sequence_length * ID_TYPE.itemsize), padding)
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


def curve_keys(texts: pa.Array) -> np.ndarray:
    """Return the Hilbert key of each UTF-8 text's projected word counts."""
    words = hash_words(texts, lower=True)
    features = (mix64(words.hashes) >> (64 - FEATURE_BITS)).astype(np.int64)
    doc_feature_keys, counts = np.unique(
        words.owners() << FEATURE_BITS | features, return_counts=True
    )
    doc_idx, features = np.divmod(doc_feature_keys, 1 << FEATURE_BITS)
    norms = np.sqrt(np.maximum(np.bincount(doc_idx, counts**2.0, len(texts)), 1))

    # A feature's hash gives one 16-bit weight per dimension. Scaled to unit variance, coordinates are roughly normal.
    weights = (
        mix64(features.astype(np.uint64) + GOLDEN_RATIO_64)
        .view("<i2")
        .reshape(-1, DIMENSIONS)
    )
    sums = np.stack(
        [np.bincount(doc_idx, counts * weight, len(texts)) for weight in weights.T],
        axis=1,
    )
    points = sums * (np.sqrt(3) / 2**15) / norms[:, None]
    uniform = (1 + np.tanh(LOGISTIC_SLOPE * points / 2)) / 2
    return hilbert_keys(uniform * ((1 << CELL_BITS) - 1), CELL_BITS)


def _encode(
    encoder: Encoder, end_id: int, stored_type: np.dtype, texts: pa.Array
) -> Columns:
    ids, offsets = encoder.encode(texts)
    ids = np.insert(ids.astype(stored_type), offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    return {
        "curve_key": curve_keys(texts),
        "doc_tokens": np.diff(offsets),
        "ids": to_binary_array(ids, offsets),
    }


def _split_into_pieces(
    sequence_length: int, stored_type: np.dtype, batch: pa.RecordBatch
) -> Iterator[Columns]:
    data, offsets = flatten_binary(batch["ids"])
    sizes = np.diff(offsets) // stored_type.itemsize
    ends = batch["end"].to_numpy()
    positions = ends - sizes
    n_pieces = (ends - 1) // sequence_length - positions // sequence_length + 1
    doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
    sequence_ids = ranges(positions // sequence_length, n_pieces)
    piece_starts = np.maximum(positions[doc_idx], sequence_ids * sequence_length)
    lengths = (
        np.minimum(ends[doc_idx], (sequence_ids + 1) * sequence_length) - piece_starts
    )
    yield {
        "doc_id": batch["doc_id"].take(doc_idx),
        "doc_tokens": sizes[doc_idx],
        "curve_key": batch["curve_key"].take(doc_idx),
        "doc_position": positions[doc_idx],
        "start": piece_starts - positions[doc_idx],
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": piece_starts % sequence_length,
        "ids": to_binary_array(
            data.view(stored_type).astype(ID_TYPE), lengths_to_offsets(lengths)
        ),
    }
