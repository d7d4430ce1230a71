"""Align the output of two tokenizers on the same text, using whitespace anchors.

Tokenizer A is a byte-level BPE and B is a SentencePiece model. B prepends a space to the text, so A's input gets the
same prefix. Both encode the full text, and the token bytes are validated against it. An *anchor* is a byte offset where
both start a token with a leading space. No token spans an anchor, so the *window* between two anchors can be aligned
from its token ids alone. Windows are about one word long and repeat often, so each worker caches their alignments.
"""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from macroloom.llm.arrays import to_binary_array, flatten_binary, lengths_to_offsets
from macroloom.llm.tasks import Columns, to_utf8_bytes, with_computed_columns
from macroloom.llm.tokens import Encoder, default_tokenizer_path

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

LINKS_TYPE = "array<struct<a: int, b: int, n: int>>"
ALIGNMENT_SCHEMA = f"n_a long, n_b long, n_groups long, n_links long, groups string, links {LINKS_TYPE}"

# For counting, each link is packed into one integer: text index, A id and B id.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1

# Per-worker memory budget for cached window alignments.
MAX_CACHE_BYTES = 24 << 20


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts, with per-text offsets."""

    ids: np.ndarray
    offsets: np.ndarray

    def spell(self, vocabulary: pa.Array) -> pa.Array:
        """Decode each text by concatenating the bytes of its tokens."""
        data, token_offsets = flatten_binary(vocabulary.take(self.ids))
        return to_binary_array(data, token_offsets[self.offsets])

    def only(self, mask: np.ndarray) -> "Tokens":
        """Keep the tokens of the texts selected by `mask`. Other texts stay in the batch with no tokens."""
        counts = np.diff(self.offsets)
        return Tokens(
            self.ids[np.repeat(mask, counts)], lengths_to_offsets(counts * mask)
        )


class TokenizerPair:
    """A byte-level `tokenizers` file (A) and a SentencePiece model (B), loaded from TOKENIZER_DIR by default.

    Both are read on the driver and broadcast to tasks. The broadcast size scales with the vocabularies.
    """

    def __init__(
        self,
        spark: SparkSession,
        byte_bpe_path: str | None = None,
        piece_path: str | None = None,
    ) -> None:
        byte_bpe_path = byte_bpe_path or default_tokenizer_path()
        model = Path(
            piece_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
        ).read_bytes()
        vocabularies = _byte_level_vocabulary(byte_bpe_path), _piece_vocabulary(model)
        if max(map(len, vocabularies)) > ID_MASK:
            raise ValueError(f"a vocabulary may have at most {ID_MASK} entries")
        self._encoder = Encoder(spark, byte_bpe_path, special_as_text=True)
        self._shared = spark.sparkContext.broadcast(
            {"model": model, "vocabularies": vocabularies}
        )

    def align(self, texts: pa.Array) -> Columns:
        """Compute the `align_tokens` output columns for a batch of UTF-8 texts."""
        # Workers reuse broadcast values across tasks, so the alignment cache stored here is reused too.
        state = self._shared.value
        if "memo" not in state:
            state["pieces"] = SentencePieceProcessor(model_proto=state["model"])
            state["memo"] = WindowAlignmentCache(*state["vocabularies"])
        a_vocabulary, b_vocabulary = state["vocabularies"]

        prefixed = pc.binary_replace_slice(texts, 0, 0, b" ")
        a = Tokens(*self._encoder.encode(prefixed))
        b = _encode_pieces(state["pieces"], texts)
        is_lossless = pc.and_(
            pc.equal(a.spell(a_vocabulary), prefixed),
            pc.equal(b.spell(b_vocabulary), prefixed),
        )
        is_valid = pc.and_(
            is_lossless, pc.greater(pc.binary_length(texts), 0)
        ).to_numpy(False)
        return state["memo"].align(a.only(is_valid), b.only(is_valid))


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Append columns describing the alignment of the two tokenizations of each `text`, without a shuffle.

    `n_a` and `n_b` are the token counts. Shared token boundaries split the tokens into `n_groups` groups, and `groups`
    lists their ids in order, e.g. `a1,a2|b1;a3|b2,b3`. A link is an A token and a B token whose byte ranges overlap.
    `links` holds the distinct linked id pairs (a, b), ascending, each with its link count `n`; `n_links` is their sum.

    Special token names are treated as plain text. A text that is null, empty or fails to round-trip through either
    tokenizer gets zero counts, an empty `groups` and no `links`. Long texts are not truncated. Rows are aligned
    independently, so duplicate rows and nulls in other columns have no effect, and empty input gives empty output.
    Existing columns with these names are overwritten.
    """
    return with_computed_columns(
        docs, tokenizers.align, ALIGNMENT_SCHEMA, to_utf8_bytes()
    )


class WindowAlignmentCache:
    """A cache of window alignments, keyed by id tuple: the A ids, then the B ids offset by A's vocabulary size.

    When full, it evicts the newer half of its entries, since frequent windows tend to be seen first.
    """

    def __init__(
        self,
        a_vocabulary: pa.Array,
        b_vocabulary: pa.Array,
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        entries = pa.concat_arrays([a_vocabulary, b_vocabulary])
        self._first_b = len(a_vocabulary)
        self._max_bytes = max_bytes
        self._lengths = pc.binary_length(entries).to_numpy()
        self._is_marked = pc.starts_with(entries, " ").to_numpy(False)
        # Preformat each id with both delimiters: one for within its side of a group, and one for the end of that side.
        sides = (len(a_vocabulary), ",|"), (len(b_vocabulary), ",;")
        self._names = pa.array(
            [
                f"{token}{sep}"
                for size, seps in sides
                for token in range(size)
                for sep in seps
            ]
        )
        self._known = self._merge(pa.array([], pa.binary()))

    def align(self, a: Tokens, b: Tokens) -> Columns:
        """Build each text's alignment from its window alignments. Both sides must decode to the same bytes."""
        windows, window_offsets = self._windows(a, b)
        alignments = self._lookup(windows)

        def concat_by_text(name: str) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = flatten_binary(alignments[name])
            return data, offsets[window_offsets]

        link_bytes, link_offsets = concat_by_text("links")
        n_links = np.diff(link_offsets) // 8
        return {
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": np.diff(
                lengths_to_offsets(alignments["n_groups"].to_numpy())[window_offsets]
            ),
            "n_links": n_links,
            "groups": pc.ascii_rtrim(
                to_binary_array(*concat_by_text("groups")).cast(pa.string()), ";"
            ),
            "links": _count_distinct_links(link_bytes.view(np.int64), n_links),
        }

    def _windows(self, a: Tokens, b: Tokens) -> tuple[pa.Array, np.ndarray]:
        """Return each window's id tuple as bytes, along with per-text window offsets."""
        a_ids, b_ids = a.ids, b.ids + self._first_b
        a_starts = lengths_to_offsets(self._lengths[a_ids])
        b_starts = lengths_to_offsets(self._lengths[b_ids])
        anchor_votes = np.zeros(a_starts[-1] + 1, np.uint8)
        anchor_votes[a_starts[:-1][self._is_marked[a_ids]]] += 1
        anchor_votes[b_starts[:-1][self._is_marked[b_ids]]] += 1
        anchor_votes[a_starts[a.offsets]] = 2
        a_splits = np.flatnonzero(anchor_votes[a_starts] == 2)
        b_splits = np.flatnonzero(anchor_votes[b_starts] == 2)
        window_tokens = _interleave_tokens(
            Tokens(a_ids, a_splits), Tokens(b_ids, b_splits)
        )
        return to_binary_array(*window_tokens), np.searchsorted(a_splits, a.offsets)

    def _lookup(self, windows: pa.Array) -> pa.RecordBatch:
        """Return one `_merge` row per window, computing only the distinct cache misses."""
        while len(self._known) and self._known.nbytes > self._max_bytes:
            self._known = self._known.slice(0, len(self._known) // 2)
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known["window"], windows]).dictionary_encode()
        self._known = pa.concat_batches(
            [self._known, self._merge(encoded.dictionary[n_cached:])]
        )
        return self._known.drop_columns("window").take(encoded.indices[n_cached:])

    def _merge(self, windows: pa.Array) -> pa.RecordBatch:
        """Align windows by merging A and B token boundaries. Each boundary ends a link; a shared one ends a group."""
        data, offsets = flatten_binary(windows)
        ids = data.view(np.uint32)
        id_offsets = offsets // 4
        is_a = ids < self._first_b
        a_ids, b_ids = ids[is_a], ids[~is_a]
        a_starts = lengths_to_offsets(self._lengths[a_ids])
        b_starts = lengths_to_offsets(self._lengths[b_ids])
        is_a_start, is_b_start = np.zeros((2, a_starts[-1] + 1), bool)
        is_a_start[a_starts] = is_b_start[b_starts] = True

        boundaries = np.flatnonzero(is_a_start | is_b_start)
        a_indices = np.cumsum(is_a_start[boundaries[:-1]]) - 1
        b_indices = np.cumsum(is_b_start[boundaries[:-1]]) - 1
        links = (
            a_ids[a_indices].astype(np.int64) << ID_BITS
            | b_ids[b_indices] - self._first_b
        )

        a_splits = np.flatnonzero(is_b_start[a_starts])
        b_splits = np.flatnonzero(is_a_start[b_starts])
        grouped_ids = _interleave_tokens(
            Tokens(a_ids, a_splits), Tokens(b_ids, b_splits)
        ).ids
        is_side_end = np.diff(grouped_ids < self._first_b, append=True)
        text, name_offsets = flatten_binary(
            self._names.take(2 * grouped_ids + is_side_end)
        )
        a_offsets = lengths_to_offsets(is_a)[id_offsets]
        return pa.record_batch(
            {
                "window": windows,
                "groups": to_binary_array(text, name_offsets[id_offsets]),
                "links": to_binary_array(
                    links, np.searchsorted(boundaries, a_starts[a_offsets])
                ),
                "n_groups": np.diff(np.searchsorted(a_splits, a_offsets)),
            }
        )


def _interleave_tokens(a: Tokens, b: Tokens) -> Tokens:
    """Concatenate each segment of `a` with the corresponding segment of `b`."""
    ids = np.empty(len(a.ids) + len(b.ids), np.uint32)
    ids[np.arange(len(a.ids)) + np.repeat(b.offsets[:-1], np.diff(a.offsets))] = a.ids
    ids[np.arange(len(b.ids)) + np.repeat(a.offsets[1:], np.diff(b.offsets))] = b.ids
    return Tokens(ids, a.offsets + b.offsets)


def _count_distinct_links(links: np.ndarray, n_links: np.ndarray) -> pa.Array:
    """Return each text's distinct links and their counts as (a, b, n)."""
    text_base_keys = np.arange(len(n_links) + 1) << 2 * ID_BITS
    keys, counts = np.unique(
        links + np.repeat(text_base_keys[:-1], n_links), return_counts=True
    )
    fields = [
        field.astype(np.int32)
        for field in (keys >> ID_BITS & ID_MASK, keys & ID_MASK, counts)
    ]
    return pa.ListArray.from_arrays(
        np.searchsorted(keys, text_base_keys), pa.StructArray.from_arrays(fields, "abn")
    )


def _encode_pieces(sp: SentencePieceProcessor, texts: pa.Array) -> Tokens:
    encoded = [
        np.array(sp.encode(text.decode(errors="replace")), np.uint32)
        for text in texts.to_numpy(False)
    ]
    return Tokens(
        np.concatenate([np.zeros(0, np.uint32), *encoded]),
        lengths_to_offsets([len(ids) for ids in encoded]),
    )


def _byte_level_vocabulary(path: str) -> pa.Array:
    """Return each id's bytes. Byte-level BPE maps visible bytes to themselves and the rest, in order, to U+0100 up."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    codepoint_to_byte = {
        0x100 + index: byte for index, byte in enumerate(escaped_bytes)
    }
    tokenizer = Tokenizer.from_file(path)
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return pa.array(
        [t.translate(codepoint_to_byte).encode("latin-1", "replace") for t in tokens],
        pa.large_binary(),
    )


def _piece_vocabulary(model: bytes) -> pa.Array:
    """Return each id's bytes, decoding `SPACE_MARKER` as a space and `<0xHH>` as the byte HH."""
    sp = SentencePieceProcessor(model_proto=model)

    def id_to_bytes(token_id: int) -> bytes:
        piece = sp.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if sp.is_byte(token_id)
            else piece.replace(SPACE_MARKER, " ").encode()
        )

    return pa.array(map(id_to_bytes, range(len(sp))), pa.large_binary())
