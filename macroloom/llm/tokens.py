"""Byte-level BPE tokenization with a per-worker cache of the token ids of each distinct word.

The tokenizer never merges across word boundaries, so a text's ids are the concatenation of its words' ids.
Cache lookups are many times faster than encoding every text, and give the same ids.
"""

import os
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from macroloom.llm.arrays import to_binary_array, flatten_binary, lengths_to_offsets
from macroloom.llm.words import is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Per-worker memory budget for the word cache, and Python's overhead per cache entry.
CACHE_BYTES = 96 << 20
ENTRY_BYTES = 120


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes text using a `tokenizers` JSON file that is read on the driver and broadcast to the workers.

    The broadcast size is proportional to the vocabulary. With `special_as_text`, special token strings are encoded as
    ordinary text, so their ids never appear in the output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        special_as_text: bool = False,
    ) -> None:
        definition = Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        splitter = tokenizer.pre_tokenizer
        is_supported = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        if not is_supported or tokenizer.normalizer is not None:
            raise ValueError(
                "a byte-level tokenizer without normaliser or prefix space is needed"
            )
        for token in tokenizer.get_added_tokens_decoder().values():
            if (
                token.lstrip
                or token.rstrip
                or len(_word_ends(*flatten_binary(pa.array([token.content])))) > 2
            ):
                raise ValueError(
                    f"the added token {token.content!r} can span several words"
                )
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._special_as_text = special_as_text
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets for a batch of UTF-8 texts, without adding special tokens."""
        # Workers reuse broadcast values, so a cache stored in one persists across tasks.
        state = self._shared.value
        if "cache" not in state:
            state["cache"] = _WordCache(state["definition"], self._special_as_text)
        data, offsets = flatten_binary(texts)
        boundaries = _word_ends(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            state["cache"].lookup(words.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        id_bytes, word_offsets = flatten_binary(encoded.take(words.indices))
        return (
            id_bytes.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )


def _word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions where the tokenizer always splits, regardless of context, plus the text boundaries."""
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    ends_non_space = (data > 0x20) & (data < 0x7F)
    # No whitespace character starts with one of these UTF-8 lead bytes.
    ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_non_space[2:] |= (data[:-2] == 0xE0) | (
        (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    )
    is_punctuation = (data >= ord("!")) & (data <= ord("/"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_non_space[:-1] & is_space(data[1:])) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class _WordCache:
    """Caches packed token ids by word. When full, evicts the newest half, since frequent words are seen early."""

    def __init__(self, definition: str, special_as_text: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token) for token in tokens])
        self._ids: dict[bytes, bytes] = {}
        self._size = 0

    def lookup(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids for a list of distinct words, encoding any cache misses."""
        while self._size > CACHE_BYTES:
            self._ids = dict(islice(self._ids.items(), len(self._ids) // 2))
            self._size = _entry_bytes(self._ids)
        cached_ids = list(map(self._ids.get, words))
        new_entries = self._encode(
            [word for word, ids in zip(words, cached_ids) if ids is None]
        )
        self._ids |= new_entries
        self._size += _entry_bytes(new_entries)
        return [ids or new_entries[word] for word, ids in zip(words, cached_ids)]

    def _encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode the words in one call, then split the ids by word using each token's byte length."""
        texts = [word.decode(errors="replace") for word in words]
        chunks = [texts[i : i + 256] for i in range(0, len(texts), 256)]
        encodings = self._tokenizer.encode_batch_fast(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(
            [token for encoding in encodings for token in encoding.ids], ID_TYPE
        )
        word_offsets = lengths_to_offsets([len(text.encode()) for text in texts])
        bounds = (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets)
            * ID_TYPE.itemsize
        ).tolist()
        packed = ids.tobytes()
        return {
            word: packed[start:end]
            for word, start, end in zip(words, bounds, bounds[1:])
        }


def _entry_bytes(entries: dict[bytes, bytes]) -> int:
    return (
        ENTRY_BYTES * len(entries)
        + sum(map(len, entries))
        + sum(map(len, entries.values()))
    )
