"""Two interpolated Kneser-Ney models of word pairs, one of ordinary and one of toxic text, with a shared backoff.

Each model takes a discount off every count, and shares out what that frees by the next lower order: from the word
pair to the word's continuation count, which is the number of contexts that it follows; from there to that of its stem;
and last to the continuation counts of both classes together. Those also say which word a stem ends in. They leave room
for unseen words and stems in proportion to how many different ones they hold. Every n-gram keeps both classes' counts.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_binary,
    lengths_to_offsets,
    run_offsets,
    mix64,
)
from macroloom.llm.scratch import broadcast, keep, store
from macroloom.llm.shards import (
    SHARD_BLOCK_SCHEMA,
    KeyValueArrays,
    cogroup_shards,
    pack_shard_blocks,
)
from macroloom.llm.tasks import (
    Columns,
    map_batches,
    text_key,
    temp_column_name,
    to_utf8_bytes,
    with_computed_columns,
)
from macroloom.llm.words import WordHashes, hash_slices, word_spans
from macroloom.operators.clean import union_by_name
from macroloom.operators.skew import join_summary
from macroloom.storage import staging

# Lower-cases A to Z and turns all other ASCII but digits into spaces.
FOLDED_BYTES = np.frombuffer(
    re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)

CLASSES = ("ordinary", "toxic")
ROLES = ("context", "word", "stem")
LIKELIHOODS = ("ordinary_log_likelihood", "toxic_log_likelihood")

# An entry takes 16 bytes, so tasks are sent at most 128 MB. A larger model meets the texts in a shuffle instead.
MAX_BROADCAST_ENTRIES = 1 << 23
SHARD_ENTRIES = 1 << 21

# Tasks sort what is broadcast into pieces of about 4 MB, which are fetched and sent on one at a time.
PIECE_ENTRIES = 1 << 18
ENTRY_BYTES = 16

# Word pairs outweigh their texts. They are shuffled in this many slices, each of which is freed before the next.
SLICES = 3


@dataclass(frozen=True)
class Smoothing:
    """The discounts of the ordinary and the toxic model, the length of a stem, and the `toxic_share`.

    Toxic examples are few, so their counts are trusted less. They are also mostly ordinary words, in whatever mix of
    languages and topics was labelled. So a word of toxic text follows the toxic counts only with the probability
    `toxic_share`, and else the ordinary ones.
    """

    discounts: tuple[float, float] = (0.75, 2.0)
    stem_bytes: int = 5
    toxic_share: float = 0.002


@dataclass(frozen=True)
class LanguageModels:
    """Both models in backoff form: two tables of (key, ordinary, toxic), and the probabilities of an unseen stem.

    `pairs` has each pair's discounted count. The `vocabulary` has under a context's key the share that is freed, and
    under that key's complement the context's total count, if over 1. Under a word's key is its probability without a
    context, and under a stem's that of an unseen word with this stem.
    """

    pairs: DataFrame
    vocabulary: DataFrame
    unseen: tuple[float, float]
    smoothing: Smoothing


def word_pairs(
    texts: DataFrame, key: str, stem_bytes: int, slice_no: int | None = None
) -> DataFrame:
    """Each `text`'s distinct word pairs: its integer column `key`, the hashes of `ROLES`, and their count `n`.

    With a `slice_no`, these are the pairs in that one of the `SLICES`.
    """

    def distinct(batch: pa.RecordBatch) -> Iterator[Columns]:
        owners, keys = _ngrams(batch["text"], stem_bytes, slice_no)
        _, firsts, counts = np.unique(
            mix64(keys["pair"]) + owners.astype(np.uint64), True, return_counts=True
        )
        found = {role: keys[role][firsts].view(np.int64) for role in ROLES}
        yield {key: batch[key].take(owners[firsts]), **found, "n": counts}

    schema = ", ".join(f"{name} long" for name in (key, *ROLES, "n"))
    return map_batches(
        texts.select(F.col(key).cast("long"), to_utf8_bytes().alias("text")),
        distinct,
        schema,
    )


def estimate(pairs: DataFrame, smoothing: Smoothing) -> LanguageModels:
    """The models of a table with one row per pair: the hashes of `ROLES`, and its count in each of the `CLASSES`.

    The models go on reading that table, so it should be a stored one.
    """

    def for_each(value: Callable[[str], Column], prefix: str = "") -> list[Column]:
        return [value(name).alias(prefix + name) for name in CLASSES]

    def discounted(name: str) -> Column:
        return F.greatest(
            F.col(name) - smoothing.discounts[CLASSES.index(name)], F.lit(0.0)
        )

    def entries_of(
        rows: DataFrame, key: Column, value: Callable[[str], Column]
    ) -> DataFrame:
        return rows.select(
            key.alias("key"), *for_each(lambda c: value(c).cast("float"))
        )

    sums = [*for_each(F.sum, "all_"), *for_each(lambda c: F.sum(discounted(c)), "own_")]
    shared = F.col("ordinary") + F.col("toxic")
    pairs = pairs.filter(shared > 0)
    with staging(pairs.sparkSession) as folder:
        contexts = store(folder, "contexts", pairs.groupBy("context").agg(*sums))
        words = store(
            folder,
            "words",
            pairs.groupBy("word", "stem").agg(
                *for_each(lambda c: F.count_if(pairs[c] > 0))
            ),
        )
        stems = store(
            folder,
            "stems",
            words.groupBy("stem").agg(*for_each(F.sum), F.count("*").alias("n_words")),
        )
        in_words, in_stems = (
            rows.agg(F.count("*").alias("types"), *sums).fillna(0).first()
            for rows in (words, stems)
        )
        size = {c: max(in_words[f"all_{c}"], 1) for c in CLASSES}
        word_backoff, stem_backoff = (
            {c: 1 - t[f"own_{c}"] / size[c] for c in CLASSES}
            for t in (in_words, in_stems)
        )
        room = max(in_stems.types, 1)
        shared_size = in_stems.all_ordinary + in_stems.all_toxic + room

        def unit(name: str) -> Column:
            """What backing off gives a word for each of its shared counts."""
            of_stem = (
                discounted(name) / size[name]
                + stem_backoff[name] * shared / shared_size
            )
            return word_backoff[name] * of_stem / (shared + F.col("n_words"))

        stems = stems.select("stem", "n_words", *for_each(unit, "unit_"))
        words = words.join(stems, "stem")
        repeated = contexts.filter(F.greatest("all_ordinary", "all_toxic") > 1)
        parts = [
            entries_of(
                contexts,
                F.col("context"),
                lambda c: 1 - F.col(f"own_{c}") / F.greatest(f"all_{c}", F.lit(1)),
            ),
            entries_of(
                repeated,
                F.bitwise_not("context"),
                lambda c: F.greatest(f"all_{c}", F.lit(1)),
            ),
            entries_of(
                words,
                F.col("word"),
                lambda c: discounted(c) / size[c] + shared * F.col(f"unit_{c}"),
            ),
            entries_of(
                stems, F.col("stem"), lambda c: F.col("n_words") * F.col(f"unit_{c}")
            ),
        ]
        vocabulary = keep("kneser-ney", union_by_name(parts))
    above_discount = entries_of(
        pairs.filter(sum(map(discounted, CLASSES)) > 0), _pair_key_column(), discounted
    )
    unseen = tuple(
        word_backoff[name] * stem_backoff[name] * room / shared_size for name in CLASSES
    )
    return LanguageModels(above_discount, vocabulary, unseen, smoothing)


def with_log_likelihoods(
    docs: DataFrame,
    models: LanguageModels,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Append the `LIKELIHOODS` of each whole `text`, as natural logarithms per word; without words they are 0.

    Models whose pairs fit one shard are broadcast. Of larger ones the vocabulary is, and the pairs are looked up in
    shards. If even the vocabulary is too large, everything is joined. Which way is taken changes no result.
    """
    n_pairs = models.pairs.count()
    n_others = models.vocabulary.count()
    if n_others > max_broadcast_entries:
        return _score_by_join(docs, models)
    if n_pairs > min(SHARD_ENTRIES, max_broadcast_entries - n_others):
        return _score_by_shards(
            docs, models, n_pairs, _broadcast_entries(models.vocabulary, n_others)
        )
    pieces = _broadcast_entries(
        models.vocabulary.union(models.pairs), n_others + n_pairs
    )
    score = partial(_score_by_broadcast, pieces, models.unseen, models.smoothing)
    return with_computed_columns(
        docs,
        score,
        ", ".join(f"{name} double" for name in LIKELIHOODS),
        to_utf8_bytes(),
    )


def _score_by_join(docs: DataFrame, models: LanguageModels) -> DataFrame:
    share = models.smoothing.toxic_share
    tables = {"pair": models.pairs} | dict.fromkeys(
        ("total", *ROLES), models.vocabulary
    )

    def probability(index: int) -> Column:
        pair, total, context, word, stem = (
            F.col(f"{name}_entry")[index].cast("double") for name in tables
        )
        alone = F.coalesce(word, stem, F.lit(models.unseen[index]))
        own = (F.zeroifnull(pair) / F.coalesce(total, F.lit(1.0))).cast("float")
        return own + F.coalesce(context, F.lit(1.0)) * alone

    def terms(texts: DataFrame, slice_no: int) -> DataFrame:
        pairs = word_pairs(texts, "owner", models.smoothing.stem_bytes, slice_no)
        pairs = pairs.withColumns(
            {"pair": _pair_key_column(), "total": F.bitwise_not("context")}
        )
        for name, table in tables.items():
            entries = table.select(
                F.col("key").alias(name), F.array(*CLASSES).alias(f"{name}_entry")
            )
            pairs = join_summary(pairs, entries, name, "left").drop(name)
        both = probability(0), share * probability(1) + (1 - share) * probability(0)
        return pairs.withColumns(
            {name: F.col("n") * F.log(p) for name, p in zip(LIKELIHOODS, both)}
        )

    return _with_mean_likelihoods(docs, terms)


def _score_by_shards(
    docs: DataFrame, models: LanguageModels, n_pairs: int, pieces: list[Broadcast]
) -> DataFrame:
    """A word goes to its pair's shard as two places in the vocabulary: its context's, and its own or its stem's."""
    unseen = models.unseen
    smoothing = models.smoothing
    n_shards = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_pairs / SLICES / SHARD_ENTRIES),
    )

    def pack_entries(batch: pa.RecordBatch) -> Iterator[Columns]:
        keys, values = _entry_arrays(batch)
        yield pack_shard_blocks(mix64(keys) % n_shards, keys, values)

    def pack_words(slice_no: int, batch: pa.RecordBatch) -> Iterator[Columns]:
        owners, keys = _ngrams(batch["text"], smoothing.stem_bytes, slice_no)
        places = np.stack(_lookup_word_indices(_assemble_table(pieces), keys), axis=1)
        yield pack_shard_blocks(
            mix64(keys["pair"]) % n_shards,
            batch["owner"].to_numpy()[owners],
            places + 1,
        )

    def add_up(
        entries: KeyValueArrays, lookups: Iterator[KeyValueArrays]
    ) -> Iterator[Columns]:
        pairs = _table(entries[0], entries[1].view(np.float32))
        vocabulary = _assemble_table(pieces)
        for owners, places in lookups:
            contexts, words = (column - 1 for column in places.view(np.int32).T)
            logs, runs = _log_probabilities(
                pairs, vocabulary, contexts, words, unseen, smoothing
            ), run_offsets(owners)
            sums = {
                name: np.add.reduceat(terms, runs[:-1]) for name, terms in logs.items()
            }
            yield {
                "owner": owners[runs[:-1]].view(np.int64),
                "n": np.diff(runs),
                **sums,
            }

    def terms(texts: DataFrame, slice_no: int) -> DataFrame:
        entries = models.pairs.filter(F.pmod("key", F.lit(SLICES)) == slice_no)
        sides = map_batches(entries, pack_entries, SHARD_BLOCK_SCHEMA), map_batches(
            texts, partial(pack_words, slice_no), SHARD_BLOCK_SCHEMA
        )
        schema = ", ".join(
            ["owner long", "n long", *(f"{name} double" for name in LIKELIHOODS)]
        )
        return cogroup_shards(*sides, n_shards, add_up, schema)

    return _with_mean_likelihoods(docs, terms)


def _with_mean_likelihoods(
    docs: DataFrame, terms: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Append the `LIKELIHOODS`, given each slice's `terms`: their sums over some `n` words of the text `owner`."""
    key = temp_column_name()
    owner = F.xxhash64(text_key())
    texts = docs.select(owner.alias("owner"), to_utf8_bytes().alias("text"))
    sums = [F.sum(name).alias(name) for name in ("n", *LIKELIHOODS)]
    slices = [
        keep("likelihoods", terms(texts, slice_no).groupBy("owner").agg(*sums))
        for slice_no in range(SLICES)
    ]
    by_text = union_by_name(slices).groupBy(F.col("owner").alias(key))
    means = by_text.agg(
        *((F.sum(name) / F.sum("n")).alias(name) for name in LIKELIHOODS)
    )
    scored = (
        docs.drop(*LIKELIHOODS)
        .withColumn(key, owner)
        .join(means, key, "left")
        .drop(key)
    )
    return scored.withColumns({name: F.zeroifnull(name) for name in LIKELIHOODS})


def _score_by_broadcast(
    pieces: list[Broadcast],
    unseen: tuple[float, float],
    smoothing: Smoothing,
    texts: pa.Array,
) -> Columns:
    owners, keys = _ngrams(texts, smoothing.stem_bytes)
    table = _assemble_table(pieces)
    logs = _log_probabilities(
        table, table, *_lookup_word_indices(table, keys), unseen, smoothing
    )
    n_words = np.maximum(np.bincount(owners, minlength=len(texts)), 1)
    return {
        name: np.bincount(owners, terms, len(texts)) / n_words
        for name, terms in logs.items()
    }


def _lookup_word_indices(
    vocabulary: dict, keys: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The `_places` of each word's context, and of the word itself or else its stem."""
    contexts, words = (
        _lookup_indices(vocabulary, keys[role]) for role in ("context", "word")
    )
    unknown = np.flatnonzero(words < 0)
    words[unknown] = _lookup_indices(vocabulary, keys["stem"][unknown])
    return contexts, words


def _log_probabilities(
    pairs: dict,
    vocabulary: dict,
    contexts: np.ndarray,
    words: np.ndarray,
    unseen: tuple,
    smoothing: Smoothing,
) -> dict[str, np.ndarray]:
    """Each word's terms of the `LIKELIHOODS`, given its `_word_places`."""
    context_keys, word_keys = (
        vocabulary["keys"].take(places) for places in (contexts, words)
    )
    # An unseen context or word is in no pair. The key that it gets from place -1 could lead to another kind of entry.
    found = np.where(
        (contexts < 0) | (words < 0),
        -1,
        _lookup_indices(pairs, _pair_keys(context_keys, word_keys)),
    )
    own = _values_at(pairs, found, 0.0) / _values_at(
        vocabulary, _lookup_indices(vocabulary, ~context_keys), 1.0
    )
    backed_off = _values_at(vocabulary, contexts, 1.0) * _values_at(
        vocabulary, words, unseen
    )
    ordinary, toxic = (own.astype(np.float32) + backed_off).T
    toxic = smoothing.toxic_share * toxic + (1 - smoothing.toxic_share) * ordinary
    return dict(zip(LIKELIHOODS, (np.log(ordinary), np.log(toxic))))


def _broadcast_entries(entries: DataFrame, n_entries: int) -> list[Broadcast]:
    """The entries as sorted pieces, in the order of their keys. Hashes are even, so equal ranges make equal pieces."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.uint64), np.empty((0, len(CLASSES)), np.float32)
        piece = _table(*map(np.concatenate, zip(nothing, *map(_entry_arrays, batches))))
        # Sorted keys are laid out byte by byte, so that their high bytes compress.
        data = (
            piece["keys"][:-1].view(np.uint8).reshape(-1, 8).T.tobytes()
            + piece["values"].tobytes()
        )
        yield pa.record_batch(
            {"data": [pa.compress(data, "zstd", asbytes=True)], "size": [len(data)]}
        )

    n_pieces = max(math.ceil(n_entries / PIECE_ENTRIES), 1)
    piece_no = F.shiftright(F.shiftrightunsigned("key", 32) * n_pieces, 32).cast("int")
    packed = entries.repartitionById(n_pieces, piece_no).mapInArrow(
        pack, "data binary, size long"
    )
    return [
        broadcast(entries.sparkSession, piece.asDict())
        for piece in packed.toLocalIterator()
    ]


def _assemble_table(pieces: list[Broadcast]) -> dict:
    """The `_table` of broadcast pieces. A worker keeps them between tasks, so the table takes their place."""

    def unpacked(piece: dict) -> tuple[np.ndarray, np.ndarray]:
        data = pa.decompress(piece.pop("data"), piece["size"], "zstd", asbytes=True)
        keys, values = np.split(np.frombuffer(data, np.uint8), 2)
        return keys.reshape(8, -1).T.ravel().view(np.uint64), values.view(
            np.float32
        ).reshape(-1, len(CLASSES))

    first = pieces[0].value if pieces else {}
    if "table" not in first:
        offsets = lengths_to_offsets(
            [piece.value["size"] // ENTRY_BYTES for piece in pieces]
        )
        keys = np.full(offsets[-1] + 1, ~np.uint64(0))
        values = np.empty((offsets[-1], len(CLASSES)), np.float32)
        for piece, start, end in zip(pieces, offsets, offsets[1:]):
            keys[start:end], values[start:end] = unpacked(piece.value)
        first["table"] = {"keys": keys, "values": values}
    return first["table"]


def _entry_arrays(entries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return entries["key"].to_numpy().view(np.uint64), np.stack(
        [entries[name].to_numpy() for name in CLASSES], axis=1
    )


def _table(keys: np.ndarray, values: np.ndarray) -> dict:
    order = np.argsort(keys)
    return {
        "keys": np.append(keys[order], ~np.uint64(0)),
        "values": values.take(order, axis=0),
    }


def _values_at(table: dict, places: np.ndarray, otherwise: tuple | float) -> np.ndarray:
    """The values at some `_places`."""
    if not len(table["values"]):
        return np.full((len(places), len(CLASSES)), otherwise, np.float64)
    values = table["values"].take(places, axis=0).astype(np.float64)
    values[np.flatnonzero(places < 0)] = otherwise
    return values


def _lookup_indices(table: dict, keys: np.ndarray) -> np.ndarray:
    """Where each key is, or -1. Hashes are even, so a key's first bits lead to within a few places of it."""
    known = table["keys"]
    shift = np.uint64(64 - len(known).bit_length())
    # A worker keeps a broadcast value between tasks, and with it this directory.
    if "firsts" not in table:
        table["firsts"] = np.cumsum(
            np.bincount((known >> shift).view(np.int64) + 1), dtype=np.int32
        )
    slots = table["firsts"].take((keys >> shift).view(np.int64))
    short = np.flatnonzero(known.take(slots) < keys)
    while len(short):
        slots[short] = further = slots.take(short) + 1
        short = short.compress(known.take(further) < keys.take(short))
    return np.where(
        (known.take(slots) == keys) & (slots < len(table["values"])), slots, -1
    )


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (contexts << 1) ^ words


def _pair_key_column() -> Column:
    """The same keys as `_pair_keys`."""
    return F.shiftleft("context", 1).bitwiseXOR(F.col("word"))


def _ngrams(
    texts: pa.Array, stem_bytes: int, slice_no: int | None = None
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """For all words, or those whose pair is in one slice: the text's index, and the hashes of the `pair` and `ROLES`.

    The hashes of one word in different roles differ.
    """
    data, offsets = flatten_binary(texts)
    folded = FOLDED_BYTES.take(data)
    starts, lengths = word_spans(folded, offsets)
    words = WordHashes(
        hash_slices(folded, starts, lengths), np.searchsorted(starts, offsets)
    )
    contexts = np.roll(words.hashes, 1) + 1
    contexts[words.offsets[:-1][words.counts() > 0]] = GOLDEN_RATIO_64
    pairs = _pair_keys(contexts, words.hashes)
    chosen = (
        slice(None)
        if slice_no is None
        else np.flatnonzero(pairs.view(np.int64) % SLICES == slice_no)
    )
    stems = (
        hash_slices(folded, starts[chosen], np.minimum(lengths[chosen], stem_bytes)) + 2
    )
    roles = dict(zip(ROLES, (contexts[chosen], words.hashes[chosen], stems)))
    return words.owners()[chosen], {"pair": pairs[chosen], **roles}
