"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only DataFrame functions.

A rolling hash is computed over the k-grams of a text's tokens. In each sliding window of hashes, the minimum is
selected (the rightmost on ties) and stored with its position as a "pick". Selection depends only on the window, so two
texts that share a passage spanning a full window share a pick at the same offset within that passage.

A fingerprint is an `array<struct<position: int, hash: bigint>>` sorted by position, a zero-based token index.
Each row is processed independently, so fingerprinting needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.functions import ColumnLike, as_column, let
from macroloom.operators.skew import join_summary

# Thai, Lao, and the Chinese and Japanese scripts, which put no spaces between words.
UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"

# Tokenization patterns. Word tokens make a fingerprint independent of spacing and line wrapping.
WORD_TOKEN_PATTERN = (
    rf"[^\x20\x09-\x0D{UNSPACED_SCRIPT_RANGES}]++|[{UNSPACED_SCRIPT_RANGES}]"
)
CODE_POINT_PATTERN = r"(?s:.)"

# A sort key packs a 50-bit hash with its offset in the block, inverted in the low bits so the rightmost wins ties.
OFFSET_BITS = 13
OFFSET_MASK = (1 << OFFSET_BITS) - 1

# K-grams per rolling hash chunk. Spark copies the accumulator array at every step, so chunking limits that cost.
STRIP = 12


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: select one hash per `window` consecutive k-grams of `gram` tokens each.

    Matches shorter than `gram` tokens are treated as noise. About 2 / (window + 1) of all k-grams are kept.
    `symbol` is the regex for one token. Token hashes are processed in overlapping blocks with a stride of `block`,
    which bounds the size of all other intermediate arrays without affecting the result.
    """

    gram: int = 5
    window: int = 4
    symbol: str = WORD_TOKEN_PATTERN
    block: int = 4096

    def __post_init__(self) -> None:
        if not 0 < self.gram < 64:
            raise ValueError("gram must be from 1 to 63")
        if min(self.window, self.block) < 1 or self.window + self.block > OFFSET_MASK:
            raise ValueError(
                f"window and block must be positive, and together at most {OFFSET_MASK}"
            )

    @property
    def guarantee(self) -> int:
        """The guarantee threshold: the minimum match length, in tokens, that always produces a shared pick."""
        return self.gram + self.window - 1

    def fingerprint(self, text: ColumnLike) -> Column:
        """Compute the fingerprint of a text of any length.

        A text that is null or has no tokens gets an empty fingerprint. A text with fewer than `gram` tokens is
        treated as a single k-gram, and one with fewer than `window` k-grams as a single window.
        """
        tokens = F.regexp_extract_all(
            F.coalesce(as_column(text), F.lit("")), F.lit(self.symbol), 0
        )
        return let(
            let(F.transform(tokens, lambda token: F.xxhash64(token)), self._picks),
            _deduplicate_picks,
        )

    def _picks(self, token_hashes: Column) -> Column:
        """Select picks block by block. Blocks overlap so that each fully contains the windows that start in it."""
        last_start = F.greatest(F.size(token_hashes) - self.guarantee, F.lit(0))
        length = self.block + self.guarantee - 1
        starts = F.filter(
            F.sequence(F.lit(0), last_start, F.lit(self.block)),
            lambda i: i < F.size(token_hashes),
        )
        return F.flatten(
            F.transform(
                starts,
                lambda i: self._block_picks(F.slice(token_hashes, i + 1, length), i),
            )
        )

    def _block_picks(self, token_hashes: Column, block_start: Column) -> Column:
        def pack_key(gram_hash: Column, offset: Column) -> Column:
            return F.shiftrightunsigned(gram_hash, 1).bitwiseOR(OFFSET_MASK) - offset

        def unpack_key(key: Column) -> Column:
            position = block_start + (OFFSET_MASK - key.bitwiseAND(OFFSET_MASK)).cast(
                "int"
            )
            return F.struct(
                position.alias("position"), F.shiftright(key, OFFSET_BITS).alias("hash")
            )

        keys = F.transform(let(token_hashes, self._rolling_hashes), pack_key)
        return F.transform(let(keys, self._window_minima), unpack_key)

    def _rolling_hashes(self, token_hashes: Column) -> Column:
        """Compute each k-gram's cyclic polynomial hash from the previous hash and the incoming and outgoing tokens."""
        num_grams = F.greatest(F.size(token_hashes) - self.gram + 1, F.lit(1))

        def update_hash(prev_hash: Column, value: Column) -> Column:
            return _rotate_left(prev_hash, 1).bitwiseXOR(value)

        def hash_chunk(start: Column) -> Column:
            def compute_delta(incoming_hash: Column, offset: Column) -> Column:
                return incoming_hash.bitwiseXOR(
                    _rotate_left(F.element_at(token_hashes, start + offset), self.gram)
                )

            initial_hash = F.aggregate(
                F.slice(token_hashes, start, self.gram),
                F.lit(0).cast("long"),
                update_hash,
            )
            return F.aggregate(
                F.transform(
                    F.slice(token_hashes, start + self.gram, STRIP - 1), compute_delta
                ),
                F.array(initial_hash),
                lambda acc, delta: F.concat(
                    acc, F.array(update_hash(F.element_at(acc, -1), delta))
                ),
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(1), num_grams, F.lit(STRIP)), hash_chunk)
        )

    def _window_minima(self, keys: Column) -> Column:
        """Return distinct window minima by merging adjacent or overlapping spans, doubling up to the window size."""
        minima, span = keys, 1
        while span < self.window:
            step = min(span, self.window - span)
            minima = _min_with_offset(minima, step)
            span = span + step
        return F.array_distinct(
            F.slice(minima, 1, F.greatest(F.size(keys) - self.window + 1, F.lit(1)))
        )


def add_fingerprints(
    docs: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of `text_col` as `output_col`, replacing any existing column of that name.

    Rows are processed independently: identical texts get identical fingerprints, regardless of duplicate rows or nulls
    in other columns. A null or empty text gets an empty fingerprint, and an empty DataFrame stays empty.
    """
    return docs.withColumn(output_col, config.fingerprint(text_col))


def jaccard_similarity(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' distinct hashes, or 1 if both are empty."""
    hashes_a = as_column(left)["hash"]
    hashes_b = as_column(right)["hash"]
    score = F.try_divide(
        F.size(F.array_intersect(hashes_a, hashes_b)),
        F.size(F.array_union(hashes_a, hashes_b)),
    )
    return F.coalesce(score, F.lit(1.0))


def format_fingerprint(fingerprint: ColumnLike) -> Column:
    """Format a fingerprint as `position:HASH position:HASH ...`, with hexadecimal hashes."""
    return F.array_join(
        F.transform(
            fingerprint, lambda pick: F.concat_ws(":", pick.position, F.hex(pick.hash))
        ),
        " ",
    )


def find_matches(docs: DataFrame, probes: DataFrame) -> DataFrame:
    """Join documents to probe texts on shared hashes, returning (doc_id, probe_id, hash, positions, probe_positions).

    `docs` needs `doc_id` and `probes` needs `probe_id`, each with a `fingerprint` from the same `WinnowingConfig`.
    Every shared passage of at least `guarantee` tokens produces a row with positions on both sides. A repeated hash
    produces one row per document-probe pair, with positions in ascending order. Rows with the same ID, including null,
    are treated as one text; other columns are ignored.
    """

    def collect_positions(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        grouped_picks = df.select(id_col, F.inline("fingerprint")).groupBy(
            id_col, "hash"
        )
        return grouped_picks.agg(
            F.sort_array(F.collect_set("position")).alias(output_col)
        )

    matches = join_summary(
        collect_positions(docs, "doc_id", "positions"),
        collect_positions(probes, "probe_id", "probe_positions"),
        "hash",
    )
    return matches.select("doc_id", "probe_id", "hash", "positions", "probe_positions")


def _rotate_left(value: Column, num_bits: int) -> Column:
    return F.shiftleft(value, num_bits).bitwiseOR(
        F.shiftrightunsigned(value, 64 - num_bits)
    )


def _min_with_offset(values: Column, offset: int) -> Column:
    return let(
        values,
        lambda arr: F.zip_with(
            arr, F.slice(arr, offset + 1, F.size(arr)), lambda a, b: F.least(a, b)
        ),
    )


def _deduplicate_picks(picks: Column) -> Column:
    """Drop consecutive duplicates: a block's last window and the next block's first may select the same k-gram."""
    return F.filter(
        picks,
        lambda pick, index: ~pick.position.eqNullSafe(F.get(picks, index - 1).position),
    )
