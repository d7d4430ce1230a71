"""Group the spelling variants in a vocabulary using an index keyed by pairs of trie nodes.

A forward trie assigns an id to every prefix, and a reversed trie to every suffix. Each word is indexed by the
(prefix node, suffix node) key around every possible *deletion* and *insertion* of one code point. Two words share a
key if and only if their edit distance is 1, so candidates need no verification.

A key has at most one word per letter of the alphabet, plus one without the letter. Each word reads per-key aggregates,
so word pairs are never materialised.
"""

import string
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroloom.llm.scratch import keep, store
from macroloom.llm.tries import assign_node_ids
from macroloom.storage import Folder, staging

# Runs of ASCII and Latin-1 letters.
WORD_PATTERN = r"[A-Za-z\xC0-\xFF]+"


def extract_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return (doc_id, word) for every match in each text, with A-Z lower-cased. Null or empty texts yield no rows."""
    words = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word"),
    )
    return words.withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def count_vocabulary(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return (word, n) for words with at least `min_length` code points and `min_count` rows, including duplicates."""
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return word_counts.filter(
        (F.length("word") >= min_length) & (F.col("n") >= min_count)
    )


def group_variants(vocabulary: DataFrame, min_ratio: float = 2) -> DataFrame:
    """Return `word`, `form`, `root`, `n`, `n_near` and `form_n` for each word in a (word, n) table.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near` is a word's
    neighbour count. `form` is its most frequent neighbour (ties go to the first in code point order) and `form_n` is
    that neighbour's count. Both are null unless `form_n` is at least `min_ratio` times the word's own `n`. `root` is
    the word reached by following `form` transitively.

    Counts of duplicate words are summed. Rows with a null word or without a positive `n` are ignored, as are other
    columns. The empty string is a neighbour of every single letter, and the cost per word is linear in its length.
    Empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    word_counts = (
        vocabulary.filter(F.isnotnull("word") & (F.col("n") > 0))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    with staging(vocabulary.sparkSession) as folder:
        words = store(folder, "words", word_counts)
        forward = store(
            folder, "forward", assign_node_ids(words, F.col("word"), "prefixes", "id")
        )
        bidirectional = assign_node_ids(
            forward, F.reverse("word"), "suffixes", "reversed_id"
        )
        stats = store(
            folder,
            "near",
            _summarise_neighbours(_build_edit_index(bidirectional), min_ratio),
        )
        roots = _resolve_roots(
            stats.filter(F.isnotnull("form_id")).select(
                "id", F.col("form_id").alias("root_id")
            ),
            folder,
        )

        def word_lookup(role: str) -> DataFrame:
            return forward.select(
                F.col("id").alias(f"{role}_id"), F.col("word").alias(role)
            )

        variants = (
            stats.join(roots, "id")
            .join(word_lookup("form"), "form_id")
            .join(word_lookup("root"), "root_id")
        )
        enriched = forward.join(stats.select("id", "n_near"), "id", "left").join(
            variants.drop("n_near"), "id", "left"
        )
        root = F.coalesce("root", "word").alias("root")
        n_near = F.zeroifnull("n_near").alias("n_near")
        return keep(
            "spelling-variants",
            enriched.select("word", "form", root, "n", n_near, "form_n"),
        )


def _build_edit_index(words: DataFrame) -> DataFrame:
    """Return (id, n, prefix, suffix, skips, opens_run) for every deletion and insertion position in each word.

    Deleting any letter of a run such as "ll" gives the same shorter word, so only the `opens_run` entry counts it.
    """
    letters = F.col("letters")
    length = F.size("prefixes") - 1

    def build_entry(
        prefix: Column, suffix_len: Column, skips: bool, opens_run: Column
    ) -> Column:
        fields = {
            "prefix": prefix,
            "suffix": F.col("suffixes")[suffix_len],
            "skips": F.lit(skips),
            "opens_run": opens_run,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def deletion_entry(prefix: Column, pos: Column) -> Column:
        return build_entry(
            prefix,
            length - pos - 1,
            True,
            ~letters[pos].eqNullSafe(F.get(letters, pos - 1)),
        )

    def insertion_entry(prefix: Column, pos: Column) -> Column:
        return build_entry(prefix, length - pos, False, F.lit(False))

    entries = F.concat(
        F.transform(F.slice("prefixes", 1, length), deletion_entry),
        F.transform("prefixes", insertion_entry),
    )
    return words.withColumn("letters", F.split("word", "")).select(
        "id", "n", F.inline(entries)
    )


def _summarise_neighbours(entries: DataFrame, min_ratio: float) -> DataFrame:
    """Return (id, n_near, form_id, form_n) for each word with at least one neighbour.

    A word need not be excluded from its own candidates: if it is the most frequent under all its keys, it has no form.
    """
    key_window = Window.partitionBy("prefix", "suffix")
    matches = entries.withColumns(
        {
            "n_longer": F.count_if("skips").over(key_window),
            "n_shorter": F.count_if(~F.col("skips")).over(key_window),
            "n_opening": F.count_if("opens_run").over(key_window),
            "best": F.min(F.struct(-F.col("n"), "id", "n")).over(key_window),
        }
    ).filter("n_longer + n_shorter > 1")
    n_deletion_matches = (
        F.col("n_longer")
        - 1
        + F.when(F.col("opens_run"), F.col("n_shorter")).otherwise(0)
    )
    n_near = F.when(F.col("skips"), n_deletion_matches).otherwise(F.col("n_opening"))
    words = matches.groupBy("id", "n").agg(
        F.sum(n_near).alias("n_near"), F.min("best").alias("best")
    )
    form = F.when(F.col("best.n") >= min_ratio * F.col("n"), F.col("best"))
    return words.select(
        "id", "n_near", form["id"].alias("form_id"), form["n"].alias("form_n")
    )


def _resolve_roots(pointers: DataFrame, folder: Folder) -> DataFrame:
    """Resolve each (id, root_id) pointer to the end of its chain by pointer doubling.

    Counts grow geometrically along a chain, so even the longest converges in a few iterations.
    """
    for step in count():
        next_hops = pointers.select(
            F.col("id").alias("root_id"), F.col("root_id").alias("beyond")
        )
        joined = store(
            folder, f"roots-{step}", pointers.join(next_hops, "root_id", "left")
        )
        pointers = joined.select("id", F.coalesce("beyond", "root_id").alias("root_id"))
        if joined.filter(F.isnotnull("beyond")).count() == 0:
            return pointers
