"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last preserve the input columns.
Every stage processes texts of any length without truncation, accepts extra columns with any name, tolerates nulls
in columns other than `text`, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom.llm.mixing import mix_sources, round_robin_weights
from macroloom.llm.near_duplicates import drop_near_duplicates
from macroloom.llm.packing import pack_documents
from macroloom.llm.quality import drop_low_quality
from macroloom.llm.queries import (
    BUDGET_SHARE,
    EOS_TOKEN_ID,
    MAX_EPOCHS,
    SOURCE_WEIGHTS,
    read_table,
)
from macroloom.llm.repeats import remove_repeats
from macroloom.llm.scratch import short_lived, store
from macroloom.llm.tasks import temp_column_name
from macroloom.llm.tokens import Encoder
from macroloom.storage import session_folder, staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or incompressible.

    Rows are evaluated independently, so duplicates are all kept or all dropped. A ratio equal to a threshold passes.
    """
    return drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (five-word shingle similarity of at least 0.8), keeping the smallest id per cluster.

    Duplicate rows, and rows in a cluster with the same id, are reduced to one. Null and empty texts never match
    and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more, and recompute `n_chars` if the column exists.

    All occurrences are removed, so no tie-breaking is needed and duplicate rows match each other. Documents left
    with no words are dropped. Null and empty texts pass through unchanged.
    """
    return _update_char_counts(remove_repeats(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document is emitted each time it is sampled, at most twice.

    The last sampled document of each source is truncated at the source's target, and `n_chars` is recomputed.
    Null is treated as its own source, and duplicate rows as separate documents. Ties go to the source that sorts
    first. Null and empty texts are never sampled.
    """
    position_col = temp_column_name()
    weights = round_robin_weights(docs, SOURCE_WEIGHTS)
    return _update_char_counts(
        mix_sources(
            docs, weights, BUDGET_SHARE, MAX_EPOCHS, position=position_col
        ).drop(position_col)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their chunks, with token ids, packed into sequences of 2,048 tokens.

    Null and empty texts yield only the EOS token, and long texts span multiple sequences. Duplicate rows are packed
    separately, each with its own `doc_position`, which also breaks ties in the curve ordering.
    """
    return pack_documents(docs, Encoder(spark), EOS_TOKEN_ID)


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeats),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark) as staging_dir:
        output_dirs = [staging_dir] * (len(STAGES) - 1) + [
            session_folder(spark, "pipeline")
        ]
        for (name, stage), output_dir in zip(STAGES, output_dirs):
            with short_lived(spark):
                docs = store(output_dir, name, stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
