"""Queries that run the operators with production parameters on a folder of `<table>.parquet`, WARC or token files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroloom.llm.alignment import TokenizerPair, align_tokens
from macroloom.llm.files import list_files
from macroloom.llm.kneser_ney import LIKELIHOODS
from macroloom.llm.link_counts import score_links
from macroloom.llm.minhash import MinHash
from macroloom.llm.mixing import plan_mix, round_robin_weights
from macroloom.llm.near_duplicates import find_near_duplicates
from macroloom.llm.neighbours import build_index, search
from macroloom.llm.packing import pack_documents
from macroloom.llm.quality import evaluate_quality
from macroloom.llm.repeats import find_repeats
from macroloom.llm.revisits import resolve_revisits
from macroloom.llm.spelling import count_vocabulary, group_variants, extract_words
from macroloom.llm.token_counts import count_tokens
from macroloom.llm.tokens import Encoder
from macroloom.llm.toxicity import fit_toxicity, score_toxicity
from macroloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from macroloom.llm.warc import damaged_files, read_warc
from macroloom.llm.winnowing import add_fingerprints

URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

EOS_TOKEN_ID = 1

# End-of-text token id of the standard tokenizer.
END_OF_TEXT_ID = 50256

ARCHIVE_NAMES = "*.warc{,.gz}"
TOKEN_FILE_NAMES = "*.bin"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the ids for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "log_ratio",
        *LIKELIHOODS,
    )


def archive_revisits(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Resolve the not-modified revisits in a folder of WARC files to the content of their original responses."""
    return resolve_revisits(read_warc(list_files(spark, archive_dir, ARCHIVE_NAMES)))


def damaged_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the WARC files in a folder that cannot be fully read, with the error for each."""
    return damaged_files(read_warc(list_files(spark, archive_dir, ARCHIVE_NAMES)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and whether it passes the training quality filter."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    return find_repeats(read_table(spark, data_dir, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose word bigrams have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2, percent=80)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, round_robin_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_file_lengths(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return the start offset and length of each document in a folder of flat files of 16-bit token ids."""
    return count_tokens(list_files(spark, token_dir, TOKEN_FILE_NAMES), END_OF_TEXT_ID)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), Encoder(spark), EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprint: the selected hashes and their positions."""
    return add_fingerprints(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least five letters and three occurrences to its more frequent spelling, if any."""
    return group_variants(
        count_vocabulary(extract_words(read_table(spark, data_dir, "documents")))
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' output for each document and return counts, link frequency scores and a groups digest."""
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"), TokenizerPair(spark)
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return score_links(aligned.select(*cols, "links", digest)).select(
        *cols, "n_best", "count_sum", "groups_sha256"
    )
