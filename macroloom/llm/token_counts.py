"""Compute document lengths in flat, unindexed token files by scanning for separator tokens.

Tasks read fixed-size blocks and find the end-of-document ids with one vectorised comparison. A prefix scan over one
summary row per block then gives each block the number of preceding documents and the end offset of the last one, which
handles documents that span blocks. Tokens are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroloom.llm.files import resolve_filesystem
from macroloom.llm.scratch import keep
from macroloom.llm.tasks import Columns, map_batches, shuffle_partitions

BLOCK_SCHEMA = "path string, first long, ends array<long>, open_end long"


def count_tokens(
    files: DataFrame, separator: int, id_type: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document in `files`, a (path, length) table as returned by `list_files`.

    The columns are `path`, `doc_index` (zero-based per file), `start` (token offset), `n_tokens` (excluding the
    separator) and `terminated`, which is false for tokens after a file's last separator. `id_type` is a NumPy dtype.

    Consecutive separators delimit an empty document. A document may span any number of blocks, but never two files.
    Trailing bytes after the last complete id are ignored. Duplicate files are read once; rows with nulls, empty files
    and empty input produce no documents. Other columns are ignored.
    """
    dtype = np.dtype(id_type)
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"ids of type {dtype} cannot be {separator}")
    file_sizes = (
        files.select(
            "path", F.expr(f"length div {dtype.itemsize}").alias("file_tokens")
        )
        .dropna()
        .distinct()
    )
    block_starts = F.explode(
        F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    )
    # Block metadata rows are tiny, so Spark would put them all in one task without an explicit partition count.
    blocks = file_sizes.filter("file_tokens > 0").withColumn("first", block_starts)
    blocks = blocks.repartition(shuffle_partitions(files.sparkSession), "path", "first")
    scanned = keep(
        "separators",
        map_batches(
            blocks,
            partial(_find_document_ends, separator, dtype, block_tokens),
            BLOCK_SCHEMA,
        ),
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = scanned.select(
        "path",
        "first",
        F.size("ends").alias("n_ends"),
        F.array_max("ends").alias("last_end"),
    )
    block_offsets = summaries.select(
        "path",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
            "docs_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    doc_ends = scanned.join(block_offsets, ["path", "first"]).select(
        "*", F.posexplode("ends").alias("n", "end")
    )
    start = F.coalesce(F.get("ends", F.col("n") - 1), "end_before") + 1
    return doc_ends.select(
        "path",
        (F.col("docs_before") + F.col("n")).alias("doc_index"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (~F.col("end").eqNullSafe(F.col("open_end"))).alias("terminated"),
    )


def _find_document_ends(
    separator: int, id_type: np.dtype, block_tokens: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the document end offsets in each block, including end of file if there is no trailing separator."""
    for path, file_tokens, start in zip(*batch.to_pydict().values()):
        file_system, fs_path = resolve_filesystem(path)
        n_tokens = min(block_tokens, file_tokens - start)
        with file_system.open_input_file(fs_path) as file:
            ids = np.frombuffer(
                file.read_at(n_tokens * id_type.itemsize, start * id_type.itemsize),
                id_type,
                n_tokens,
            )
        ends = start + np.flatnonzero(ids == separator)
        is_unterminated = start + n_tokens == file_tokens and ids[-1] != separator
        yield {
            "path": [path],
            "first": [start],
            "ends": [np.append(ends, file_tokens) if is_unterminated else ends],
            "open_end": [file_tokens if is_unterminated else None],
        }
