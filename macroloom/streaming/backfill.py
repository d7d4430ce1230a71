"""Backfill a streaming job from an existing table."""

import math
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from macroloom.sources.tables import Tables
from macroloom.storage import Folder, Versions
from macroloom.streaming.runtime import (
    BYTES_PER_BATCH,
    StreamOptions,
    read_parquet_stream,
)

# A backfill commits at least three times, so an interruption does not lose all progress.
MAX_BATCH_SHARE = 0.4
MIN_FILES, BYTES_PER_FILE = 12, 128 << 20
MIN_STATE_PARTITIONS = 8
BYTES_PER_STATE_PARTITION = 256 << 20


def prepare_stream_source(tables: Tables, table_name: str, output: Versions) -> Folder:
    """Return a table as a folder of Parquet files, as the streaming file source requires.

    A table stored as a single file or as raw files is repartitioned into a folder next to the checkpoint.
    Reruns reuse that copy as long as the table is unchanged.
    """
    tables.size_tasks_for(table_name)
    if tables.location(table_name).is_folder():
        return tables.location(table_name)
    source = tables.source(table_name)
    landing_folder = output.root / "landed"
    name = f"{table_name}-{source.size()}-{source.modified()}"
    if not (landing_folder / name / "_SUCCESS").exists():
        n_files = max(MIN_FILES, math.ceil(source.size() / BYTES_PER_FILE))
        tables.read(table_name).repartition(n_files).write.parquet(
            (landing_folder / name).path, mode="append"
        )
    return landing_folder / "*"


def backfill(
    start_query: Callable[..., StreamingQuery],
    source: Folder,
    table_name: str,
    output: Versions,
    *args: object,
) -> None:
    """Run a streaming job over all source files in place, sizing batches and state partitions by input size."""
    total_bytes = source.matched_size()
    stream_df = read_parquet_stream(
        source, table_name, min(BYTES_PER_BATCH, 1 + int(total_bytes * MAX_BATCH_SHARE))
    )
    n_partitions = max(
        MIN_STATE_PARTITIONS, math.ceil(total_bytes / BYTES_PER_STATE_PARTITION)
    )
    start_query(
        stream_df, output, *args, options=StreamOptions(state_partitions=n_partitions)
    ).awaitTermination()
