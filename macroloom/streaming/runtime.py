"""Helpers for reading file streams and running streaming queries into an output folder."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from macroloom.sources.tables import SCHEMAS
from macroloom.storage import Folder, Versions

BYTES_PER_BATCH = 16 << 30
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming query.

    `every` is the trigger interval, such as "1 minute". Without it, the query processes the available
    data and stops. `state_partitions` is fixed on the first run, so size it for the eventual number
    of keys. It defaults to the session's shuffle partition count.
    """

    every: str | None = None
    state_partitions: int | None = None

    def without_state(self) -> "StreamOptions":
        """Return options for a stateless query, whose batches can use all of the session's shuffle partitions."""
        return replace(self, state_partitions=None)


def read_parquet_stream(
    folder: Folder, table_name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a folder using the schema of the named input table.

    Each batch reads up to `bytes_per_batch`, but always at least one file.
    """
    reader = folder.spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(folder.path)


def start(
    stream_df: DataFrame,
    output: Versions,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to `process_batch`, which must be idempotent."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _override_shuffle_partitions(stream_df.sparkSession, options.state_partitions):
        return writer.option(
            "checkpointLocation", (output.root / "_checkpoint").path
        ).start()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, number: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count.

    A streaming query copies the session config on start, so the original can be restored right after.
    """
    original = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, number or original)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original)
