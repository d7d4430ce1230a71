"""Intermediate tables in the shared folder `spark.checkpoint.dir`, which outlive any executor."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from macroloom.storage import Folder, session_folder, staging

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups limit the writer's buffer size and let the next step read the table in finer splits.
WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}

_temp_folder: ContextVar[Folder | None] = ContextVar("short_lived", default=None)
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def store(folder: Folder, name: str, df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Its shuffle files are no longer needed and are freed at once."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.options(**WRITE_OPTIONS).parquet((folder / name).path)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
    return folder.load(name, df.schema)


def keep(name: str, df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a lazy result depends on.

    The files are deleted when the enclosing `short_lived` block exits, or otherwise when the application ends.
    """
    folder = _temp_folder.get() or session_folder(df.sparkSession, name)
    return store(folder, f"{name}-{uuid.uuid4().hex}", df)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value. It stays on each node's disk until the enclosing `short_lived` block or application ends."""
    broadcast_var = spark.sparkContext.broadcast(value)
    if stack := _cleanup_stack.get():
        stack.callback(broadcast_var.destroy)
    return broadcast_var


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, clean up all that `keep` and `broadcast` created in this block. Write dependent results before then."""
    with staging(spark) as folder, ExitStack() as stack:
        stack.callback(_temp_folder.reset, _temp_folder.set(folder))
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
