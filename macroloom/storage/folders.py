"""File operations on any Hadoop-compatible file system."""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Corrupt or missing files written by this library must fail the job, even if the session ignores them in inputs.
STRICT_READ = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


@dataclass(frozen=True)
class Folder:
    """A path wrapper with the file operations that jobs need. The path does not have to exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing folder."""
        return self._file_system.isDirectory(self._hadoop_path)

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path)
        return matches[-1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return (
            self._file_system.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def matched_size(self) -> int:
        """Treat this path as a glob pattern and return the total size in bytes of all matches."""
        matches = self._file_system.globStatus(self._hadoop_path) or []
        return sum(
            self._file_system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new Parquet table and read it back, which truncates its lineage."""
        df.write.parquet((self / name).path)
        return self.load(name, df.schema)

    def load(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a Parquet table from this folder."""
        return read_parquet(self.spark, [(self / name).path], schema)

    def report(self, name: str, issues_df: DataFrame, count: str | None = None) -> int:
        """Write a table of data quality issues, then log and return the issue count.

        Each row counts as one issue unless `count` names a column to sum instead.
        """
        metrics = Observation()
        total = F.count("*") if count is None else F.sum(count)
        issues_df.observe(metrics, total.alias("total")).write.parquet(
            (self / name).path
        )
        n_issues = metrics.get["total"] or 0
        if n_issues:
            log.warning("%s: %d, listed in %s", name, n_issues, (self / name).path)
        return n_issues

    def read_json(self, name: str) -> dict:
        """Read a small JSON file."""
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Atomically write a small JSON file. The file must not already exist."""
        temp_path = (self / f".{name}.{uuid.uuid4().hex}")._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        target = self / name
        if target.exists() or not self._file_system.rename(
            temp_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read tables written by this library, or return an empty DataFrame if there are no paths.

    Bucket folders are not inferred as partition columns.
    """
    if not paths:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            spark.range(0)
            .limit(0)
            .select(F.lit(None).cast(struct_type).alias("row"))
            .select("row.*")
        )
    reader = spark.read.options(**STRICT_READ, recursiveFileLookup=True)
    return (reader if schema is None else reader.schema(schema)).parquet(*paths)


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """A new folder below the shared folder that the session names in `spark.checkpoint.dir`.

    Only a local session may leave that unset; it then uses this machine's temporary folder.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = tempfile.gettempdir()
    return Folder(spark, base_dir) / f"macroloom-{label}-{uuid.uuid4().hex}"


def session_folder(spark: SparkSession, label: str) -> Folder:
    """Create a scratch folder for tables that back a lazy DataFrame. It is deleted on application exit."""
    folder = scratch_folder(spark, label)
    folder._file_system.mkdirs(folder._hadoop_path)
    folder._file_system.deleteOnExit(folder._hadoop_path)
    return folder


@contextmanager
def staging(spark: SparkSession, below: Folder | None = None) -> Iterator[Folder]:
    """Yield a staging folder for reused intermediate results, and delete it when the block exits."""
    folder = (
        scratch_folder(spark, "staging")
        if below is None
        else below / f"staging-{uuid.uuid4().hex}"
    )
    try:
        yield folder
    finally:
        folder._file_system.delete(folder._hadoop_path, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame in the checkpoint directory so a lazy result can reuse it."""
    return session_folder(df.sparkSession, "checkpoint").save("rows", df)
