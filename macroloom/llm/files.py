"""Direct file access from tasks, for range reads and streaming instead of loading a whole file into a row."""

from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively list (path, length) for non-empty files at or under `path` whose names match the glob `pattern`."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(path).select("path", "length")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path (mounted directory, HDFS, S3 or GCS) to a PyArrow filesystem and a path within it."""
    uri = f"file:{path}" if path.startswith("/") else path.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))
