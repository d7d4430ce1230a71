"""Read raw workbook and document files as input tables when they are not stored in Parquet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.storage import Folder

PARTITION_PREFIX = "entity="
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def workbook_files(root: Folder) -> DataFrame:
    """Read `<root>/<entity>/<folder>/<name>` files as a `workbooks` table. A new modification time yields a new ID."""
    return _read_binary_files(root).select(
        F.xxhash64(
            _path_part(-3), _path_part(-2), _path_part(-1), "modificationTime"
        ).alias("file_id"),
        _path_part(-3).alias("entity"),
        _path_part(-2).alias("folder"),
        _path_part(-1).alias("file_name"),
        _modified_utc().alias("modified_at"),
        "content",
    )


def document_files(root: Folder) -> DataFrame:
    """Read `<root>/<entity>/<name>` files, or the output of `export_documents`, as a `snapshot_docs` table."""
    return _read_binary_files(root).select(
        F.xxhash64(_path_part(-2), _path_part(-1)).alias("doc_id"),
        _parse_entity_partition(_path_part(-2)).alias("entity"),
        _modified_utc().alias("saved_at"),
        F.col("content").cast("string").alias("body"),
    )


def _parse_entity_partition(folder: Column) -> Column:
    """Extract the entity from a plain directory name or Spark's percent-encoded `entity=<name>` partition name."""
    encoded_name = F.substr(folder, F.lit(len(PARTITION_PREFIX) + 1))
    entity = F.when(encoded_name == EMPTY_PARTITION, "").otherwise(
        F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    )
    return F.when(folder.startswith(PARTITION_PREFIX), entity).otherwise(folder)


def _read_binary_files(root: Folder) -> DataFrame:
    return (
        root.spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root.path)
    )


def _path_part(index: int) -> Column:
    return F.split_part("path", F.lit("/"), F.lit(index))


def _modified_utc() -> Column:
    """Compute the UTC modification time from epoch milliseconds, since a cast would use the session time zone."""
    return F.expr(
        "TIMESTAMP_NTZ '1970-01-01' + unix_millis(modificationTime) * INTERVAL 0.001 SECOND"
    )
