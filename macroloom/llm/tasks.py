"""Run NumPy code on size-limited Arrow batches, leaving partitioning and shuffling to Spark."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Intermediate arrays are tens of times larger than a batch's text, so Spark's 64 MB default is too large.
BATCH_BYTES = 2 << 20

Columns = dict[str, pa.Array | np.ndarray | list]


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def text_key() -> Column:
    """Build a join key for results that depend only on a document's text. The id avoids skew from duplicate texts."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return F.struct(doc_id.alias("id"), F.xxhash64(to_utf8_bytes()).alias("digest"))


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python, unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def with_computed_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Append the columns that `func` computes from batches of `inputs`, with one output row per input row.

    Existing columns with the same names are replaced. Only `inputs` are sent to Python; other columns stay in the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.RecordBatch.from_pydict(
            func(*columns), arrow_schema
        ).to_struct_array()

    # Mark the UDF nondeterministic; otherwise a filter on its result would be pushed down and evaluate it twice.
    udf = F.arrow_udf(compute_batch, spark_schema).asNondeterministic()
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, udf(*inputs))
        .drop(*spark_schema.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch and return the rows it yields."""
    return _map_in_arrow(df, func, schema, iter)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, but each batch contains complete groups, sorted by an integer `key`.

    Intended for millions of small groups, where one call per group is too slow. The caller must bound the group size.
    """
    partitioned = df.repartition(key).sortWithinPartitions(key)
    return _map_in_arrow(
        partitioned, func, schema, lambda batches: _rebatch_by_group(batches, key)
    )


def _map_in_arrow(
    df: DataFrame, func: Callable, schema: str, rebatch: Callable
) -> DataFrame:
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batch for batch in batches if batch.num_rows):
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
