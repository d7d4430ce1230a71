"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne su ta ri po an el is or ü é".split()
COMMON_WORDS = "the of and to in a is that".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words with roughly the repetition rate of natural text."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    """Generate a string of `count` space-separated synthetic words."""
    return " ".join(words(seed, count))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame from rows and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add constant columns with the given names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*columns, "odd.name")})


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def read_sample_rows(sample_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@contextmanager
def many_small_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and shrink Arrow batches so small inputs are split like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
