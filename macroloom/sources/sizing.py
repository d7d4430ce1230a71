"""Tune partition sizes to the input, so that a larger input gets more tasks rather than larger ones.

Spark partitions scans and shuffles by compressed size. An observation takes a few bytes on disk but over a hundred in a
sort or hash table, and a document explodes into thousands of rows, so at Spark's default sizes a task needs gigabytes.
"""

import math

from pyspark.sql import SparkSession

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Shuffled rows are several times larger than stored ones. Spark coalesces small partitions but does not split large ones.
PARTITIONS_PER_SCAN_TASK = 3
FILES_PER_TASK = 32


def size_tasks(spark: SparkSession, input_bytes: int, task_bytes: int) -> None:
    """Configure the session so that each task reads about `task_bytes` of input or shuffle data.

    Spark reads these settings only when an action runs, so they are not restored. Settings that are already more
    granular are left unchanged. This is a no-op if the input fits in one task.
    """
    if input_bytes <= task_bytes:
        return
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        MAX_PARTITION_BYTES_KEY: task_bytes,
        ADVISORY_PARTITION_SIZE_KEY: task_bytes,
        FILE_OPEN_COST_KEY: task_bytes // FILES_PER_TASK,
    }
    for key, limit in limits.items():
        if parse_bytes(spark.conf.get(key)) > limit:
            spark.conf.set(key, limit)
    n_partitions = math.ceil(PARTITIONS_PER_SCAN_TASK * input_bytes / task_bytes)
    if n_partitions > get_initial_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS_KEY, n_partitions)


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
