"""Spark session configuration tuned for these jobs. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A refresh generates more classes than the default codegen cache holds, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows query planning for wide panels.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless the cluster or the caller sets them.
DEFAULTS = {
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Responses and documents expand after the shuffle, so keep shuffle partitions small.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Response, workbook and document rows can reach megabytes, too large for the default batch size of 4,096.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Streams keep state for every key they have seen, which can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # AQE regenerates the plan description after every stage, which is slow in the verbose explain modes.
    "spark.sql.ui.explainMode": "simple",
}

# Local inputs are small: use smaller partitions to keep every core busy, and give tasks small memory pages.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-Xms4g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m "
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "4m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set and otherwise on the `spark-submit` master."""
    builder = SparkSession.builder.appName("macroloom").config(map=STARTUP_SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for name, value in DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
