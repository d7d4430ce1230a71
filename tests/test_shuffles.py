"""Tests that large tables are not shuffled unnecessarily. All entities and values are synthetic."""

import gzip
import json
from pathlib import Path

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from macroloom.catalog import STANDARD_CATALOG
from macroloom.jobs.incremental import refresh
from macroloom.jobs.publish import HISTORY, Publication
from macroloom.operators.history import upsert_history
from macroloom.operators.skew import Timeline
from macroloom.sources import snapshots
from macroloom.sources.tables import Tables
from macroloom.streaming import payloads
from macroloom.streaming.runtime import (
    SHUFFLE_PARTITIONS,
    StreamOptions,
    read_parquet_stream,
)
from tests.inputs import (
    write_tables,
    observation,
    paged_response,
    rows,
    monthly_history_rows,
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_overlapping_tables(spark, folder) -> Tables:
    history = [
        row
        for entity in "abc"
        for row in monthly_history_rows("m2", [1.0, None, 3.0], entity)
    ]
    updates = [
        ("2023-01-05", None),
        ("2023-02-09", 4.0),
        ("2023-02-01", 5.0),
        ("2023-03-01", 6.0),
        ("2023-04-01", None),
    ]
    observations = [
        observation("m2", date, value, entity)
        for entity in "bcd"
        for date, value in updates
    ]
    return Tables(
        spark,
        write_tables(folder, series_history=history, observations=observations * 2),
    )


def test_upsert_does_not_reshuffle_history_partitioned_by_entity(spark, tmp_path):
    tables = create_overlapping_tables(spark, tmp_path)
    inputs = (
        tables.history().repartition("entity"),
        tables.observations(),
        STANDARD_CATALOG,
    )
    merged_df = upsert_history(*inputs, "entity")
    assert (
        "Exchange"
        not in get_physical_plan(merged_df.groupBy("entity").count()).partition(
            "Union"
        )[0]
    )
    assert rows(merged_df) == rows(upsert_history(*inputs))


def test_documents_are_stored_compressed(spark, output):
    body = json.dumps({"entity": "a", "mensual": {"m2": [None] * 1000}})
    snapshots.write_documents(spark.sql("SELECT ? AS body", [body]), output.root)
    (file,) = Path(output.root.path).glob("part-*")
    assert (
        gzip.decompress(file.read_bytes()).decode() == body + "\n"
        and file.stat().st_size < len(body) / 10
    )
    assert rows(snapshots.read_documents(output.root)) == [("a", body)]


def test_step_aggregates_and_running_totals_share_one_shuffle(spark):
    records_df = spark.range(300).selectExpr("'busy' AS entity", "id div 3 AS run_id")
    steps_df = Timeline.of(records_df, ["run_id"], steps_per_block=10).by_step(
        records_df, ["entity"], n=(F.sum, F.lit(1))
    )
    assert get_physical_plan(steps_df).partition("Union")[0].count("Exchange ") == 1
    assert rows(steps_df, "run_id", "n", "earlier_n") == [
        (run, 3, 3 * run or None) for run in range(100)
    ]


def test_stateless_stream_uses_session_shuffle_partitions(
    spark, tmp_path, output, monkeypatch
):
    def record_shuffle_partitions(_store, batch_df, _catalog):
        partition_counts.append(batch_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))

    partition_counts = []
    tables = Tables(spark, write_tables(tmp_path, payloads=[paged_response("5", [])]))
    monkeypatch.setattr(payloads.ObservationStore, "load", record_shuffle_partitions)
    monkeypatch.setattr(payloads, "refresh_from_stores", lambda *_: None)
    stream = read_parquet_stream(tables.location("payloads"), "payloads")
    options = StreamOptions(state_partitions=1)
    history = tables.initial_history()
    payloads.start_refresh_from_responses(
        stream, output, STANDARD_CATALOG, history, options=options
    ).awaitTermination()
    assert partition_counts == [spark.conf.get(SHUFFLE_PARTITIONS)]


def test_refresh_upserts_and_buckets_history_in_one_shuffle(
    spark, tmp_path, output, monkeypatch
):
    def write_spy(writer, path, **options):
        plans[Path(path).name] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    plans = {}
    original_write = DataFrameWriter.parquet
    tables = create_overlapping_tables(spark, tmp_path)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    history_df = tables.history()
    observations_df = tables.observations()
    refresh(Publication(output), observations_df, STANDARD_CATALOG, history_df)
    assert plans[HISTORY].partition("Union")[0].count("Exchange ") == 1
    assert rows(Publication(output).history()) == rows(
        upsert_history(history_df, observations_df, STANDARD_CATALOG)
    )
