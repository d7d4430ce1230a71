"""Tests for streaming jobs with late, duplicate and out-of-order input, and for recovery after restarts."""

import contextlib
import datetime
import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from macroloom.catalog import STANDARD_CATALOG
from macroloom.jobs.ingest import ObservationStore
from macroloom.plans import streams
from macroloom.sources.tables import Tables
from macroloom.storage import Folder
from macroloom.streaming import observations, payloads, workbooks
from macroloom.streaming.runtime import (
    SHUFFLE_PARTITIONS,
    StreamOptions,
    read_parquet_stream,
)
from tests.inputs import (
    NOON,
    day,
    write_tables,
    observation,
    paged_response,
    payload,
    rows,
    monthly_history_rows,
    workbook,
)
from tests.spreadsheets import xlsx


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that appends a file to a table and runs a job from its checkpoint over all available input."""

    def append_and_run(start_query, table, new_rows, *args):
        tables = Tables(spark, write_tables(tmp_path, **{table: new_rows}))
        start_query(
            read_parquet_stream(tables.location(table), table, 1), output, *args
        ).awaitTermination()

    return append_and_run


@pytest.fixture(params=["before the commit", "after the commit"])
def crash(request, monkeypatch):
    """Return a context manager that fails the job at its first commit, before Spark marks the batch as complete."""
    create_json = Folder.create_json

    def failing_create_json(*args):
        if request.param == "after the commit":
            create_json(*args)
        raise InterruptedError("a crash made up for the test")

    @contextlib.contextmanager
    def inject_crash():
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patch.setattr(Folder, "create_json", failing_create_json)
            yield

    return inject_crash


def test_month_close(deliver, crash, output):
    start_query = observations.start_month_close
    closing_row = observation("m2", "2024-01-31", 31.0, run_id=2)
    deliver(
        start_query,
        "observations",
        [observation("m2", "2024-01-20", 20.0), observation("m2", "2024-02-01", None)],
    )
    with crash():
        deliver(start_query, "observations", [closing_row, closing_row])
    late_rows = [
        observation("m2", "2024-01-25", 25.0, run_id=3),
        observation("m2", "2024-01-31", 30.0, run_id=1),
    ]
    deliver(start_query, "observations", late_rows)

    assert rows(
        observations.month_close_table(output).read().drop("entity", "series")
    ) == [
        (day("2024-01"), 31.0, day("2024-01-31"), 2),
        (day("2024-02"), None, None, None),
    ]
    assert rows(output.latest().load("rows"), "period") == [(day("2024-01"),)]


def test_latest_premiums_are_updated_after_every_batch(deliver, output):
    def run_batch(*new_rows):
        deliver(observations.start_latest_premiums, "observations", list(new_rows))
        return rows(
            observations.exchange_rate_premium_table(output).read(),
            "latest_date",
            "dolar_blue",
            "brecha_blue",
        )

    assert run_batch(observation("dolar_blue", "2024-01-10", 150.0)) == [
        (day("2024-01-10"), 150.0, None)
    ]
    late_rows = [
        observation("dolar_blue", "2024-01-09", 1.0, run_id=9),
        observation("tc_minorista", "2020-01-01", 100.0),
    ]
    assert run_batch(*late_rows) == [(day("2024-01-10"), 150.0, 50.0)]


def test_feed_health_deduplicates_responses(deliver, crash, output):
    ok, no_status, server_error = (
        payload("paged", "5", None, run_id=n, status=s)
        for n, s in enumerate([200, None, 500])
    )
    deliver(payloads.start_feed_health, "payloads", [ok, ok])
    with crash():
        deliver(payloads.start_feed_health, "payloads", [no_status, ok])
    late_response = payload(
        "paged", "5", None, run_id=-1, fetched_at=datetime.datetime(2020, 1, 1)
    )
    deliver(
        payloads.start_feed_health, "payloads", [server_error, no_status, late_response]
    )

    assert rows(payloads.feed_health_table(output).read().drop("source", "feed")) == [
        (day("2020-01-01"), 1, 0, 0, 0.0),
        (NOON.date(), 3, 1, 1, 2 / 3),
    ]


def test_ingest_loads_each_response_exactly_once(deliver, crash, output):
    second_page = paged_response(
        "5", [("2024-01-02", 2), ("soon", 0)], page_offset=3000
    )
    first_page = paged_response("5", [("2024-01-01", 1)] * 3000)
    deliver(payloads.start_ingest, "payloads", [second_page], STANDARD_CATALOG)
    with crash():
        deliver(payloads.start_ingest, "payloads", [first_page], STANDARD_CATALOG)
    deliver(payloads.start_ingest, "payloads", [second_page], STANDARD_CATALOG)

    store = ObservationStore(output)
    assert rows(store.observations().groupBy("page_offset").count()) == [
        (0, 3000),
        (3000, 1),
    ]
    assert rows(store.quarantine(), "reason") == [("bad_date",)]


def test_late_arriving_older_workbook_only_fills_gaps(
    spark, tmp_path, deliver, crash, output
):
    history = Tables(
        spark,
        write_tables(
            tmp_path, series_history=monthly_history_rows("us_cpi", [1.0, 1.0, 1.0])
        ),
    ).history()

    def make_workbook(file_id, days_old, *levels):
        content = xlsx([["Year", "Jan", "Feb"], [2023.0, *levels]], 12)
        return workbook(
            content, "project", file_id, modified_at=NOON - datetime.timedelta(days_old)
        )

    start_query = workbooks.start_cpi_workbooks
    deliver(start_query, "workbooks", [], history)
    with crash():
        deliver(
            start_query,
            "workbooks",
            [
                make_workbook(1, 0, 5.0, None),
                workbook(b"made-up damage", "downloads", 2),
            ],
            history,
        )
    deliver(start_query, "workbooks", [make_workbook(3, 9, 7.0, 7.0)], history)

    assert rows(
        workbooks.price_level_table(output).read(), "period", "us_cpi", "file_id"
    ) == [
        (day("2023-01"), 5.0, 1),
        (day("2023-02"), 7.0, 3),
        (day("2023-03"), 1.0, None),
    ]
    assert rows(
        output.load_all("rejected_files", numbers=output.numbers()[1:]), "file_id"
    ) == [(2,)]


def test_file_with_old_modification_time_is_processed(spark, tmp_path, deliver, output):
    deliver(
        observations.start_month_close,
        "observations",
        [observation("m2", "2024-01-20", 20.0)],
    )
    source_file = next(
        Path(
            write_tables(
                tmp_path / "old", observations=[observation("m2", "2001-01-20", 1.0)]
            )
        ).glob("*/*")
    )
    backdated_file = tmp_path / "observations.parquet" / source_file.name
    backdated_file.write_bytes(source_file.read_bytes())
    os.utime(backdated_file, (1e9, 1e9))
    deliver(observations.start_month_close, "observations", [])
    assert observations.month_close_table(output).read().count() == 2


def test_interrupted_backfill_can_be_rerun(spark, tmp_path, crash, output):
    data_dir = write_tables(
        tmp_path,
        payloads=[payload("paged", "5", None, run_id=run_id) for run_id in range(9)],
    )
    with crash():
        streams.stream_feed_health(spark, data_dir, output.root.path)
    assert rows(
        streams.stream_feed_health(spark, data_dir, output.root.path), "n_responses"
    ) == [(9,)]


def test_multi_file_table_is_replayed_in_place(spark, tmp_path, output):
    for run_id in range(6):
        data_dir = write_tables(
            tmp_path, payloads=[payload("paged", "5", None, run_id=run_id)]
        )
    assert rows(
        streams.stream_feed_health(spark, data_dir, output.root.path), "n_responses"
    ) == [(6,)]
    assert len(output.numbers()) == 3 and "landed" not in output.root.names()


def test_single_file_table_is_split_only_once(spark, sample_dir, output):
    def run_backfill():
        counts = rows(streams.stream_feed_health(spark, sample_dir, output.root.path))
        return counts, output.numbers(), (output.root / "landed").size()

    assert run_backfill() == run_backfill() and len(output.numbers()) >= 3


def test_state_store_uses_configured_partition_count(spark, deliver, output):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    deliver(
        observations.start_month_close,
        "observations",
        [],
        StreamOptions(state_partitions=3),
    )
    assert [
        name for name in (output.root / "_checkpoint/state/0").names() if name.isdigit()
    ] == ["0", "1", "2"]
    assert spark.conf.get(SHUFFLE_PARTITIONS) == original_partitions


def test_stateful_stream_can_compact_output_table(deliver, output, monkeypatch):
    table = observations.month_close_table(replace(output, merge_every=3))
    monkeypatch.setattr(observations, "month_close_table", lambda _: table)
    for date in ("2024-01-31", "2024-02-29", "2024-01-10"):
        deliver(
            observations.start_month_close,
            "observations",
            [observation("m2", date, 1.0)],
        )
    assert rows(output.latest().load("rows"), "close_date") == [
        (day("2024-01-31"),),
        (day("2024-02-29"),),
    ]
