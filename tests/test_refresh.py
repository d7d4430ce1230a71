"""Tests for the refresh jobs across multiple runs, interruptions and corrupt state."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from macroloom.catalog import STANDARD_CATALOG, Catalog, Series
from macroloom.jobs import publish
from macroloom.jobs.incremental import refresh, refresh_from_stores
from macroloom.jobs.publish import Publication
from macroloom.plans import publishing, streams
from macroloom.sources.tables import Tables
from macroloom.storage import CorruptVersionError, Folder, Versions
from macroloom.streaming.payloads import response_store
from tests.inputs import (
    column,
    day,
    document,
    write_tables,
    observation,
    paged_response,
    payload,
    rows,
    monthly_history_rows,
    workbook,
)


def read_published_documents(output: Versions, as_of: int | None = None) -> list[tuple]:
    return rows(Publication(output).table(publish.DOCUMENTS, as_of))


def stop_before_publishing(*_):
    raise InterruptedError("a stop made up for the test")


def test_interrupted_incremental_refresh_matches_single_refresh(
    spark, tmp_path, output, monkeypatch
):
    history = (
        monthly_history_rows("m2", [1.0, 2.0])
        + monthly_history_rows("m2", [7.0], "idle")
        + monthly_history_rows("other", [3.0])
    )
    first_batch = [
        observation("m2", "2023-02-28", 20.0),
        observation("riesgo_pais", "2023-02-28", 5.0),
    ]
    late_batch = [
        observation("m2", "2023-02-10", 15.0, run_id=2),
        observation("ipc_mensual", "2023-03-31", 100.0, run_id=2),
        observation("m2", None, 9.0, "idle", run_id=2),
    ]

    def run_refresh(name, observations, out_dir=output.root.path):
        data_dir = write_tables(
            tmp_path / name, series_history=history, observations=observations
        )
        return publishing.incremental_refresh(spark, data_dir, out_dir)

    run_refresh("first", first_batch)
    initial_docs = read_published_documents(output)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publish, "write_documents", stop_before_publishing)
        run_refresh("stopped", late_batch)
    assert output.numbers() == [1]

    state_df = run_refresh("restarted", late_batch)
    assert column(state_df.filter("entity = 'a' AND series = 'm2'"), "value") == [
        1.0,
        20.0,
    ]
    assert rows(output.latest().load("changed_entities")) == [("a",)]
    assert output.latest().load("undated_observations").count() == 1
    assert read_published_documents(output, as_of=1) == initial_docs

    single_run = Versions(Folder(spark, str(tmp_path / "at_once")))
    assert rows(
        run_refresh("all", first_batch + late_batch + first_batch, single_run.root.path)
    ) == rows(state_df)
    assert (
        read_published_documents(single_run)
        == read_published_documents(output)
        != initial_docs
    )
    for panel in ("monthly_panel", "daily_panel"):
        assert rows(Publication(single_run).table(panel)) == rows(
            Publication(output).table(panel)
        )


def test_refresh_starts_from_empty_state_but_rejects_corrupt_state(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path, observations=[observation("m2", "2023-02-28", 20.0)]
    )
    state_df = publishing.incremental_refresh(spark, data_dir, output.root.path)
    assert rows(state_df) == [("a", "month", "m2", day("2023-02"), 20.0)]

    next(Path(output.latest().path, "history").rglob("*.parquet")).write_bytes(
        b"made-up damage"
    )
    with pytest.raises(CorruptVersionError):
        publishing.incremental_refresh(spark, data_dir, output.root.path)
    assert output.numbers() == [1]


def test_catalog_change_republishes_all_entities(spark, tmp_path, output):
    for deflator in ("none", "local"):
        catalog = [
            {"series": "m2", "daily": False, "deflator": deflator, "lag_rows": 0}
        ]
        tables = {
            "series_catalog": catalog,
            "series_history": monthly_history_rows("m2", [7.0]),
            "observations": [],
        }
        publishing.incremental_refresh(
            spark, write_tables(tmp_path / deflator, **tables), output.root.path
        )
    assert rows(output.latest().load("monthly_panel"), "m2_corriente") == [(7.0,)]


def test_source_outage_preserves_published_values(spark, tmp_path, output):
    snapshot = {
        "mensual": {
            "fecha": ["2023-01", "2023-02"],
            "m2": [900.0, 900.0],
            "m2_corriente": [100.0, 150.0],
        }
    }
    healthy_dir = write_tables(
        tmp_path / "working",
        snapshot_docs=[document(1, snapshot), document(2, "made-up damage", "b")],
        payloads=[
            paged_response("109", [("2023-02-28", 180)], run_id=1),
            paged_response(
                "109", [("2023-02-01", 200), ("2023-01-31", None)], run_id=2
            ),
            paged_response("27", [("2023-02-28", 100)]),
        ],
        workbooks=[workbook(b"made-up damage", "bands")],
    )
    published_df = publishing.full_refresh(spark, healthy_dir, output.root.path)
    assert column(published_df.filter("measure = 'm2'"), "value") == [200.0, 200.0]
    assert rows(output.latest().load("rejected_files"), "file_id") == [(1,)]
    assert set(rows(output.latest().load("unreadable_sections"), "doc_id")) == {(2,)}

    failed_response = payload("paged", "109", None, status=503)
    outage_dir = write_tables(
        tmp_path / "down",
        snapshot_docs=[document(1, snapshot)],
        payloads=[failed_response],
    )
    assert rows(
        publishing.full_refresh(spark, outage_dir, output.root.path, carry=True)
    ) == rows(published_df)
    assert rows(output.latest().load("failed_requests"), "feed", "status") == [
        ("109", 503)
    ]


def test_full_refresh_protects_month_end_values_from_late_mid_month_rows(
    spark, tmp_path, output
):
    def run_incremental(name, *observations):
        return publishing.incremental_refresh(
            spark,
            write_tables(tmp_path / name, observations=observations),
            output.root.path,
        )

    run_incremental("before", observation("cc", "2023-02-28", 28.0))
    data_dir = write_tables(
        tmp_path, payloads=[paged_response("109", [("2023-02-28", 28)])]
    )
    publishing.full_refresh(spark, data_dir, output.root.path, carry=True)
    state_df = run_incremental(
        "after",
        *(observation(series, "2023-02-10", 10.0, run_id=2) for series in ("cc", "m2")),
    )
    assert rows(state_df, "series", "value") == [("cc", 28.0), ("m2", 28.0)]


def test_single_observation_rewrites_small_fraction_of_state(
    spark, sample_dir, tmp_path, output
):
    before_df = publishing.incremental_refresh(spark, sample_dir, output.root.path)
    entity = (
        before_df.groupBy("entity").count().orderBy("count", "entity").first().entity
    )
    data_dir = write_tables(
        tmp_path, observations=[observation("m2", "2040-01-31", 1.0, entity)]
    )
    after_df = publishing.incremental_refresh(spark, data_dir, output.root.path)
    assert rows(after_df.exceptAll(before_df)) == [
        (entity, "month", "m2", day("2040-01"), 1.0)
    ]
    assert after_df.count() == before_df.count() + 1
    assert output.notes(2)["bytes"] < output.notes(1)["bytes"] / 10


@pytest.mark.parametrize(
    "job",
    [
        publishing.incremental_refresh,
        streams.stream_refresh,
        publishing.refresh_from_responses,
    ],
)
def test_updating_first_and_last_entity_reads_under_ten_percent_of_stored_bytes(
    spark, tmp_path, output, monkeypatch, job
):
    def run_job(folder, entities):
        observations = [
            observation("m2", "2024-01-31", 2.0, entity) for entity in entities
        ]
        payloads = [
            paged_response("109", [("2024-01-31", 2)], entity=entity)
            for entity in entities
        ]
        return job(
            spark,
            write_tables(
                tmp_path / folder, observations=observations, payloads=payloads
            ),
            output.root.path,
        )

    def write_spy(writer, *args, **options):
        input_files.update(
            path.removeprefix("file://") for path in writer._df.inputFiles()
        )
        original_write(writer, *args, **options)

    entities = [f"e{n:03}" for n in range(300)]
    input_files = set()
    original_write = DataFrameWriter.parquet
    write_tables(
        tmp_path / "input",
        series_history=[
            row for name in entities for row in monthly_history_rows("m2", [1.0], name)
        ],
    )
    run_job("input", entities[1:-1])
    tables = ("series_history.parquet", "history", "ledger", "observations")
    file_sizes = {
        str(file): file.stat().st_size
        for name in tables
        for file in tmp_path.glob(f"**/{name}/**/*.parquet")
    }

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    # The streaming jobs watch a single directory and track which files they have already processed.
    state_df = run_job(
        "batch" if job is publishing.incremental_refresh else "input",
        [entities[0], entities[-1]],
    )
    assert rows(state_df.groupBy("value").count()) == [(1.0, 300), (2.0, 300)]
    assert (
        0
        < sum(file_sizes.get(path, 0) for path in input_files)
        < sum(file_sizes.values()) / 10
    )
    assert not any("series_history" in path for path in input_files)


def test_version_compaction_preserves_state(spark, tmp_path):
    def refresh_batches(name, batches):
        publication = Publication(
            Versions(Folder(spark, str(tmp_path / name)), merge_every=2),
            keep={"month": 1, "day": 1},
        )
        for batch_id, batch in enumerate(batches):
            tables = Tables(
                spark, write_tables(tmp_path / f"{name}{batch_id}", observations=batch)
            )
            refresh(
                publication, tables.observations(), Catalog((Series("x", daily=True),))
            )
        return publication

    observations = [
        observation("x", f"2024-0{n}-05", float(n), entity)
        for n, entity in enumerate("abacbda", 1)
    ]
    incremental = refresh_batches("steps", [[row] for row in observations])
    single_run = refresh_batches("once", [observations])
    assert incremental.versions.live() == [4, 6, 7]
    assert rows(incremental.table("monthly_panel"), "entity", "x") == [
        ("a", 7.0),
        ("b", 5.0),
        ("c", 4.0),
        ("d", 6.0),
    ]
    for name in (publish.HISTORY, publish.DOCUMENTS, *publish.PANELS):
        assert rows(incremental.table(name)) == rows(single_run.table(name))


@pytest.mark.parametrize("carry", [False, True])
def test_corrected_document_updates_existing_output(spark, tmp_path, output, carry):
    def publish_rates(name, rates, **tables):
        docs = [
            document(n, {"mensual": {"fecha": ["2023-01"], "badlar_tea": [rate]}})
            for n, rate in enumerate(rates)
        ]
        data_dir = write_tables(tmp_path / name, snapshot_docs=docs, **tables)
        published_df = publishing.full_refresh(
            spark, data_dir, output.root.path, carry=carry
        )
        return rows(
            published_df.filter("measure = 'badlar_tea' AND section = 'mensual'"),
            "value",
        )

    assert publish_rates(
        "first", [1.0], payloads=[paged_response("35", [("2023-01-31", 5)])]
    ) == [(5.0,)]
    assert publish_rates("corrected", [1.0, 2.0]) == [(2.0,)]


def test_late_primary_retracts_fallback_values_after_interruption(
    spark, tmp_path, output
):
    history = monthly_history_rows(
        "dolar_blue", [1.0, 2.0], start="2024-01"
    ) + monthly_history_rows("m2", [9.0], "idle")
    initial_df = Tables(spark, write_tables(tmp_path, series_history=history)).history()
    store = response_store(output)
    publication = Publication(output)

    def load_responses(name, *responses):
        store.load(
            Tables(spark, write_tables(tmp_path / name, payloads=responses)).read(
                "payloads"
            ),
            STANDARD_CATALOG,
        )

    def run_refresh():
        refresh_from_stores(
            publication, {"responses": store}, STANDARD_CATALOG, initial_df
        )
        return rows(publication.history(), "series", "period", "value", "run_id")

    fallback = payload(
        "fallback",
        "dolar_blue",
        [["Fecha", "Venta"], ["9-2-2024", "20"], ["9-3-2024", "30"]],
    )
    load_responses("first", fallback, paged_response("85", [("2024-01-09", 4)]))
    assert [row[2] for row in run_refresh()] == [4.0, 1.0, 20.0, 30.0, 9.0]

    load_responses(
        "stopped",
        payload("primary", "dolar_blue", [{"fecha": "2024-01-09", "venta": 10}]),
    )
    load_responses("repeated", fallback)
    assert run_refresh() == [
        ("cc", day("2024-01"), 4.0, 1),
        ("dolar_blue", day("2024-01"), 10.0, 1),
        ("dolar_blue", day("2024-02"), 2.0, None),
        ("m2", day("2023-01"), 9.0, None),
    ]
    assert rows(output.latest().load("changed_entities")) == [("a",)]
