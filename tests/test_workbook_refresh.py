"""Tests for refreshing panels from workbooks, alone or combined with responses. The corrupt files are synthetic."""

import datetime
import os
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from macroloom.catalog import STANDARD_CATALOG, STANDARD_HEADER_RULES, US_PRICE_LEVEL
from macroloom.cli import main
from macroloom.jobs.incremental import refresh_from_stores
from macroloom.jobs.publish import ENTITIES, Publication
from macroloom.jobs.workbook_store import WorkbookStore
from macroloom.plans.publishing import refresh_from_sources, refresh_from_workbooks
from macroloom.plans.publishing_sql import REFRESH_FROM_RESPONSES_SQL
from macroloom.sources.tables import Tables, create_empty_table
from tests import brute_force
from tests.compare import assert_matches_records, assert_matches_sql
from tests.inputs import (
    NOON,
    day,
    write_tables,
    paged_response,
    rows,
    monthly_history_rows,
    read_table_rows,
    workbook,
)
from tests.spreadsheets import xlsx

LATER = NOON + datetime.timedelta(days=1)


def index_sheet(*dated_values: tuple[str, object]) -> bytes:
    return xlsx(
        [["Fecha", "ITCRM"], *([day(date), value] for date, value in dated_values)], 2
    )


@pytest.fixture(scope="module")
def sample_history(sample_dir):
    tables = (
        read_table_rows(sample_dir, name)
        for name in ("workbooks", "header_rules", "series_history")
    )
    return brute_force.merge_workbooks_into_history(*tables)


def test_workbook_refresh_matches_reference_implementation(
    spark, sample_dir, sample_history
):
    assert_matches_records(refresh_from_workbooks(spark, sample_dir), sample_history)


def test_combined_refresh_matches_per_source_results(spark, sample_dir, sample_history):
    workbook_series = (
        US_PRICE_LEVEL,
        *sorted({rule.target for rule in STANDARD_HEADER_RULES}),
    )
    history_df = refresh_from_sources(spark, sample_dir)
    is_workbook_series = F.col("series").isin(*workbook_series)
    assert_matches_records(
        history_df.filter(is_workbook_series),
        [row for row in sample_history if row["series"] in workbook_series],
    )
    responses_sql = f"SELECT * EXCLUDE (run_id) FROM ({REFRESH_FROM_RESPONSES_SQL}) WHERE series NOT IN {workbook_series}"
    assert_matches_sql(
        history_df.filter(~is_workbook_series).drop("obs_date"),
        responses_sql,
        sample_dir,
    )


def test_refresh_applies_all_pending_loads_and_late_older_file_only_fills_gaps(
    spark, tmp_path, output
):
    newer = index_sheet(
        ("2024-01-31", 1.0),
        ("2024-01-31", 2.0),
        ("2024-02-10", 3.0),
        ("2024-03-29", "s/d"),
    )
    older = index_sheet(("2024-01-31", 7.0), ("2024-02-29", 8.0), ("2024-03-29", 9.0))
    bands = xlsx(
        [
            ["Fecha", "Inferior", "Superior"],
            [day("2024-01-02"), None, 20.0],
            [day("2024-01-02"), 1.0, 2.0],
        ],
        7,
    )
    batches = [
        [workbook(newer, "real_fx", 1, modified_at=LATER)],
        [workbook(older, "real_fx", 2), workbook(b"cut", "real_fx", 3, "c")],
        [workbook(bands, "bands", 4, "b")],
    ]
    store = WorkbookStore(replace(output, root=output.root / "store", merge_every=2))
    publication = Publication(output)
    for step, files in enumerate(batches):
        store.load(
            Tables(spark, write_tables(tmp_path / str(step), workbooks=files)).read(
                "workbooks"
            ),
            STANDARD_HEADER_RULES,
        )
        # Simulate the second run stopping between the load and the refresh.
        if step != 1:
            refresh_from_stores(
                publication,
                {"sheets": store},
                STANDARD_CATALOG,
                create_empty_table(spark, "series_history"),
            )

    assert rows(
        publication.history(), "entity", "grain", "series", "period", "value", "run_id"
    ) == [
        ("a", "month", "itcrm", day("2024-01"), 2.0, 1),
        ("a", "month", "itcrm", day("2024-02"), 8.0, 2),
        ("a", "month", "itcrm", day("2024-03"), 9.0, 2),
        ("b", "day", "banda_superior", day("2024-01-02"), 20.0, 4),
        ("b", "month", "banda_superior", day("2024-01"), 20.0, 4),
    ]
    assert rows(output.latest().load(ENTITIES)) == [("a",), ("b",)]


def test_overwritten_cpi_workbook_deflates_values_from_newly_added_source(
    spark, tmp_path, output
):
    path = tmp_path / "input" / "workbooks" / "a" / "downloads" / "SeriesReport.xlsx"
    path.parent.mkdir(parents=True)

    def write_cpi_workbook(february_cpi, modified_at):
        path.write_bytes(
            xlsx([["Year", "Jan", "Feb"], [2024.0, 100.0, february_cpi]], 12)
        )
        os.utime(path, (0, modified_at.timestamp()))

    write_cpi_workbook(100.0, NOON)
    refresh_from_workbooks(spark, str(tmp_path / "input"), output.root.path)
    write_cpi_workbook(200.0, LATER)
    data_dir = write_tables(
        tmp_path / "input", payloads=[paged_response("1", [("2024-01-31", 10)])]
    )
    refresh_from_sources(spark, data_dir, output.root.path)
    panel = Publication(output).table("monthly_panel")
    assert rows(panel, "period", "reservas") == [
        (day("2024-01"), 20.0),
        (day("2024-02"), 10.0),
    ]

    with pytest.raises(ValueError, match="also fed by responses"):
        refresh_from_stores(
            Publication(output),
            {},
            STANDARD_CATALOG,
            create_empty_table(spark, "series_history"),
        )


def test_watch_scans_under_ten_percent_of_stored_bytes_for_first_and_last_entity(
    spark, tmp_path, output, monkeypatch
):
    def append_and_refresh(entity_ids):
        files = [
            workbook(index_sheet(("2024-01-31", 2.0)), "real_fx", n, f"e{n:03}")
            for n in entity_ids
        ]
        data_dir = write_tables(tmp_path / "input", workbooks=files)
        main(
            [
                "watch",
                "refresh_from_workbooks",
                "--input",
                data_dir,
                "--output",
                output.root.path,
            ]
        )

    def record_inputs_and_write(writer, *args, **kwargs):
        scanned_paths.update(
            path.removeprefix("file://") for path in writer._df.inputFiles()
        )
        write_parquet(writer, *args, **kwargs)

    scanned_paths = set()
    write_parquet = DataFrameWriter.parquet
    history = [
        row
        for n in range(300)
        for row in monthly_history_rows("itcrm", [1.0], f"e{n:03}")
    ]
    write_tables(tmp_path / "input", series_history=history)
    append_and_refresh(range(1, 299))
    tables = ("series_history.parquet", "history", "files", "observations")
    file_sizes = {
        str(file): file.stat().st_size
        for name in tables
        for file in tmp_path.glob(f"**/{name}/**/*.parquet")
    }

    monkeypatch.setattr(DataFrameWriter, "parquet", record_inputs_and_write)
    append_and_refresh([0, 299])
    assert rows(Publication(output).history().groupBy("value").count()) == [
        (1.0, 300),
        (2.0, 300),
    ]
    assert (
        0
        < sum(file_sizes.get(path, 0) for path in scanned_paths)
        < sum(file_sizes.values()) / 10
    )
