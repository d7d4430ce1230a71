"""Tests for writing, reading, diffing and repairing published documents. All corrupt documents are synthetic."""

import json
import math

from macroloom.jobs.publish import DOCUMENTS, read_published_sections
from macroloom.plans import documents, publishing
from macroloom.sources import snapshots
from macroloom.sources.tables import Tables
from macroloom.storage import Folder
from tests.inputs import (
    column,
    day,
    document,
    write_tables,
    month,
    observation,
    rows,
    history_row,
    monthly_history_rows,
)


def monthly_document(**lists: list) -> dict:
    """Build a document whose monthly section contains the given lists, starting in January 2023."""
    n_months = len(next(iter(lists.values())))
    return {
        "mensual": {
            "fecha": [f"{month(offset):%Y-%m}" for offset in range(n_months)],
            **lists,
        }
    }


def test_documents_are_strict_json_and_round_trip_exactly(spark, tmp_path, output):
    special_char_entity = '{"São Tomé"\n}'
    values = [None, 0.1 + 0.2, 1e-310, 1.7e308]
    history = monthly_history_rows("tasa_fed", values, special_char_entity) + [
        history_row("riesgo_pais", "2024-01-09", 2.0, "b", "day")
    ]
    # Deflating this amount overflows.
    history += monthly_history_rows(
        "m2", [1.7e308], special_char_entity
    ) + monthly_history_rows("ipc_mensual", [100.0], special_char_entity)
    publishing.write_snapshot(
        spark,
        write_tables(tmp_path, series_history=history, observations=[]),
        output.root.path,
    )

    def reject_constant(constant):
        raise AssertionError(f"{constant} is not JSON")

    bodies_by_entity = dict(rows(snapshots.read_documents(output.latest() / DOCUMENTS)))
    monthly_doc, daily_doc = (
        json.loads(bodies_by_entity[entity], parse_constant=reject_constant)
        for entity in (special_char_entity, "b")
    )
    assert monthly_doc["mensual"]["fecha"] == [
        "2023-01",
        "2023-02",
        "2023-03",
        "2023-04",
    ]
    assert monthly_doc["mensual"]["tasa_fed"] == values
    assert monthly_doc["mensual"]["m2"] == [None, None, None, 1.7e308]
    assert {len(items) for items in monthly_doc["mensual"].values()} == {4} and len(
        monthly_doc["mensual"]
    ) == 86
    assert monthly_doc["diario"] == daily_doc["mensual"] == {}
    assert daily_doc["diario"]["fecha"] == ["2024-01-09"]

    round_trip_df = snapshots.read_snapshot(read_published_sections(output.latest()))
    assert column(round_trip_df.filter("measure = 'tasa_fed'"), "value") == values


def test_reports_corrupt_section_and_still_reads_valid_section(spark, tmp_path, output):
    daily_section = {
        "fecha": ["soon", "2024-01-09"],
        "x": [1.0, math.nan],
        "note": "no list",
    }
    docs = [
        document(
            1,
            {
                "mensual": {"fecha": ["2024-01"], "x": [1.0, 2.0]},
                "diario": daily_section,
            },
        ),
        document(2, {"mensual": {"x": [1.0]}, "diario": {}}),
        document(3, json.dumps(monthly_document(x=[1.0]))[:-1]),
    ]
    cells_df = documents.read_snapshot(
        spark, write_tables(tmp_path, snapshot_docs=docs), output.root.path
    )
    assert rows(cells_df) == [(1, "a", "diario", "x", 2, day("2024-01-09"), None)]
    assert rows(
        output.latest().load("unreadable_sections"), "doc_id", "section", "problem"
    ) == [
        (1, "mensual", "lists of unequal length"),
        (2, "mensual", "no date list"),
        (3, "diario", "not valid JSON"),
        (3, "mensual", "not valid JSON"),
    ]


def test_import_restores_nominal_and_unshifted_values_from_latest_document_only(
    spark, tmp_path
):
    measures = {"m2": [9.0] * 14, "m2_corriente": [4.0] * 14, "ipc_index": [1.0] * 14}
    body = monthly_document(rem_interanual=[None] * 12 + [1.0, 2.0], **measures)
    docs = [
        document(1, monthly_document(cc=[1.0])),
        document(2, body),
        document(3, body, "b"),
        document(4, "", "b"),
    ]
    imported_df = documents.import_snapshot(
        spark, write_tables(tmp_path, snapshot_docs=docs)
    )
    assert set(rows(imported_df, "entity", "series")) == {
        ("a", "m2"),
        ("a", "rem_interanual"),
    }
    assert column(imported_df.filter("series = 'm2'"), "value") == [4.0] * 14
    assert (
        column(imported_df.filter("series = 'rem_interanual'"), "value")
        == [1.0, 2.0] + [None] * 12
    )


def test_diff_compares_consecutive_documents_including_unreadable_ones(spark, tmp_path):
    bodies = [
        monthly_document(x=[1.0, 2.0, 3.0, None]),
        monthly_document(x=[1.0, 5.0, None, 4.0]),
        "",
    ]
    docs = [document(doc_id, body) for doc_id, body in enumerate(bodies, 1)]
    diff_df = documents.snapshot_diff(spark, write_tables(tmp_path, snapshot_docs=docs))
    assert rows(diff_df.drop("section", "measure", "entity")) == [
        (2, 1, 1, 1, 1, 1),
        (3, 2, 0, 3, 0, 0),
    ]


def test_repairs_repeated_deflation_across_multiple_outages(spark, tmp_path):
    price_index = [0.5, 0.64, 0.8, 1.0]

    def build_deflated_document(nominal):
        return monthly_document(
            m2=[
                float(f"{amount / deflator:.0f}")
                for amount, deflator in zip(nominal, price_index)
            ],
            m2_corriente=nominal,
        )

    revised_values = [1000.0, 1110.0, 1200.0, 1300.0]
    bodies = [
        build_deflated_document([1000.0, 1100.0, 1200.0, 1300.0]),
        build_deflated_document(revised_values),
    ]
    for _ in range(2):
        bodies.append(build_deflated_document(bodies[-1]["mensual"]["m2"]))
    bodies.insert(3, "cut off")
    docs = [document(doc_id, body) for doc_id, body in enumerate(bodies, 1)]

    repaired_df = documents.repair_archive_drift(
        spark, write_tables(tmp_path, snapshot_archive=docs)
    )
    assert column(repaired_df, "published")[0] == 4000.0
    assert column(repaired_df, "value") == revised_values
    assert column(repaired_df, "repair") == ["repeated_deflation"] * 3 + [None]
    assert column(repaired_df, "source_doc_id") == [1, 2, 1, 1]


def test_detects_repeated_deflation_after_price_index_rebasing(spark, tmp_path):
    docs = [
        document(
            1, monthly_document(m2=[400.0, 200.0, 100.0], m2_corriente=[100.0] * 3)
        ),
        document(
            2,
            monthly_document(
                m2=[6400.0, 1600.0, 400.0, 100.0],
                m2_corriente=[800.0, 400.0, 200.0, 100.0],
            ),
        ),
    ]
    repaired_df = documents.repair_archive_drift(
        spark, write_tables(tmp_path, snapshot_archive=docs)
    )
    assert column(repaired_df, "value") == [100.0] * 4


def test_repairs_repeated_shift(spark, tmp_path):
    expected = [float(number) for number in range(1, 29)]
    shifted_once = [None] * 12 + expected[:-12]
    shifted_twice = [None] * 12 + shifted_once[:-12]
    docs = [
        document(1, monthly_document(rem_interanual=shifted_once)),
        document(2, monthly_document(rem_interanual=shifted_twice)),
    ]
    repaired_df = documents.repair_archive_drift(
        spark, write_tables(tmp_path, snapshot_archive=docs)
    )
    assert column(repaired_df, "value") == expected[:16]
    assert column(repaired_df, "repair") == [None] * 12 + ["repeated_shift"] * 4


def test_replaces_only_stale_forward_fills(spark, tmp_path):
    runs_by_entity = {
        "stale": [
            [9.0, 10.0, 10.0, 10.0],
            [9.0, 10.0, 12.0, 10.0],
            [9.0, 10.0, 12.0, 10.0, 10.0],
        ],
        "overtaken": [
            [9.0, 10.0, 10.0, 10.0],
            [9.0, 10.0, 12.0, 10.0],
            [9.0, 10.0, 12.0, 13.0],
        ],
        "steady": [[9.0, 10.0, 10.0, 10.0], [8.0, 10.0, 10.0, 10.0]],
        "revised": [[40.0] * 6, [40.0, 41.0, 40.0, 40.0, 40.0, 40.0, 45.0]],
        "unclear": [[40.0] * 3, [40.0, 41.0, 40.0]],
    }
    bodies = [
        (entity, monthly_document(tasa_fed=values))
        for entity in runs_by_entity
        for values in runs_by_entity[entity]
    ]
    docs = [
        document(doc_id, body, entity) for doc_id, (entity, body) in enumerate(bodies)
    ]
    repaired_df = documents.repair_archive_drift(
        spark, write_tables(tmp_path, snapshot_archive=docs)
    )
    assert rows(
        repaired_df.filter("not value <=> published or repair is not null")
    ) == [
        ("stale", "tasa_fed", day("2023-04"), 10.0, 12.0, "stale_fill", 1),
        ("stale", "tasa_fed", day("2023-05"), 10.0, 12.0, "stale_fill", 1),
        ("unclear", "tasa_fed", day("2023-03"), 40.0, 40.0, "possible_stale_fill", 10),
    ]


def test_isolated_repeated_deflation_is_repaired_if_large_and_flagged_otherwise(
    spark, tmp_path
):
    docs = [
        document(
            doc_id + offset,
            monthly_document(
                m2=[real * nominal / 100, 100, 100], m2_corriente=[nominal, 100, 100]
            ),
            entity,
        )
        for doc_id, entity, real in ((1, "jump", 400.0), (3, "slight", 102.0))
        for offset, nominal in enumerate([100.0, real])
    ]
    repaired_df = documents.repair_archive_drift(
        spark, write_tables(tmp_path, snapshot_archive=docs)
    )
    assert [
        row[2:] for row in rows(repaired_df, "entity", "period", "value", "repair")
    ] == [
        (100.0, "repeated_deflation"),
        *[(100.0, None)] * 2,
        (102.0, "possible_repeated_deflation"),
        *[(100.0, None)] * 2,
    ]


def test_traces_cell_lineage_across_archive_and_current_snapshots(spark, tmp_path):
    initial_body = monthly_document(
        m2=[200, 110, 110],
        m2_corriente=[100, 110, 110],
        tasa_fed=[9, 10, 10],
        cc=[5, None, None],
    )
    initial_body["mensual"]["cc_corriente"] = [None] * 3
    outage_body = monthly_document(
        m2=[400, 120, 120],
        m2_corriente=[200, 120, 120],
        tasa_fed=[9, 12, 10],
        cc=[5, None, None],
    )
    archived_docs = [
        document(1, initial_body),
        document(2, "made-up damage"),
        document(3, outage_body),
        document(4, outage_body),
    ]
    latest_docs = [document(2, monthly_document(unknown=[1])), document(5, "")]
    repaired_df = documents.repair_snapshot_drift(
        spark,
        write_tables(
            tmp_path, snapshot_archive=archived_docs, snapshot_docs=latest_docs
        ),
    )
    assert [(series, *rest) for _, series, _, *rest in rows(repaired_df)] == [
        ("cc", 5.0, None, "lost", None),
        *[("cc", None, None, "none", None)] * 2,
        ("m2", 200.0, 100.0, "recovered", 1),
        *[("m2", 120.0, 120.0, "none", 3)] * 2,
        ("tasa_fed", 9.0, 9.0, "none", 1),
        ("tasa_fed", 12.0, 12.0, "none", 3),
        ("tasa_fed", 10.0, 12.0, "refilled", 3),
    ]


def test_documents_with_same_id_and_timestamp_are_ordered_by_body(spark, tmp_path):
    archived_docs = [document(1, monthly_document(tasa_fed=[1, 2]))]
    data_dir = write_tables(
        tmp_path,
        snapshot_archive=archived_docs,
        snapshot_docs=[document(1, monthly_document(tasa_fed=[3]))],
    )
    repaired_df = documents.repair_snapshot_drift(spark, data_dir)
    assert rows(repaired_df, "published", "value", "repair") == [
        (None, 2.0, "recovered"),
        (3.0, 3.0, "none"),
    ]


def test_refresh_from_published_does_not_deflate_or_shift_twice(spark, tmp_path):
    history = monthly_history_rows("m2", [100.0]) + monthly_history_rows(
        "ipc_mensual", [0.0, 100.0]
    )
    history += monthly_history_rows(
        "rem_interanual", [float(n) for n in range(1, 15)], "expectant"
    )
    observations = [
        observation("ipc_mensual", "2023-03-31", 50.0),
        observation("m2", "2023-01-31", 80.0),
        observation("tasa_fed", "2024-03-01", 5.0, "expectant"),
        observation("riesgo_pais", "2023-01-09", 7.0, "new"),
    ]
    refreshed_df = publishing.refresh_from_published(
        spark, write_tables(tmp_path, series_history=history, observations=observations)
    )

    # February's forward-filled value was already published, so revising January does not update it.
    # Only two inflation expectations were ever published.
    assert column(refreshed_df.filter("measure = 'm2_corriente'"), "value") == [
        80.0,
        100.0,
        100.0,
    ]
    assert column(refreshed_df.filter("measure = 'm2'"), "value") == [
        240.0,
        150.0,
        100.0,
    ]
    assert column(refreshed_df.filter("measure = 'rem_interanual'"), "value") == [
        1.0,
        2.0,
        2.0,
    ]
    assert rows(refreshed_df.filter("section = 'diario'")) == [
        ("new", "diario", day("2023-01-09"), "riesgo_pais", 7.0)
    ]


def test_duplicate_json_keys_keep_last_value_in_new_session(spark, tmp_path):
    body = '{"note": 1, "note": 2, "mensual": {}, "mensual": {"fecha": ["2024-01"], "x": [1], "x": [2]}}'
    cells_df = documents.read_snapshot(
        spark.newSession(), write_tables(tmp_path, snapshot_docs=[document(1, body)])
    )
    assert rows(cells_df, "measure", "value") == [("x", 2.0)]


def test_export_round_trip_preserves_entity_names(spark, tmp_path):
    docs = [
        (entity, json.dumps({"n": n}))
        for n, entity in enumerate(["", " a", "A", "a", "a/b=c:%41+", "entity=x"])
    ]
    export_dir = Folder(spark, str(tmp_path / "snapshot_docs"))
    snapshots.export_documents(
        spark.createDataFrame(docs, "entity string, body string"), export_dir
    )
    round_trip_df = Tables(spark, str(tmp_path)).read("snapshot_docs")
    assert rows(round_trip_df, "entity", "body") == [
        (entity, f"{body}\n") for entity, body in docs
    ]
