"""Tests for pagination, failover and ingestion of JSON responses. Malformed bodies are synthetic."""

import datetime
from dataclasses import replace

import pytest

from macroloom.analytics.downloads import paging_audit
from macroloom.catalog import STANDARD_CATALOG, Catalog, Series
from macroloom.jobs.ingest import ObservationStore
from macroloom.plans import feeds
from macroloom.sources.feeds import read_paged_records, scan_unpaged
from macroloom.sources.responses import PaginationConfig, ResponseShape
from macroloom.sources.tables import Tables
from tests.inputs import (
    column,
    day,
    write_tables,
    paged_response,
    payload,
    rows,
    workbook,
)
from tests.spreadsheets import xlsx

SMALL_PAGES = PaginationConfig(page_size=2, max_rows=6)
GOOD_MATRIX = [["Fecha", "Venta", "Valor"], ["2-1-2024", "1.200,50", "1.200,50"]]


def pages(entity: str, page_sizes: dict[int, int | None]) -> list[dict]:
    """Build one download's pages from sizes keyed by offset. A size of None gives an HTTP 500 with a valid body."""
    return [
        paged_response(
            "5",
            [("2024-01-01", offset)] * (2 if size is None else size),
            entity=entity,
            page_offset=offset,
        )
        | {"status": 500 if size is None else 200}
        for offset, size in page_sizes.items()
    ]


def test_pagination_stop_conditions(spark, tmp_path):
    responses = [
        *pages("cap", {0: 2, 2: 2, 4: 2, 6: 2}),
        *pages("empty", {0: 2, 2: 0, 4: 2}),
        *pages("failed", {0: 2, 2: None, 4: 2}),
        *pages("headless", {2: 2}),
        *pages("missing", {0: 2, 1: 2, 4: 2}),
        *pages("short", {-2: 2, 0: 2, 2: 1, 4: 2}),
    ]
    payloads_df = Tables(spark, write_tables(tmp_path, payloads=responses * 3)).read(
        "payloads"
    )

    assert rows(paging_audit(payloads_df, SMALL_PAGES).drop("run_id", "feed")) == [
        ("cap", "cap", 3, 6, 1),
        ("empty", "empty", 1, 2, 2),
        ("failed", "failed", 1, 2, 2),
        ("headless", "missing", 0, 0, 1),
        ("missing", "missing", 1, 2, 2),
        ("short", "short", 2, 3, 2),
    ]
    counts_df = read_paged_records(payloads_df, SMALL_PAGES).groupBy("entity").count()
    assert rows(counts_df) == [
        ("cap", 6),
        ("empty", 2),
        ("failed", 2),
        ("missing", 2),
        ("short", 3),
    ]


def test_malformed_elements_keep_their_record_number(spark, tmp_path):
    body = [
        {"fecha": "2024-01-02", "venta": " 7 "},
        3,
        None,
        {"Fecha": "2024-01-03", "venta": True},
    ]
    records_df = feeds.scan_record_json(
        spark, write_tables(tmp_path, payloads=[payload("primary", "dolar_mep", body)])
    )
    assert rows(records_df, "record_no", "obs_date", "value") == [
        (1, day("2024-01-02"), 7.0),
        (2, None, None),
        (3, None, None),
        (4, None, None),
    ]


def test_body_truncated_at_any_position_is_unreadable(spark, tmp_path):
    body = paged_response("5", [("2024-01-02", 1.5), ("2024-01-03", "2")])["body"]
    responses = [
        payload("paged", "5", body[:length], run_id=length)
        for length in range(len(body) + 1)
    ]
    outcomes_df = feeds.feed_outcomes(spark, write_tables(tmp_path, payloads=responses))
    assert column(outcomes_df, "outcome", "run_id") == ["unreadable"] * len(body) + [
        "ok"
    ]


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    record = '{"fecha": "2024-01-02", "venta": 1, "venta": 2}'
    responses = [
        payload("primary", "dolar_mep", f"[{record}{suffix}]", entity=suffix)
        for suffix in ("", ", 3")
    ]
    assert (
        rows(
            feeds.fx_quotes(
                spark.newSession(), write_tables(tmp_path, payloads=responses)
            ),
            "dolar_mep",
        )
        == [(2.0,)] * 2
    )


def test_matrix_columns_are_matched_by_exact_name(spark, tmp_path):
    bodies = {
        "reordered": [
            ["Venta", "x", "Fecha", "Venta"],
            [12.5, "", "2-1-2024", "9"],
            ["1,5"],
        ],
        "misspelt": [["Fecha ", "Venta"], ["2-1-2024", "1"]],
        "header only": [["Fecha", "Venta"]],
    }
    responses = [
        payload("fallback", "dolar_mep", body, entity)
        for entity, body in bodies.items()
    ]
    records_df = feeds.scan_header_matrix(
        spark, write_tables(tmp_path, payloads=responses)
    )
    assert rows(records_df, "entity", "record_no", "obs_date", "value") == [
        ("reordered", 1, day("2024-01-02"), 125.0),
        ("reordered", 2, None, 1.5),
    ]


@pytest.mark.parametrize(
    "misfit", [5, None, "1-1-2024", '["1-1-2024", "1"]', {"Fecha": "1-1-2024"}]
)
def test_matrix_record_numbering_skips_non_array_elements(spark, tmp_path, misfit):
    header = ["Fecha", "Venta"]
    bodies = {
        "between": [header, misfit, ["01-01-2024", 840.0], misfit, []],
        "alone": [header, misfit],
        "before the header": [misfit, header, ["01-01-2024", 840.0]],
    }
    data_dir = write_tables(
        tmp_path,
        payloads=[
            payload("fallback", "dolar_mep", body, entity)
            for entity, body in bodies.items()
        ],
    )
    assert rows(
        feeds.scan_header_matrix(spark, data_dir),
        "entity",
        "record_no",
        "obs_date",
        "value",
    ) == [
        ("between", 1, day("2024-01-01"), 8400.0),
        ("between", 2, None, None),
    ]
    assert column(feeds.feed_outcomes(spark, data_dir), "outcome", "entity") == [
        "empty",
        "empty",
        "ok",
    ]


def test_custom_response_shape_parses_new_source(spark, tmp_path):
    responses = [
        payload(
            "treasury",
            "yield",
            {"data": {"points": [{"on": "2024-01-02", "pct": 4.5}]}},
        )
    ]
    payloads_df = Tables(spark, write_tables(tmp_path, payloads=responses)).read(
        "payloads"
    )
    records_df = scan_unpaged(
        payloads_df, [ResponseShape("treasury", ("data", "points"), "on", "pct")]
    )
    assert rows(records_df, "obs_date", "value") == [(day("2024-01-02"), 4.5)]


def test_outcomes_distinguish_unreadable_from_empty(spark, tmp_path):
    records = [{"effectiveDate": "2024-01-02", "percentRate": "n/a"}, {}]
    responses = [
        payload("envelope", "tasa_fed", None, "a", status=None),
        payload("envelope", "tasa_fed", {"refRates": records}, "b", status=503),
        payload("envelope", "tasa_fed", '{"refRates": [{}]', "c"),
        payload("envelope", "tasa_fed", "null", "d"),
        payload("envelope", "tasa_fed", {"refRates": "none"}, "e"),
        payload("envelope", "tasa_fed", {"refRates": records}, "f"),
    ]
    outcomes_df = feeds.feed_outcomes(spark, write_tables(tmp_path, payloads=responses))
    assert rows(
        outcomes_df, "entity", "outcome", "n_records", "n_bad_dates", "n_bad_values"
    ) == [
        ("a", "no_answer", 0, 0, 0),
        ("b", "http_error", 0, 0, 0),
        ("c", "unreadable", 0, 0, 0),
        ("d", "empty", 0, 0, 0),
        ("e", "empty", 0, 0, 0),
        ("f", "ok", 2, 1, 2),
    ]


def test_fx_quotes_and_country_risk_use_separate_failover_policies(spark, tmp_path):
    valid_body = [{"fecha": "2024-01-02", "venta": 7, "valor": 7}]
    primary_cases = {
        "sound": (200, valid_body),
        "null values": (200, [{"fecha": "2024-01-02", "venta": None, "valor": None}]),
        "renamed field": (200, [{"fecha": "2024-01-02", "cierre": 7}]),
        "bad date": (200, [*valid_body, {"fecha": "soon"}]),
        "no records": (200, []),
        "no answer": (None, valid_body),
        "refused": (500, valid_body),
    }
    responses = []
    for feed in ("dolar_blue", "riesgo_pais"):
        for entity, (status, body) in primary_cases.items():
            responses.append(payload("primary", feed, body, entity, status=status))
            responses.append(payload("fallback", feed, GOOD_MATRIX, entity))
        responses.append(
            payload("fallback", feed, GOOD_MATRIX, "fallback refused", status=404)
        )
    data_dir = write_tables(tmp_path, payloads=responses)

    expected = {"sound": 7.0, "null values": None} | dict.fromkeys(
        ["renamed field", "bad date", "no records", "no answer"], 1200.5
    )
    assert dict(
        rows(feeds.fx_quotes(spark, data_dir), "entity", "dolar_blue")
    ) == expected | {"fallback refused": 1200.5}
    assert dict(
        rows(feeds.country_risk(spark, data_dir), "entity", "riesgo_pais")
    ) == expected | {"refused": 1200.5}


def test_fallback_rows_require_value_and_date_in_range(spark, tmp_path):
    dates = ["31-12-2003", "1-1-2004", "30-6-2025", "1-7-2025"]
    body = [["Fecha", "Venta"], *([date, "1"] for date in dates), ["2-1-2004", "-"]]
    fetched_at = datetime.datetime(2025, 6, 30, 23, 59)
    data_dir = write_tables(
        tmp_path,
        payloads=[payload("fallback", "dolar_ccl", body, fetched_at=fetched_at)],
    )
    assert rows(feeds.fx_quotes(spark, data_dir), "obs_date") == [
        (day("2004-01-01"),),
        (day("2025-06-30"),),
    ]


def test_monthly_series_uses_last_arrived_value_and_counts_invalid_dates(
    spark, tmp_path, output, caplog
):
    records = [
        ("2024-01-31", 30),
        ("2024-01-02", 10),
        ("2024-01-01", None),
        ("soon", 1),
        (None, 2),
    ]
    data_dir = write_tables(
        tmp_path,
        payloads=[paged_response("5", records), paged_response("999", records)],
    )
    series_df = feeds.catalog_series(spark, data_dir, output.root.path)
    assert rows(series_df, "series", "period", "value") == [
        ("tc_mayorista", day("2024-01"), 10.0)
    ]
    assert rows(output.latest().load("undated_records"), "series", "n_records") == [
        ("tc_mayorista", 2)
    ]
    assert "undated_records: 2" in caplog.text
    assert rows(
        feeds.arrival_order_audit(spark, data_dir), "loaded_value", "closing_value"
    ) == [(10.0, 30.0)]


def test_ingest_quarantines_with_reasons_and_is_idempotent(spark, tmp_path, output):
    responses = [
        paged_response("5", [("2024-01-02", "junk"), ("soon", 1)]),
        paged_response("999", [("2024-01-02", 1)]),
        payload("primary", "dolar_mep", "<html>"),
        payload("fallback", "dolar_mep", GOOD_MATRIX, status=500),
    ]
    data_dir = write_tables(tmp_path, payloads=responses * 2)
    for _ in range(2):
        loaded_df = feeds.ingest_payloads(spark, data_dir, output.root.path)
        assert rows(loaded_df, "series", "record_no", "value") == [
            ("tc_mayorista", 1, None)
        ]
        assert rows(
            ObservationStore(output).quarantine(), "reason", "feed", "date_text"
        ) == [
            ("bad_date", "5", "soon"),
            ("http_error", "dolar_mep", None),
            ("unknown_feed", "999", None),
            ("unreadable", "dolar_mep", None),
        ]


@pytest.mark.parametrize(
    "arrivals", [[[4], [0, 4], [2, 6], [0, 2]], [[6, 2], [4], [0]]]
)
def test_out_of_order_page_is_loaded_after_preceding_pages_arrive(
    spark, tmp_path, output, arrivals
):
    responses = pages("whole", {0: 2, 2: 2, 4: 2, 6: 2}) + pages(
        "cut", {0: 2, 2: None, 4: 2}
    )
    store = ObservationStore(output, paging=SMALL_PAGES)
    seen_offsets = set()

    def create_payloads_df(offsets, dir_name):
        data_dir = write_tables(
            tmp_path / dir_name,
            payloads=[row for row in responses if row["page_offset"] in offsets],
        )
        return Tables(spark, data_dir).read("payloads")

    for step, offsets in enumerate(arrivals):
        store.load(create_payloads_df(offsets, f"batch{step}"), STANDARD_CATALOG)
        seen_offsets.update(offsets)
        full_load_df = read_paged_records(
            create_payloads_df(seen_offsets, f"all{step}"), SMALL_PAGES
        )
        columns = ["entity", "page_offset", "record_no", "value"]
        assert rows(store.observations(), *columns) == rows(full_load_df, *columns)
    assert store.observations().count() == 8


def test_overlapping_run_batches_load_without_duplicates(spark, tmp_path, output):
    for step, run_ids in enumerate([[5], [1, 2], [9], [2, 5, 7]]):
        responses = [
            paged_response("5", [("2024-01-02", 1)], run_id=run_id)
            for run_id in run_ids
        ]
        loaded_df = feeds.ingest_payloads(
            spark,
            write_tables(tmp_path / str(step), payloads=responses),
            output.root.path,
        )
    assert rows(loaded_df, "run_id") == [(1,), (2,), (5,), (7,), (9,)]


def test_sixth_page_is_read_by_default_but_skipped_and_reported_under_row_limit(
    spark, tmp_path, output
):
    responses = [
        paged_response("5", [("2024-01-02", 1)] * 3000, page_offset=3000 * n)
        for n in range(6)
    ]
    data_dir = write_tables(tmp_path, payloads=responses)
    assert (
        read_paged_records(Tables(spark, data_dir).read("payloads")).count() == 18_000
    )
    assert feeds.ingest_payloads(spark, data_dir, output.root.path).count() == 15_000
    assert rows(output.latest().load("pages_left_out"), "page_offset", "n_records") == [
        (15_000, 3000)
    ]


def test_unknown_feed_is_loaded_once_added_to_catalog(spark, tmp_path, output):
    store = ObservationStore(replace(output, merge_every=2), paging=SMALL_PAGES)
    empty_catalog = Catalog(())
    catalog_with_feed = Catalog((Series("x", "5"),))
    steps = [
        (empty_catalog, {0: 2, 4: 2}, [], [4]),
        (catalog_with_feed, {}, [0, 0], [4]),
        (empty_catalog, {0: 2, 2: 2}, [0, 0, 4, 4], []),
        (catalog_with_feed, {0: 2, 2: 2, 4: 2}, [0, 0, 2, 2, 4, 4], []),
    ]
    for step, (catalog, page_sizes, expected_values, skipped_offsets) in enumerate(
        steps
    ):
        store.load(
            Tables(
                spark,
                write_tables(tmp_path / str(step), payloads=pages("a", page_sizes)),
            ).read("payloads"),
            catalog,
        )
        assert column(store.observations(), "value", "page_offset") == expected_values
        assert (
            column(store.pages_left_out(), "page_offset", "run_id") == skipped_offsets
        )
    assert (
        store.versions.live() == [4]
        and rows(store.quarantine(), "reason") == [("unknown_feed",)] * 3
    )


def test_source_report_lists_load_status_per_input(spark, tmp_path):
    responses = [
        paged_response(
            "5",
            [
                ("2024-01-02", 1),
                ("2024-01-02", 2),
                ("2024-01-31", None),
                ("2024-03-01", 3),
                ("soon", 4),
            ],
        ),
        paged_response("4", [("2024-01-02", 1)] * 3000),
        paged_response("4", [("2024-05-05", 1)], page_offset=6000),
        payload("paged", "999", "<html>"),
        payload("primary", "dolar_mep", "<html>"),
        payload("fallback", "dolar_mep", GOOD_MATRIX),
        payload("envelope", "tasa_fed", None, status=500),
    ]
    cpi_xlsx = xlsx([["Year", "Jan", "Feb"], [2023.0, 1.0, 2.0]], 12)
    files = [
        workbook(cpi_xlsx, "project", 1),
        workbook(cpi_xlsx, "downloads", 2),
        workbook(b"made-up damage", "bands", 3),
    ]
    report_df = feeds.source_report(
        spark, write_tables(tmp_path, payloads=responses * 2, workbooks=files)
    )
    assert rows(report_df.drop("entity")) == [
        ("feed", 1, "4", "cut_short", 1, day("2024-01-02"), day("2024-01-02"), 0, 1),
        ("feed", 1, "5", "loaded", 3, day("2024-01-02"), day("2024-03-01"), 0, 0),
        ("feed", 1, "999", "ignored", 0, None, None, 1, 0),
        (
            "feed",
            1,
            "dolar_mep",
            "failover",
            1,
            day("2024-01-02"),
            day("2024-01-02"),
            1,
            0,
        ),
        ("feed", 1, "tasa_fed", "failed", 0, None, None, 0, 0),
        ("file", 1, "project", "ignored", 0, None, None, 0, 0),
        ("file", 2, "downloads", "loaded", 2, day("2023-01"), day("2023-02"), 0, 0),
        ("file", 3, "bands", "failed", 0, None, None, 0, 0),
    ]
