"""Tests for individual transformation steps and small reports, using hand-computed expected values."""

import datetime

from macroloom.analytics.money import DEPOSITS, LOANS
from macroloom.plans import (
    economics,
    feeds,
    history,
    observations,
    quality,
    records,
    steps,
)
from tests.inputs import (
    column,
    day,
    write_tables,
    observation,
    paged_response,
    payload,
    rows,
    history_row,
    monthly_history_rows,
)


def test_deflate_rebases_usd_to_latest_observed_or_stored_cpi(spark, tmp_path):
    cpi_rows = monthly_history_rows(
        "us_cpi", [100.0, None, 125.0], start="2024-01"
    ) + monthly_history_rows("us_cpi", [0.0], "zero")
    dates = [
        "2023-12-31",
        "2024-01-01",
        "2024-02-10",
        "2024-03-01",
        "2024-04-01",
        "2025-06-30",
    ]
    obs_rows = [observation("reservas", date, 10.0) for date in dates] + [
        observation("us_cpi", "2024-04-30", 200.0)
    ]
    obs_rows += [
        observation("reservas", "2024-01-01", 10.0, entity)
        for entity in ("none", "zero")
    ]
    deflated_df = steps.deflate(
        spark, write_tables(tmp_path, series_history=cpi_rows, observations=obs_rows)
    )
    assert column(deflated_df.filter("entity = 'a'"), "real_value", "obs_date") == [
        None,
        20.0,
        20.0,
        16.0,
        10.0,
        10.0,
    ]
    assert rows(deflated_df.filter("entity != 'a'"), "entity", "real_value") == [
        ("none", 10.0),
        ("zero", None),
    ]


def test_money_and_credit(spark, tmp_path):
    amounts = {
        "depositos_usd": 5.0,
        "reservas": 4.0,
        "tc_mayorista": 2.0,
        "m2": 48.0,
        "base_monetaria": 16.0,
    }
    amounts |= dict.fromkeys([*LOANS[1:], *DEPOSITS], 10.0)
    history_rows = [
        history_row(name, "2024-01", value) for name, value in amounts.items()
    ]
    updates = {LOANS[0]: 10.0, "ipc_mensual": 100.0, "base_monetaria": 0.0}
    obs_rows = [
        observation(name, "2024-02-29", value) for name, value in updates.items()
    ]
    assert rows(
        economics.money_and_credit(
            spark,
            write_tables(tmp_path, series_history=history_rows, observations=obs_rows),
        )
    ) == [
        ("a", day("2024-01"), None, 30.0, None, 60.0, None, 0.25, 3.0, 0.5),
        ("a", day("2024-02"), 60.0, 30.0, 60.0, 30.0, 2.0, 0.25, None, None),
    ]


def test_real_fx_misalignment_has_no_lookahead(spark, tmp_path):
    history_rows = monthly_history_rows(
        "tcr_usa", [1.0, 3.0, None, 9.0, 2.0]
    ) + monthly_history_rows("tcr_elsewhere", [1.0])
    data_dir = write_tables(
        tmp_path,
        series_history=history_rows,
        observations=[observation("tcr_usa", "2023-04-09", 2.0)],
    )
    assert rows(
        economics.real_fx_misalignment(spark, data_dir).drop("entity", "series")
    ) == [
        (day("2023-01"), 1.0, 1, 1.0, 0, None),
        (day("2023-02"), 3.0, 2, 1.5, 1, day("2023-01")),
        (day("2023-04"), 2.0, 3, 1.0, 1, day("2023-01")),
        (day("2023-05"), 2.0, 4, 1.0, 1, day("2023-01")),
    ]


def test_observation_reports(spark, tmp_path):
    def make_observation(date, value, landed_day):
        return observation(
            "m2", date, value, landed_at=datetime.datetime(2024, 1, landed_day)
        )

    obs_rows = [
        make_observation("2024-01-02", 9.0, 3),
        make_observation("2024-01-02", 5.0, 20),
        make_observation("2024-01-10", 1.0, 14),
    ]
    data_dir = write_tables(
        tmp_path,
        observations=[
            *obs_rows,
            make_observation("2024-01-11", float("nan"), 12),
            make_observation(None, None, 1),
        ],
    )
    assert rows(observations.month_averages(spark, data_dir)) == [
        ("a", "m2", day("2024-01"), 2, 3, 6, 1, 5, 1)
    ]
    assert rows(quality.publication_lag(spark, data_dir)) == [("a", "m2", 2, 1, 2.5, 4)]
    assert rows(steps.nan_to_null(spark, data_dir)) == [("a", "m2", 3, 1, 1)]
    assert rows(steps.month_bucket(spark, data_dir)) == [("a", day("2024-01"), 4)]
    assert column(steps.drop_null_keys(spark, data_dir), "value", "seq") == [
        9.0,
        5.0,
        1.0,
        None,
    ]
    assert rows(steps.select_rename(spark, data_dir).filter("value = 1")) == [
        ("a", "m2", day("2024-01-10"), 1.0)
    ]


def test_history_reports(spark, tmp_path):
    history_rows = [
        *monthly_history_rows("us_cpi", [1.0, 2.0, None]),
        history_row("us_cpi", "2022-12-24", 7.0, grain="day"),
    ]
    data_dir = write_tables(tmp_path, series_history=history_rows)
    assert column(history.series_from_history(spark, data_dir), "value") == [1.0, 2.0]
    assert rows(history.last_valid(spark, data_dir), "grain", "value") == [
        ("day", 7.0),
        ("month", 2.0),
    ]
    assert column(steps.format_period(spark, data_dir), "period_key") == [
        "2022-12-24",
        "2023-01",
        "2023-02",
        "2023-03",
    ]
    assert [row.value for row in steps.sort_by_period(spark, data_dir).collect()] == [
        7.0,
        1.0,
        2.0,
        None,
    ]
    assert rows(steps.conform_schema(spark, data_dir))[0][3:] == (
        day("2022-12-24"),
        7.0,
        None,
        None,
        None,
    )

    write_tables(tmp_path, series_history=[history_row("m2", "2023-02", 5.0)])
    assert column(steps.keep_nominal(spark, data_dir), "m2_corriente") == [
        None,
        5.0,
        5.0,
    ]


def test_parsing_steps_return_raw_strings_with_parsed_values(spark, tmp_path):
    raw_rows = [
        ("iso", "2024-03", "1.5"),
        ("iso", "2024-03", "1,5"),
        ("local", "1-3-2024", "1.5"),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_records=[
            dict(zip(["notation", "date_text", "value_text"], row)) for row in raw_rows
        ],
    )
    assert rows(steps.parse_date(spark, data_dir)) == [
        ("2024-03", 2, day("2024-03-01"))
    ]
    assert rows(steps.parse_date_dmy(spark, data_dir)) == [
        ("1-3-2024", 1, day("2024-03-01"))
    ]
    assert rows(steps.coerce_number(spark, data_dir)) == [
        ("1,5", 1, None),
        ("1.5", 1, 1.5),
    ]
    assert rows(steps.parse_locale_number(spark, data_dir)) == [("1.5", 1, 15.0)]


def test_stored_sheet_reports(spark, tmp_path):
    def make_sheet_cells(sheet_id, layout, header_row, *sheet_rows):
        return [
            {
                "sheet_id": sheet_id,
                "entity": "a",
                "layout": layout,
                "row_no": row_no,
                "col_no": col_no,
                "cell_text": text,
            }
            for row_no, row in enumerate(sheet_rows, header_row)
            for col_no, text in enumerate(row, 1)
        ]

    cells = make_sheet_cells(
        1, "cpi", 12, ["Year", "Jan", "Feb"], ["2023.0", "s/d", "2"], ["2024", "3"]
    )
    data_dir = write_tables(
        tmp_path,
        sheet_cells=cells
        + make_sheet_cells(2, "bands", 7, ["Superior menos inferior", "Nota"]),
    )
    assert rows(steps.year_month_to_date(spark, data_dir)) == [
        (1, "a", day("2023-02"), day("2024-01"))
    ]
    assert column(steps.match_label(spark, data_dir), "target", "header") == [
        None,
        "banda_inferior",
        "banda_superior",
    ]


def test_catalog_lookup_maps_feeds_to_series(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        payloads=[
            paged_response("5", []),
            paged_response("999", []),
            payload("primary", "dolar_mep", []),
        ],
    )
    assert column(feeds.catalog_lookup(spark, data_dir), "series", "feed") == [
        "tc_mayorista",
        None,
        "dolar_mep",
    ]


def test_fetch_attempts_are_reconciled_with_observations(spark, tmp_path):
    request = {"entity": "a", "series": "dolar_mep", "source": "primary"}
    attempts = [
        {**request, "run_id": run_id, "outcome": outcome}
        for run_id, outcome in enumerate(["ok", "ok", "error"])
    ]
    obs_rows = [
        observation("dolar_mep", "2024-01-02", 1.0, run_id=run_id, source="primary")
        for run_id in (0, 2, 3)
    ]
    mismatches_df = quality.attempt_reconciliation(
        spark, write_tables(tmp_path, observations=obs_rows, fetch_attempts=attempts)
    )
    assert rows(mismatches_df, "run_id", "problem") == [
        (1, "nothing_delivered"),
        (2, "delivered_despite_failure"),
        (3, "not_logged"),
    ]


def test_undated_records_are_recovered_only_with_configured_date_patterns(
    spark, tmp_path, output
):
    cases = [
        ("iso", " 05/01/2025", "x", "dmy_slash", day("2025-01-05"), None, "released"),
        ("iso", "5-1-2025", "1.5", "dmy_dash", day("2025-01-05"), 1.5, "released"),
        ("local", "2025-01", "1.5", "iso", day("2025-01"), 15.0, "released"),
        ("local", "5/1/2025", "s/d", "dmy_slash", day("2025-01-05"), None, "bad_value"),
        ("iso", "01/13/2025", "2", None, None, 2.0, "bad_date"),
        ("local", "\xa0", None, None, None, None, "no_date"),
    ]
    raw_rows = [case[:3] for case in cases] + [("iso", "2025-01-05", "dated already")]
    column_names = ("notation", "date_text", "value_text")
    raw_records = [
        observation("m2", None, None, seq=seq) | dict(zip(column_names, row))
        for seq, row in enumerate(raw_rows)
    ]
    data_dir = write_tables(tmp_path, raw_records=raw_records * 2)

    recovery_df = records.recover_undated_records(spark, data_dir, output.root.path)
    assert [row[4:] for row in rows(recovery_df)] == [case[3:] for case in cases]
    assert column(output.latest().load("records"), "value", "seq") == [None, 1.5, 15.0]
    expected_quarantine = [
        (seq, *case[:3], case[-1]) for seq, case in enumerate(cases)
    ][3:]
    assert (
        rows(output.latest().load("quarantine"), "seq", *column_names, "reason")
        == expected_quarantine
    )

    month_first_df = records.recover_undated_records(
        spark, data_dir, patterns={"mdy": "MM/DD/YYYY"}
    )
    assert rows(month_first_df.filter("outcome = 'released'"), "obs_date") == [
        (day("2025-01-13"),),
        (day("2025-05-01"),),
    ]
