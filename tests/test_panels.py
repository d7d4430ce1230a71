"""Tests for resampling, forward fill, deflation and the monthly and daily panels against hand-computed values."""

import itertools
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pytest import approx

from macroloom.catalog import MAX_CONFIG_ROWS, STANDARD_CATALOG, Catalog, Series
from macroloom.operators import panels
from macroloom.operators.history import merge_history
from macroloom.operators.resample import resample_month_last
from macroloom.operators.series import apply_retention
from macroloom.plans import history, observations, publishing
from macroloom.sources.tables import Tables
from tests.inputs import (
    column,
    day,
    write_tables,
    month,
    observation,
    rows,
    history_row,
    monthly_history_rows,
)


def test_resample_takes_last_non_null_value_per_column(spark):
    daily_rows = [
        ("a", day("2024-01-10"), 1.0, 10.0),
        ("a", day("2024-01-20"), 2.0, None),
        ("a", None, 3.0, 3.0),
    ]
    df = spark.createDataFrame(
        daily_rows, "entity string, obs_date date, x double, y double"
    )
    assert rows(resample_month_last(df, ["entity"], ["x", "y"], ["obs_date"])) == [
        ("a", day("2024-01"), 2.0, 10.0)
    ]


def test_late_mid_month_correction_does_not_overwrite_closing_value(spark, tmp_path):
    observation_rows = [
        observation("m2", "2024-01-30", 30.0),
        observation("m2", "2024-01-02", 10.0, run_id=2),
        observation("m2", "2024-01-31", math.nan, run_id=3),
        observation("m2", "2024-02-01", math.inf),
    ]
    monthly_df = observations.resample_month_last(
        spark, write_tables(tmp_path, observations=observation_rows)
    )
    assert rows(monthly_df.drop("entity", "series")) == [
        (day("2024-01"), 30.0, day("2024-01-30"), 10.0),
        (day("2024-02"), None, None, None),
    ]


def test_ordering_is_exact_across_int64_range_of_run_id_and_seq(spark, tmp_path):
    boundary_values = [-(2**63), 2**63 - 2, 2**63 - 1]
    sort_keys = list(
        itertools.product(
            ["2024-01-01", "2024-01-30", "2024-01-31"], boundary_values, boundary_values
        )
    )
    observation_rows = [
        observation("m2", date, float(n), f"{last_index:02}", run_id, seq)
        for last_index in range(len(sort_keys))
        for n, (date, run_id, seq) in enumerate(sort_keys[: last_index + 1])
    ]
    monthly_df = observations.resample_month_last(
        spark, write_tables(tmp_path, observations=observation_rows)
    )
    assert column(monthly_df, "value", "entity") == list(range(len(sort_keys)))


def test_deduplication_keeps_whole_rows_including_nulls(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        observations=[
            observation("m2", "2024-01-02", value) for value in (None, 5.0, None)
        ]
        * 2,
    )
    assert rows(observations.dedup_keep_first(spark, data_dir), "value") == [(None,)]
    assert rows(observations.dedup_keep_last(spark, data_dir), "value") == [(None,)]
    assert rows(
        observations.resample_day_last(spark, data_dir), "value", "n_records"
    ) == [(5.0, 3)]


def test_merge_keeps_all_rows_and_columns_and_never_overwrites_with_null(spark):
    updates_df = spark.createDataFrame(
        [(2, None, 7.0), (3, 30.0, None)], "period int, x double, new double"
    )
    existing_df = spark.createDataFrame(
        [(1, 1.0, 8.0), (2, 2.0, None), (3, 3.0, None)],
        "period int, x double, ended double",
    )
    merged_df = merge_history(updates_df, existing_df, ["period"])
    assert rows(merged_df) == [
        (1, 1.0, None, 8.0),
        (2, 2.0, 7.0, None),
        (3, 30.0, None, None),
    ]


def test_chain_index_skips_first_and_null_rates_and_allows_non_positive_factors(
    spark, tmp_path
):
    rates = [50.0, 25.0, None, 28.0, -200.0, -100.0, 5.0]
    data_dir = write_tables(
        tmp_path, series_history=monthly_history_rows("ipc_mensual", rates)
    )
    assert column(history.chain_index(spark, data_dir), "chained") == approx(
        [1, 1.25, 1.25, 1.6, -1.6, 0, 0]
    )


def test_missing_inflation_rate_is_forward_filled(spark, tmp_path):
    history_rows = monthly_history_rows(
        "ipc_mensual", [50.0, 25.0, None, 28.0]
    ) + monthly_history_rows("m2", [100.0, None, 150.0, 200.0])
    deflated_df = history.deflate_by_rate(
        spark, write_tables(tmp_path, series_history=history_rows)
    )
    assert column(deflated_df, "price_index") == approx([0.5, 0.625, 0.78125, 1])
    assert column(deflated_df, "real_value") == approx([200, 160, 192, 200])


def test_dollar_amounts_stay_nominal_only_when_entity_has_no_cpi(spark, tmp_path):
    history_rows = monthly_history_rows(
        "us_cpi", [None, 100.0, 125.0]
    ) + monthly_history_rows("us_cpi", [100.0, 0.0], "zero")
    for entity in ("a", "none", "zero"):
        history_rows += monthly_history_rows("reservas", [80.0] * 3, entity)
    deflated_df = history.deflate_by_level(
        spark, write_tables(tmp_path, series_history=history_rows)
    )
    real_values = [
        value for _, _, value in rows(deflated_df, "entity", "period", "real_value")
    ]
    assert real_values == [None, 100, 80, 80, 80, 80, None, None, None]


def test_percent_change(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        series_history=monthly_history_rows(
            "tc_mayorista", [100.0, 125.0, None, 0.0, 5.0]
        ),
    )
    assert column(history.pct_change(spark, data_dir), "tc_mayorista_var") == [
        None,
        25,
        0,
        -100,
        None,
    ]


def test_lag_offsets_by_rows_not_calendar_months(spark, tmp_path):
    periods = [month(offset) for offset in range(14) if offset != 5]
    history_rows = [
        history_row("rem_interanual", period, float(number))
        for number, period in enumerate(periods, 1)
    ]
    lagged_df = history.lag_rows(
        spark, write_tables(tmp_path, series_history=history_rows)
    )
    assert column(lagged_df, "lagged") == [None] * 12 + [1.0]
    assert rows(lagged_df, "period", "lagged_from")[-1] == (
        day("2024-02"),
        day("2023-01"),
    )


def test_retention_keeps_or_drops_all_series_of_a_period(spark, tmp_path):
    history_rows = monthly_history_rows("m2", [1.0, 2.0])
    history_rows += [
        history_row("other", "2030-01", None),
        history_row("m2", "2020-01-05", 1.0, grain="day"),
    ]
    retained_df = apply_retention(
        Tables(spark, write_tables(tmp_path, series_history=history_rows)).history(),
        {"month": 2, "day": 1},
    )
    assert rows(retained_df, "period", "recency") == [
        (day("2020-01-05"), 1),
        (day("2023-02"), 2),
        (day("2030-01"), 1),
    ]


def test_monthly_panel_end_to_end(spark, tmp_path):
    history_rows = monthly_history_rows("tc_minorista", [500.0, 800.0]) + [
        history_row("not in the catalog", "2030-01", 1.0)
    ]
    observation_rows = [
        observation("tc_minorista", "2023-01-31", None),
        observation("tc_minorista", "2023-02-28", 1000.0),
        observation("dolar_blue", "2023-01-15", 1500.0),
        observation("ipc_mensual", "2023-02-28", 100.0),
    ]
    panel_df = publishing.monthly_panel(
        spark,
        write_tables(
            tmp_path, series_history=history_rows, observations=observation_rows
        ),
    )
    assert len(panel_df.columns) == 2 + 85
    assert rows(
        panel_df,
        "period",
        "tc_minorista",
        "tc_minorista_corriente",
        "dolar_blue",
        "brecha_blue",
        "m2",
    ) == [
        (day("2023-01"), 1000.0, 500.0, 3000.0, 200.0, None),
        (day("2023-02"), 1000.0, 1000.0, 1500.0, 50.0, None),
    ]


def test_panels_apply_retention_after_fill_and_derived_columns(spark, tmp_path):
    history_rows = monthly_history_rows(
        "tc_mayorista", [100.0, 125.0, 250.0]
    ) + monthly_history_rows("tasa_fed", [5.0])
    history_rows += [history_row("badlar_tea", "2024-01-01", 1.0, grain="day")]
    history_rows += [history_row("riesgo_pais", "2024-01-09", 2.0, grain="day")]
    history_df = Tables(
        spark, write_tables(tmp_path, series_history=history_rows)
    ).history()
    monthly_df = panels.monthly_panel(history_df, STANDARD_CATALOG, keep=2)
    assert rows(monthly_df, "tc_mayorista_var", "tasa_fed") == [
        (25.0, 5.0),
        (100.0, 5.0),
    ]
    for fill, expected_rate in ((False, None), (True, 1.0)):
        daily_df = panels.daily_panel(history_df, STANDARD_CATALOG, fill, keep=1)
        assert rows(daily_df, "period", "badlar_tea", "riesgo_pais") == [
            (day("2024-01-09"), expected_rate, 2.0)
        ]


def test_publishes_snapshot_for_custom_catalog(spark, tmp_path):
    catalog_rows = [
        {"series": "wages", "daily": False, "deflator": "local", "lag_rows": 0}
    ]
    data_dir = write_tables(
        tmp_path,
        series_catalog=catalog_rows,
        series_history=monthly_history_rows("wages", [7.0]),
        observations=[],
    )
    assert Tables(spark, data_dir).catalog() == Catalog(
        (Series("wages", deflator="local"),)
    )
    measures_df = publishing.write_snapshot(spark, data_dir).filter("n_null = 0")
    assert rows(measures_df, "measure", "last_element") == [
        ("ipc_index", 1.0),
        ("wages", 7.0),
        ("wages_corriente", 7.0),
    ]


def test_rejects_catalog_exceeding_row_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        Catalog.from_table(spark.range(MAX_CONFIG_ROWS + 1))


@pytest.mark.parametrize("names", [["m2.total"], ["m2", "M2"], ["period"]])
def test_series_names_must_be_valid_unique_column_names(names):
    with pytest.raises(ValueError, match="cannot name a column"):
        Catalog(tuple(map(Series, names)))


def test_retained_history_is_written_in_date_order(spark, sample_dir, output):
    history.keep_last_n(spark, sample_dir, output.root.path)
    files = sorted(Path(output.latest().path, "retained").glob("*.parquet"))
    sort_keys = [
        (row["entity"], row["period"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_deflates_only_series_present_in_history_with_large_catalog(spark, tmp_path):
    catalog_rows = [
        {"series": f"s{n:02}", "daily": False, "deflator": "local", "lag_rows": 0}
        for n in range(70)
    ]
    history_rows = [
        history_row("s00", "2023-01", 1.0),
        history_row("s62", "2023-01", None),
        history_row("s64", "2023-01", 2.0, "b"),
    ]
    deflated_df = history.deflate_by_rate(
        spark,
        write_tables(
            tmp_path, series_catalog=catalog_rows, series_history=history_rows
        ),
    )
    assert rows(deflated_df, "entity", "series", "real_value") == [
        ("a", "s00", 1.0),
        ("a", "s62", None),
        ("b", "s64", 2.0),
    ]
