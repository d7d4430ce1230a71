"""Tests for reports and models against hand-calculated results."""

import datetime
import itertools
import math
import random

from pytest import approx

from macroloom.analytics import models
from macroloom.plans import economics, quality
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


def january_observations(series: str, values: list) -> list[dict]:
    """Build consecutive daily observations starting on 2024-01-01."""
    return [
        observation(series, f"2024-01-{day_of_month:02d}", value)
        for day_of_month, value in enumerate(values, 1)
    ]


def test_reverting_to_earlier_value_counts_as_revision(spark, tmp_path):
    observations = [
        observation("m2", "2024-01-02", v, run_id=n)
        for n, v in enumerate([1.0, 1.0, None, 2.0, 1.0])
    ]
    revisions_df = quality.revision_log(
        spark, write_tables(tmp_path, observations=observations)
    )
    assert rows(revisions_df.drop("entity", "series", "obs_date")) == [
        (3, 1, 1.0, 2.0, 1),
        (4, 3, 2.0, 1.0, 2),
    ]


def test_vintage_excludes_observations_that_landed_later(spark, tmp_path):
    observations = [
        observation(
            "m2",
            "2024-01-10",
            10.0,
            run_id=2,
            landed_at=datetime.datetime(2024, 1, 31, 23, 59),
        ),
        observation(
            "cc", None, None, run_id=3, landed_at=datetime.datetime(2024, 2, 1)
        ),
        observation(
            "m2", "2024-01-20", 20.0, run_id=1, landed_at=datetime.datetime(2024, 5, 1)
        ),
    ]
    vintages_df = quality.panel_as_of(
        spark, write_tables(tmp_path, observations=observations)
    )
    assert rows(vintages_df, "vintage", "value") == [
        (day("2024-01"), 10.0),
        (day("2024-02"), 10.0),
        (day("2024-05"), 20.0),
    ]


def test_replay_tracks_price_level_across_revisions_and_backfills(spark, tmp_path):
    observations = [
        observation("m2", "2023-03-05", None, run_id=1),
        observation("ipc_mensual", "2023-02-28", 100.0, run_id=2),
        observation("ipc_mensual", "2023-02-10", 7.0, run_id=3),
        observation("m2", "2022-06-30", 1.0, run_id=4),
    ]
    data_dir = write_tables(
        tmp_path,
        observations=observations,
        series_history=monthly_history_rows("ipc_mensual", [25.0, 50.0]),
    )
    assert rows(quality.replay_runs(spark, data_dir).drop("entity", "base_period")) == [
        (1, 3, 0, 0, 2.25),
        (2, 3, 0, 1, 4.0),
        (3, 3, 0, 0, 4.0),
        (4, 4, 1, 0, 5.0),
    ]


def test_reports_cell_provenance_and_calendar_gaps(spark, tmp_path):
    history = monthly_history_rows("m2", [None, 1.0, None, None, None]) + [
        history_row("cc", "2023-09", None)
    ]
    data_dir = write_tables(
        tmp_path,
        series_history=history,
        observations=[observation("m2", "2023-05-02", 2.0)],
    )
    provenance_df = quality.cell_provenance(spark, data_dir)
    assert rows(provenance_df) == [
        ("a", "cc", 0, 0, 0, 6, 0, 0),
        ("a", "m2", 1, 1, 3, 1, 2, 1),
    ]
    assert rows(quality.calendar_gaps(spark, data_dir)) == [
        ("a", day("2023-06"), day("2023-08"), 3)
    ]


def test_flags_missing_decimal_point_as_scale_error(spark, tmp_path):
    quotes = january_observations(
        "dolar_mep", [10.0, 12.0, 1250.0, 13.0, 62.5]
    ) + january_observations("dolar_ccl", [1.0, 900.0, 1.0])
    flagged_df = quality.flag_scale_errors(
        spark, write_tables(tmp_path, observations=quotes)
    )
    assert rows(flagged_df) == [
        ("a", "dolar_mep", day("2024-01-03"), 1250.0, 12.5, 100.0)
    ]


def test_premium_does_not_use_future_official_rate(spark, tmp_path):
    quotes = january_observations(
        "dolar_blue", [140.0, 150.0, 200.0]
    ) + january_observations("tc_minorista", [None, 100.0, None, 1.0])
    premiums_df = economics.daily_premiums(
        spark, write_tables(tmp_path, observations=quotes)
    )
    assert column(premiums_df, "premium_pct", "obs_date") == [None, 50.0, 100.0]


def test_band_position_groups_consecutive_days_by_zone(spark, tmp_path):
    rates = january_observations("tc_mayorista", [5.0, 10.0, 20.0, 21.0, 21.0, 9.0])
    bands = january_observations("banda_inferior", [10.0]) + january_observations(
        "banda_superior", [None, 20.0, None, None, 30.0]
    )
    intervals_df = economics.band_position(
        spark, write_tables(tmp_path, observations=rates + bands)
    )
    assert column(intervals_df, "zone", "first_date") == [
        "inside",
        "above",
        "inside",
        "below",
    ]
    assert column(intervals_df, "n_days", "first_date") == [2, 1, 1, 1]


def simulate_inflation_history(entity: str, depreciations: list[float]) -> list[dict]:
    """Generate monthly history where inflation is exactly 1 + 0.5 * lagged inflation + 0.2 * lagged depreciation."""
    rates = list(
        itertools.accumulate(
            depreciations, lambda rate, change: rate * (1 + change / 100), initial=100.0
        )
    )
    inflation = itertools.accumulate(
        depreciations,
        lambda previous, change: 1 + 0.5 * previous + 0.2 * change,
        initial=9.0,
    )
    return monthly_history_rows("tc_mayorista", rates, entity) + monthly_history_rows(
        "ipc_mensual", [None, *inflation], entity
    )


def random_changes(seed: int, n: int) -> list[float]:
    rng = random.Random(seed)
    return [rng.uniform(-3, 9) for _ in range(n)]


def test_passthrough_recovers_coefficients_when_exchange_rate_varies(spark, tmp_path):
    history = simulate_inflation_history(
        "floating", random_changes(1, 12)
    ) + simulate_inflation_history("young", random_changes(1, 11))
    history += simulate_inflation_history(
        "pegged", [0.0] * 14
    ) + simulate_inflation_history("crawling", [2.0] * 14)
    assert rows(
        economics.fx_passthrough(spark, write_tables(tmp_path, series_history=history))
    ) == [
        ("crawling", 14, None, None, None, None),
        ("floating", 12, approx(1), approx(0.5), approx(0.2), approx(0, abs=1e-12)),
        ("pegged", 14, None, None, None, None),
    ]


def test_nowcast_is_deterministic_and_has_no_target_leakage(spark, tmp_path):
    original_history = [
        row
        for seed in range(5)
        for row in simulate_inflation_history(f"e{seed}", random_changes(seed, 24))
    ]
    altered_history = [
        {**row, "value": 77.0} if row["period"] >= month(21) else row
        for row in reversed(original_history)
    ]

    def run_nowcast(name, history, n_partitions):
        history_df = (
            Tables(spark, write_tables(tmp_path / name, series_history=history))
            .history()
            .repartition(n_partitions)
        )
        return models.inflation_nowcast(history_df, month(18))[0].filter(
            f"period <= '{month(21)}'"
        )

    original_df = run_nowcast("original", original_history, 1)
    columns = ["entity", "period", "predicted"]
    assert rows(run_nowcast("altered", altered_history, 7), *columns) == rows(
        original_df, *columns
    )
    assert all(
        math.isclose(*pair, abs_tol=0.1)
        for pair in rows(original_df, "predicted", "actual")
    )


def test_nowcast_falls_back_to_previous_rate_without_training_data(spark, tmp_path):
    history = monthly_history_rows("ipc_mensual", [500.0, 2.0, 3.0], start="2024-08")
    assert column(
        economics.inflation_nowcast(
            spark, write_tables(tmp_path, series_history=history)
        ),
        "predicted",
    ) == [500.0, 2.0]


def test_nowcast_trains_on_all_months_and_counts_damped_outliers(spark, tmp_path):
    history = monthly_history_rows("ipc_mensual", [1.0, 2.0, 300.0, 3.0])
    history_df = Tables(spark, write_tables(tmp_path, series_history=history)).history()
    for upper_bound, expected_counts in ((100.0, (3, 1, 0)), (1000.0, (3, 0, 0))):
        _, model = models.inflation_nowcast(
            history_df, month(9), plausible=(-50.0, upper_bound)
        )
        assert (model.n_examples, model.n_damped, model.n_left_out) == expected_counts


def test_deposit_accrues_every_calendar_day_at_prevailing_rate(spark, tmp_path):
    quotes = {
        "2020-06-01": 9.0,
        "2021-01-01": 10.0,
        "2022-01-01": 10.0,
        "2023-01-01": 60.0,
    }
    deposit_rates = {"2020-12-01": 100.0, "2021-07-01": -100.0, "2022-01-01": 50.0}
    observations = [
        observation("tasa_fed", "2021-01-01", 25.0),
        observation("tasa_fed", "2021-01-02", 25.0, "late"),
    ]
    for entity in ("a", "late"):
        observations += [
            observation("tc_mayorista", *quote, entity) for quote in quotes.items()
        ]
        observations += [
            observation("badlar_tea", *rate, entity) for rate in deposit_rates.items()
        ]
        observations += [
            observation("tc_mayorista", "2022-06-01", value, entity)
            for value in (20.0, 0.0)
        ]

    actual = rows(
        economics.carry_returns(
            spark, write_tables(tmp_path, observations=observations * 2)
        )
    )
    expected = [(1, 1, 1, 1), (2, 2, 1, 2 / 1.25), (3, 0.5, 0.25, 0.5 / 1.25**2)]
    assert [row[2] for row in actual] == [
        day(f"{year}-01") for year in (2021, 2022, 2023)
    ] * 2
    assert [row[3:] for row in actual] == [
        approx(row) for row in expected + [(*row[:3], None) for row in expected]
    ]
