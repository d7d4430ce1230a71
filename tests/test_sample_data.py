"""Validate every query on the sample data against DuckDB, a Python reference or its accuracy bounds."""

import math

import numpy as np
import pyarrow as pa
import pytest

from macroloom.catalog import STANDARD_CATALOG, STANDARD_HEADER_RULES
from macroloom.plans import economics, feeds, publishing, quality, sheets, streams
from macroloom.plans.common_sql import DATED_OBSERVATIONS, STORED_MONTHS
from macroloom.plans.feeds_sql import ACCEPTED_RECORDS_CTE
from macroloom.plans.publishing_sql import build_published_cells_sql
from macroloom.sources.tables import Tables
from tests import brute_force
from tests.compare import (
    assert_matches_records,
    assert_matches_sql,
    assert_same_rows,
    connect,
)
from tests.inputs import rows, read_table_rows
from tests.queries import SQL_STATEMENTS, prefetch_query_results


@pytest.fixture(scope="module")
def files(sample_dir):
    return read_table_rows(sample_dir, "workbooks")


@pytest.fixture(scope="module")
def rules(sample_dir):
    return read_table_rows(sample_dir, "header_rules")


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    yield from prefetch_query_results(request, spark, sample_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(sample_results, sample_dir, name):
    assert_matches_sql(sample_results[name].result(), SQL_STATEMENTS[name], sample_dir)


def test_sample_data_uses_standard_configuration(spark, sample_dir):
    assert Tables(spark, sample_dir).catalog() == STANDARD_CATALOG
    assert Tables(spark, sample_dir).header_rules() == STANDARD_HEADER_RULES


def test_scan_workbooks(spark, sample_dir, files):
    assert_matches_records(
        sheets.scan_workbooks(spark, sample_dir), brute_force.extract_typed_cells(files)
    )


def test_real_fx_indices(spark, sample_dir, files, rules):
    assert_matches_records(
        sheets.real_fx_indices(spark, sample_dir),
        brute_force.real_fx_indices(files, rules),
    )


def test_fx_bands(spark, sample_dir, files, rules):
    assert_matches_records(
        sheets.fx_bands(spark, sample_dir), brute_force.fx_bands(files, rules)
    )


def test_ingest_workbooks(spark, sample_dir, files, rules):
    assert_matches_records(
        sheets.ingest_workbooks(spark, sample_dir),
        brute_force.summarize_ingested_files(files, rules),
    )


def test_cpi_history(spark, sample_dir, files):
    expected = brute_force.merge_price_levels(
        brute_force.get_latest_cpi_files(files),
        read_table_rows(sample_dir, "series_history"),
    )
    assert_matches_records(sheets.cpi_history(spark, sample_dir), expected)


def test_stream_cpi_workbooks(spark, sample_dir, files):
    expected = brute_force.merge_price_levels(
        brute_force.get_cpi_files(files), read_table_rows(sample_dir, "series_history")
    )
    assert_matches_records(streams.stream_cpi_workbooks(spark, sample_dir), expected)


def _workbook_cells(files: list[dict], rules: list[dict]) -> pa.Table:
    cells = {}

    def upsert_cells(records, order_col, grains, series_names):
        for row in sorted(
            records,
            key=lambda row: [
                row.get(name, 0) for name in ("modified_at", "file_id", order_col)
            ],
        ):
            date = row.get("obs_date") or row["period"]
            for grain in grains:
                for name in series_names:
                    key = (
                        row["entity"],
                        grain,
                        name,
                        date if grain == "day" else date.replace(day=1),
                    )
                    cells[key] = cells.get(key) if row.get(name) is None else row[name]

    fx_index_names = [
        name
        for name in STANDARD_CATALOG.names
        if name == "itcrm" or name.startswith("tcr_")
    ]
    upsert_cells(
        brute_force.real_fx_indices(files, rules), "row_no", ["month"], fx_index_names
    )
    upsert_cells(
        brute_force.fx_bands(files, rules),
        "obs_date",
        ["month", "day"],
        ["banda_inferior", "banda_superior"],
    )
    upsert_cells(
        brute_force.merge_price_levels(brute_force.get_latest_cpi_files(files), []),
        "period",
        ["month"],
        ["us_cpi"],
    )
    column_names = ["entity", "grain", "series", "period", "value"]
    return pa.Table.from_pylist(
        [dict(zip(column_names, (*key, value))) for key, value in cells.items()]
    )


def test_full_refresh(spark, sample_dir, files, rules):
    conn = connect(sample_dir)
    conn.register("workbook_cells", _workbook_cells(files, rules))
    for (
        name
    ) in "catalog_series catalog_series_daily overnight_rate fx_quotes country_risk import_snapshot".split():
        conn.execute(f"CREATE TEMP TABLE {name} AS {SQL_STATEMENTS[name]}")
    conn.execute("""
        CREATE TEMP TABLE state AS
        WITH quotes AS (
            FROM fx_quotes UNPIVOT INCLUDE NULLS (value FOR series IN (dolar_mep, dolar_blue, dolar_ccl))
            UNION ALL SELECT entity, run_id, obs_date, 'riesgo_pais', riesgo_pais FROM country_risk
        ), runs AS (
            SELECT entity, 'month' AS grain, series, period, value, run_id FROM catalog_series
            UNION ALL SELECT entity, 'day', series, obs_date, value, run_id FROM catalog_series_daily
            UNION ALL SELECT entity, 'month', 'tasa_fed', period, tasa_fed, run_id FROM overnight_rate
            UNION ALL SELECT entity, 'day', 'riesgo_pais', obs_date, riesgo_pais, run_id FROM country_risk
            UNION ALL
            SELECT entity, 'month', series, date_trunc('month', obs_date)::DATE, arg_max(value, obs_date), run_id
            FROM quotes GROUP BY ALL
        ), fresh AS (
            SELECT entity, grain, series, period, arg_max(value, run_id) AS value FROM runs GROUP BY ALL
            UNION ALL FROM workbook_cells
        )
        SELECT entity, grain, series, period, coalesce(fresh.value, import_snapshot.value) AS value
        FROM fresh FULL JOIN import_snapshot USING (entity, grain, series, period)
    """)
    expected = conn.sql(
        f"FROM ({build_published_cells_sql('FROM state')}) WHERE value IS NOT NULL"
    ).to_arrow_table()
    assert_same_rows(publishing.full_refresh(spark, sample_dir), expected)


def test_source_report(spark, sample_dir, files, rules):
    report_df = feeds.source_report(spark, sample_dir)
    statement = f"""{ACCEPTED_RECORDS_CTE}, inputs AS (
        SELECT entity, run_id, feed, bool_or(source = 'paged' AND series IS NULL) AS unknown,
            count(*) FILTER (outcome = 'unreadable') AS n_unreadable,
            count(*) FILTER (outcome = 'ok' AND NOT reached) AS pages_left_out
        FROM pages LEFT JOIN series_catalog USING (feed) GROUP BY ALL
    )
    SELECT entity, 'feed' AS kind, run_id AS input_id, feed AS name, CASE
            WHEN unknown THEN 'ignored'
            WHEN count(obs_date) = 0 THEN 'failed'
            WHEN bool_or(source = 'fallback') THEN 'failover'
            WHEN stop_reason IN ('missing', 'failed', 'cap') THEN 'cut_short'
            ELSE 'loaded'
        END AS outcome,
        count(DISTINCT obs_date) AS n_dates, min(obs_date) AS first_date, max(obs_date) AS last_date,
        n_unreadable, pages_left_out
    FROM inputs LEFT JOIN counted USING (entity, run_id, feed)
    LEFT JOIN ({SQL_STATEMENTS["paging_audit"]}) USING (entity, run_id, feed)
    GROUP BY entity, run_id, feed, unknown, stop_reason, n_unreadable, pages_left_out
    """
    assert_matches_sql(report_df.where("kind = 'feed'"), statement, sample_dir)

    price_levels = brute_force.merge_price_levels(
        brute_force.get_latest_cpi_files(files), []
    )
    dates_by_file = {file["file_id"]: set() for file in files}
    for row in (
        brute_force.real_fx_indices(files, rules)
        + brute_force.fx_bands(files, rules)
        + price_levels
    ):
        dates_by_file[row["file_id"]].add(row.get("obs_date") or row["period"])
    expected = [
        (file_id, len(dates), min(dates, default=None), max(dates, default=None))
        for file_id, dates in sorted(dates_by_file.items())
    ]
    assert (
        rows(
            report_df.where("kind = 'file'"),
            "input_id",
            "n_dates",
            "first_date",
            "last_date",
        )
        == expected
    )


def test_premium_quantile_rank_error_is_within_one_percent(spark, sample_dir):
    statement = f"""
        SELECT series, date_trunc('month', obs_date)::DATE, list(premium_pct ORDER BY premium_pct)
        FROM ({SQL_STATEMENTS["daily_premiums"]}) WHERE official_date = obs_date AND premium_pct IS NOT NULL GROUP BY ALL
    """
    exact_premiums = {
        (series, period): premiums
        for series, period, premiums in connect(sample_dir).sql(statement).fetchall()
    }
    approx_rows = economics.approx_premium_quantiles(spark, sample_dir).collect()
    assert sorted((row.series, row.period) for row in approx_rows) == sorted(
        exact_premiums
    )
    for row in approx_rows:
        premiums = exact_premiums[row.series, row.period]
        n = len(premiums)
        assert row.n_premiums == n and row.p10 <= row.p50 <= row.p90
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert premiums[min_rank - 1] <= estimate <= premiums[max_rank - 1]


def test_series_cardinality_is_within_five_percent(spark, sample_dir):
    statement = f"""
        SELECT series, count(*), count(DISTINCT entity), count(DISTINCT (entity, obs_date))
        FROM {DATED_OBSERVATIONS} WHERE value IS NOT NULL GROUP BY ALL
    """
    exact_rows = sorted(connect(sample_dir).sql(statement).fetchall())
    approx_rows = sorted(quality.approx_series_reach(spark, sample_dir).collect())
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for estimates, counts in zip(approx_rows, exact_rows):
        assert estimates[2:] == pytest.approx(counts[2:], rel=0.05, abs=2)


def test_passthrough_matches_least_squares_fit(spark, sample_dir):
    statement = f"""
        WITH rate AS (FROM {STORED_MONTHS} WHERE series = 'ipc_mensual' AND value IS NOT NULL),
            fx AS (FROM {STORED_MONTHS} WHERE series = 'tc_mayorista' AND value > 0)
        SELECT y.entity, list([1, a.value, (x1.value / x2.value - 1) * 100]), list(y.value)
        FROM rate y
        JOIN rate a ON a.entity = y.entity AND a.period = y.period - INTERVAL 1 MONTH
        JOIN fx x1 ON x1.entity = y.entity AND x1.period = a.period
        JOIN fx x2 ON x2.entity = y.entity AND x2.period = y.period - INTERVAL 2 MONTH
        GROUP BY ALL HAVING count(*) >= 12
    """
    expected = []
    for entity, design_matrix, target in connect(sample_dir).sql(statement).fetchall():
        weights, _, rank, _ = np.linalg.lstsq(design_matrix, target)
        fit = (
            [*weights, np.sqrt(np.mean((design_matrix @ weights - target) ** 2))]
            if rank == 3
            else []
        )
        fit_by_column = dict(zip(["intercept", "inertia", "passthrough", "rmse"], fit))
        expected.append({"entity": entity, "n_examples": len(target), **fit_by_column})
    assert_matches_records(economics.fx_passthrough(spark, sample_dir), expected)


def test_nowcast_outperforms_carry_forward_baseline_on_holdout_months(
    spark, sample_dir, output
):
    predictions_df = economics.inflation_nowcast(spark, sample_dir, output.root.path)
    statement = f"""
        WITH rate AS (FROM {STORED_MONTHS} WHERE series = 'ipc_mensual' AND value IS NOT NULL)
        SELECT y.entity, y.period, y.value AS actual, a.value AS carried
        FROM rate y JOIN rate a ON a.entity = y.entity AND a.period = y.period - INTERVAL 1 MONTH
        WHERE y.period >= DATE '2024-07-01'
    """
    assert_matches_sql(predictions_df.drop("predicted"), statement, sample_dir)
    predictions_pdf = predictions_df.toPandas()
    mae = {
        name: (predictions_pdf[name] - predictions_pdf.actual).abs().mean(skipna=False)
        for name in ("predicted", "carried")
    }
    assert mae["predicted"] <= 0.9 * mae["carried"]
    assert output.latest().read_json("score.json")["predicted_error"] == pytest.approx(
        mae["predicted"]
    )
