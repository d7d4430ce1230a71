"""DuckDB statements for the queries in `publishing` that do not decode files. They assume the standard catalog."""

from macroloom.catalog import STANDARD_CATALOG
from macroloom.plans.common_sql import (
    ORDER_BY_DATE,
    DATED_OBSERVATIONS,
    STORED_HISTORY,
    finite,
    last_by,
    trunc_month,
    premium,
    price_levels,
    pivot_series,
)
from macroloom.plans.feeds_sql import ACCEPTED_RECORDS_CTE

NAMES = STANDARD_CATALOG.names
DAILY_NAMES = STANDARD_CATALOG.daily_names
LOCAL = STANDARD_CATALOG.deflated_by("local")
DOLLARS = STANDARD_CATALOG.deflated_by("us")


def _build_upsert_sql(history_relation: str) -> str:
    return f"""
    WITH fresh AS (
        SELECT entity, 'month' AS grain, series, period, {last_by(ORDER_BY_DATE)} AS value
        FROM {DATED_OBSERVATIONS} JOIN series_catalog USING (series) GROUP BY ALL
        UNION ALL
        SELECT entity, 'day', series, obs_date, {last_by(ORDER_BY_DATE)}
        FROM {DATED_OBSERVATIONS} JOIN series_catalog USING (series) WHERE daily GROUP BY ALL
    )
    SELECT entity, grain, series, period, coalesce(f.value, o.value) AS value
    FROM fresh f FULL JOIN {history_relation} o USING (entity, grain, series, period)
    """


def _format_columns(template: str, names: list[str]) -> str:
    return ", ".join(template.format(name) for name in names)


def _build_align_sql(history_sql: str, grain: str, names: list[str], fill: bool) -> str:
    template = (
        "last_value({0} IGNORE NULLS) OVER (PARTITION BY entity ORDER BY period) AS {0}"
        if fill
        else "{0}"
    )
    return f"""(
        SELECT entity, period, {_format_columns(template, names)}
        FROM (
            SELECT entity, period, {pivot_series(names)} FROM ({history_sql})
            WHERE grain = '{grain}' AND series IN {tuple(names)} GROUP BY ALL
        )
    )"""


def _newest(panel: str, n_rows: int) -> str:
    return f"SELECT * FROM {panel} QUALIFY row_number() OVER (PARTITION BY entity ORDER BY period DESC) <= {n_rows}"


def build_monthly_panel_sql(history_sql: str) -> str:
    """Build the monthly panel query over the history returned by `history_sql`."""
    panel_sql = f"""(
        SELECT * EXCLUDE (factor, level, price_index, last_cpi, cpi_ratio) REPLACE (
                {_format_columns("{0} / nullif(price_index, 0) AS {0}", LOCAL)},
                {_format_columns("if(last_cpi IS NULL, {0}, {0} / nullif(cpi_ratio, 0)) AS {0}", DOLLARS)},
                lag(rem_interanual, 12) OVER w AS rem_interanual
            ),
            {_format_columns("{0} AS {0}_corriente", DOLLARS)},
            cpi_ratio AS us_cpi_index,
            price_index AS ipc_index,
            {_format_columns("{0} AS {0}_corriente", LOCAL)},
            {premium("tc_mayorista", "lag(tc_mayorista) OVER w")} AS tc_mayorista_var,
            {premium("dolar_mep", "tc_minorista")} AS brecha_mep,
            {premium("dolar_blue", "tc_minorista")} AS brecha_blue,
            {premium("dolar_ccl", "tc_minorista")} AS brecha_ccl
        FROM (
            SELECT *, us_cpi / nullif(last_cpi, 0) AS cpi_ratio
            FROM (
                SELECT *, first(us_cpi) OVER (PARTITION BY entity ORDER BY period DESC) AS last_cpi
                FROM {price_levels(_build_align_sql(history_sql, "month", NAMES, fill=True))}
            )
        )
        WINDOW w AS (PARTITION BY entity ORDER BY period)
    )"""
    return _newest(panel_sql, 600)


def build_daily_panel_sql(history_sql: str, fill: bool = False) -> str:
    """Build the daily panel query over the history returned by `history_sql`."""
    return _newest(_build_align_sql(history_sql, "day", DAILY_NAMES, fill), 1000)


def build_published_cells_sql(history_sql: str) -> str:
    """Build a query that unpivots both panels by section and measure, including null values."""
    return f"""
    SELECT entity, section, period, measure, value
    FROM (SELECT 'mensual' AS section, * FROM ({build_monthly_panel_sql(history_sql)}))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (entity, section, period))))
    UNION ALL
    SELECT entity, section, period, measure, value
    FROM (SELECT 'diario' AS section, * FROM ({build_daily_panel_sql(history_sql)}))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (entity, section, period))))
    """


INCREMENTAL_REFRESH_SQL = _build_upsert_sql(STORED_HISTORY)
MONTHLY_PANEL_SQL = build_monthly_panel_sql(INCREMENTAL_REFRESH_SQL)
DAILY_PANEL_SQL = build_daily_panel_sql(INCREMENTAL_REFRESH_SQL)
DAILY_PANEL_FILLED_SQL = build_daily_panel_sql(INCREMENTAL_REFRESH_SQL, fill=True)

WRITE_SNAPSHOT_SQL = f"""
SELECT entity, section, measure, count(*) AS n_elements, count(*) - count(value) AS n_null,
    min(fecha) AS first_fecha, max(fecha) AS last_fecha,
    arg_min_null(value, period) AS first_element, arg_max_null(value, period) AS last_element
FROM (
    SELECT *, left(period::VARCHAR, if(section = 'mensual', 7, 10)) AS fecha
    FROM ({build_published_cells_sql(INCREMENTAL_REFRESH_SQL)})
)
GROUP BY ALL
"""

REFRESH_FROM_PUBLISHED_SQL = f"""
WITH published AS MATERIALIZED ({build_published_cells_sql(f"FROM {STORED_HISTORY}")}), remembered AS MATERIALIZED (
    SELECT entity, if(section = 'mensual', 'month', 'day') AS grain, series, period,
        lead({finite("value")}, lag_rows) OVER (PARTITION BY entity, section, series ORDER BY period) AS value
    FROM published JOIN series_catalog
        ON measure = if(section = 'mensual' AND deflator <> 'none', series || '_corriente', series)
), state AS MATERIALIZED ({_build_upsert_sql("remembered")})
FROM ({build_published_cells_sql("FROM state")}) WHERE isfinite(value)
"""

REFRESH_FROM_RESPONSES_SQL = f"""{ACCEPTED_RECORDS_CTE}, fresh AS (
    SELECT entity, grain, series, if(grain = 'day', obs_date, {trunc_month("obs_date")}) AS period,
        {last_by("obs_date, run_id, page_offset, record_no")} AS value,
        {last_by("obs_date, run_id", "run_id")} AS run_id
    FROM counted JOIN series_catalog USING (series), (VALUES ('month'), ('day')) grains (grain)
    WHERE daily OR grain = 'month' GROUP BY ALL
)
SELECT entity, grain, series, period, coalesce(f.value, o.value) AS value, run_id
FROM fresh f FULL JOIN {STORED_HISTORY} o USING (entity, grain, series, period)
"""
