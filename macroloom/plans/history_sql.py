"""DuckDB statements for the queries in `history`."""

from macroloom.plans.common_sql import (
    FILLED_MONTHS,
    STORED_HISTORY,
    STORED_MONTHS,
    filled_columns,
    last_by,
    premium,
    price_levels,
)

SERIES_FROM_HISTORY_SQL = (
    f"SELECT * FROM {STORED_MONTHS} WHERE series = 'us_cpi' AND value IS NOT NULL"
)

LAST_VALID_SQL = f"SELECT entity, grain, series, {last_by('period')} AS value FROM {STORED_HISTORY} GROUP BY ALL"

FORWARD_FILL_SQL = f"SELECT * FROM {FILLED_MONTHS}"

STORED_RATES = f"(SELECT entity, period, value AS ipc_mensual FROM {STORED_MONTHS} WHERE series = 'ipc_mensual')"

CHAIN_INDEX_SQL = f"SELECT entity, period, ipc_mensual AS rate, level AS chained FROM {price_levels(STORED_RATES)}"

REBASE_TO_LAST_SQL = f"""
SELECT entity, grain, series, period, value / nullif(base, 0) AS rebased, base_period
FROM {STORED_HISTORY} JOIN (
    SELECT entity, grain, series, {last_by("period")} AS base, {last_by("period", "period")} AS base_period
    FROM {STORED_HISTORY} GROUP BY ALL
) USING (entity, grain, series)
"""

DEFLATE_BY_RATE_SQL = f"""
SELECT entity, series, period, value AS nominal, price_index, value / nullif(price_index, 0) AS real_value
FROM {FILLED_MONTHS} JOIN series_catalog USING (series)
JOIN {price_levels(filled_columns("ipc_mensual"))} USING (entity, period)
WHERE deflator = 'local'
"""

DEFLATE_BY_LEVEL_SQL = f"""
SELECT entity, series, period, value AS nominal, us_cpi / nullif(latest, 0) AS price_index,
    if(latest IS NULL, value, value / nullif(price_index, 0)) AS real_value
FROM {FILLED_MONTHS} JOIN series_catalog USING (series) JOIN {filled_columns("us_cpi")} USING (entity, period)
LEFT JOIN (
    SELECT entity, {last_by("period")} AS latest FROM {STORED_MONTHS} WHERE series = 'us_cpi' GROUP BY ALL
) USING (entity)
WHERE deflator = 'us'
"""

PCT_CHANGE_SQL = f"""
SELECT *, {premium("tc_mayorista", "lag(tc_mayorista) OVER (PARTITION BY entity ORDER BY period)")} AS tc_mayorista_var
FROM {filled_columns("tc_mayorista")}
"""

PREMIUM_PCT_SQL = f"""
SELECT entity, period, tc_minorista,
    {premium("dolar_mep", "tc_minorista")} AS brecha_mep,
    {premium("dolar_blue", "tc_minorista")} AS brecha_blue,
    {premium("dolar_ccl", "tc_minorista")} AS brecha_ccl
FROM {filled_columns("tc_minorista", "dolar_mep", "dolar_blue", "dolar_ccl")}
"""

LAG_ROWS_SQL = f"""
SELECT entity, series, period, value, lag(value, lag_rows) OVER w AS lagged, lag(period, lag_rows) OVER w AS lagged_from
FROM {FILLED_MONTHS} JOIN series_catalog USING (series)
WHERE lag_rows > 0
WINDOW w AS (PARTITION BY entity, series ORDER BY period)
"""

KEEP_LAST_N_SQL = f"""
SELECT *, (dense_rank() OVER (PARTITION BY entity, grain ORDER BY period DESC))::INT AS recency FROM {STORED_HISTORY}
QUALIFY recency <= if(grain = 'month', 600, 1000)
"""
