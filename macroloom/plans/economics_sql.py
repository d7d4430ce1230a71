"""DuckDB reference SQL for the queries in `economics`, excluding approximate and model-fitting queries."""

from macroloom.plans.common_sql import (
    DAY_VALUES,
    FILLED_MONTHS,
    IN_CATALOG,
    PARALLEL_RATE_SERIES,
    MERGED_MONTHS,
    STORED_MONTHS,
    filled_columns,
    trunc_month,
    premium,
    price_levels,
)
from macroloom.plans.publishing_sql import MONTHLY_PANEL_SQL


def _stored_series_sql(series: str) -> str:
    return f"(FROM {STORED_MONTHS} WHERE series = '{series}' AND value IS NOT NULL)"


DAILY_PREMIUMS_SQL = f"""
WITH days AS {DAY_VALUES}
SELECT q.entity, q.series, q.obs_date, q.value AS quote, o.value AS official, o.obs_date AS official_date,
    {premium("q.value", "o.value")} AS premium_pct
FROM (FROM days WHERE series IN {PARALLEL_RATE_SERIES}) q
ASOF LEFT JOIN (FROM days WHERE series = 'tc_minorista') o ON q.entity = o.entity AND q.obs_date >= o.obs_date
"""

BAND_POSITION_SQL = f"""
WITH days AS {DAY_VALUES}, zones AS (
    SELECT r.*, CASE WHEN r.value < l.value THEN 'below' WHEN r.value > u.value THEN 'above' ELSE 'inside' END AS zone
    FROM (FROM days WHERE series = 'tc_mayorista') r
    ASOF JOIN (FROM days WHERE series = 'banda_inferior') l ON r.entity = l.entity AND r.obs_date >= l.obs_date
    ASOF JOIN (FROM days WHERE series = 'banda_superior') u ON r.entity = u.entity AND r.obs_date >= u.obs_date
)
SELECT entity, min(obs_date) AS first_date, max(obs_date) AS last_date, zone, count(*) AS n_days,
    min(value) AS min_rate, max(value) AS max_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY obs_date)
        - row_number() OVER (PARTITION BY entity, zone ORDER BY obs_date) AS spell
    FROM zones
)
GROUP BY entity, zone, spell
"""

REAL_DAILY_VALUES_SQL = f"""
WITH months AS (
    SELECT entity, period, last_value(rate IGNORE NULLS) OVER (PARTITION BY entity ORDER BY period) AS ipc_mensual
    FROM (
        SELECT entity, period, max(value) FILTER (series = 'ipc_mensual') AS rate
        FROM {MERGED_MONTHS} WHERE {IN_CATALOG} GROUP BY ALL
    )
)
SELECT d.entity, series, obs_date, value AS nominal, price_index, value / nullif(price_index, 0) AS real_value
FROM {DAY_VALUES} d JOIN series_catalog USING (series)
JOIN {price_levels("months")} m ON m.entity = d.entity AND m.period = {trunc_month("obs_date")}
WHERE deflator = 'local'
"""

INFLATION_SURPRISE_SQL = f"""
SELECT a.entity, count(*) AS n_pairs, count(*) FILTER (a.value > e.value) AS n_underestimated,
    avg(abs(a.value - e.value)) AS mean_abs_error, sqrt(avg(pow(a.value - e.value, 2))) AS rmse,
    min(a.period) AS first_period, max(a.period) AS last_period
FROM {_stored_series_sql("ipc_interanual")} a
JOIN {_stored_series_sql("rem_interanual")} e ON a.entity = e.entity AND a.period = e.period + INTERVAL 12 MONTH
GROUP BY ALL
"""

ANNUAL_INFLATION_CHECK_SQL = f"""
WITH rates AS {_stored_series_sql("ipc_mensual")}, years AS (
    SELECT m.entity, m.period, (product(1 + r.value / 100) - 1) * 100 AS implied
    FROM rates m JOIN rates r ON m.entity = r.entity AND r.period BETWEEN m.period - INTERVAL 11 MONTH AND m.period
    GROUP BY ALL HAVING count(*) = 12
)
SELECT entity, period, implied, value AS published, (100 + implied) / nullif(100 + value, 0) AS level_ratio
FROM years LEFT JOIN {_stored_series_sql("ipc_interanual")} USING (entity, period)
"""

REAL_GROWTH_SQL = f"""
WITH filled AS {FILLED_MONTHS}, months AS {filled_columns("ipc_mensual", "us_cpi")}, prices AS (
    SELECT m.entity, m.period, b.period AS base_period,
        (
            SELECT product(coalesce(1 + i.ipc_mensual / 100, 1)) FROM months i
            WHERE i.entity = m.entity AND i.period > b.period AND i.period <= m.period
        ) AS local_factor,
        if(m.entity IN (SELECT entity FROM {_stored_series_sql("us_cpi")}), m.us_cpi / nullif(b.us_cpi, 0), 1) AS dollar_factor
    FROM months m JOIN months b ON m.entity = b.entity AND m.period = b.period + INTERVAL 12 MONTH
)
SELECT f.entity, f.series, f.period, f.value / nullif(b.value, 0) AS nominal_factor,
    nominal_factor / nullif(if(deflator = 'local', local_factor, dollar_factor), 0) AS real_factor
FROM filled f JOIN series_catalog USING (series) JOIN prices USING (entity, period)
JOIN filled b ON b.entity = f.entity AND b.series = f.series AND b.period = base_period
WHERE deflator IN ('local', 'us')
"""

REAL_INTEREST_RATES_SQL = f"""
SELECT entity, series, period, value AS nominal_rate,
    100 * (value - ipc_interanual) / nullif(100 + ipc_interanual, 0) AS real_past,
    100 * (value - rem_interanual) / nullif(100 + rem_interanual, 0) AS real_expected
FROM {FILLED_MONTHS} JOIN {filled_columns("ipc_interanual", "rem_interanual")} USING (entity, period)
WHERE series IN ('tasa_politica_tea', 'badlar_tea', 'tamar_tea', 'baibar_tea', 'tm20_tea') AND value IS NOT NULL
"""

REAL_FX_MISALIGNMENT_SQL = f"""
WITH months AS MATERIALIZED (
    SELECT entity, series, period, value FROM {MERGED_MONTHS}
    WHERE {IN_CATALOG} AND (series = 'itcrm' OR starts_with(series, 'tcr_')) AND value IS NOT NULL
)
SELECT entity, series, now.period, now.value, count(*) AS n_months,
    now.value / nullif(avg(past.value), 0) AS ratio_to_mean,
    count(*) FILTER (past.value < now.value) AS n_lower, max(past.period) FILTER (past.value < now.value) AS last_lower
FROM months now JOIN months past USING (entity, series)
WHERE past.period <= now.period GROUP BY entity, series, now.period, now.value
"""

MONEY_AND_CREDIT_SQL = f"""
SELECT entity, period,
    adelantos_corriente + documentos_corriente + hipotecarios_corriente + prendarios_corriente
        + personales_corriente + tarjetas_corriente AS loans,
    cc_corriente + ca_corriente + plazo_fijo_corriente AS deposits,
    loans / nullif(ipc_index, 0) AS real_loans,
    deposits / nullif(ipc_index, 0) AS real_deposits,
    loans / nullif(deposits, 0) AS loan_to_deposit,
    dollars / nullif(dollars + deposits, 0) AS dollar_share,
    m2_corriente / nullif(base_monetaria_corriente, 0) AS money_multiplier,
    reservas_corriente * tc_mayorista_corriente / nullif(base_monetaria_corriente, 0) AS reserve_cover
FROM (SELECT *, depositos_usd_corriente * tc_mayorista_corriente AS dollars FROM ({MONTHLY_PANEL_SQL}))
"""

CARRY_RETURNS_SQL = f"""
WITH days AS MATERIALIZED (
    FROM {DAY_VALUES} WHERE value > if(series = 'tc_mayorista', 0, -100)
), quoted AS (
    SELECT fx.entity, rates.series, fx.obs_date, fx.value AS fx
    FROM (FROM days WHERE series = 'tc_mayorista') fx JOIN (
        SELECT entity, series, min(obs_date) AS since FROM days WHERE series IN ('badlar_tea', 'tamar_tea') GROUP BY ALL
    ) rates ON fx.entity = rates.entity AND fx.obs_date >= since
), calendar AS (
    SELECT entity, series, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM quoted GROUP BY entity, series
), grown AS (
    SELECT c.*, coalesce(product((1 + own.value / 100) ** (1 / 365)) OVER earlier, 1) AS growth,
        coalesce(product((1 + fed.value / 100) ** (1 / 365)) OVER earlier, 1) AS dollar_growth,
        first(fed.value) OVER (PARTITION BY c.entity, c.series ORDER BY c.obs_date) AS first_fed
    FROM calendar c
    ASOF JOIN days own ON c.entity = own.entity AND c.series = own.series AND c.obs_date >= own.obs_date
    ASOF LEFT JOIN (FROM days WHERE series = 'tasa_fed') fed ON c.entity = fed.entity AND c.obs_date >= fed.obs_date
    WINDOW earlier AS (PARTITION BY c.entity, c.series ORDER BY c.obs_date ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
), valued AS (
    SELECT *, growth * first(fx) OVER (PARTITION BY entity, series ORDER BY obs_date) / fx AS dollar_value
    FROM quoted JOIN grown USING (entity, series, obs_date)
)
SELECT entity, series, obs_date, growth, dollar_value,
    dollar_value / max(dollar_value) OVER (PARTITION BY entity, series ORDER BY obs_date) AS peak_ratio,
    if(first_fed IS NULL, NULL, dollar_value / dollar_growth) AS excess_ratio
FROM valued
"""
