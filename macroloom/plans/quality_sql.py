"""DuckDB statements for the exact (non-approximate) queries in `quality`."""

from macroloom.plans.common_sql import (
    ORDER_BY_ARRIVAL,
    ORDER_BY_DATE,
    DATED_OBSERVATIONS,
    DAY_VALUES,
    IN_CATALOG,
    CLEAN_OBSERVATIONS,
    PARALLEL_RATE_SERIES,
    MERGED_MONTHS,
    STORED_MONTHS,
    last_by,
    trunc_month,
    premium,
    price_levels,
)

SERIES_COVERAGE_SQL = f"""
SELECT * EXCLUDE (last_landed), (last_landed::DATE - latest_date)::INT AS days_stale
FROM (
    SELECT entity, series, count(*) AS n_records, count(*) - count(obs_date) AS n_undated,
        count(obs_date) FILTER (value IS NOT NULL) AS n_values, min(obs_date) AS first_date, max(obs_date) AS last_date,
        {last_by(ORDER_BY_DATE, where="obs_date IS NOT NULL")} AS latest_value,
        max(obs_date) FILTER (value IS NOT NULL) AS latest_date
    FROM (SELECT DISTINCT * FROM {CLEAN_OBSERVATIONS}) GROUP BY ALL
)
JOIN (SELECT entity, max(landed_at) AS last_landed FROM observations GROUP BY ALL) USING (entity)
"""

PUBLICATION_LAG_SQL = f"""
SELECT entity, series, count(*) AS n_dates, min(days) AS min_days, median(days) AS median_days, max(days) AS max_days
FROM (
    SELECT entity, series, obs_date, min(landed_at::DATE - obs_date)::INT AS days
    FROM {DATED_OBSERVATIONS} WHERE value IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
"""

ATTEMPT_RECONCILIATION_SQL = """
SELECT *,
    if(outcome IS NULL, 'not_logged', if(n_rows = 0, 'nothing_delivered', 'delivered_despite_failure')) AS problem
FROM (
    SELECT entity, run_id, series, source, outcome, count(seq) AS n_rows
    FROM (FROM observations WHERE source IN ('primary', 'fallback'))
    FULL JOIN (SELECT DISTINCT * FROM fetch_attempts) USING (entity, run_id, series, source)
    GROUP BY ALL
)
WHERE (n_rows > 0) <> (outcome IS NOT DISTINCT FROM 'ok')
"""

CELL_PROVENANCE_SQL = f"""
WITH cells AS (FROM {MERGED_MONTHS} WHERE {IN_CATALOG}), grid AS (
    SELECT *, count(value) OVER (PARTITION BY entity, series ORDER BY period) AS n_seen
    FROM (SELECT DISTINCT entity, series FROM cells) JOIN (SELECT DISTINCT entity, period FROM cells) USING (entity)
    LEFT JOIN cells USING (entity, series, period)
), kinds AS (
    SELECT *,
        CASE
            WHEN fresh_value IS NOT NULL THEN 'fresh' WHEN old_value IS NOT NULL THEN 'restored'
            WHEN n_seen > 0 THEN 'filled' ELSE 'missing'
        END AS kind,
        if(n_seen > 0, row_number() OVER (PARTITION BY entity, series, n_seen ORDER BY period) - 1, 0) AS stretch
    FROM grid
)
SELECT entity, series, count(*) FILTER (kind = 'fresh') AS n_fresh, count(*) FILTER (kind = 'restored') AS n_restored,
    count(*) FILTER (kind = 'filled') AS n_filled, count(*) FILTER (kind = 'missing') AS n_missing,
    max(stretch) AS longest_fill, arg_max(stretch, period) AS trailing_fill
FROM kinds GROUP BY ALL
"""

CALENDAR_GAPS_SQL = f"""
SELECT entity, (period + INTERVAL 1 MONTH)::DATE AS gap_start, (following - INTERVAL 1 MONTH)::DATE AS gap_end,
    (datediff('month', period, following) - 1)::INT AS n_months
FROM (
    SELECT *, lead(period) OVER (PARTITION BY entity ORDER BY period) AS following
    FROM (SELECT DISTINCT entity, period FROM {MERGED_MONTHS} WHERE {IN_CATALOG})
)
WHERE n_months >= 1
"""

SOURCE_DISAGREEMENT_SQL = f"""
WITH days AS (
    SELECT entity, series, obs_date,
        {last_by(ORDER_BY_ARRIVAL, where="source = 'primary'")} AS p, {last_by(ORDER_BY_ARRIVAL, where="source = 'fallback'")} AS f
    FROM {DATED_OBSERVATIONS} WHERE value IS NOT NULL AND source IN ('primary', 'fallback') GROUP BY ALL
)
SELECT entity, series, count(p + f) AS n_both, count(p) - count(p + f) AS n_primary_only,
    count(f) - count(p + f) AS n_fallback_only, count(*) FILTER (p <> f) AS n_different,
    avg(abs({premium("f", "p")})) AS mean_gap_pct, max(abs({premium("f", "p")})) AS max_gap_pct
FROM days GROUP BY ALL
"""

FLAG_SCALE_ERRORS_SQL = f"""
SELECT entity, series, obs_date, value, median(value) OVER w AS neighbour_median, value / neighbour_median AS ratio
FROM {DAY_VALUES} WHERE series IN {PARALLEL_RATE_SERIES} OR series = 'riesgo_pais'
WINDOW w AS (PARTITION BY entity, series ORDER BY obs_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(*) OVER w >= 3 AND neighbour_median > 0 AND value > 5 * neighbour_median
"""

REVISION_LOG_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY entity, series, obs_date ORDER BY run_id))::INT AS revision_no
FROM (
    SELECT entity, series, obs_date, run_id, lag(run_id) OVER w AS previous_run_id,
        lag(value) OVER w AS old_value, value AS new_value
    FROM (
        SELECT entity, series, obs_date, run_id, arg_max(value, seq) AS value
        FROM {DATED_OBSERVATIONS} WHERE value IS NOT NULL GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY entity, series, obs_date ORDER BY run_id)
)
WHERE new_value <> old_value
"""

PANEL_AS_OF_SQL = f"""
SELECT entity, vintage, series, period, {last_by(ORDER_BY_DATE)} AS value, max(obs_date) AS close_date
FROM {DATED_OBSERVATIONS} JOIN (SELECT DISTINCT entity, {trunc_month("landed_at")} AS vintage FROM observations) USING (entity)
WHERE value IS NOT NULL AND {trunc_month("landed_at")} <= vintage GROUP BY ALL
"""

REPLAY_RUNS_SQL = f"""
WITH seen AS (FROM {DATED_OBSERVATIONS} WHERE {IN_CATALOG}), runs AS (SELECT DISTINCT entity, run_id AS run FROM seen), observed AS (
    SELECT entity, run, series, period,
        {last_by(ORDER_BY_DATE)} AS with_run, {last_by(ORDER_BY_DATE, where="run_id < run")} AS without_run
    FROM runs JOIN seen USING (entity) WHERE run_id <= run GROUP BY ALL
), cells AS (
    SELECT entity, run, series, period, coalesce(with_run, value) AS new, coalesce(without_run, value) AS old
    FROM observed FULL JOIN (FROM runs JOIN {STORED_MONTHS} USING (entity) WHERE {IN_CATALOG})
        USING (entity, run, series, period)
), months AS (
    SELECT *, last_value(rate IGNORE NULLS) OVER (PARTITION BY entity, run ORDER BY period) AS ipc_mensual
    FROM (
        SELECT entity, run, period, max(new) FILTER (series = 'ipc_mensual') AS rate,
            count(new) - count(old) AS inserted, count(*) FILTER (new <> old) AS updated
        FROM cells GROUP BY ALL
    )
)
SELECT entity, run AS run_id, count(*) AS n_months, max(period) AS base_period, sum(inserted)::BIGINT AS n_inserted,
    sum(updated)::BIGINT AS n_updated, arg_max(level, period) AS price_level
FROM {price_levels("months", "entity, run")} GROUP BY ALL
"""
