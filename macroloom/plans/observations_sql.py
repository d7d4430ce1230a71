"""DuckDB statements for the queries in `observations`."""

from macroloom.catalog import STANDARD_CATALOG
from macroloom.plans.common_sql import (
    ORDER_BY_ARRIVAL,
    ORDER_BY_DATE,
    DATED_OBSERVATIONS,
    DAY_VALUES,
    IN_CATALOG,
    MONTH_CLOSES,
    CLEAN_OBSERVATIONS,
    MERGED_MONTHS,
    STORED_HISTORY,
    last_by,
    trunc_month,
    pivot_series,
)

UNION_BY_NAME_SQL = f"""
SELECT 'observations' AS origin, entity, series, NULL AS grain, obs_date AS period, value, source, run_id, seq
FROM {CLEAN_OBSERVATIONS}
UNION ALL
SELECT 'history', entity, series, grain, period, value, NULL, NULL, NULL FROM {STORED_HISTORY}
"""

FILTER_DATE_RANGE_SQL = f"""
SELECT DISTINCT entity, run_id, seq, series, source, obs_date, value FROM {DATED_OBSERVATIONS}
WHERE CASE source
    WHEN 'fallback' THEN obs_date BETWEEN DATE '2004-01-01' AND landed_at::DATE
    WHEN 'envelope' THEN obs_date BETWEEN DATE '2000-01-01' AND landed_at::DATE
    ELSE true
END
"""

SOURCE_FAILOVER_SQL = f"""
WITH chosen AS (
    SELECT entity, run_id, series, a.source
    FROM fetch_attempts a LEFT JOIN (FROM fetch_attempts WHERE source = 'primary') p USING (entity, run_id, series)
    WHERE a.outcome = 'ok' AND (
        a.source = 'primary' OR p.outcome IS NULL OR p.outcome = 'error'
        OR (p.outcome = 'http_error' AND series = 'riesgo_pais')
    )
)
SELECT DISTINCT entity, run_id, seq, series, source, obs_date, value
FROM {CLEAN_OBSERVATIONS} JOIN chosen USING (entity, run_id, series, source)
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT entity, run_id, series, obs_date, seq, source, value FROM {DATED_OBSERVATIONS}
QUALIFY row_number() OVER (PARTITION BY entity, run_id, series, obs_date ORDER BY seq) = 1
"""

DEDUP_KEEP_LAST_SQL = f"""
SELECT entity, series, obs_date, run_id, seq, source, value FROM {DATED_OBSERVATIONS}
QUALIFY row_number() OVER (PARTITION BY entity, series, obs_date ORDER BY run_id DESC, seq DESC) = 1
"""

RESAMPLE_DAY_LAST_SQL = f"""
SELECT entity, series, obs_date, {last_by(ORDER_BY_ARRIVAL)} AS value, count(DISTINCT (run_id, seq)) AS n_records
FROM {DATED_OBSERVATIONS} GROUP BY ALL
"""

RESAMPLE_MONTH_LAST_SQL = f"""
SELECT entity, series, period, {last_by(ORDER_BY_DATE)} AS value, {last_by(ORDER_BY_DATE, "obs_date")} AS close_date,
    {last_by(ORDER_BY_ARRIVAL)} AS last_arrived
FROM {DATED_OBSERVATIONS} GROUP BY ALL
"""

MONTH_AVERAGES_SQL = f"""
SELECT entity, series, {trunc_month("obs_date")} AS period, count(*) AS n_days, avg(value) AS mean, sum(value) AS total,
    min(value) AS low, max(value) AS high, {last_by("obs_date")} AS close
FROM {DAY_VALUES} GROUP BY ALL
"""

ALIGN_OUTER_SQL = f"""
SELECT entity, period, {pivot_series(STANDARD_CATALOG.names)} FROM {MONTH_CLOSES} WHERE {IN_CATALOG} GROUP BY ALL
"""

MERGE_HISTORY_SQL = f"""
SELECT *, CASE
    WHEN fresh_value = old_value THEN 'unchanged'
    WHEN fresh_value <> old_value THEN 'updated'
    WHEN fresh_value IS NOT NULL THEN 'inserted'
    WHEN old_value IS NOT NULL THEN 'kept'
    ELSE 'empty'
END AS outcome
FROM {MERGED_MONTHS}
"""
