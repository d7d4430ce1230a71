"""DuckDB statements for the final output tables of the streaming jobs that do not decode files."""

from macroloom.plans.common_sql import (
    ORDER_BY_DATE,
    DATED_OBSERVATIONS,
    PARALLEL_RATE_SERIES,
    last_by,
    premium,
    pivot_series,
)
from macroloom.plans.feeds_sql import INGEST_PAYLOADS_SQL
from macroloom.plans.publishing_sql import INCREMENTAL_REFRESH_SQL

STREAM_REFRESH_SQL = INCREMENTAL_REFRESH_SQL

STREAM_INGEST_PAYLOADS_SQL = f"""
SELECT entity, run_id, source, series, count(*) AS n_records, count(value) AS n_values,
    count(DISTINCT page_offset) AS n_pages, min(obs_date) AS first_date, max(obs_date) AS last_date,
    min(value) AS min_value, max(value) AS max_value
FROM ({INGEST_PAYLOADS_SQL}) GROUP BY ALL
"""

STREAM_FEED_HEALTH_SQL = """
SELECT *, (n_no_answer + n_http_error) / n_responses AS failure_share
FROM (
    SELECT fetched_at::DATE AS fetch_date, source, feed, count(*) AS n_responses,
        count(*) - count(status) AS n_no_answer, count(*) FILTER (status <> 200) AS n_http_error
    FROM (SELECT DISTINCT * FROM payloads) GROUP BY ALL
)
"""

STREAM_MONTH_CLOSE_SQL = f"""
SELECT entity, series, period, {last_by(ORDER_BY_DATE)} AS value,
    {last_by(ORDER_BY_DATE, "obs_date")} AS close_date, {last_by(ORDER_BY_DATE, "run_id")} AS run_id
FROM {DATED_OBSERVATIONS} GROUP BY ALL
"""

STREAM_LATEST_PREMIUMS_SQL = f"""
WITH latest AS (
    FROM {DATED_OBSERVATIONS} WHERE value IS NOT NULL AND (series = 'tc_minorista' OR series IN {PARALLEL_RATE_SERIES})
    QUALIFY row_number() OVER (PARTITION BY entity, series ORDER BY obs_date DESC, run_id DESC, seq DESC) = 1
)
SELECT *,
    {premium("dolar_mep", "tc_minorista")} AS brecha_mep,
    {premium("dolar_blue", "tc_minorista")} AS brecha_blue,
    {premium("dolar_ccl", "tc_minorista")} AS brecha_ccl
FROM (
    SELECT entity, max(obs_date) AS latest_date,
        {pivot_series(["tc_minorista", "dolar_mep", "dolar_blue", "dolar_ccl"])}
    FROM latest GROUP BY ALL
)
"""
