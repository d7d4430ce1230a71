"""DuckDB statements for the queries in `feeds`."""

from macroloom.plans.common_sql import (
    PARALLEL_RATE_SERIES,
    comma_number,
    day_first_date,
    iso_date,
    last_by,
    trunc_month,
    plain_number,
)

PARSED_CTE = f"""
WITH documents AS MATERIALIZED (
    SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS document,
        CASE source WHEN 'fallback' THEN 'Fecha' WHEN 'envelope' THEN 'effectiveDate' ELSE 'fecha' END AS date_field,
        CASE source
            WHEN 'paged' THEN 'valor'
            WHEN 'envelope' THEN 'percentRate'
            WHEN 'primary' THEN if(feed = 'riesgo_pais', 'valor', 'venta')
            ELSE if(feed = 'riesgo_pais', 'Valor', 'Venta')
        END AS value_field
    FROM payloads
), listed AS (
    SELECT *,
        CASE source
            WHEN 'paged' THEN json_extract(document, '$.results[0].detalle[*]')
            WHEN 'envelope' THEN json_extract(document, '$.refRates[*]')
            WHEN 'primary' THEN json_extract(document, '$[*]')
            ELSE [item FOR item IN json_extract(document, '$[*]')[2:] IF json_type(item) = 'ARRAY']
        END AS elements,
        json_extract_string(document, '$[0][*]') AS header,
        if(source = 'fallback', '$[' || (list_position(header, date_field) - 1) || ']', '$.' || date_field) AS date_at,
        if(source = 'fallback', '$[' || (list_position(header, value_field) - 1) || ']', '$.' || value_field)
            AS value_at
    FROM documents
), responses AS MATERIALIZED (
    SELECT *, len(elements) AS n_elements, CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status <> 200 THEN 'http_error'
        WHEN document IS NULL THEN 'unreadable'
        WHEN len(elements) = 0 OR date_at IS NULL OR value_at IS NULL THEN 'empty'
        ELSE 'ok'
    END AS outcome
    FROM listed
), texts AS (
    SELECT *, json_extract_string(element, date_at) AS date_text, json_extract_string(element, value_at) AS value_text
    FROM (
        SELECT * EXCLUDE (document, elements, header),
            unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS record_no
        FROM responses WHERE date_at IS NOT NULL AND value_at IS NOT NULL
    )
), records AS MATERIALIZED (
    SELECT *,
        if(source = 'fallback', {day_first_date("date_text")}, {iso_date("date_text")}) AS obs_date,
        if(source = 'fallback', {comma_number("value_text")}, {plain_number("value_text")}) AS value
    FROM texts
), pages AS (
    SELECT *, page_offset IN (0, 3000, 6000, 9000, 12000) AND page_offset = 3000 * (
        SELECT count(*) FROM responses e
        WHERE (e.entity, e.run_id, e.source, e.feed) = (p.entity, p.run_id, p.source, p.feed)
            AND e.page_offset IN (0, 3000, 6000, 9000) AND e.page_offset < p.page_offset
            AND e.outcome = 'ok' AND e.n_elements >= 3000
    ) AS reached
    FROM responses p
), used_records AS (
    SELECT * FROM records SEMI JOIN (FROM pages WHERE reached AND outcome = 'ok')
        USING (entity, run_id, source, feed, page_offset)
)"""

QUOTES_CTE = f"""{PARSED_CTE}, sound AS (
    SELECT entity, run_id, feed FROM records WHERE source = 'primary' AND status = 200 GROUP BY ALL
    HAVING bool_or(json_exists(element, date_at)) AND bool_or(json_exists(element, value_at))
        AND count(date_text) = count(obs_date)
), refused AS (
    SELECT entity, run_id, feed FROM responses WHERE source = 'primary' AND status <> 200 AND feed <> 'riesgo_pais'
), quotes AS (
    SELECT * FROM records SEMI JOIN sound USING (entity, run_id, feed) WHERE source = 'primary' AND obs_date IS NOT NULL
    UNION ALL
    SELECT * FROM records ANTI JOIN sound USING (entity, run_id, feed) ANTI JOIN refused USING (entity, run_id, feed)
    WHERE source = 'fallback' AND (status = 200 OR feed <> 'riesgo_pais')
        AND value IS NOT NULL AND obs_date BETWEEN DATE '2004-01-01' AND fetched_at::DATE
)"""

ACCEPTED_RECORDS_CTE = f"""{QUOTES_CTE}, counted AS (
    SELECT r.*, series FROM used_records r JOIN series_catalog USING (feed)
    WHERE source = 'paged' AND obs_date IS NOT NULL
    UNION ALL BY NAME
    SELECT *, feed AS series FROM quotes
    UNION ALL BY NAME
    SELECT *, feed AS series FROM used_records WHERE source = 'envelope'
    QUALIFY bool_and(date_text IS NULL OR obs_date IS NOT NULL) OVER (PARTITION BY entity, run_id)
        AND obs_date BETWEEN DATE '2000-01-01' AND fetched_at::DATE
)"""


def _build_scan_sql(source: str, position_columns: str = "record_no") -> str:
    return f"""{PARSED_CTE}
    SELECT entity, run_id, feed, {position_columns}, obs_date, value FROM used_records WHERE source = '{source}'"""


SCAN_PAGED_SERIES_SQL = _build_scan_sql("paged", "page_offset, record_no")
SCAN_RECORD_JSON_SQL = _build_scan_sql("primary")
SCAN_HEADER_MATRIX_SQL = _build_scan_sql("fallback")
SCAN_ENVELOPE_JSON_SQL = _build_scan_sql("envelope")

CATALOG_LOOKUP_SQL = """
SELECT DISTINCT entity, run_id, feed, source, if(source = 'paged', series, feed) AS series
FROM payloads LEFT JOIN series_catalog USING (feed)
"""

CATALOG_SERIES_SQL = f"""{PARSED_CTE}
SELECT entity, run_id, series, {trunc_month("obs_date")} AS period, {last_by("page_offset, record_no")} AS value
FROM used_records JOIN series_catalog USING (feed)
WHERE source = 'paged' AND obs_date IS NOT NULL GROUP BY ALL
"""

CATALOG_SERIES_DAILY_SQL = f"""{PARSED_CTE}
SELECT entity, run_id, series, obs_date, {last_by("page_offset, record_no")} AS value
FROM used_records JOIN series_catalog USING (feed)
WHERE source = 'paged' AND daily AND obs_date IS NOT NULL GROUP BY ALL
"""

FX_QUOTES_SQL = f"""{QUOTES_CTE}
SELECT entity, run_id, obs_date,
    {last_by("record_no", where="feed = 'dolar_mep'")} AS dolar_mep,
    {last_by("record_no", where="feed = 'dolar_blue'")} AS dolar_blue,
    {last_by("record_no", where="feed = 'dolar_ccl'")} AS dolar_ccl
FROM quotes WHERE feed IN {PARALLEL_RATE_SERIES} GROUP BY ALL
"""

COUNTRY_RISK_SQL = f"""{QUOTES_CTE}
SELECT entity, run_id, obs_date, {last_by("record_no")} AS riesgo_pais, source
FROM quotes WHERE feed = 'riesgo_pais' GROUP BY ALL
"""

OVERNIGHT_RATE_SQL = f"""{PARSED_CTE}
SELECT entity, run_id, {trunc_month("obs_date")} AS period, {last_by("record_no")} AS tasa_fed
FROM (
    FROM used_records WHERE source = 'envelope'
    QUALIFY bool_and(date_text IS NULL OR obs_date IS NOT NULL) OVER (PARTITION BY entity, run_id)
)
WHERE obs_date BETWEEN DATE '2000-01-01' AND fetched_at::DATE GROUP BY ALL
"""

INGEST_PAYLOADS_SQL = f"""{PARSED_CTE}
SELECT entity, run_id, source, if(source = 'paged', c.series, feed) AS series, page_offset, record_no, obs_date, value
FROM used_records LEFT JOIN series_catalog c USING (feed)
WHERE obs_date IS NOT NULL AND (source <> 'paged' OR c.series IS NOT NULL)
"""

FEED_OUTCOMES_SQL = f"""{PARSED_CTE}
SELECT entity, source, feed, run_id, page_offset, p.outcome, count(record_no) AS n_records,
    count(record_no) - count(obs_date) AS n_bad_dates, count(record_no) - count(value) AS n_bad_values
FROM responses p LEFT JOIN (FROM records WHERE outcome = 'ok') USING (entity, source, feed, run_id, page_offset)
GROUP BY ALL
"""

PAGING_AUDIT_SQL = f"""{PARSED_CTE}, walk AS (
    SELECT entity, run_id, feed, page_offset, CASE
        WHEN outcome IS NULL THEN 'missing'
        WHEN outcome = 'empty' THEN 'empty'
        WHEN outcome <> 'ok' THEN 'failed'
        WHEN n_elements < 3000 THEN 'short'
        WHEN page_offset = 12000 THEN 'cap'
    END AS reason
    FROM (
        SELECT DISTINCT entity, run_id, source, feed, unnest([0, 3000, 6000, 9000, 12000]) AS page_offset
        FROM responses WHERE source = 'paged'
    ) LEFT JOIN responses USING (entity, run_id, source, feed, page_offset)
), stops AS (
    SELECT entity, run_id, feed, min(page_offset) AS stop_offset, arg_min(reason, page_offset) AS stop_reason
    FROM walk WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT entity, run_id, feed, stop_reason, count(*) FILTER (used) AS pages_used,
    sum(if(used, n_elements, 0))::BIGINT AS n_records, count(*) FILTER (NOT used) AS pages_unused
FROM (
    SELECT *, outcome = 'ok' AND page_offset BETWEEN 0 AND stop_offset AND page_offset % 3000 = 0 AS used
    FROM responses JOIN stops USING (entity, run_id, feed)
)
GROUP BY ALL
"""

ARRIVAL_ORDER_AUDIT_SQL = f"""{PARSED_CTE}
SELECT entity, run_id, series, {trunc_month("obs_date")} AS period,
    {last_by("page_offset, record_no", "obs_date")} AS loaded_date, {last_by("page_offset, record_no")} AS loaded_value,
    {last_by("obs_date", "obs_date")} AS closing_date, {last_by("obs_date, page_offset, record_no")} AS closing_value
FROM used_records JOIN series_catalog USING (feed)
WHERE source = 'paged' AND obs_date IS NOT NULL GROUP BY ALL HAVING loaded_date <> closing_date
"""
