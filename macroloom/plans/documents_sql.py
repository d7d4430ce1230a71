"""DuckDB reference SQL for the queries in `documents` that can be expressed in SQL."""

from macroloom.plans.common_sql import iso_date, last_by, trunc_month, plain_number


def _build_cells_cte(documents_sql: str) -> str:
    return f"""
WITH docs AS MATERIALIZED ({documents_sql}), sections AS MATERIALIZED (
    SELECT doc_id, entity, section, json_extract(body, '$.' || section) AS content
    FROM (SELECT *, unnest(['mensual', 'diario']) AS section FROM docs WHERE json_valid(body))
), lists AS MATERIALIZED (
    SELECT doc_id, entity, section, field.key AS measure, json_extract_string(field.value, '$[*]') AS elements
    FROM sections, json_each(content) field WHERE json_type(content) = 'OBJECT' AND field.type = 'ARRAY'
), elements AS MATERIALIZED (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS element_no
    FROM (FROM lists QUALIFY count(DISTINCT len(elements)) OVER (PARTITION BY doc_id, section) = 1)
), numbers AS MATERIALIZED (
    SELECT * EXCLUDE (element), {plain_number("element")} AS value FROM elements WHERE measure <> 'fecha'
), cells AS (
    SELECT doc_id, entity, section, measure, element_no,
        if(section = 'mensual', {trunc_month("day")}, day) AS period, value
    FROM numbers JOIN (
        SELECT doc_id, section, element_no, {iso_date("element")} AS day FROM elements WHERE measure = 'fecha'
    ) USING (doc_id, section, element_no)
    WHERE day IS NOT NULL
)"""


CELLS_CTE = _build_cells_cte("FROM snapshot_docs")

READ_SNAPSHOT_SQL = f"{CELLS_CTE} SELECT * FROM cells"

IMPORT_SNAPSHOT_SQL = f"""{CELLS_CTE}, latest AS (
    SELECT doc_id FROM snapshot_docs
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY saved_at DESC, doc_id DESC) = 1
), chosen AS (
    SELECT doc_id, section, series, lag_rows, max(measure) AS measure
    FROM lists JOIN latest USING (doc_id) JOIN series_catalog ON measure IN (series, series || '_corriente')
    WHERE section = 'mensual' OR daily GROUP BY ALL
), moved AS (
    SELECT c.entity, c.section, series, period, c.element_no, later.value
    FROM cells c JOIN chosen USING (doc_id, section, measure)
    LEFT JOIN numbers later ON later.doc_id = c.doc_id AND later.section = c.section
        AND later.measure = c.measure AND later.element_no = c.element_no + lag_rows
)
SELECT entity, if(section = 'mensual', 'month', 'day') AS grain, series, period, {last_by("element_no")} AS value
FROM moved GROUP BY ALL
"""

SNAPSHOT_DIFF_SQL = f"""{CELLS_CTE}, figures AS MATERIALIZED (
    SELECT doc_id AS member, section, measure, period, arg_max(value, element_no) AS value
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT doc_id, entity, lag(doc_id) OVER (PARTITION BY entity ORDER BY saved_at, doc_id) AS previous_doc_id
    FROM snapshot_docs QUALIFY previous_doc_id IS NOT NULL
)
SELECT doc_id, section, measure, entity, previous_doc_id,
    count(*) FILTER (older.value IS NULL) AS n_added, count(*) FILTER (newer.value IS NULL) AS n_removed,
    count(*) FILTER (newer.value <> older.value) AS n_changed, count(*) FILTER (newer.value = older.value) AS n_same
FROM (FROM pairs JOIN figures ON member = doc_id) newer
FULL JOIN (FROM pairs JOIN figures ON member = previous_doc_id) older
    USING (doc_id, section, measure, entity, previous_doc_id, period)
GROUP BY ALL
"""

POOLED_DOCS = """
    SELECT row_number() OVER (ORDER BY p.saved_at, p.doc_id, p.body) AS doc_id, p.doc_id AS given_id, entity, body
    FROM (FROM snapshot_docs UNION ALL FROM snapshot_archive) p
"""

REPAIR_SNAPSHOT_DRIFT_SQL = f"""{_build_cells_cte(POOLED_DOCS)}, chosen AS (
    SELECT doc_id, section, series, lag_rows, max(measure) AS measure
    FROM lists JOIN series_catalog ON measure IN (series, series || '_corriente') WHERE section = 'mensual' GROUP BY ALL
), imported AS MATERIALIZED (
    SELECT c.doc_id, c.entity, series, period, arg_max(later.value, c.element_no) AS value
    FROM cells c JOIN chosen USING (doc_id, section, measure)
    LEFT JOIN numbers later ON later.doc_id = c.doc_id AND later.section = c.section
        AND later.measure = c.measure AND later.element_no = c.element_no + lag_rows
    GROUP BY ALL
), kept AS (
    SELECT doc_id, given_id, lag(doc_id) OVER (PARTITION BY entity ORDER BY doc_id) AS previous_id,
        doc_id = max(doc_id) OVER (PARTITION BY entity) AS is_newest
    FROM (
        FROM docs SEMI JOIN imported USING (doc_id)
        QUALIFY body IS DISTINCT FROM lag(body) OVER (PARTITION BY entity ORDER BY doc_id)
    )
), shown AS (
    SELECT doc_id AS previous_id, measure AS series, period, arg_max(value, element_no) AS shown
    FROM cells WHERE section = 'mensual' GROUP BY ALL
), fills AS (
    SELECT doc_id, series, period, true AS is_fill FROM imported WHERE value IS NOT NULL
    WINDOW onward AS (PARTITION BY doc_id, series ORDER BY period ROWS BETWEEN 1 PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY min(period) OVER onward < period AND min(value) OVER onward = max(value) OVER onward
), origins AS MATERIALIZED (
    SELECT entity, series, period, max(value) FILTER (is_newest) AS published,
        arg_max({{'value': value, 'id': given_id, 'is_fill': is_fill}}, doc_id)
            FILTER (value IS NOT NULL AND value IS DISTINCT FROM shown) AS origin
    FROM imported JOIN kept USING (doc_id)
    LEFT JOIN shown USING (previous_id, series, period) LEFT JOIN fills USING (doc_id, series, period)
    GROUP BY ALL
)
SELECT o.entity, o.series, o.period, o.published, s.origin.value AS value, CASE
        WHEN s.origin.value IS NOT DISTINCT FROM o.published THEN 'none'
        WHEN s.origin.value IS NULL THEN 'lost'
        WHEN o.origin.is_fill THEN 'refilled'
        ELSE 'recovered'
    END AS repair, s.origin.id AS source_doc_id
FROM origins o ASOF LEFT JOIN (FROM origins WHERE origin.is_fill IS NULL) s
    ON o.entity = s.entity AND o.series = s.series AND o.period >= s.period
"""
