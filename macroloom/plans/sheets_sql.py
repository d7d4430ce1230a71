"""DuckDB statements for the queries in `sheets` that do not decode files."""

from macroloom.plans.common_sql import plain_number, trimmed

HEADERS_CTE = f"""
WITH cells AS (
    SELECT DISTINCT *, CASE layout WHEN 'real_fx' THEN 2 WHEN 'bands' THEN 7 ELSE 12 END AS header_row FROM sheet_cells
), headers AS (
    SELECT sheet_id, layout, col_no, cell_text AS header, (
        SELECT arg_min(target, priority) FROM header_rules r
        WHERE r.layout = c.layout AND if(
            match_mode = 'equals',
            lower({trimmed("cell_text")}) = pattern,
            contains(lower({trimmed("cell_text")}), pattern)
        )
    ) AS target
    FROM cells c WHERE row_no = header_row
)"""

PICK_LATEST_FILE_SQL = """
SELECT entity, file_id, folder, file_name, modified_at, count(*) OVER (PARTITION BY entity, folder) AS n_candidates
FROM workbooks
WHERE (folder = 'downloads' AND file_name LIKE 'SeriesReport%.xlsx')
    OR (folder = 'project' AND lower(file_name) LIKE 'seriesreport%.xlsx')
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY folder = 'project', modified_at DESC, file_id DESC) = 1
"""

MAP_HEADERS_SQL = f"""{HEADERS_CTE}
SELECT sheet_id, col_no, header, target,
    target IS NOT NULL AND row_number() OVER (PARTITION BY sheet_id, target ORDER BY col_no) = 1 AS kept
FROM headers WHERE layout IN ('real_fx', 'bands')
"""

REQUIRE_COLUMNS_SQL = f"""{HEADERS_CTE}, sheets AS (
    SELECT sheet_id, entity, layout, count(DISTINCT row_no) FILTER (row_no > header_row) AS n_data_rows
    FROM cells GROUP BY ALL
), required(layout, place, name) AS (
    VALUES ('real_fx', 1, 'fecha'), ('bands', 1, 'fecha'), ('bands', 2, 'banda_inferior'),
        ('bands', 3, 'banda_superior'), ('cpi', 1, 'Year'), ('cpi', 2, 'Jan')
), lacking AS (
    SELECT sheet_id, string_agg(name, ',' ORDER BY place) AS names
    FROM sheets JOIN required USING (layout)
    ANTI JOIN (SELECT sheet_id, if(layout = 'cpi', header, target) AS name FROM headers) USING (sheet_id, name)
    GROUP BY ALL
)
SELECT sheet_id, entity, layout, names IS NULL AS accepted, coalesce(names, '') AS missing, n_data_rows
FROM sheets LEFT JOIN lacking USING (sheet_id)
"""

UNPIVOT_MONTHS_SQL = f"""{HEADERS_CTE}, numbers AS MATERIALIZED (
    SELECT sheet_id, entity, row_no, header, {plain_number("cell_text")} AS value
    FROM cells
    JOIN (SELECT sheet_id, header, min(col_no) AS col_no FROM headers GROUP BY ALL) USING (sheet_id, col_no)
    WHERE layout = 'cpi' AND row_no > 12
)
SELECT sheet_id, entity, row_no, strptime(y.value::INT || m.header, '%Y%b')::DATE AS period, m.value
FROM numbers y JOIN numbers m USING (sheet_id, entity, row_no)
WHERE y.header = 'Year' AND y.value BETWEEN 1000 AND 9999 AND y.value = floor(y.value) AND m.value IS NOT NULL
    AND m.header IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec')
"""
