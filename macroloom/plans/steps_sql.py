"""DuckDB statements for the queries in `steps`."""

from collections.abc import Callable

from macroloom.plans.common_sql import (
    DATED_OBSERVATIONS,
    DAY_VALUES,
    CLEAN_OBSERVATIONS,
    MERGED_MONTHS,
    STORED_HISTORY,
    comma_number,
    day_first_date,
    filled_columns,
    iso_date,
    plain_number,
    trimmed,
)
from macroloom.plans.publishing_sql import DOLLARS, LOCAL
from macroloom.plans.sheets_sql import MAP_HEADERS_SQL, UNPIVOT_MONTHS_SQL


def _build_parse_sql(
    notation: str, text_column: str, parser: Callable[[str], str]
) -> str:
    return f"""
    SELECT {text_column}, count(*) AS n_rows, {parser(text_column)} AS reading
    FROM raw_records WHERE notation = '{notation}' GROUP BY {text_column}
    """


PARSE_DATE_SQL = _build_parse_sql("iso", "date_text", iso_date)
PARSE_DATE_DMY_SQL = _build_parse_sql("local", "date_text", day_first_date)
COERCE_NUMBER_SQL = _build_parse_sql("iso", "value_text", plain_number)
PARSE_LOCALE_NUMBER_SQL = _build_parse_sql("local", "value_text", comma_number)

NAN_TO_NULL_SQL = """
SELECT entity, series, count(*) FILTER (isfinite(value)) AS n_finite, count(*) - count(value) AS n_null,
    count(*) FILTER (NOT isfinite(value)) AS n_not_finite
FROM observations GROUP BY ALL
"""

MONTH_BUCKET_SQL = (
    f"SELECT entity, period, count(*) AS n_rows FROM {DATED_OBSERVATIONS} GROUP BY ALL"
)

FORMAT_PERIOD_SQL = """
SELECT DISTINCT entity, grain, period,
    if(grain = 'month', strftime(period, '%Y-%m'), strftime(period, '%Y-%m-%d')) AS period_key
FROM series_history
"""

YEAR_MONTH_TO_DATE_SQL = f"""
SELECT sheet_id, entity, min(period) AS first_period, max(period) AS last_period
FROM ({UNPIVOT_MONTHS_SQL}) GROUP BY ALL
"""

MATCH_LABEL_SQL = f"""
SELECT DISTINCT h.layout, header, r.target
FROM (
    SELECT layout, header, lower({trimmed("header")}) AS label
    FROM ({MAP_HEADERS_SQL}) JOIN (SELECT DISTINCT sheet_id, layout FROM sheet_cells) USING (sheet_id)
) h
LEFT JOIN header_rules r ON r.layout = h.layout AND if(match_mode = 'equals', label = pattern, contains(label, pattern))
"""

DEFLATE_SQL = f"""
WITH levels AS (
    SELECT *, value / nullif(first(value) OVER (PARTITION BY entity ORDER BY period DESC), 0) AS price_index
    FROM {MERGED_MONTHS} WHERE series = 'us_cpi' AND value IS NOT NULL
)
SELECT d.entity, d.series, obs_date, d.value AS nominal,
    if(d.entity IN (SELECT entity FROM levels), d.value / nullif(price_index, 0), d.value) AS real_value
FROM {DAY_VALUES} d JOIN series_catalog USING (series)
ASOF LEFT JOIN levels l ON l.entity = d.entity AND obs_date >= l.period
WHERE deflator = 'us'
"""

KEEP_NOMINAL_SQL = f"""
SELECT entity, period, {", ".join(f"{name} AS {name}_corriente" for name in LOCAL + DOLLARS)}
FROM {filled_columns(*LOCAL, *DOLLARS)}
"""

SELECT_RENAME_SQL = (
    f"SELECT entity, series, obs_date AS period, value FROM {CLEAN_OBSERVATIONS}"
)

DROP_NULL_KEYS_SQL = f"SELECT * FROM {CLEAN_OBSERVATIONS} WHERE obs_date IS NOT NULL"

CONFORM_SCHEMA_SQL = f"SELECT *, NULL::DATE AS obs_date, NULL::BIGINT AS run_id, NULL::BIGINT AS seq FROM {STORED_HISTORY}"

SORT_BY_PERIOD_SQL = f"SELECT * FROM {STORED_HISTORY} ORDER BY entity, period"
