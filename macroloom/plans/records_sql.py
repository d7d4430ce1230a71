"""DuckDB statements for the queries in `records`."""

from macroloom.plans.common_sql import (
    comma_number,
    day_first_date,
    iso_date,
    trunc_month,
    plain_number,
    trimmed,
)

TYPED_RECORDS = f"""(
    SELECT DISTINCT *,
        if(notation = 'iso', {iso_date("date_text")}, {day_first_date("date_text")}) AS obs_date,
        if(notation = 'iso', {plain_number("value_text")}, {comma_number("value_text")}) AS value
    FROM raw_records
)"""

PARSE_RECORDS_SQL = f"""
SELECT entity, run_id, seq, series, obs_date, value, {trunc_month("obs_date")} AS period,
    strftime(obs_date, '%Y-%m-%d') AS day_key, strftime(obs_date, '%Y-%m') AS month_key
FROM {TYPED_RECORDS}
"""

DROP_INCOMPLETE_SQL = f"""
SELECT entity, series, count(*) AS n_records,
    count(*) FILTER (obs_date IS NULL) AS n_bad_date,
    count(obs_date) FILTER (notation = 'local' AND value IS NULL) AS n_bad_value,
    count(obs_date) FILTER (notation = 'iso' OR value IS NOT NULL) AS n_kept,
    count(obs_date) FILTER (notation = 'iso' AND value IS NULL) AS n_kept_null
FROM {TYPED_RECORDS} GROUP BY ALL
"""

RECOVER_UNDATED_RECORDS_SQL = f"""
WITH tried AS (
    SELECT * EXCLUDE (obs_date), {iso_date("date_text")} AS iso, {day_first_date("date_text")} AS dmy_dash,
        {day_first_date("translate(date_text, '/-', '-/')")} AS dmy_slash
    FROM {TYPED_RECORDS} WHERE obs_date IS NULL
)
SELECT entity, run_id, seq, series,
    CASE WHEN iso NOTNULL THEN 'iso' WHEN dmy_dash NOTNULL THEN 'dmy_dash' WHEN dmy_slash NOTNULL THEN 'dmy_slash' END
        AS pattern,
    coalesce(iso, dmy_dash, dmy_slash) AS obs_date, value, CASE
        WHEN coalesce({trimmed("date_text")}, '') = '' THEN 'no_date'
        WHEN pattern IS NULL THEN 'bad_date'
        WHEN notation = 'local' AND value IS NULL THEN 'bad_value'
        ELSE 'released'
    END AS outcome
FROM tried
"""
