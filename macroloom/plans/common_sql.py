"""Shared SQL expressions and subqueries for the DuckDB reference queries.

The reference queries define expected results as simply as possible and are not tuned for performance.
"""


def trimmed(text: str) -> str:
    """Return SQL that trims leading and trailing spaces, tabs, line breaks and non-breaking spaces."""
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(13) || chr(160))"


def finite(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def plain_number(text: str) -> str:
    """Return SQL that parses text as a number with a decimal point."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number_expr = finite(f"try_cast({trimmed(text)} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({trimmed(text)}, '{pattern}') THEN {number_expr} END"


def comma_number(text: str) -> str:
    """Return SQL that parses text as a number with a decimal comma."""
    return plain_number(f"replace(replace({text}, '.', ''), ',', '.')")


def iso_date(text: str) -> str:
    """Return SQL that parses text as an ISO date or year-month."""
    text = trimmed(text)
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d') THEN try_cast({text} || '-01' AS DATE)
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([T ].*)?') THEN try_cast(left({text}, 10) AS DATE)
    END"""


def day_first_date(text: str) -> str:
    """Return SQL that parses text as a day-month-year date."""
    text = trimmed(text)
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d\d?-\d\d?-\d{{4}}') THEN try_strptime({text}, '%d-%m-%Y')::DATE
    END"""


def trunc_month(date: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {date})::DATE"


def last_by(order_by: str, column: str = "value", where: str = "true") -> str:
    """Return a SQL aggregate that selects `column` from the last matching row with a non-null `value`."""
    return f"last({column} ORDER BY {order_by}) FILTER (value IS NOT NULL AND {where})"


def premium(quote: str, base: str) -> str:
    """Return SQL for the percentage premium of `quote` over `base`."""
    return f"({quote} / nullif({base}, 0) - 1) * 100"


def pivot_series(series_names: list[str]) -> str:
    """Return SQL aggregates that pivot long-format rows into one column per series."""
    return ", ".join(
        f"max(value) FILTER (series = '{name}') AS {name}" for name in series_names
    )


ORDER_BY_DATE = "obs_date, run_id, seq"
ORDER_BY_ARRIVAL = "run_id, seq"
PARALLEL_RATE_SERIES = "('dolar_mep', 'dolar_blue', 'dolar_ccl')"
IN_CATALOG = "series IN (SELECT series FROM series_catalog)"

CLEAN_OBSERVATIONS = (
    f"(SELECT * REPLACE ({finite('value')} AS value) FROM observations)"
)
DATED_OBSERVATIONS = f"(SELECT *, {trunc_month('obs_date')} AS period FROM {CLEAN_OBSERVATIONS} WHERE obs_date IS NOT NULL)"
STORED_HISTORY = f"(SELECT * REPLACE ({finite('value')} AS value) FROM series_history)"
STORED_MONTHS = f"(SELECT entity, series, period, value FROM {STORED_HISTORY} WHERE grain = 'month')"

DAY_VALUES = f"""(
    SELECT entity, series, obs_date, {last_by(ORDER_BY_ARRIVAL)} AS value FROM {DATED_OBSERVATIONS} WHERE value IS NOT NULL GROUP BY ALL
)"""

MONTH_CLOSES = f"(SELECT entity, series, period, {last_by(ORDER_BY_DATE)} AS value FROM {DATED_OBSERVATIONS} GROUP BY ALL)"

MERGED_MONTHS = f"""(
    SELECT entity, series, period, f.value AS fresh_value, o.value AS old_value, coalesce(f.value, o.value) AS value
    FROM {MONTH_CLOSES} f FULL JOIN {STORED_MONTHS} o USING (entity, series, period)
)"""

# Every stored monthly series, forward-filled across all months stored for its entity.
FILLED_MONTHS = f"""(
    SELECT g.entity, g.series, g.period, v.value, v.period AS filled_from
    FROM (
        SELECT * FROM (SELECT DISTINCT entity, series FROM {STORED_MONTHS})
        JOIN (SELECT DISTINCT entity, period FROM {STORED_MONTHS}) USING (entity)
    ) g
    ASOF LEFT JOIN (SELECT * FROM {STORED_MONTHS} WHERE value IS NOT NULL) v
        ON g.entity = v.entity AND g.series = v.series AND g.period >= v.period
)"""


def filled_columns(*series_names: str) -> str:
    """Return a subquery with one row per entity and stored month, and one forward-filled column per given series."""
    return f"(SELECT entity, period, {pivot_series(list(series_names))} FROM {FILLED_MONTHS} GROUP BY ALL)"


def price_levels(monthly_table: str, keys: str = "entity") -> str:
    """Return a subquery that adds `level`, compounded from `ipc_mensual`, and `price_index`, rebased to end at 1."""
    return f"""(
        SELECT *, level / nullif(first(level) OVER (PARTITION BY {keys} ORDER BY period DESC), 0) AS price_index
        FROM (
            SELECT *, product(factor) OVER (PARTITION BY {keys} ORDER BY period) AS level
            FROM (
                SELECT *, CASE
                    WHEN period = min(period) OVER (PARTITION BY {keys}) THEN 1
                    ELSE coalesce(1 + ipc_mensual / 100, 1)
                END AS factor
                FROM {monthly_table}
            )
        )
    )"""
