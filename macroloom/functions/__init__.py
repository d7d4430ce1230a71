"""Column expressions. All use built-in Spark functions and return null on invalid input, even in ANSI mode."""

from macroloom.functions.date_patterns import (
    ISO,
    fitting_pattern,
    parse_any_date,
    parse_date_as,
)
from macroloom.functions.dates import (
    MONTH_NAMES,
    format_period,
    month_bucket,
    month_number,
    parse_date,
    parse_date_dmy,
    year_month_to_date,
)
from macroloom.functions.expressions import ColumnLike, as_column, constant, let, lookup
from macroloom.functions.json_text import (
    allow_repeated_keys,
    json_at,
    json_numbers,
    parse_json,
    parse_json_as,
)
from macroloom.functions.numbers import coerce_number, nan_to_null, parse_locale_number
from macroloom.functions.prices import deflate, growth_factor, premium_pct, real_rate
from macroloom.functions.text import MATCH_MODES, match_label, trimmed

__all__ = [
    "ISO",
    "MATCH_MODES",
    "MONTH_NAMES",
    "ColumnLike",
    "allow_repeated_keys",
    "as_column",
    "coerce_number",
    "constant",
    "deflate",
    "fitting_pattern",
    "format_period",
    "growth_factor",
    "json_at",
    "json_numbers",
    "let",
    "lookup",
    "match_label",
    "month_bucket",
    "month_number",
    "nan_to_null",
    "parse_any_date",
    "parse_date",
    "parse_date_as",
    "parse_date_dmy",
    "parse_json",
    "parse_json_as",
    "parse_locale_number",
    "premium_pct",
    "real_rate",
    "trimmed",
    "year_month_to_date",
]
