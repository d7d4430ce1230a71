"""Trimming and label matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroloom.functions.expressions import ColumnLike, as_column

# Space, tab, line breaks and the no-break space common in spreadsheet data.
WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}"

MATCH_MODES = ("exact", "equals", "contains", "prefix", "suffix")


def trimmed(text: ColumnLike) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def extract_full_match(text: ColumnLike, pattern: str) -> Column:
    """Return the first capture group if `pattern` matches the entire trimmed text, otherwise an empty string."""
    return F.regexp_extract(
        text, rf"(?s)^[{WHITESPACE_CHARS}]*+{pattern}[{WHITESPACE_CHARS}]*+\z", 1
    )


def match_label(label: ColumnLike, pattern: Column | str, mode: str) -> Column:
    """Return whether a label matches a literal pattern.

    Mode `exact` compares the label unchanged. The other modes compare the trimmed, lowercased label
    and expect a lowercase pattern. Accents are never normalized.
    """
    normalized = F.lower(trimmed(label))
    match mode:
        case "exact":
            return as_column(label) == pattern
        case "equals":
            return normalized == pattern
        case "contains":
            return normalized.contains(pattern)
        case "prefix":
            return normalized.startswith(pattern)
        case "suffix":
            return normalized.endswith(pattern)
    raise ValueError(f"unknown match mode {mode!r}; expected one of {MATCH_MODES}")
