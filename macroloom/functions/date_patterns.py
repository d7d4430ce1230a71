"""Date parsing with explicit patterns. Formats are never inferred: non-matching text and invalid dates return null."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroloom.functions.dates import parse_date
from macroloom.functions.expressions import ColumnLike
from macroloom.functions.text import extract_full_match

# Special pattern that covers every format accepted by `parse_date`.
ISO = "ISO"

# The regex for each pattern field. Single-letter fields also accept zero-padded numbers.
FIELD_PATTERNS = {
    "YYYY": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "DD": r"(?<day>\d\d)",
    "D": r"(?<day>\d\d?)",
}


def parse_date_as(text: ColumnLike, pattern: str) -> Column:
    """Parse trimmed text with `ISO` or a pattern such as `D/M/YYYY`. Anything not in `FIELD_PATTERNS` is a literal."""
    if pattern == ISO:
        return parse_date(text)
    parts = re.split("(Y+|M+|D+)", pattern)
    fields = parts[1::2]
    if not set(fields) <= FIELD_PATTERNS.keys() or sorted(
        field[0] for field in fields
    ) != ["D", "M", "Y"]:
        raise ValueError(
            f"the date pattern {pattern!r} needs one each of YYYY, M or MM, and D or DD"
        )
    regex = "".join(FIELD_PATTERNS.get(part) or re.escape(part) for part in parts)
    return F.regexp_replace(
        extract_full_match(text, f"({regex})"),
        rf"\A{regex}\z",
        "${year}-${month}-${day}",
    ).try_cast("date")


def parse_any_date(text: ColumnLike, patterns: Iterable[str]) -> Column:
    """Parse a date using the first matching pattern."""
    return F.coalesce(
        *(parse_date_as(text, pattern) for pattern in patterns),
        F.lit(None).cast("date"),
    )


def fitting_pattern(text: ColumnLike, patterns: Mapping[str, str]) -> Column:
    """Return the name of the first matching pattern."""
    names = (
        F.when(parse_date_as(text, pattern).isNotNull(), name)
        for name, pattern in patterns.items()
    )
    return F.coalesce(*names, F.lit(None).cast("string"))
