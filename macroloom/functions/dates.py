"""Date parsing, bucketing and formatting. A month is represented by its first day."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroloom.functions.expressions import ColumnLike, as_column, lookup
from macroloom.functions.text import extract_full_match

# A time of day is only allowed after a full date. Year 0 is rejected.
ISO_DATE = r"(?!0000)(\d{4}-\d\d(?:-\d\d)?)(?:(?<=-\d\d-\d\d)[T ].*)?"
DAY_FIRST_DATE = r"(\d\d?-\d\d?-(?!0000)\d{4})"

# English month abbreviations, as used in the column headers of a year-by-month table.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# The period format for each grain in published documents.
PERIOD_FORMATS = {"month": "YYYY-MM", "day": "YYYY-MM-DD"}


def parse_date(text: ColumnLike, strict: bool = False) -> Column:
    """Parse `YYYY-MM-DD`, ignoring any time of day, or `YYYY-MM` as the month's first day.

    Other text returns null, or fails the job if `strict` is set.
    """
    text = as_column(text)
    date = extract_full_match(text, ISO_DATE).try_cast("date")
    if not strict:
        return date
    parse_error = F.raise_error(F.concat(F.lit("not an ISO date: "), text))
    return F.when(text.isNotNull(), F.coalesce(date, parse_error))


def parse_date_dmy(text: ColumnLike) -> Column:
    """Parse `D-M-YYYY`, with or without zero padding. Other text returns null."""
    return F.regexp_replace(
        extract_full_match(text, DAY_FIRST_DATE), r"(\d+)-(\d+)-(\d+)", "$3-$2-$1"
    ).try_cast("date")


def year_month_to_date(year: ColumnLike, month_name: ColumnLike) -> Column:
    """Return the first day of a month, given a whole-number year from 1000 to 9999 and a name from `Jan` to `Dec`."""
    year = as_column(year)
    month = lookup(
        month_name, {name: number for number, name in enumerate(MONTH_NAMES, 1)}
    )
    valid_year = F.when(year.between(1000, 9999) & (year % 1 == 0), year).cast("int")
    return F.make_date(valid_year, month, F.lit(1))


def month_bucket(date: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_number(date: ColumnLike) -> Column:
    """Return a sequential month index, for month differences and range frames."""
    return F.year(date) * 12 + F.month(date)


def format_period(date: ColumnLike, grain: str) -> Column:
    """Format a date as the string key of its month or day."""
    # Avoid `date_format`, which would convert the date using the session time zone.
    return as_column(date).cast("string").substr(1, len(PERIOD_FORMATS[grain]))
