"""Number parsing. A missing number is always null, never NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroloom.functions.expressions import ColumnLike, as_column
from macroloom.functions.text import extract_full_match

# A cast alone would also accept "1d", "1f", "NaN" and hexadecimal floats.
PLAIN_NUMBER = r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)"


def nan_to_null(number: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity leaves finite numbers unchanged and turns the rest into NaN, evaluating the input only once.
    return F.nanvl(as_column(number) % math.inf, F.lit(None))


def coerce_number(text: ColumnLike) -> Column:
    """Parse a double from an optional sign, digits with an optional decimal point, and an optional exponent."""
    return nan_to_null(extract_full_match(text, PLAIN_NUMBER).try_cast("double"))


def parse_locale_number(text: ColumnLike) -> Column:
    """Parse a number with a decimal comma: `1.234,56` is 1234.56.

    Every dot is treated as a thousands separator, so `12.5` is 125. Use this only for sources that
    are known to write decimal commas.
    """
    return coerce_number(F.replace(F.replace(text, F.lit(".")), F.lit(","), F.lit(".")))
