"""Price arithmetic. A null operand or a zero divisor returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroloom.functions.expressions import ColumnLike, as_column


def deflate(nominal: ColumnLike, price_index: ColumnLike) -> Column:
    """Convert a nominal amount to constant prices of the base period, where the index is 1."""
    return F.try_divide(nominal, price_index)


def premium_pct(quote: ColumnLike, base: ColumnLike) -> Column:
    """Return the percentage premium of `quote` over `base`."""
    return (F.try_divide(quote, base) - 1) * 100


def growth_factor(rate_pct: ColumnLike) -> Column:
    """Convert a percentage rate to a growth factor. A null rate returns 1 (no change)."""
    return F.coalesce(1 + as_column(rate_pct) / 100, F.lit(1.0))


def real_rate(nominal_pct: ColumnLike, inflation_pct: ColumnLike) -> Column:
    """Return the real interest rate in percent, using the Fisher equation."""
    inflation = as_column(inflation_pct)
    return F.try_divide(100 * (as_column(nominal_pct) - inflation), 100 + inflation)
