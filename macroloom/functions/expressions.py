"""Building blocks for other column expressions."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a `Column`, or return a `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def constant(value: list | dict, schema: str) -> Column:
    """Build a single literal from a list or dictionary. `F.lit` would call into the JVM for every element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def lookup(key: ColumnLike, mapping: Mapping[str, object]) -> Column:
    """Return the constant or column that `key` maps to, or null if the key is not in `mapping`."""
    key = as_column(key)
    result = F.when(F.lit(False), None)
    for name, value in mapping.items():
        result = result.when(key == name, value)
    return result


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it.

    Spark does not eliminate common subexpressions across conditional branches or lambda bodies.
    """
    return F.transform(F.array(value), func)[0]
