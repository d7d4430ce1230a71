"""Convert the monetary columns of a forward-filled monthly panel to constant prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import (
    LOCAL_PRICE_INDEX,
    MONTHLY_INFLATION,
    NOMINAL_SUFFIX,
    PREMIUMS,
    RETAIL_RATE,
    US_PRICE_INDEX,
    US_PRICE_LEVEL,
)
from macroloom.functions import deflate, premium_pct
from macroloom.operators.windows import (
    ENTITY_KEY,
    chain_index_to_last,
    ever_observed,
    rebase_to_last,
)


def nominal_name(name: str) -> str:
    """Return the name of the column that holds a deflated series' nominal values."""
    return name + NOMINAL_SUFFIX


def keep_nominal(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Copy monetary columns to their nominal column names before deflation."""
    return panel.withColumns({nominal_name(name): F.col(name) for name in columns})


def deflate_columns(
    panel: DataFrame, columns: Sequence[str], deflator_col: str
) -> DataFrame:
    """Deflate monetary columns by a price index column, keeping nominal copies."""
    return keep_nominal(panel, columns).withColumns(
        {name: deflate(name, deflator_col) for name in columns}
    )


def level_divisor(level_col: str, keys: Sequence[str] = ENTITY_KEY) -> Column:
    """Return the deflator for a price level: null before its first value, or 1 for keys with no observations."""
    return F.when(
        ever_observed(level_col, keys), rebase_to_last(level_col, keys)
    ).otherwise(1.0)


def deflate_by_rate(
    panel: DataFrame,
    columns: Sequence[str],
    rate_col: str = MONTHLY_INFLATION,
    index_col: str = LOCAL_PRICE_INDEX,
    keys: Sequence[str] = ENTITY_KEY,
) -> DataFrame:
    """Deflate columns to the last row's prices using monthly inflation rates, and add the index as `index_col`."""
    return deflate_columns(
        panel.withColumn(index_col, chain_index_to_last(rate_col, keys)),
        columns,
        index_col,
    )


def deflate_by_level(
    panel: DataFrame,
    columns: Sequence[str],
    level_col: str = US_PRICE_LEVEL,
    index_col: str = US_PRICE_INDEX,
    keys: Sequence[str] = ENTITY_KEY,
) -> DataFrame:
    """Deflate columns to the latest prices using a price level, and add the index as `index_col`."""
    indexed = panel.withColumns(
        {
            index_col: rebase_to_last(level_col, keys),
            "divisor": level_divisor(level_col, keys),
        }
    )
    return deflate_columns(indexed, columns, "divisor").drop("divisor")


def with_premiums(rates: DataFrame) -> DataFrame:
    """Add the premium of each parallel exchange rate over the official retail rate."""
    return rates.withColumns(
        {
            premium: premium_pct(quote, RETAIL_RATE)
            for quote, premium in PREMIUMS.items()
        }
    )
