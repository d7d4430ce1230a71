"""Pivot and unpivot between long format (`series`, `value`) and wide panels with one column per series."""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.functions import ColumnLike, as_column, constant, lookup
from macroloom.operators.resample import resample_day_last, filter_valid_observations

MASK_BITS = 63


def series_value(name: str) -> Column:
    """Return `value` for long-format rows of the named series, and null otherwise."""
    return F.when(F.col("series") == name, F.col("value"))


def align_outer(
    cells: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = ("entity", "period"),
    **extra_aggs: Column,
) -> DataFrame:
    """Pivot the named series into columns, placed after `extra_aggs`. Expects one value per key and series.

    Equivalent to a full outer join of all series, in a single aggregation. Every key in `cells` gets a
    row, even if it has only null values or appears only in other series, and every name gets a column.
    """
    names = list(dict.fromkeys(names))
    # Resolve the series name to an index once per row, so each aggregate only compares integers.
    indexed = cells.withColumn(
        "slot", F.array_position(constant(names, "array<string>"), F.col("series"))
    )
    aggs = [
        *(column.alias(name) for name, column in extra_aggs.items()),
        *(
            F.expr(f"max(value) FILTER (WHERE slot = {index}) AS `{name}`")
            for index, name in enumerate(names, 1)
        ),
    ]
    return indexed.groupBy(*keys).agg(*aggs) if aggs else cells.select(*keys).distinct()


def align_days(observations: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot the named series into columns, with one row per entity and day on which any of them has a value."""
    wide = filter_valid_observations(observations, names).withColumns(
        {name: series_value(name) for name in names}
    )
    return resample_day_last(wide, ["entity"], names)


def presence_masks(names: Sequence[str]) -> dict[str, Column]:
    """Build bitmask aggregates for `align_outer`, setting a bit for each named series present, even with a null value."""
    bits = {name: 1 << index % MASK_BITS for index, name in enumerate(names)}
    batches = (dict(batch) for batch in batched(bits.items(), MASK_BITS))
    return {
        f"held_{n}": F.bit_or(constant(batch, "map<string, long>")[F.col("series")])
        for n, batch in enumerate(batches)
    }


def unpivot_present_series(
    panel: DataFrame, names: Sequence[str], **outputs: Callable[[str], ColumnLike]
) -> DataFrame:
    """Unpivot a panel to one row per entity, period and named series flagged in `held`, its `presence_masks` array.

    Each entry in `outputs` is a function mapping a series name to the panel column that supplies its value.
    """
    present_series = F.filter(
        constant(list(names), "array<string>"),
        lambda _, index: F.bit_get(
            F.col("held")[F.floor(index / MASK_BITS)], index % MASK_BITS
        )
        == 1,
    )
    value_columns = [
        lookup("series", {name: as_column(get_column(name)) for name in names}).alias(
            output_col
        )
        for output_col, get_column in outputs.items()
    ]
    return panel.withColumn("series", F.explode(present_series)).select(
        "entity", "series", "period", *value_columns
    )
