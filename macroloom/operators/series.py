"""Operators on long-format history, supporting arbitrary series names and any number of series per entity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions import lookup
from macroloom.operators.history import CELL_KEY, MONTH_CELL_KEY
from macroloom.operators.panels import RETENTION
from macroloom.operators.resample import SERIES_KEY
from macroloom.operators.skew import salted_join_by_entity, collect_salts
from macroloom.operators.windows import (
    unbounded_window,
    forward_fill,
    keep_last_n,
    rebase_to_last,
)


def fill_series(cells: DataFrame) -> DataFrame:
    """Forward-fill each series of one grain over all its entity's periods; `filled_from` is each value's source period."""
    calendars = cells.groupBy("entity").agg(
        F.collect_set("period").alias("calendar"), collect_salts("series")
    )
    series_periods = cells.groupBy(*SERIES_KEY).agg(
        F.collect_list("period").alias("present")
    )
    missing_periods = salted_join_by_entity(series_periods, calendars, "series").select(
        *SERIES_KEY, F.explode(F.array_except("calendar", "present")).alias("period")
    )
    grid = cells.select(*MONTH_CELL_KEY, "value").unionByName(
        missing_periods, allowMissingColumns=True
    )
    grid = grid.withColumn("filled_from", F.when(F.isnotnull("value"), F.col("period")))
    return forward_fill(grid, ["value", "filled_from"], SERIES_KEY)


def rebase_series(history: DataFrame) -> DataFrame:
    """Rebase each series and grain as a ratio to its latest non-null value, whose period is `base_period`."""
    keys = ["entity", "grain", "series"]
    base_period = F.max(F.when(F.isnotnull("value"), F.col("period"))).over(
        unbounded_window(keys)
    )
    return history.select(
        *CELL_KEY,
        rebase_to_last("value", keys).alias("rebased"),
        base_period.alias("base_period")
    )


def apply_retention(
    history: DataFrame, retention: Mapping[str, int] = RETENTION
) -> DataFrame:
    """Keep cells in the most recent periods per entity and grain. Only distinct periods are ranked."""
    period_key = ["entity", "grain", "period"]
    retained_periods = keep_last_n(
        history.select(*period_key).distinct(),
        lookup("grain", retention),
        ["entity", "grain"],
    )
    return history.join(retained_periods, period_key).select(
        *history.columns, "recency"
    )
