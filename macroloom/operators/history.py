"""Merge new data into stored history.

History stores only observed values: nominal, and never filled, lagged or truncated. Panels are rebuilt
from it each time, so a value restored from history is never deflated or lagged twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import Catalog
from macroloom.functions import ColumnLike, month_bucket
from macroloom.operators.clean import conform_schema, drop_null_keys
from macroloom.operators.resample import (
    DATE_ORDER,
    resample_month_last,
    ordered_value_struct,
    with_month,
)

CELL_KEY = ("entity", "grain", "series", "period")
MONTH_CELL_KEY = ("entity", "series", "period")

# Each cell also records its source observation. These lineage columns are null if the source is unknown.
STATE_SCHEMA = (
    "entity string, grain string, series string, period date, value double, "
    "obs_date date, run_id bigint, seq bigint"
)


def at_grain(history: DataFrame, grain: str) -> DataFrame:
    """Filter history to one grain (`month` or `day`) and drop the `grain` column."""
    return history.filter(F.col("grain") == grain).drop("grain")


def filter_catalog_series(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep rows whose series is in the catalog."""
    return df.filter(F.col("series").isin(catalog.names))


def series_from_history(history: DataFrame, *names: str) -> DataFrame:
    """Return the stored non-null monthly values of the named series."""
    return at_grain(history, "month").filter(
        F.col("series").isin(*names) & F.col("value").isNotNull()
    )


def merge_history(
    updates: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on `keys`. In shared columns, updates take precedence, but nulls never overwrite values."""
    shared_columns = [
        name
        for name in updates.columns
        if name in existing.columns and name not in keys
    ]
    aliases = {name: f"_old_{name}" for name in shared_columns}
    joined = updates.join(existing.withColumnsRenamed(aliases), list(keys), "full")
    return joined.withColumns(
        {name: F.coalesce(name, aliases[name]) for name in shared_columns}
    ).drop(*aliases.values())


def merge_monthly_cells(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Return monthly cells with their `fresh_value`, `old_value` and merged `value`."""
    updates = resample_month_last(observations).withColumn(
        "fresh_value", F.col("value")
    )
    existing = at_grain(history, "month").select(
        *MONTH_CELL_KEY, "value", F.col("value").alias("old_value")
    )
    return merge_history(updates, existing, MONTH_CELL_KEY).select(
        *MONTH_CELL_KEY, "fresh_value", "old_value", "value"
    )


def panel_months(
    observations: DataFrame, history: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the distinct (`entity`, `period`) keys of the monthly panel before retention is applied."""
    incoming = filter_catalog_series(with_month(observations), catalog).select(
        "entity", "period"
    )
    existing = filter_catalog_series(at_grain(history, "month"), catalog).select(
        "entity", "period"
    )
    return incoming.union(existing).distinct()


def with_cell_keys(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `grain` and `period` to dated rows of catalog series, emitting a month row plus a day row for daily series."""
    month = F.struct(
        F.lit("month").alias("grain"), month_bucket("obs_date").alias("period")
    )
    day = F.struct(F.lit("day").alias("grain"), F.col("obs_date").alias("period"))
    cell_keys = F.when(
        F.col("series").isin(catalog.daily_names), F.array(month, day)
    ).otherwise(F.array(month))
    return drop_null_keys(filter_catalog_series(observations, catalog)).select(
        "*", F.inline(cell_keys)
    )


def upsert_history(
    history: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    partition_by: ColumnLike | None = None,
) -> DataFrame:
    """Upsert observations of catalog series into history in one shuffle.

    Each cell takes the value of its latest non-null observation, or otherwise keeps its current value. Because
    cells record their source observation, the upsert is idempotent and independent of how observations
    are batched or ordered.

    If the next step needs cells partitioned by a key column or an expression over the key, pass that column name or
    expression as `partition_by`. Observations are then pre-aggregated to cells, and history is shuffled only for that
    step, or not at all if it is already partitioned by the named column.
    """

    def keep_latest(cells: DataFrame, *partition_cols: str) -> DataFrame:
        return to_state_schema(
            cells.groupBy(*partition_cols, *CELL_KEY).agg(
                F.max(ordered_value_struct()).alias("winner")
            )
        )

    updates = conform_schema(with_cell_keys(observations, catalog), STATE_SCHEMA)
    existing = conform_schema(history, STATE_SCHEMA)
    if partition_by is None:
        return keep_latest(existing.unionByName(updates))
    if isinstance(partition_by, str):
        return keep_latest(
            existing.repartition(partition_by).unionByName(
                keep_latest(updates).repartition(partition_by)
            )
        )
    return keep_latest(
        existing.unionByName(keep_latest(updates))
        .withColumn("share", partition_by)
        .repartition("share"),
        "share",
    )


def to_state_schema(cells: DataFrame) -> DataFrame:
    """Project cells to `STATE_SCHEMA` by flattening `winner`, an `ordered_value_struct` column."""
    return cells.select(
        *CELL_KEY, *(f"winner.{name}" for name in ("value", *DATE_ORDER))
    )
