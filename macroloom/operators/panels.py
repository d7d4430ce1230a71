"""Build the published monthly and daily panels from history.

Their schemas depend only on the catalog, so they stay stable when sources fail. An entity has at most
one cell per catalog series and period, so it fits in one task regardless of how often it was polled,
and a single shuffle by entity covers the pivot and all window functions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import (
    LOCAL_PRICE_INDEX,
    MONTHLY_INFLATION,
    PARALLEL_RATES,
    PREMIUMS,
    RETAIL_RATE,
    US_PRICE_INDEX,
    US_PRICE_LEVEL,
    WHOLESALE_CHANGE,
    WHOLESALE_RATE,
    Catalog,
)
from macroloom.operators.align import align_outer, presence_masks
from macroloom.operators.history import (
    at_grain,
    filter_catalog_series,
    series_from_history,
)
from macroloom.operators.prices import (
    level_divisor,
    nominal_name,
    deflate_columns,
    with_premiums,
)
from macroloom.operators.windows import (
    unbounded_window,
    chain_index_to_last,
    forward_fill,
    keep_last_n,
    lag_rows,
    pct_change,
    rebase_to_last,
    recency,
    with_month_no,
)

# Number of most recent rows published per entity, by grain.
RETENTION = {"month": 600, "day": 1000}

# Input series for the derived columns. Any missing from the catalog are treated as never observed.
INDICATOR_INPUTS = (
    MONTHLY_INFLATION,
    US_PRICE_LEVEL,
    WHOLESALE_RATE,
    RETAIL_RATE,
    *PARALLEL_RATES,
)


def monthly_measures(catalog: Catalog) -> list[str]:
    """Return the monthly panel's column names, excluding `entity` and `period`."""
    return [
        *catalog.names,
        *map(nominal_name, catalog.deflated_by("us")),
        US_PRICE_INDEX,
        LOCAL_PRICE_INDEX,
        *map(nominal_name, catalog.deflated_by("local")),
        WHOLESALE_CHANGE,
        *PREMIUMS.values(),
    ]


def monthly_panel(
    history: DataFrame, catalog: Catalog, keep: int = RETENTION["month"]
) -> DataFrame:
    """Build the monthly panel: forward-filled, in constant prices, and with exchange rate indicators.

    Order matters. Forward fill runs first, so a month with unpublished inflation reuses the last
    rate. Changes and premiums are computed from nominal rates. Retention is applied after the window
    functions, so the oldest retained row still has its filled values, change and lags.
    """
    names = [*catalog.names, *INDICATOR_INPUTS]
    panel = forward_fill(_build_entity_panels(history, catalog, "month", names), names)
    # Add these columns in one projection so they take a single pass over the wide rows.
    panel = panel.withColumns(
        {
            LOCAL_PRICE_INDEX: chain_index_to_last(MONTHLY_INFLATION),
            US_PRICE_INDEX: rebase_to_last(US_PRICE_LEVEL),
            "us_divisor": level_divisor(US_PRICE_LEVEL),
            WHOLESALE_CHANGE: pct_change(WHOLESALE_RATE),
            **{name: lag_rows(name, offset) for name, offset in catalog.lags.items()},
            "recency": recency(),
        }
    )
    panel = with_premiums(panel.filter(F.col("recency") <= keep))
    panel = deflate_columns(panel, catalog.deflated_by("us"), "us_divisor")
    panel = deflate_columns(panel, catalog.deflated_by("local"), LOCAL_PRICE_INDEX)
    return panel.select("entity", "period", *monthly_measures(catalog))


def daily_panel(
    history: DataFrame,
    catalog: Catalog,
    fill: bool = False,
    keep: int = RETENTION["day"],
) -> DataFrame:
    """Build the daily panel of nominal values. If `fill` is set, forward-fill each series over its entity's days."""
    panel = _build_entity_panels(history, catalog, "day", catalog.daily_names)
    if fill:
        panel = forward_fill(panel, catalog.daily_names)
    return keep_last_n(panel, keep).drop("recency")


def forward_fill_months(history: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot the named series and forward-fill them over every month in which their entity has any series."""
    return forward_fill(align_outer(at_grain(history, "month"), names), names)


def fill_months_with_presence(
    history: DataFrame, names: Sequence[str], *extra_names: str
) -> DataFrame:
    """Like `forward_fill_months` for all given series, plus `held`: each entity's `names` bitmasks for `unpivot_present_series`."""
    masks = presence_masks(names)
    columns = [*names, *extra_names]
    panel = align_outer(
        at_grain(history, "month").repartition("entity"), columns, **masks
    )
    entity_masks = F.array(
        *(F.bit_or(mask).over(unbounded_window()) for mask in masks)
    ).cast("array<long>")
    return forward_fill(panel.withColumn("held", entity_masks), columns).drop(*masks)


def align_observed_months(history: DataFrame, *names: str) -> DataFrame:
    """Pivot the named series without filling, and add a month number for calendar-month windows."""
    return with_month_no(
        align_outer(series_from_history(history, *names).repartition("entity"), names)
    )


def _build_entity_panels(
    history: DataFrame, catalog: Catalog, grain: str, names: Sequence[str]
) -> DataFrame:
    cells = filter_catalog_series(at_grain(history, grain), catalog.at_grain(grain))
    return align_outer(cells.repartition("entity"), names)
