"""Streaming jobs that maintain tables from observations.

State holds the latest observation, ordered by date, run and sequence number, so out-of-order and
duplicate rows do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macroloom.catalog import PARALLEL_RATES, RETAIL_RATE, Catalog
from macroloom.jobs.incremental import refresh
from macroloom.jobs.publish import Publication
from macroloom.operators.align import series_value
from macroloom.operators.history import MONTH_CELL_KEY
from macroloom.operators.prices import with_premiums
from macroloom.operators.resample import (
    ordered_value_struct,
    filter_valid_observations,
    with_month,
)
from macroloom.sources.tables import with_finite_values
from macroloom.storage import UpsertTable, Versions
from macroloom.streaming.runtime import StreamOptions, start


def month_close_table(output: Versions) -> UpsertTable:
    """Return the table of each series' monthly closing `value`, with its `close_date` and `run_id`."""
    return UpsertTable(output, MONTH_CELL_KEY)


def start_month_close(
    observations: DataFrame, output: Versions, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain `month_close_table`, upserting only the months affected by each batch."""
    monthly_df = (
        with_month(with_finite_values(observations))
        .groupBy(*MONTH_CELL_KEY)
        .agg(F.max(ordered_value_struct()).alias("close"))
    )
    closes_df = monthly_df.select(
        *MONTH_CELL_KEY,
        "close.value",
        F.col("close.obs_date").alias("close_date"),
        "close.run_id",
    )
    return start(closes_df, output, month_close_table(output).upsert, options)


def exchange_rate_premium_table(output: Versions) -> UpsertTable:
    """Return the table of each entity's latest retail and parallel exchange rates and their premiums."""
    return UpsertTable(output, ["entity"])


def start_latest_premiums(
    observations: DataFrame, output: Versions, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain `exchange_rate_premium_table`, with one state row per entity."""
    rate_series = [RETAIL_RATE, *PARALLEL_RATES]
    quotes_df = filter_valid_observations(with_finite_values(observations), rate_series)
    latest_df = quotes_df.groupBy("entity").agg(
        *(
            F.max(ordered_value_struct(series_value(name))).alias(name)
            for name in rate_series
        )
    )
    rates_df = latest_df.select(
        "entity",
        F.greatest(*(f"{name}.obs_date" for name in rate_series)).alias("latest_date"),
        *(F.col(f"{name}.value").alias(name) for name in rate_series),
    )
    return start(
        with_premiums(rates_df),
        output,
        exchange_rate_premium_table(output).upsert,
        options,
    )


def start_refresh(
    observations: DataFrame,
    output: Versions,
    catalog: Catalog,
    initial_history: DataFrame | None = None,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Run an incremental refresh per batch. The final output matches a single refresh over all input."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        refresh(Publication(output), batch_df, catalog, initial_history)

    return start(
        with_finite_values(observations), output, process_batch, options.without_state()
    )
