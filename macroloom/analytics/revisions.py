"""Track data revisions across runs.

A frequently polled entity has many runs, so calculations in run order use `Timeline`
to distribute them instead of processing them in a single skewed window partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import MONTHLY_INFLATION, Catalog
from macroloom.functions import month_bucket
from macroloom.operators.clean import union_by_name
from macroloom.operators.history import (
    MONTH_CELL_KEY,
    at_grain,
    filter_catalog_series,
    merge_monthly_cells,
)
from macroloom.operators.resample import (
    SERIES_KEY,
    dedup_keep_first,
    last_valid,
    ordered_value_struct,
    filter_valid_observations,
    with_month,
)
from macroloom.operators.skew import (
    STEPS_PER_BLOCK,
    Timeline,
    salted_join_by_entity,
    collect_salts,
)
from macroloom.operators.windows import (
    chain_index,
    forward_fill,
    ordered_window,
    cumulative_window,
)
from macroloom.storage import checkpointed

RUN_KEY = ("entity", "run_id")
DAY_KEY = (*SERIES_KEY, "obs_date")
BLOCK_KEY = (*DAY_KEY, "block")


def merge_outcomes(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Label each monthly cell with its upsert outcome: `inserted`, `updated`, `unchanged`, `kept` or `empty`."""
    fresh = F.col("fresh_value")
    old = F.col("old_value")
    outcome = (
        F.when(F.isnull("value"), "empty")
        .when(old.isNull(), "inserted")
        .when(fresh.isNull(), "kept")
        .when(fresh == old, "unchanged")
        .otherwise("updated")
    )
    return merge_monthly_cells(observations, history).withColumn("outcome", outcome)


def revision_log(
    observations: DataFrame, steps_per_block: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Return one row each time a run changed the previously delivered value for an observation date.

    The runs of a skewed entity are compared in blocks, each seeded with the last delivery before it.
    """
    timeline = Timeline.of(observations, ["run_id"], steps_per_block)

    def get_deliveries(join_type: str) -> DataFrame:
        # A run has about one record per day, so pre-aggregating would only add a shuffle.
        records = timeline.in_blocks(
            filter_valid_observations(observations), join_type
        ).repartition(*BLOCK_KEY)
        return last_valid(records, [*BLOCK_KEY, "run_id"], ["value"], ["seq"])

    compared = _with_previous_delivery(
        union_by_name(
            [get_deliveries("left"), _carry_to_next_block(get_deliveries("inner"))]
        )
    )
    block_window = cumulative_window(BLOCK_KEY, "run_id")
    revision_no = F.zeroifnull(F.max("n_revisions").over(block_window)) + F.count_if(
        "is_revision"
    ).over(block_window)
    revisions = compared.withColumn("revision_no", revision_no.cast("int")).filter(
        "is_revision"
    )
    return revisions.select(
        *DAY_KEY,
        "run_id",
        F.col("previous.run_id").alias("previous_run_id"),
        F.col("previous.value").alias("old_value"),
        F.col("value").alias("new_value"),
        "revision_no",
    )


def panel_as_of(observations: DataFrame) -> DataFrame:
    """Return point-in-time monthly closes as of the end of each month in which the entity's data was ingested."""
    with_vintage = observations.withColumn(
        "vintage", month_bucket(F.col("landed_at").cast("date"))
    )
    vintage_closes = (
        with_month(filter_valid_observations(with_vintage))
        .groupBy(*MONTH_CELL_KEY, "vintage")
        .agg(F.max(ordered_value_struct()).alias("close"))
    )
    validity_intervals = vintage_closes.withColumns(
        {
            "close": F.max("close").over(cumulative_window(MONTH_CELL_KEY, "vintage")),
            "until": F.lead("vintage").over(ordered_window(MONTH_CELL_KEY, "vintage")),
        }
    )
    vintages = with_vintage.select(*SERIES_KEY, "vintage").distinct()
    vintages = vintages.groupBy("entity").agg(
        F.collect_set("vintage").alias("vintages"), collect_salts("series")
    )
    validity_intervals = salted_join_by_entity(validity_intervals, vintages, "series")
    effective_vintages = F.expr(
        "filter(vintages, month -> month >= vintage AND (until IS NULL OR month < until))"
    )
    return validity_intervals.select(
        "entity",
        F.explode(effective_vintages).alias("vintage"),
        "series",
        "period",
        "close.value",
        F.col("close.obs_date").alias("close_date"),
    )


def replay_runs(
    observations: DataFrame,
    history: DataFrame,
    catalog: Catalog,
    steps_per_block: int = STEPS_PER_BLOCK,
) -> DataFrame:
    """Return the monthly state after each run: its month count, inserted and updated cell counts, and price level.

    All runs are evaluated in a single pass over the cells. The price level is recomputed
    only for a run that adds a month or changes an inflation rate; other runs inherit it.
    """
    fresh = filter_catalog_series(with_month(observations), catalog)
    stored = filter_catalog_series(at_grain(history, "month"), catalog)
    timeline = Timeline.of(observations, ["run_id"], steps_per_block)
    # Stored cells have a null run id, so they form a single run that sorts before all others.
    runs = checkpointed(_changes_by_run(union_by_name([stored, fresh]), timeline))

    # Merge by grouping, since a join would not match the null run id.
    by_run = union_by_name([runs, _price_states(runs, timeline)]).groupBy(*RUN_KEY)
    runs = by_run.agg(
        *(F.max(name).alias(name) for name in ("n_inserted", "n_updated", "state"))
    )
    runs = timeline.with_earlier(
        runs, ["entity"], earlier=(F.max, ordered_value_struct("state", ["run_id"]))
    )
    runs = runs.filter(F.isnotnull("run_id")).withColumn(
        "state", F.coalesce("state", "earlier.value")
    )
    return runs.select(
        *RUN_KEY,
        "state.n_months",
        "state.base_period",
        "n_inserted",
        "n_updated",
        "state.price_level",
    )


def _with_previous_delivery(deliveries: DataFrame) -> DataFrame:
    """Add the day's `previous` delivery in the same block and an `is_revision` flag for changed values."""
    previous = F.lag(F.struct("run_id", "value")).over(
        ordered_window(BLOCK_KEY, "run_id")
    )
    return deliveries.withColumn("previous", previous).withColumn(
        "is_revision", F.expr("value != previous.value")
    )


def _carry_to_next_block(deliveries: DataFrame) -> DataFrame:
    """Carry each block's last delivery for a day into that day's next block, with the cumulative `n_revisions`."""
    blocks = (
        _with_previous_delivery(deliveries)
        .groupBy(*BLOCK_KEY)
        .agg(
            F.min(F.struct("run_id", "value")).alias("first"),
            F.max(F.struct("run_id", "value")).alias("last"),
            F.count_if("is_revision").alias("n_inside"),
        )
    )
    starts_revised = F.col("first.value") != F.lag("last.value").over(
        ordered_window(DAY_KEY, "block")
    )
    running_window = cumulative_window(DAY_KEY, "block")
    carryover = blocks.withColumn("starts_revised", starts_revised).select(
        *DAY_KEY,
        "last.*",
        F.lead("block").over(ordered_window(DAY_KEY, "block")).alias("next_block"),
        (
            F.sum("n_inside").over(running_window)
            + F.count_if("starts_revised").over(running_window)
        ).alias("n_revisions"),
    )
    return carryover.filter(F.isnotnull("next_block")).withColumnRenamed(
        "next_block", "block"
    )


def _changes_by_run(cells: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each run's inserted and updated cell counts, the months of its new cells, and its inflation rate changes."""
    steps = timeline.by_step(
        cells,
        MONTH_CELL_KEY,
        close=(F.max, ordered_value_struct()),
        seen=(F.max, F.lit(True)),
    )
    old = F.col("earlier_close.value")
    new = F.greatest("earlier_close", "close").value
    is_rate_change = (F.col("series") == MONTHLY_INFLATION) & ~old.eqNullSafe(new)
    return steps.groupBy(*RUN_KEY).agg(
        F.count_if(old.isNull() & new.isNotNull()).alias("n_inserted"),
        F.count_if(old != new).alias("n_updated"),
        F.collect_set(F.when(F.isnull("earlier_seen"), F.col("period"))).alias(
            "opened"
        ),
        F.collect_list(
            F.when(is_rate_change, F.struct("period", new.alias("rate")))
        ).alias("new_rates"),
    )


def _price_states(runs: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute the `state` after each run that added a month or set a rate, using one row per month known as of that run."""
    months = runs.select(*RUN_KEY, F.explode("opened").alias("period"))
    months = dedup_keep_first(months, ["entity", "period"], ["run_id"])
    events = union_by_name([months, runs.select(*RUN_KEY, F.inline("new_rates"))])

    is_rate = F.isnotnull("rate")
    calendar = F.collect_list(
        F.when(~is_rate, F.struct("period", F.col("run_id").alias("since")))
    )
    rates = F.map_from_entries(
        F.collect_list(F.when(is_rate, F.struct("period", "rate")))
    )
    grid = salted_join_by_entity(
        events.groupBy(*RUN_KEY).agg(rates.alias("rates")),
        events.groupBy("entity").agg(
            calendar.alias("calendar"), collect_salts("run_id")
        ),
        spread_by="run_id",
    )
    grid = grid.select(*RUN_KEY, "rates", F.inline("calendar")).filter(
        "since IS NULL OR since <= run_id"
    )
    grid = grid.select(
        *RUN_KEY,
        "period",
        ordered_value_struct(F.col("rates")[F.col("period")], ["run_id"]).alias(
            "change"
        ),
    )
    grid = timeline.with_earlier(
        grid, ["entity", "period"], last_change=(F.max, F.col("change"))
    )
    grid = forward_fill(
        grid.withColumn("rate", F.coalesce("change.value", "last_change.value")),
        ["rate"],
        RUN_KEY,
    )

    state = F.struct(
        F.count("*").alias("n_months"),
        F.max("period").alias("base_period"),
        F.max_by("level", "period").alias("price_level"),
    )
    return (
        grid.withColumn("level", chain_index("rate", RUN_KEY))
        .groupBy(*RUN_KEY)
        .agg(state.alias("state"))
    )
