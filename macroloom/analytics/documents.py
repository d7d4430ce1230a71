"""Compare each published document with the previous one.

Consecutive documents are placed in the same partition before being exploded into cells, so the
cells can be compared without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.catalog import Catalog
from macroloom.operators.history import MONTH_CELL_KEY
from macroloom.operators.resample import SERIES_KEY, last_value
from macroloom.operators.skew import STEPS_PER_BLOCK, Timeline
from macroloom.operators.windows import unbounded_window, lag_rows
from macroloom.sources.snapshots import (
    SAVE_ORDER,
    extract_nominal_cells,
    parse_sections,
    read_snapshot,
)

# A pair is keyed by the id and timestamp of its newer document.
PAIR_KEY = ("doc_id", "entity", "saved_at", "previous_doc_id")

# Relative tolerance for matching re-ingested values, since published values are rounded.
ROUNDING_TOLERANCE = 0.005

# Source revisions rarely exceed this relative change.
TYPICAL_REVISION = 0.05


def snapshot_diff(docs: DataFrame, steps_per_block: int = STEPS_PER_BLOCK) -> DataFrame:
    """Count added, removed, changed and unchanged periods per document and measure."""
    pairs = _pair_consecutive_documents(docs, steps_per_block).filter(
        F.isnotnull("previous_doc_id")
    )
    cells = read_snapshot(parse_sections(_join_pair_contents(pairs, docs)))
    keys = ["doc_id", "section", "measure", "entity", "previous_doc_id"]
    periods = cells.groupBy(*keys, "period").agg(
        _last_value_where(F.col("is_newer"), "value").alias("new"),
        _last_value_where(~F.col("is_newer"), "value").alias("old"),
    )
    new, old = F.col("new"), F.col("old")
    by_measure = periods.filter(new.isNotNull() | old.isNotNull()).groupBy(*keys)
    return by_measure.agg(
        F.count_if(old.isNull()).alias("n_added"),
        F.count_if(new.isNull()).alias("n_removed"),
        F.count_if(new != old).alias("n_changed"),
        F.count_if(new == old).alias("n_same"),
    )


def compare_document_cells(
    pairs: DataFrame, sections: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the nominal cells of each pair's documents, `doc_id` and `previous_doc_id`, side by side.

    `value` and `shown` come from the newer document, and `is_own` indicates whether it contains the cell.
    `old_value` and `old_shown` come from the older document.
    """
    is_newer = F.col("is_newer")
    return (
        extract_nominal_cells(_join_pair_contents(pairs, sections), catalog)
        .groupBy(*pairs.columns, "series", "period")
        .agg(
            F.bool_or(is_newer).alias("is_own"),
            _last_value_where(is_newer, "value").alias("value"),
            _last_value_where(is_newer, "shown").alias("shown"),
            _last_value_where(~is_newer, "value").alias("old_value"),
            _last_value_where(~is_newer, "shown").alias("old_shown"),
        )
    )


def repair_rounded_drift(
    sections: DataFrame, catalog: Catalog, steps_per_block: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Rebuild monthly history from all of an entity's documents, repairing drift caused by source outages.

    A publisher that uses its own output as state re-ingests published values whenever a source
    is down. It then deflates real values again (`repeated_deflation`), lags lagged values again
    (`repeated_shift`), and keeps old forward fills after an earlier month is updated (`stale_fill`). This
    repair also detects values that were rounded in the process; see `origins` for the exact-match repair.

    Each cell takes its `value` from the latest document with a new value rather than a re-ingested one,
    identified by `source_doc_id`. A stale fill is replaced with the updated value preceding it. `published` is
    the value from the latest document containing the cell, and `repair` is the type of drift. If the evidence
    is inconclusive, `repair` is prefixed with `possible_` and the value is left unchanged.
    """
    monthly = sections.filter((F.col("section") == "mensual") & F.isnull("problem"))
    is_lagged = F.col("series").isin(list(catalog.lags))
    compared = compare_document_cells(
        _pair_consecutive_documents(monthly, steps_per_block), monthly, catalog
    )
    flagged = _flag_forward_fills(_flag_new_values(compared, is_lagged)).filter(
        F.isnotnull("value")
    )

    version = F.struct(*SAVE_ORDER, "value", "is_fill", "may_echo")
    latest_versions = flagged.groupBy(*MONTH_CELL_KEY).agg(
        F.max(version).alias("latest"),
        F.max(F.when(F.col("is_news"), version)).alias("news"),
    )
    is_stale = F.col("is_stale")
    is_certain = F.col("seldom_repeats")
    resolved = F.when(is_stale & is_certain, F.col("last_delivered")).otherwise(
        F.col("news")
    )
    drift_type = F.when(is_lagged, "repeated_shift").otherwise("repeated_deflation")
    repair = (
        F.when(is_stale & is_certain, "stale_fill")
        .when(~resolved.value.eqNullSafe(F.col("latest.value")), drift_type)
        .when(is_stale, "possible_stale_fill")
        .when(F.col("news.may_echo"), F.concat(F.lit("possible_"), drift_type))
    )
    return _flag_stale_fills(latest_versions).select(
        *MONTH_CELL_KEY,
        F.col("latest.value").alias("published"),
        resolved.value.alias("value"),
        repair.alias("repair"),
        resolved.doc_id.alias("source_doc_id"),
    )


def _flag_new_values(cells: DataFrame, is_lagged: Column) -> DataFrame:
    """Set `is_news` on changed cells, unless they were re-ingested from the previous document's published values.

    A real value can match at either document's price level. Matches must make up the majority of the series'
    changes in that document. A single match could be a revision, so it is only flagged `may_echo`, unless the
    change is larger than a typical revision.
    """
    value = F.col("value")
    old_value = F.col("old_value")
    old_shown = F.col("old_shown")
    is_changed = value.isNotNull() & ~value.eqNullSafe(old_value)

    def matches_published(published: Column) -> Column:
        distance = F.abs(value - published)
        is_closer = old_value.isNull() | (distance < F.abs(value - old_value))
        return is_closer & (distance <= ROUNDING_TOLERANCE * F.abs(published))

    rebased_value = F.when(~is_lagged, old_value * F.try_divide("shown", value))
    is_match = matches_published(old_shown) | matches_published(rebased_value)
    window = unbounded_window(["doc_id", "series"])
    n_matches = F.count_if(is_match).over(window)
    n_changes = F.count_if(is_changed & old_shown.isNotNull()).over(window)
    maybe_reingested = F.coalesce(is_match & (2 * n_matches > n_changes), F.lit(False))
    is_large_change = F.coalesce(
        F.abs(value - old_value) > TYPICAL_REVISION * F.abs(old_value), F.lit(False)
    )
    return cells.withColumns(
        {
            "is_news": is_changed
            & ~(maybe_reingested & ((n_matches >= 2) | is_large_change)),
            "may_echo": maybe_reingested,
        }
    )


def _flag_forward_fills(cells: DataFrame) -> DataFrame:
    """Set `is_fill` on the trailing cells that follow a series' last value change within a document."""
    keys, value = ["doc_id", "series"], F.col("value")
    cells = cells.withColumn(
        "moves", value.isNotNull() & ~value.eqNullSafe(lag_rows("value", 1, keys))
    )
    last_change_period = F.max(F.when(F.col("moves"), F.col("period"))).over(
        unbounded_window(keys)
    )
    return cells.withColumn("is_fill", F.col("period") > last_change_period)


def _flag_stale_fills(cells: DataFrame) -> DataFrame:
    """Set `is_stale` on forward fills that follow the source's last observation and differ from its value.

    An observation for a later month would show that the source was available. Repeated values can also be
    legitimate, as with a policy rate, unless the series rarely repeats in its observed months (`seldom_repeats`).
    """
    observed = F.when(~F.col("news.is_fill"), F.struct("period", "news"))
    cells = cells.withColumns(
        {
            "end": F.max(observed).over(unbounded_window(SERIES_KEY)),
            "moves": F.col("news.value") != lag_rows("news.value", 1, SERIES_KEY),
        }
    )
    is_trailing = F.col("period") > F.col("end.period")
    n_changes, n_repeats = (
        F.count_if(~is_trailing & condition).over(unbounded_window(SERIES_KEY))
        for condition in (F.col("moves"), ~F.col("moves"))
    )
    return cells.withColumns(
        {
            "last_delivered": F.col("end.news"),
            "is_stale": is_trailing
            & (F.col("news.value") != F.col("end.news.value"))
            & ~F.col("end.news.may_echo"),
            "seldom_repeats": n_changes >= 2 + 2 * n_repeats,
        }
    )


def _pair_consecutive_documents(docs: DataFrame, steps_per_block: int) -> DataFrame:
    """Return each document's key with the id of the entity's previous document, if any."""
    doc_keys = docs.select("doc_id", "entity", "saved_at")
    timeline = Timeline.of(doc_keys, SAVE_ORDER, steps_per_block)
    ordered = timeline.with_earlier(
        doc_keys, ["entity"], previous=(F.max, F.struct(*SAVE_ORDER))
    )
    return ordered.withColumn("previous_doc_id", F.col("previous.doc_id")).select(
        *PAIR_KEY
    )


def _join_pair_contents(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each pair to the contents of both its documents and repartition by the pair's key."""
    members = pairs.withColumn(
        "member", F.explode(F.array_compact(F.array("doc_id", "previous_doc_id")))
    )
    contents = docs.withColumnRenamed("doc_id", "member").drop("entity", "saved_at")
    joined = members.join(contents, "member").withColumn(
        "is_newer", F.col("member") == F.col("doc_id")
    )
    return joined.drop("member").repartition("doc_id")


def _last_value_where(condition: Column, column: str) -> Column:
    return last_value(F.when(condition, F.col(column)), ["element_no"])
