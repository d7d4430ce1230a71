"""Cell-level lineage: trace each published cell to the document that first received its value from a source.

A publisher that uses its own output as history copies a published value whenever a source is down, and then deflates or
lags it again. The copy is exact, so a cell that equals the previous document's value is not treated as new data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroloom.analytics.documents import compare_document_cells
from macroloom.catalog import Catalog
from macroloom.operators.clean import union_by_name
from macroloom.operators.history import MONTH_CELL_KEY
from macroloom.operators.resample import SERIES_KEY
from macroloom.operators.skew import (
    STEPS_PER_BLOCK,
    Timeline,
    salted_join_by_entity,
    collect_salts,
)
from macroloom.operators.windows import (
    unbounded_window,
    ordered_window,
    cumulative_window,
)
from macroloom.sources.snapshots import SAVE_ORDER, sections_with_cells
from macroloom.storage import checkpointed


def union_documents(tables: Sequence[DataFrame]) -> DataFrame:
    """Union document tables and add a `digest` of each body.

    Ids may collide across tables, so `doc_id` becomes a struct of the `id` and a row number (`twin`), ordered by body.
    """
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("body", "entity", "saved_at")
    )
    key = F.struct(F.col("doc_id").alias("id"), row_number.alias("twin"))
    return union_by_name(tables).withColumns(
        {"doc_id": key, "digest": F.sha2("body", 256)}
    )


def trace_cell_lineage(
    sections: DataFrame, catalog: Catalog, steps_per_block: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Rebuild monthly history from the parsed sections of unioned documents, repairing values corrupted by outages.

    `published` is the value according to the entity's latest document. `value` is the cell's latest non-copied value,
    and `source_doc_id` is its document. If that value is a trailing forward fill, both are taken from the
    previous month instead. `repair` is `none`, `lost` (no value remains), `refilled` or `recovered`.

    Documents without cells and consecutive duplicates of the same body are skipped.
    """
    monthly = sections.filter(F.col("section") == "mensual")
    versions = _document_versions(
        sections_with_cells(monthly, catalog), steps_per_block
    )
    cells = _flag_forward_fills(
        compare_document_cells(versions, monthly.drop("digest"), catalog).filter(
            "is_own"
        )
    )

    value = F.col("value")
    is_origin = value.isNotNull() & ~value.eqNullSafe(F.col("old_shown"))
    lineage = cells.groupBy(*MONTH_CELL_KEY).agg(
        F.max(F.when(F.col("is_newest"), value)).alias("published"),
        F.max(F.when(is_origin, F.struct(*SAVE_ORDER, "value", "is_fill"))).alias(
            "origin"
        ),
    )
    is_fill = F.col("origin.is_fill").eqNullSafe(True)
    # The struct is non-null even for a row without an origin, so a subsequent fill inherits its null fields.
    source_value = F.when(
        ~is_fill,
        F.struct("origin.value", F.col("origin.doc_id.id").alias("source_doc_id")),
    )
    lineage = lineage.withColumn(
        "kept",
        F.last(source_value, ignorenulls=True).over(cumulative_window(SERIES_KEY)),
    ).select("*", "kept.*")
    repair = (
        F.when(value.eqNullSafe(F.col("published")), "none")
        .when(value.isNull(), "lost")
        .when(is_fill, "refilled")
        .otherwise("recovered")
    )
    return lineage.select(
        *MONTH_CELL_KEY, "published", "value", repair.alias("repair"), "source_doc_id"
    )


def _document_versions(docs: DataFrame, steps_per_block: int) -> DataFrame:
    """Deduplicate consecutive identical documents and add `previous_doc_id` and an `is_newest` flag."""
    doc_metadata = checkpointed(docs.select("doc_id", "entity", "saved_at", "digest"))
    timeline = Timeline.of(doc_metadata, SAVE_ORDER, steps_per_block)
    with_previous = timeline.with_earlier(
        doc_metadata, ["entity"], previous=(F.max, F.struct(*SAVE_ORDER, "digest"))
    )
    deduplicated = with_previous.filter(
        ~F.col("digest").eqNullSafe(F.col("previous.digest"))
    )
    latest = deduplicated.groupBy("entity").agg(
        F.max(F.struct(*SAVE_ORDER)).alias("newest"), collect_salts("doc_id")
    )
    return salted_join_by_entity(deduplicated, latest, "doc_id").select(
        "doc_id",
        "entity",
        "saved_at",
        F.col("previous.doc_id").alias("previous_doc_id"),
        (F.col("doc_id") == F.col("newest.doc_id")).alias("is_newest"),
    )


def _flag_forward_fills(cells: DataFrame) -> DataFrame:
    """Add `is_fill`, which is true for cells after the last value change in their document and series."""
    keys, value = ["doc_id", "series"], F.col("value")
    previous_value = F.last(value, ignorenulls=True).over(
        ordered_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    )
    cells = cells.withColumn(
        "moves", value.isNotNull() & ~value.eqNullSafe(previous_value)
    )
    last_change_period = F.max(F.when(F.col("moves"), F.col("period"))).over(
        unbounded_window(keys)
    )
    return cells.withColumn("is_fill", F.col("period") > last_change_period)
