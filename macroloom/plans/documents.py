"""Queries and jobs that read, diff and repair previously published snapshot documents."""

from pyspark.sql import DataFrame, SparkSession

from macroloom.analytics import documents, origins
from macroloom.operators.skew import rebalance_by_size
from macroloom.sources import snapshots
from macroloom.sources.tables import Tables
from macroloom.storage import Folder, job_output


def read_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten each document's values into rows, and report malformed documents and sections."""
    with job_output(spark, out_dir, "read_snapshot").new() as version:
        sections_df = _parse_documents(
            Tables(spark, data_dir).read("snapshot_docs"), version
        )
    return snapshots.read_snapshot(sections_df.drop("saved_at"))


def import_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a history table from each entity's latest document, and report malformed documents."""
    tables = Tables(spark, data_dir)
    with job_output(spark, out_dir, "import_snapshot").new() as version:
        sections_df = _parse_documents(
            snapshots.get_latest_documents(tables.read("snapshot_docs")), version
        )
        return version.save(
            "history", snapshots.import_snapshot(sections_df, tables.catalog())
        )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each document added, removed and changed relative to its entity's previous document."""
    return documents.snapshot_diff(Tables(spark, data_dir).read("snapshot_docs"))


def repair_snapshot_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild monthly history from the latest and archived documents, tracing each cell's lineage."""
    tables = Tables(spark, data_dir)
    docs_df = origins.union_documents(
        [tables.read_or_empty(name) for name in ("snapshot_docs", "snapshot_archive")]
    )
    with job_output(spark, out_dir, "repair_snapshot_drift").new() as version:
        return origins.trace_cell_lineage(
            _parse_documents(docs_df, version), tables.catalog()
        )


def repair_archive_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify and repair repeated deflation, repeated shifts and stale fills in the archive, even in rounded values."""
    tables = Tables(spark, data_dir)
    with job_output(spark, out_dir, "repair_archive_drift").new() as version:
        return documents.repair_rounded_drift(
            _parse_documents(tables.read("snapshot_archive"), version), tables.catalog()
        )


def _parse_documents(docs_df: DataFrame, version: Folder) -> DataFrame:
    sections_df = version.save(
        "sections", snapshots.parse_sections(rebalance_by_size(docs_df, "doc_id"))
    )
    version.report("unreadable_sections", snapshots.unreadable_sections(sections_df))
    return sections_df
