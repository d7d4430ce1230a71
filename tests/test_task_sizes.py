"""Tests that the task count scales with input size while the size of each task stays bounded."""

import pytest

from macroloom.sources import sizing, tables
from tests.inputs import (
    document,
    write_tables,
    observation,
    paged_response,
    history_row,
)
from tests.queries import QUERIES

# Maps each query that sorts or hashes an entire table to that table.
LARGEST_INPUTS = {
    "repair_snapshot_drift": "snapshot_docs",
    "repair_archive_drift": "snapshot_archive",
    "refresh_from_sources": "payloads",
    "filter_date_range": "observations",
    "money_and_credit": "observations",
    "monthly_panel": "observations",
    "incremental_refresh": "observations",
    "full_refresh": "payloads",
    "snapshot_diff": "snapshot_docs",
    "dedup_keep_first": "observations",
    "dedup_keep_last": "observations",
    "panel_as_of": "observations",
    "align_outer": "observations",
    "merge_history": "observations",
    "resample_month_last": "observations",
    "ingest_payloads": "payloads",
}


class TaskSizingComplete(Exception):
    """Raised to stop a query once its tasks have been sized."""


def test_scan_and_shuffle_partitions_scale_with_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(tables.TASK_BYTES, "observations", 4096)
    session, partition_counts = spark.newSession(), []
    for n_files in (4, 12):
        for _ in range(n_files):
            write_tables(
                tmp_path,
                observations=[observation("m2", "2024-01-02", n) for n in range(300)],
            )
        observations_df = tables.Tables(session, str(tmp_path)).observations()
        partition_counts.append(
            (
                observations_df.rdd.getNumPartitions(),
                sizing.get_initial_partitions(session),
            )
        )
    assert all(large > 3 * small for small, large in zip(*partition_counts))
    assert observations_df.count() == 16 * 300


def test_sizing_skips_small_inputs_and_preserves_finer_partitioning(spark):
    session = spark.newSession()
    session.conf.set(sizing.MAX_PARTITION_BYTES_KEY, "1k")
    original_conf = session.conf.getAll
    sizing.size_tasks(session, 4096, 4096)
    assert session.conf.getAll == original_conf
    sizing.size_tasks(session, 409_600, 4096)
    sizing.size_tasks(session, 40_960, 8192)
    conf_keys = (
        sizing.MAX_PARTITION_BYTES_KEY,
        sizing.ADVISORY_PARTITION_SIZE_KEY,
        sizing.INITIAL_PARTITIONS_KEY,
    )
    assert [session.conf.get(key) for key in conf_keys] == ["1k", "4096", "300"]


@pytest.mark.parametrize(("name", "table"), LARGEST_INPUTS.items())
def test_query_sizes_tasks_by_largest_input(spark, tmp_path, monkeypatch, name, table):
    def size_and_stop(session, input_bytes, task_bytes):
        sizing.size_tasks(session, input_bytes, task_bytes)
        if input_bytes > task_bytes:
            raise TaskSizingComplete

    monkeypatch.setitem(tables.TASK_BYTES, table, 128)
    monkeypatch.setattr(tables, "size_tasks", size_and_stop)
    write_tables(
        tmp_path,
        observations=[observation("m2", "2024-01-02", 1.0)],
        series_history=[history_row("m2", "2023-12", 1.0)],
    )
    write_tables(
        tmp_path,
        payloads=[paged_response("5", [])],
        snapshot_docs=[document(1, {})],
        snapshot_archive=[document(2, {})],
    )
    session = spark.newSession()
    with pytest.raises(TaskSizingComplete):
        QUERIES[name](session, str(tmp_path))
    assert (
        session.conf.get(sizing.MAX_PARTITION_BYTES_KEY)
        == session.conf.get(sizing.ADVISORY_PARTITION_SIZE_KEY)
        == "128"
    )
    assert sizing.get_initial_partitions(session) > 10
