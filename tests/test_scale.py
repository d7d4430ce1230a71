"""Tests for the query plan properties needed to scale to large, skewed data."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from macroloom.analytics import documents, downloads, revisions
from macroloom.catalog import STANDARD_CATALOG, Catalog
from macroloom.operators import panels
from macroloom.operators.skew import (
    STEPS_PER_BLOCK,
    Timeline,
    salted_join_by_entity,
    collect_salts,
)
from macroloom.sources.feeds import read_paged_records
from macroloom.sources.responses import PaginationConfig
from macroloom.sources.tables import Tables
from tests.compare import assert_matches_sql
from tests.inputs import column, write_tables, paged_response, rows
from tests.queries import QUERIES, SQL_STATEMENTS

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "out_dir" not in inspect.signature(query).parameters
]
WRITE_QUERIES = [name for name in QUERIES if name not in READ_ONLY_QUERIES]
FORBIDDEN_PLAN_PATTERN = "SinglePartition|CartesianProduct|Broadcast|Python|InPandas"


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that mimics large-table planning by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_single_partition_cross_join_forced_broadcast_or_python_udf(
    large, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](large, sample_dir))
    assert not re.findall(f"{FORBIDDEN_PLAN_PATTERN}|InArrow", plan)


@pytest.fixture(scope="module")
def written_plans(large, sample_dir, tmp_path_factory) -> dict[str, dict[str, str]]:
    """Return each write job's physical plans: one for its result and one per written table, keyed by path."""
    root = tmp_path_factory.mktemp("jobs")
    plans = {name: {} for name in (*WRITE_QUERIES, "scratch")}

    def make_write_spy(original_write):
        def write_spy(writer, path, **options):
            # Writes to the shared scratch directory cannot be attributed to a job, so they are checked for every job.
            job_name = (
                Path(path).relative_to(root).parts[0]
                if Path(path).is_relative_to(root)
                else "scratch"
            )
            plans[job_name][path] = get_physical_plan(writer._df)
            original_write(writer, path, **options)

        return write_spy

    def run_job(name):
        plans[name]["result"] = get_physical_plan(
            QUERIES[name](
                large, Path(sample_dir).with_name("sf0.001"), str(root / name)
            )
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        for method in ("parquet", "text"):
            patch.setattr(
                DataFrameWriter,
                method,
                make_write_spy(getattr(DataFrameWriter, method)),
            )
        list(pool.map(run_job, WRITE_QUERIES))
    return plans


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_write_jobs_avoid_forbidden_operators_and_use_python_only_to_unzip(
    written_plans, name
):
    assert len(written_plans[name]) > 1
    for path, plan in (written_plans[name] | written_plans["scratch"]).items():
        assert not re.findall(
            f"{FORBIDDEN_PLAN_PATTERN}|InArrow (?!decode_batches)", plan
        ), path


def test_full_refresh_scans_responses_once(written_plans):
    scans = re.findall(
        r"FileScan parquet \[[^\]]*status#\d+,body#",
        "".join(written_plans["full_refresh"].values()),
    )
    assert len(scans) == 1


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    {
        "union_by_name": 0,
        "scan_paged_series": 3,
        "country_risk": 1,
        "overnight_rate": 1,
        "feed_outcomes": 1,
        "resample_month_last": 1,
        "dedup_keep_last": 1,
        "daily_premiums": 2,
        "band_position": 2,
        "monthly_panel": 2,
    }.items(),
)
def test_shuffle_count(large, sample_dir, name, n_shuffles):
    assert (
        get_physical_plan(QUERIES[name](large, sample_dir)).count("Exchange ")
        == n_shuffles
    )


@pytest.mark.parametrize(
    ("name", "n_scans"), {"revision_log": 2, "real_daily_values": 3}.items()
)
def test_value_column_scan_count(large, sample_dir, name, n_scans):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*value#",
                get_physical_plan(QUERIES[name](large, sample_dir)),
            )
        )
        == n_scans
    )


def test_monthly_panel_operator_counts_are_independent_of_series_count(
    large, sample_dir
):
    history_df = Tables(large, sample_dir).history()
    for catalog in (Catalog(STANDARD_CATALOG.series[:2]), STANDARD_CATALOG):
        plan = get_physical_plan(panels.monthly_panel(history_df, catalog))
        assert (
            plan.count("Exchange "),
            plan.count("Sort "),
            plan.count("Window "),
        ) == (1, 1, 2)


@pytest.mark.parametrize(
    "name", ["resample_month_last", "resample_day_last", "monthly_panel"]
)
def test_planning_does_not_scan_observations(large, tmp_path, name):
    (tmp_path / "observations.parquet").write_text(
        "made-up damage, which any scan would trip over"
    )
    assert "partial_max" in get_physical_plan(
        QUERIES[name](large, write_tables(tmp_path, series_history=[]))
    )


@pytest.mark.parametrize("name", ["revision_log", "replay_runs"])
def test_block_boundaries_are_computed_once_and_broadcast(
    spark, sample_dir, monkeypatch, name
):
    def write_spy(writer, path, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    plans = []
    original_write = DataFrameWriter.parquet
    session = spark.newSession()
    # Mimic a large table: the sample exceeds this threshold, as does any relation that inherits its size estimate.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    plans.append(get_physical_plan(QUERIES[name](session, sample_dir)))
    boundary_filter_counts = [
        len(re.findall(rf"Filter .*, {STEPS_PER_BLOCK}\) = 0", plan)) for plan in plans
    ]
    assert boundary_filter_counts[0] == sum(boundary_filter_counts) == 1
    raw_join_plan = plans[1]
    assert "BroadcastHashJoin [entity" in raw_join_plan
    assert not re.search(r"hashpartitioning\(entity#\d+, \d+\)", raw_join_plan)


def test_file_selection_does_not_read_contents(large, sample_dir):
    assert "content" not in get_physical_plan(
        QUERIES["pick_latest_file"](large, sample_dir)
    )


def test_large_download_is_parsed_and_exploded_across_partitions(large, tmp_path):
    pagination = PaginationConfig(page_size=20)
    page_numbers = [*range(1000), 1001]
    responses = [
        paged_response("5", [("2024-01-02", n)] * 20, page_offset=20 * n)
        for n in page_numbers
    ]
    payloads_df = Tables(large, write_tables(tmp_path, payloads=responses * 2)).read(
        "payloads"
    )

    records_df = read_paged_records(payloads_df, pagination)
    assert rows(records_df.groupBy("value").count()) == [(n, 20) for n in range(1000)]
    assert (
        largest_partition_share(records_df) < 0.35
        and largest_partition_share(downloads.feed_outcomes(payloads_df)) < 0.35
    )
    assert rows(
        downloads.paging_audit(payloads_df, pagination), "stop_reason", "pages_unused"
    ) == [("missing", 1)]


def test_pagination_window_does_not_scan_records(large, sample_dir):
    window_subplan = get_physical_plan(
        QUERIES["scan_paged_series"](large, sample_dir)
    ).partition("Window ")[2]
    assert "n_records#" in window_subplan and not re.search(
        r"\b(records|body)#", window_subplan
    )


def test_timeline_distributes_hot_key_across_partitions(large):
    runs_df = large.range(4000).select(
        F.lit("busy").alias("entity"), (F.col("id") ** 3).cast("long").alias("run_id")
    )
    timeline = Timeline.of(runs_df, ["run_id"], steps_per_block=100)
    numbered_df = timeline.with_earlier(
        runs_df, ["entity"], n_earlier=(F.sum, F.lit(1))
    )
    assert column(numbered_df, "n_earlier", "run_id") == [None, *range(1, 4000)]
    assert largest_partition_share(numbered_df.where("n_earlier > 0")) < 0.5


def test_timeline_splits_all_hot_keys_regardless_of_key_count(large):
    runs_df = large.range(1500 * 200).selectExpr(
        "string(id % 1500) AS entity", "id AS run_id"
    )
    timeline = Timeline.of(runs_df, ["run_id"], steps_per_block=10)
    assert timeline.cuts.where("size(cuts) >= 3").count() == 1500
    numbered_df = timeline.with_earlier(
        runs_df, ["entity"], n_earlier=(F.sum, F.lit(1))
    )
    assert (
        numbered_df.where("coalesce(n_earlier, 0) = run_id div 1500").count()
        == 1500 * 200
    )


def test_salted_join_distributes_hot_key_across_partitions(large):
    series_df = large.range(4000).select(
        F.lit("busy").alias("entity"), F.col("id").alias("series")
    )
    joined_df = salted_join_by_entity(
        series_df,
        series_df.groupBy("entity").agg(
            F.count("*").alias("n"), collect_salts("series")
        ),
        "series",
    )
    assert column(joined_df, "n", "series") == [4000] * 4000
    assert largest_partition_share(joined_df) < 0.5


def test_splitting_hot_keys_into_blocks_preserves_results(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    results_by_query = {
        "revision_log": revisions.revision_log(
            tables.observations(), steps_per_block=3
        ),
        "replay_runs": revisions.replay_runs(
            tables.observations(), tables.history(), STANDARD_CATALOG, 3
        ),
        "snapshot_diff": documents.snapshot_diff(
            tables.read("snapshot_docs"), steps_per_block=2
        ),
    }
    for name, result_df in results_by_query.items():
        assert "block" in get_physical_plan(result_df)
        assert_matches_sql(result_df, SQL_STATEMENTS[name], sample_dir)
