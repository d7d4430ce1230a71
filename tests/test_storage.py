"""Tests for versioned storage, scratch directories and the streaming upsert table."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from macroloom.storage import (
    CorruptVersionError,
    UpsertTable,
    Versions,
    scratch_folder,
    staging,
)
from macroloom.storage.buckets import BUCKETS_SETTING, save_bucketed, slots_of
from tests.inputs import rows


def test_version_is_invisible_until_committed(spark, output):
    with output.new() as version:
        version.save("numbers", spark.range(3))
        assert output.latest() is None
    assert output.latest().load("numbers").count() == 3


def test_concurrent_writer_that_commits_second_fails(output):
    with pytest.raises(FileExistsError), output.new(writer="slow"), output.new(
        writer="quick"
    ):
        pass
    assert output.numbers() == [1] and output.notes(1)["writer"] == "quick"


@pytest.mark.parametrize("damage", ["", "{", "{}"])
def test_corrupt_commit_file_raises(output, damage):
    commits_dir = Path(output.root.path, "_commits")
    commits_dir.mkdir(parents=True)
    (commits_dir / "000001.json").write_text(damage)
    with pytest.raises(CorruptVersionError):
        output.latest()


def test_compaction_limits_live_version_count(output):
    for _ in range(150):
        with output.new(output.due_for_merging()):
            pass
    assert Versions(output.root).live() == [
        64,
        128,
        136,
        144,
        145,
        146,
        147,
        148,
        149,
        150,
    ]
    assert output.live(as_of=10) == [8, 9, 10]


def test_report_returns_issue_count(spark, output):
    assert output.root.report("none", spark.range(0)) == 0
    assert (
        output.root.report(
            "filtered", spark.range(5).distinct().filter("id < 0"), count="id"
        )
        == 0
    )
    assert output.root.report("some", spark.range(5), count="id") == 10


def test_staging_uses_checkpoint_dir_and_cleans_up(spark):
    with staging(spark) as staging_dir:
        staging_dir.save("numbers", spark.range(3))
        assert staging_dir.path.startswith(
            spark.conf.get(
                "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
            )
        )
    assert not staging_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "job")


def test_upserts_are_idempotent_and_survive_compaction(spark, output):
    table = UpsertTable(Versions(output.root, merge_every=2), ["key"])
    expected = {}
    for batch_id, changes in enumerate(
        [{1: 9, 2: 9}, {1: 5}, {3: 1}, {2: None}, {1: 2}]
    ):
        batch_df = spark.createDataFrame(list(changes.items()), "key int, value int")
        table.upsert(batch_df, batch_id)
        table.upsert(batch_df, batch_id)
        expected |= changes
        assert rows(table.read()) == sorted(expected.items())
    assert output.numbers() == [1, 2, 3, 4, 5]
    assert all(
        "v000004" in path or "v000005" in path for path in table.read().inputFiles()
    )
    assert [folder.path for folder in output.replaced_folders()] == [
        output.open(n).path for n in (1, 2, 3)
    ]
    with pytest.raises(ValueError, match="ahead of the stream"):
        table.upsert(batch_df, 0)


def test_bucket_pruning_handles_different_bucket_counts_per_version(spark, output):
    entities_df = spark.range(200).selectExpr("string(id) AS entity")
    for n_buckets in (1, 16, None):
        with output.new(replacing=[]) as version:
            if n_buckets:
                spark.conf.set(BUCKETS_SETTING, n_buckets)
                assert save_bucketed(version, "rows", entities_df).columns == ["entity"]
            else:
                spark.conf.unset(BUCKETS_SETTING)
                version.save("rows", entities_df)
    slots = slots_of(entities_df.filter("entity = '7'"))
    assert output.load_all("rows", slots=slots).filter("entity = '7'").count() == 3
    assert output.load_all("rows", numbers=[2], slots=slots).count() < 30
    assert (
        output.load_all("rows", "entity string", numbers=[1, 2], slots=[]).count() == 0
    )
