"""Tests for the command-line interface."""

import json

import pytest

from macroloom.cli import main
from macroloom.streaming.observations import month_close_table
from tests.inputs import write_tables, observation, rows


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert "full_refresh              Publish new documents" in capsys.readouterr().out


def test_republishes_and_exports_single_existing_document(spark, tmp_path):
    document_path = tmp_path / "input" / "snapshot_docs" / "home" / "panels.json"
    document_path.parent.mkdir(parents=True)
    document_path.write_text(
        '{"mensual": {"fecha": ["2024-01", "2024-02"],\n "us_cpi": [NaN, 310.0]}, "diario": {}}'
    )
    output_dir, result_dir, site_dir = (
        str(tmp_path / name) for name in ("output", "result", "site")
    )

    main(
        [
            "run",
            "full_refresh",
            "--input",
            str(tmp_path / "input"),
            "--output",
            output_dir,
            "--result",
            result_dir,
        ]
    )
    assert rows(
        spark.read.parquet(result_dir).filter("measure = 'us_cpi'"), "value"
    ) == [(310.0,)]

    main(["export", "--output", output_dir, "--to", site_dir])
    (exported_file,) = (tmp_path / "site" / "entity=home").glob("part-*")
    assert json.loads(exported_file.read_text())["mensual"]["us_cpi"] == [None, 310.0]


def test_watch_processes_new_files(spark, tmp_path, output):
    for value in (1.0, 2.0):
        data_dir = write_tables(
            tmp_path, observations=[observation("m2", "2024-01-02", value)]
        )
        main(
            ["watch", "month_close", "--input", data_dir, "--output", output.root.path]
        )
        assert rows(month_close_table(output).read(), "value") == [(value,)]


def test_run_rejects_output_option_for_query_that_writes_no_output(spark, tmp_path):
    with pytest.raises(SystemExit, match="--result"):
        main(["run", "pct_change", "--input", str(tmp_path), "--output", str(tmp_path)])
