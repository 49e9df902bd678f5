"""Tests for running pipeline stages by mode, from Python and the CLI."""

from pathlib import Path

import pytest

from quayside import cli
from quayside.catalogue import JOBS
from quayside.plans import stages
from quayside.sources.snapshots import VersionedTable
from quayside.sources.tables import MissingInputError, load_table
from tests.comparing import assert_same_rows
from tests.datasets import write_stream_batch, update


def list_stored_tables(root):
    return sorted(
        str(p.relative_to(root)) for p in Path(root).rglob("*.parquet") if p.is_dir()
    )


def test_features_then_analytics_matches_full_run(spark, small_dir, tmp_path):
    full_dir = str(tmp_path / "at_once")
    stepwise_dir = str(tmp_path / "in_turn")
    stages_df = stages.run_stages(spark, small_dir, full_dir)
    stages.run_features_then_analytics(spark, small_dir, stepwise_dir)

    assert [row.stage for row in stages_df.collect()] == ["clean", "analytics", "ml"]
    assert list_stored_tables(full_dir) == list_stored_tables(stepwise_dir)
    for table in list_stored_tables(full_dir):
        first, second = (
            spark.read.parquet(f"{root}/{table}") for root in (full_dir, stepwise_dir)
        )
        assert_same_rows(first.collect(), second.collect())


def test_processing_mode_requires_only_cleaned_shipments(spark, sparse_dir, out):
    with pytest.raises(MissingInputError):
        stages.run_stages(spark, sparse_dir, out, "processing")
    stages.run_stages(spark, sparse_dir, out, "ml")
    df = stages.run_stages(spark, f"{out}/absent", out, "PROCESSING")
    assert [(row.run_mode, row.stage) for row in df.collect()] == [
        ("processing", "analytics")
    ]


def test_unknown_mode_fails_before_writing_output(spark, sparse_dir, out):
    with pytest.raises(ValueError, match="unknown mode"):
        stages.run_stages(spark, sparse_dir, out, "everything")
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["run_stages", "everything", "--data", sparse_dir, "--output", out])
    assert exc_info.value.code == 2
    assert not any(Path(out).iterdir())


def test_cli_mode_is_case_insensitive(spark, sparse_dir, out, capsys):
    args = ["--data", sparse_dir, "--output", out, "--batch-time", "monday"]
    assert cli.main(["run_stages", "Analytics", *args]) == 0
    assert "rows_read" in capsys.readouterr().out
    assert load_table(spark, f"{out}/tables", "summary").first().batch_time == "monday"


@pytest.mark.usefixtures("spark")
def test_cli_returns_nonzero_exit_code_on_failure(sparse_dir, out, monkeypatch):
    monkeypatch.delenv("QUAYSIDE_JDBC_URL", raising=False)
    assert cli.main(["run_stages", "--data", f"{out}/absent", "--output", out]) == 1
    assert (
        cli.main(["run_stages", "--data", sparse_dir, "--output", out, "--database"])
        == 1
    )
    assert (
        cli.main(["quality_gate", "--data", sparse_dir, "--output", out, "--enforce"])
        == 1
    )


def test_cli_passes_options_to_job_and_writes_result(spark, small_dir, out):
    result_path = f"{out}/bins.parquet"
    cli.main(
        [
            "numeric_histograms",
            "--data",
            small_dir,
            "--bins",
            "4",
            "--result",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).count() == 6 * 4


def test_cli_sets_files_per_micro_batch(spark, tmp_path, out):
    for i in range(3):
        write_stream_batch(tmp_path, "shipment_updates", i, [update(i, i, hour=0)])
    args = ["--data", str(tmp_path), "--output", out]
    assert cli.main(["stream_quality_gate", *args, "--files-per-batch", "1"]) == 0
    quality_table = VersionedTable(spark, f"{out}/daily_quality")
    assert (quality_table.latest(), quality_table.read().first().records) == (2, 3)


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in JOBS)
