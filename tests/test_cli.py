import pytest

from jobscope import cli
from jobscope.plans.catalog import PLANS
from tests.support import ago, rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(PLANS) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_plan(spark, awkward_folder, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "failed_jobs",
            awkward_folder,
            "--hours",
            "2",
            "--now",
            "2024-01-29T02:00",
            "--save",
            output_path,
        ]
    )
    assert rows(spark.read.parquet(output_path)) == rows(
        PLANS["failed_jobs"](spark, awkward_folder, now=ago(hours=46), hours=2)
    )


def test_prints_result_to_stdout(awkward_folder, capsys):
    cli.main(["job_run_history", awkward_folder, "--job-id", "10", "--n", "2"])
    assert capsys.readouterr().out.count("\n|10 ") == 2


def test_rejects_timestamp_with_utc_offset(awkward_folder, capsys):
    with pytest.raises(SystemExit):
        cli.main(["failed_jobs", awkward_folder, "--now", "2024-01-29T02:00+01:00"])
    assert "without an offset" in capsys.readouterr().err
