"""Tests for the CLI and its config files."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from adloom import cli
from adloom.config import JobConfig, parse_job_arguments
from adloom.plans.extracts.daily_run import DailyRunConfig
from tests.builders import make_ad_record, make_fetch, make_page_body, make_request
from tests.support import (
    multiset,
    collect_row_multiset,
    list_visible_entries,
    write_tables,
)

EXAMPLES = Path(__file__).resolve().parents[1] / "examples"


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.available_jobs())
    assert all(line.endswith(".") for line in lines)


def test_daily_extract_runs_from_config_file(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        report_requests=[make_request(1, "wanted"), make_request(2, "other")],
        report_pages=[
            make_fetch(
                run_id, run_id, 1, make_page_body([make_ad_record(f"ad {run_id}")])
            )
            for run_id in (1, 2)
        ],
    )
    config_path = tmp_path / "daily.toml"
    config_path.write_text(f"""
        data_dir = "{data_dir}"
        result = "{tmp_path}/result"
        [options]
        accounts = ["wanted"]
        since = 2024-01-01
        name_prefix = "overridden"
        as_of = 2024-01-08T07:15:00+01:00
        output_dir = "{tmp_path}/out"
    """)
    cli.main(
        [
            "run",
            "daily_ad_extract",
            "--config",
            str(config_path),
            "--set",
            "name_prefix=morning",
        ]
    )
    assert list_visible_entries(tmp_path / "out" / "extracts") == [
        "morning_20240108_0615"
    ]
    assert collect_row_multiset(
        spark.read.parquet(f"{tmp_path}/result"), "ad_id"
    ) == multiset(("ad 1",))


def test_daily_run_and_warehouse_transfer_example_configs_are_valid(monkeypatch):
    assert DailyRunConfig(
        **parse_job_arguments(JobConfig.load(EXAMPLES / "daily_run.toml").options)
    ).accounts
    options = JobConfig.load(EXAMPLES / "warehouse_transfer.toml").options
    # Dummy password used only in this test.
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "open-sesame")
    assert (
        parse_job_arguments(options)["warehouse"].properties["password"]
        == "open-sesame"
    )


def test_reports_unknown_config_setting(tmp_path, capsys):
    (tmp_path / "job.toml").write_text('data_folder = "somewhere"')
    with pytest.raises(SystemExit):
        cli.main(["run", "run_report", "--config", str(tmp_path / "job.toml")])
    assert "unknown settings: data_folder" in capsys.readouterr().err


def test_reports_unknown_job_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "insights_rollup", "--data-dir", "somewhere", "--set", "levle=ad"]
        )
    assert "levle" in capsys.readouterr().err
