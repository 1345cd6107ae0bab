"""Tests for the config-driven API pull: fetching reports, writing the extract and fact table, and resuming."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from adloom import cli
from adloom.config import JobConfig, parse_job_arguments
from adloom.plans.extracts import expected_sql, jobs
from adloom.plans.extracts.api_pull import ApiPull, PullConfig
from adloom.plans.sql_fragments import DECODED_FETCHES
from adloom.schemas import EXTRACT_COLUMNS
from adloom.sinks.table_store import TableStore
from adloom.sources import paged_reports
from adloom.sources.paged_reports import PageRequest, ReportSpec, RetryPolicy
from tests.builders import make_ad_record, make_fetch, make_page_body, make_request
from tests.support import (
    assert_matches_sql,
    multiset,
    create_df,
    run_sql,
    stopping_at,
    collect_row_multiset,
    list_visible_entries,
)

NO_RETRY = RetryPolicy(attempts=1)
# Dummy token used only in these tests.
TOKEN = "not-a-real-token"


def describing_the_request(page: PageRequest) -> tuple[int, str]:
    """Serve three fake pages that restate one ad, whose name echoes the request. Page 2 also has an invalid record."""
    page_number = int(page.after or 1)
    spec = page.shape
    ad_name = f"{spec.level} {spec.increment_days} {spec.page_size} {'+'.join(spec.breakdowns)}"
    fields = {"account_id": page.account_id, "ad_name": ad_name}
    records = [
        make_ad_record(
            f"ad of {page.account_id}",
            page.since_date.isoformat(),
            spend=str(page_number),
            **fields,
        )
    ]
    records += [make_ad_record(None, page.since_date.isoformat(), **fields)] * (
        page_number == 2
    )
    paging = {
        "cursors": {"after": str(min(page_number + 1, 3))},
        "next": f"https://ads.example.com/?access_token={TOKEN}&x",
    }
    return 200, json.dumps({"data": records, "paging": paging})


def test_pull_from_config_file_writes_timestamped_extract_and_facts(spark, tmp_path):
    config_path = tmp_path / "pull.toml"
    config_path.write_text(f"""
        data_dir = "unused"
        result = "{tmp_path}/result"
        [options]
        accounts = ["a"]
        since = 2024-01-01
        until = 2024-01-02
        request_days = 1
        fetcher = "tests.test_api_pull:describing_the_request"
        shape = {{ breakdowns = ["age"], page_size = 25 }}
        as_of = 2024-01-03T06:15:00
        output_dir = "{tmp_path}"
    """)
    cli.main(["run", "api_pull_run", "--config", str(config_path)])

    assert collect_row_multiset(
        spark.read.parquet(str(tmp_path / "result"))
    ) == multiset(
        *[("a", day, 4, 1, 1, None, Decimal(3)) for day in ("2024-01-01", "2024-01-02")]
    )
    extract_dir = tmp_path / "extracts" / "ads_extract_20240103_0615"
    assert (
        (extract_dir / list_visible_entries(extract_dir)[0])
        .read_text()
        .startswith(",".join(EXTRACT_COLUMNS) + "\n")
    )
    facts_df = TableStore(spark, str(tmp_path / "warehouse")).read("ad_facts")
    assert set(collect_row_multiset(facts_df, "ad_name", "data_breakdown")) == {
        ("ad 1 25 age", "age")
    }
    assert TOKEN not in str(
        TableStore(spark, str(tmp_path / "pages")).read("fetched_pages").collect()
    )


def test_resumed_pull_fetches_only_remaining_pages_and_new_account_loads(
    spark, tmp_path, monkeypatch
):
    def run_pull(account: str):
        date_options = {
            "since": date(2024, 1, 1),
            "until": date(2024, 1, 1),
            "request_days": 7,
        }
        return jobs.api_pull_run(
            spark,
            "unused",
            accounts=[account],
            fetcher=describing_the_request,
            output_dir=str(tmp_path),
            **date_options,
        )

    monkeypatch.setattr(paged_reports, "FIRST_STINT_PAGES", 1)
    with stopping_at(paged_reports, "fetch_pages", call=2):
        run_pull("a")
    for account in "aab":
        assert collect_row_multiset(run_pull(account)) == multiset(
            (account, "2024-01-01", 4, 1, 1, None, Decimal(3))
        )

    warehouse = TableStore(spark, str(tmp_path / "warehouse"))
    assert [
        warehouse.read(table).count()
        for table in ("ad_facts", "rejected_records", "transfer_log")
    ] == [2, 2, 2]
    pages_df = TableStore(spark, str(tmp_path / "pages")).read("fetched_pages")
    assert collect_row_multiset(pages_df, "page_number") == multiset(
        *[(1,), (2,), (3,)] * 2
    )


def test_replaying_recorded_responses_matches_reference_sql(spark, sample_dir):
    usable_pages_sql = "SELECT report_run_id, after_cursor, body FROM report_pages SEMI JOIN (FROM fetches WHERE usable)"
    rows = run_sql(
        sample_dir,
        f"WITH {DECODED_FETCHES} {usable_pages_sql} USING (fetch_id) ORDER BY fetch_id DESC",
    ).to_pylist()
    responses = {
        (row["report_run_id"], row["after_cursor"]): (200, row["body"]) for row in rows
    }
    result_df = jobs.api_pull_run(
        spark,
        sample_dir,
        fetcher=lambda page: responses.get(
            (page.report_run_id, page.after), (404, None)
        ),
        retry=NO_RETRY,
    )
    assert_matches_sql(result_df, sample_dir, expected_sql.PULLED_RECORD_COUNTS)


def test_lists_incomplete_reports_and_keeps_facts_from_latest_request(spark):
    requests = [
        make_request(1, requested_at=datetime(2024, 1, 9)),
        make_request(2),
        make_request(3),
        make_request(4),
    ]
    fetches = [
        make_fetch(
            run_id, run_id, 1, make_page_body([make_ad_record("x", spend=str(run_id))])
        )
        for run_id in (1, 2)
    ]
    fetches += [
        make_fetch(30, 3, 1, make_page_body([make_ad_record("y")], "p2")),
        make_fetch(31, 3, 2, make_page_body([], "")),
    ]
    requests_df = create_df(
        spark, "report_requests", [*requests, make_request(5, async_status=None)]
    )
    pull = ApiPull(requests_df, PullConfig(), create_df(spark, "report_pages", fetches))
    assert collect_row_multiset(pull.load_facts(), "ad_id", "spend") == multiset(
        ("x", 1)
    )
    assert collect_row_multiset(
        pull.tables.read("incomplete_reports"), "report_run_id", "reason"
    ) == multiset((3, "loop"), (4, "broken"), (5, "unfinished"))


def test_example_config_is_valid_and_breakdowns_that_collapse_facts_are_rejected():
    options = JobConfig.load(
        Path(__file__).parents[1] / "examples" / "api_pull.toml"
    ).options
    assert (
        PullConfig(**parse_job_arguments({"shape": options["shape"]})).shape.page_size
        == 500
    )
    with pytest.raises(ValueError, match="country"):
        PullConfig(shape=ReportSpec(breakdowns=["country"]))
