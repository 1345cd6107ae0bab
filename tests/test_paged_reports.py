"""Test report pagination with a caller-supplied fetcher."""

from __future__ import annotations

from datetime import date

from adloom.plans.extracts import jobs
from adloom.schemas import RECORD_FIELDS
from adloom.sources.paged_reports import (
    PageRequest,
    RetryPolicy,
    read_insights,
    plan_requests,
)
from tests.builders import make_ad_record, make_fetch, make_page_body, make_request
from tests.support import multiset, create_df, collect_row_multiset, write_tables

RETRY_WITHOUT_BACKOFF = RetryPolicy(attempts=3, pause_seconds=0)
# Dummy token for these tests.
TOKEN = "not-a-real-token"


def three_pages(page: PageRequest) -> tuple[int, str]:
    next_cursor = {
        "": "p2",
        "p2": "p3",
        "p3": "p2" if page.account_id == "looping" else None,
    }[page.after]
    return 200, make_page_body(
        [
            make_ad_record(
                f"{page.account_id}:{page.after}", page.since_date.isoformat()
            )
        ],
        next_cursor,
    )


def fails_on_page_three(page: PageRequest) -> tuple[int, str]:
    if page.after == "p3":
        raise ConnectionError(
            f"GET https://ads.example.com/report?access_token={TOKEN}"
        )
    return three_pages(page)


def test_fetches_all_pages_for_each_account_and_date_range(spark):
    requests = plan_requests(
        spark, ["plain", "looping"], date(2024, 1, 1), date(2024, 1, 10), days=7
    )
    assert set(collect_row_multiset(requests, "since_date", "until_date")) == {
        (date(2024, 1, 1), date(2024, 1, 7)),
        (date(2024, 1, 8), date(2024, 1, 10)),
    }
    reports = read_insights(requests, fetcher=three_pages)
    assert collect_row_multiset(
        reports.outcomes, "account_id", "outcome", "pages", "last_cursor"
    ) == multiset(*[("plain", "complete", 3, "p3"), ("looping", "loop", 3, "p3")] * 2)
    records = reports.records()
    assert records.columns == ["report_run_id", "fetch_id", "position", *RECORD_FIELDS]
    assert (
        len(collect_row_multiset(records, "ad_id", "date_start"))
        == records.count()
        == 12
    )


def test_transient_errors_are_retried(spark):
    responses = [
        (500, None),
        (200, '{"error": "not ready"}'),
        (200, make_page_body([make_ad_record("x")])),
    ]
    reports = read_insights(
        create_df(spark, "report_requests", [make_request(1)]),
        None,
        lambda _: responses.pop(0),
        RETRY_WITHOUT_BACKOFF,
    )
    assert collect_row_multiset(reports.outcomes, "outcome", "records") == multiset(
        ("complete", 1)
    )
    assert reports.fetches.count() == 3


def test_retries_are_bounded_and_do_not_leak_token(spark, capfd):
    reports = read_insights(
        create_df(spark, "report_requests", [make_request(1)]),
        None,
        fails_on_page_three,
        RETRY_WITHOUT_BACKOFF,
    )
    assert collect_row_multiset(
        reports.outcomes, "outcome", "pages", "last_cursor"
    ) == multiset(("broken", 2, "p3"))
    assert collect_row_multiset(
        reports.fetches.filter("page_number = 3"), "body"
    ) == multiset(*[("ConnectionError",)] * 3)
    assert TOKEN not in "".join(capfd.readouterr())


def test_each_run_resumes_from_last_cursor(spark, tmp_path):
    recorded_fetches = [
        make_fetch(7, 1, 1, make_page_body([make_ad_record("recorded")], "p2"))
    ]
    data_dir = write_tables(
        tmp_path / "in",
        report_requests=[make_request(1), make_request(2, "other")],
        report_pages=recorded_fetches,
    )
    options = {
        "accounts": ["a"],
        "retry": RETRY_WITHOUT_BACKOFF,
        "output_dir": str(tmp_path / "out"),
    }

    initial_outcomes = jobs.paged_report_source(
        spark, data_dir, fetcher=fails_on_page_three, **options
    )
    assert collect_row_multiset(initial_outcomes) == multiset(
        (1, "a", "broken", 2, 2, "p3")
    )
    resumed_records = jobs.insights_source(
        spark,
        data_dir,
        fetcher=lambda page: (200, make_page_body([make_ad_record(page.after)])),
        **options,
    )
    assert collect_row_multiset(resumed_records, "ad_id") == multiset(
        ("recorded",), ("a:p2",), ("p3",)
    )


def test_rejects_malformed_body_that_closes_json_envelope(spark):
    # Synthetic payload crafted for this test.
    malformed_fetch = make_fetch(
        1, 1, 1, '{"data":[{"ad_id":"1"}]}],"whole":true} junk'
    )
    reports = read_insights(
        create_df(spark, "report_requests", [make_request(1)]),
        create_df(spark, "report_pages", [malformed_fetch]),
    )
    assert collect_row_multiset(reports.outcomes, "outcome") == multiset(("broken",))
