"""Row builders for the warehouse tables, with defaults for fields a test does not specify."""

from __future__ import annotations

import json
from datetime import date, datetime

# Encryption key for the dummy secrets in the sample tables. Test-only; it protects no real data.
SAMPLE_KEY = bytes(range(32))


def make_ad_record(ad_id: str | None, day: str = "2024-01-05", **fields) -> dict:
    return {"ad_id": ad_id, "date_start": day, "date_stop": day, **fields}


def make_request(report_run_id: int, account_id: str = "a", **fields) -> dict:
    dates = {
        "since_date": date(2024, 1, 1),
        "until_date": date(2024, 1, 7),
        "requested_at": datetime(2024, 1, 8),
    }
    return {
        "report_run_id": report_run_id,
        "account_id": account_id,
        "async_status": "Job Completed",
        **dates,
        **fields,
    }


def make_page_body(records: list[dict], next_cursor: str | None = None) -> str:
    return json.dumps({"data": records, "paging": {"cursors": {"after": next_cursor}}})


def make_fetch(
    fetch_id: int, report_run_id: int, page: int, body: str | None, **fields
) -> dict:
    """Build a fetch row with request cursor ``p<page>``, or an empty cursor for the first page."""
    response = {
        "http_status": 200,
        "fetched_at": datetime(2024, 1, 8),
        "body": body,
        **fields,
    }
    cursor = "" if page == 1 else f"p{page}"
    return {
        "fetch_id": fetch_id,
        "report_run_id": report_run_id,
        "page_number": page,
        "after_cursor": cursor,
        **response,
    }


def make_process(
    process_id: int, name: str, category: str = "extract", **fields
) -> dict:
    settings = {
        "processcategory": category,
        "extractoverlap": 2,
        "source": "landing",
        "filecount": 8,
    }
    return {"process_id": process_id, "processname": name, **settings, **fields}


def make_execution(
    load_id: int,
    process_id: int,
    start: str,
    end: str | None = None,
    status: str = "S",
    rows: int = 0,
) -> dict:
    timestamps = {
        "startdttm": datetime.fromisoformat(start),
        "enddttm": end and datetime.fromisoformat(end),
    }
    return {
        "load_id": load_id,
        "process_id": process_id,
        "status": status,
        "rowsprocessed": rows,
        **timestamps,
    }
