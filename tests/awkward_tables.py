"""Small warehouse tables generated by randomly sampling edge-case values.

The value pools are deliberately tiny, to produce duplicate keys, tied timestamps and exact boundary
values. All data, including the malformed JSON and CSV, is synthetic.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from adloom.schemas import EXTRACT_COLUMNS, LIST_FIELDS, TEXT_FIELDS

NAMES = [
    "plain",
    "Plain",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    " padded ",
    "two\nlines",
    "cr\rlf\r\n",
]
NAMES += [
    "#hash",
    "é",
    "e\u0301",
    "\uff5e",
    "🎬" * 50,
    "\ufeffmark",
    "\t",
    "null",
    'nul\0"',
    "",
    None,
]
BAD_NAMES = ["x" * 51]
COUNTS = [
    "0",
    "1",
    "2",
    "9",
    "10",
    "11",
    "007",
    "-3",
    "500",
    "1000",
    "1000",
    "123456789012",
    "",
    None,
]
BAD_COUNTS = ["2.0", "n/a", " 1", "1\n", "+1", "1e3", "٣", "-", "1" * 19]
DECIMALS = [
    "0",
    "0.9",
    "1",
    "1.10",
    "0.005",
    "-0.005",
    "0.00499999999",
    "00012.5",
    "-2",
    "9999.994",
    "",
    None,
]
BAD_DECIMALS = ["9999.995", "1.", ".5", "1,5", "NaN", "1e2", "9" * 17]
DAYS = [
    "2023-10-31",
    "2023-11-01",
    "2023-11-08",
    "2024-02-25",
    "2024-02-26",
    "2024-02-29",
    "2024-03-10",
    "2024-03-11",
]
DAYS += ["0001-01-01", "9999-12-31"]
BAD_DAYS = ["2023-02-29", "2024-3-1", "2024-03-01 ", "20240301", "0000-01-01", "", None]
ACTION_TYPES = [
    "like",
    "Like",
    "post",
    "link_click",
    "post_engagement",
    "post_reaction",
    "video_view",
    "comment",
]
ACTION_TYPES += ["page_engagement", "pixel.buy", "a`b c", "record_id", "", None]

# Timestamps near the job cutoffs and the Pacific time daylight saving gap.
BASE_TIMESTAMPS = [
    datetime(2023, 12, 2),
    datetime(2024, 2, 1),
    datetime(2024, 2, 10),
    datetime(2024, 2, 26),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 10),
    datetime(2024, 3, 11),
]
OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 0, -1e-6, 1e-6, 0.999, 59, 61, -3600, 7200, -86400, 86400)
]

PROCESS_NAMES = ["VacuumFull", "vacuumfull", "etl_fxas_a", "fx_b", "aXfxYb", "c_fv\n"]
PROCESS_NAMES += ["etl_extract_feed_d", "e_LTD", "é", ""]
CATEGORIES = ["extract", "stage", "ods", "core", "maintenance", "Core"]
STATUSES = ["S", "S", "S", "F", "I", "s"]
TABLES = [*"abcdefghijk", "A", "\uff5e", "🎬"]
FILES = ["f1_", "f2_", "F1_", "control.txt_", "é_", *[f"g{i}_" for i in range(20)]]


class EdgeCaseTables:
    """Seeded generator of edge-case rows for all warehouse tables."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._pick = self._random.choice

    def all(self) -> dict[str, list[dict]]:
        return {
            "insight_records": self._with_copies(
                [self._stored_record(i) for i in range(400)]
            ),
            "report_requests": [self._request(i) for i in range(40)],
            "report_pages": self._fetches(),
            "extract_lines": [line for i in range(12) for line in self._file(i)],
            "etl_processes": [self._process(i) for i in range(24)],
            "etl_params": [
                {
                    "param_id": i,
                    "processname": self._pick(PROCESS_NAMES),
                    **self._param(),
                }
                for i in range(40)
            ],
            "process_releases": [self._release(i) for i in range(12)],
            "etl_executions": [
                self._execution(load_id)
                for load_id in self._random.sample(range(-5, 900), 600)
            ],
            "file_transfers": self._with_copies([self._transfer() for _ in range(200)]),
            "control_files": self._with_copies(
                [self._control_file() for _ in range(60)]
            ),
            "load_tracker": self._with_copies(
                [self._tracked_load() for _ in range(60)]
            ),
            "load_error_log": self._with_copies(
                [self._load_error() for _ in range(120)]
            ),
            "campaign_weeks": [self._campaign_week(i) for i in range(40)],
        }

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _mostly(
        self, common_values: list, rare_values: list, rare_probability: float = 0.01
    ):
        return self._pick(
            rare_values if self._chance(rare_probability) else common_values
        )

    def _moment(self) -> datetime:
        return self._pick(BASE_TIMESTAMPS) + self._pick(OFFSETS)

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 8)
        return self._random.sample(rows, len(rows))

    def _text(self, field: str) -> str | None:
        if field.endswith("_name"):
            return self._mostly(NAMES, BAD_NAMES)
        if field.endswith("_id"):
            return self._mostly(["1", "2", "61310000000686017"], ["", None, "01"], 0.15)
        if field in ("age", "gender"):
            return self._mostly(["female", "male"], ["Male", "", None], 0.3)
        if field in ("spend", "frequency", "action_values") or "percent" in field:
            return self._mostly(DECIMALS, BAD_DECIMALS, 0.04)
        return self._mostly(COUNTS, BAD_COUNTS)

    def _days(self) -> dict:
        start = self._mostly(DAYS, BAD_DAYS, 0.08)
        return {
            "date_start": start,
            "date_stop": self._pick(DAYS + BAD_DAYS) if self._chance(0.1) else start,
        }

    def _entries(self, field: str) -> list | None:
        if self._chance(0.2):
            return None
        length = self._random.randrange(9 if field == "actions" else 3)
        entries = [
            {"action_type": self._pick(ACTION_TYPES), "value": self._text(field)}
            for _ in range(length)
        ]
        return [None if self._chance(0.05) else entry for entry in entries]

    def _record(self) -> dict:
        text_values = {field: self._text(field) for field in TEXT_FIELDS}
        return {
            **text_values,
            **self._days(),
            **{field: self._entries(field) for field in LIST_FIELDS},
        }

    def _stored_record(self, record_id: int) -> dict:
        # Draw half of the records from a small pool of seeds to simulate unchanged restatements.
        record = (
            EdgeCaseTables(self._random.randrange(30))._record()
            if self._chance(0.5)
            else self._record()
        )
        report_metadata = {
            "report_run_id": self._random.randrange(45),
            "extracted_at": self._moment(),
        }
        return {"record_id": record_id, **report_metadata, **record}

    def _campaign_week(self, summary_id: int) -> dict:
        day = date.fromisoformat(self._pick(DAYS))
        week_start = day - timedelta(day.weekday())
        values = {
            field: self._text(field)
            for field in ("account_id", "campaign_id", "impressions", "reach", "spend")
        }
        return {
            "summary_id": summary_id,
            "extracted_at": self._moment(),
            "week_start": week_start,
            **values,
        }

    def _request(self, report_run_id: int) -> dict:
        since_date = date(2023, 10, 20) + timedelta(
            days=10 * self._random.randrange(16)
        )
        return {
            "report_run_id": report_run_id,
            "account_id": self._pick(["1", "2", "01", "", "lonely"]),
            "since_date": since_date,
            "until_date": since_date
            + timedelta(days=self._pick([-5, 0, 8, 9, 10, 40])),
            "requested_at": self._moment(),
            "async_status": self._mostly(
                ["Job Completed"], ["Job Failed", "job completed", None], 0.25
            ),
        }

    def _body(self, request_cursor: str, next_cursor: str) -> str | None:
        records = [
            {
                key: value
                for key, value in self._record().items()
                if value is not None or self._chance(0.2)
            }
            for _ in range(self._pick([0, 1, 2, 3]))
        ]
        if records and self._chance(0.2):
            records[0][self._pick(["Spend", "new.field", ""])] = self._pick(
                [None, 7, {"nested": [1]}]
            )
        if self._chance(0.05):
            records.insert(
                0, self._pick([None, 5, "text", {"actions": "none", "ad_id": "1"}])
            )
        cursor = self._mostly(
            [next_cursor], [request_cursor, "", "c2", "C2", None], 0.3
        )
        paging = self._mostly(
            [{"cursors": {"after": cursor}}], [{}, None, 5, {"cursors": []}], 0.1
        )
        page = {"data": records, "paging": paging}
        body = json.dumps(
            page, ensure_ascii=self._chance(0.5), indent=self._pick([None, 1])
        )
        malformed = [
            body[:-1],
            body[: len(body) // 2],
            body + "}",
            body + " x",
            2 * body,
            f"{body},{body}",
            f"[{body}]",
        ]
        malformed += [
            '{"data": {}}',
            '{"data": null}',
            "{'data': []}",
            '{"error": {}}',
            "<html>",
            "null",
            "",
            None,
        ]
        return self._mostly([body, f" {body}\n"], malformed, 0.15)

    def _fetches(self) -> list[dict]:
        fetches = []
        for report_run_id in range(3, 44):
            for page in range(self._mostly([1], [0, 2], 0.1), self._pick([2, 3, 5, 8])):
                request_cursor = "" if page == 1 else f"c{page}"
                fetches += [
                    {
                        "report_run_id": report_run_id,
                        "page_number": page,
                        "after_cursor": request_cursor,
                        "http_status": self._mostly([200], [500], 0.05),
                        "fetched_at": self._moment(),
                        "body": self._body(request_cursor, f"c{page + 1}"),
                    }
                    for _ in range(self._mostly([1, 1, 2], [0], 0.04))
                ]
        return [
            {"fetch_id": n, **fetch}
            for n, fetch in enumerate(self._random.sample(fetches, len(fetches)))
        ]

    def _csv_line(self, fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self._mostly([csv.QUOTE_MINIMAL], [csv.QUOTE_ALL], 0.1)
        ).writerow(fields)
        line = buffer.getvalue().removesuffix("\r\n")
        malformed = [
            line[: len(line) // 3],
            line + ",",
            line + "\n",
            line + '"',
            'a"b' + line,
            '"a"b' + line,
            "",
        ]
        return self._mostly([line], malformed, 0.1)

    def _file(self, file_id: int) -> list[dict]:
        columns = list(EXTRACT_COLUMNS)
        if self._chance(0.3):
            columns = self._random.choices(
                [*columns, "clicks", "Spend"], k=self._pick([1, 12, 39])
            )
        header = self._csv_line(columns)
        lines = [header]
        for _ in range(self._pick([0, 20, 40])):
            values = {**{name: self._text(name) for name in columns}, **self._days()}
            lines.append(
                self._pick(lines)
                if self._chance(0.1)
                else self._csv_line([values[name] for name in columns])
            )
        metadata = {
            "file_id": file_id,
            "file_name": f"extract_{file_id % 10}.csv",
            "extracted_at": self._pick(BASE_TIMESTAMPS[:3]),
        }
        first_line_number = self._mostly([1], [2], 0.1)
        return [
            {**metadata, "line_number": n, "raw_line": line}
            for n, line in enumerate(lines, first_line_number)
        ]

    def _settings(self) -> dict:
        return {
            "processcategory": self._pick(CATEGORIES),
            "extractoverlap": self._pick([0, 1, 30, -1]),
            "source": self._pick(TABLES),
            "filecount": self._pick([1, 8]),
            "recsperfile": self._pick([None, 100]),
            "workflow": self._pick([None, "", "nightly"]),
            "etl_processor": self._pick([None, "sql"]),
            "table_name": self._pick([*TABLES, None]),
        }

    def _process(self, process_id: int) -> dict:
        return {
            "process_id": process_id,
            "processname": self._pick(PROCESS_NAMES) if process_id else "VacuumFull",
            "lastcompletiondttm": None if self._chance(0.2) else self._moment(),
            **self._settings(),
        }

    def _param(self) -> dict:
        return {
            "param_name": self._pick(["a", "B", "\uff5e", "🎬", "", None]),
            "context": self._pick(["dev", "", None]),
            "param_value": self._pick(NAMES),
        }

    def _release(self, release_id: int) -> dict:
        params = [
            None if self._chance(0.2) else self._param()
            for _ in range(self._random.randrange(4))
        ]
        return {
            "release_id": release_id,
            "released_at": self._pick(BASE_TIMESTAMPS[:2]),
            "processname": self._pick([*PROCESS_NAMES[:5], "new", "New"]),
            "params": None if self._chance(0.2) else params + params[:1],
            **self._settings(),
        }

    def _execution(self, load_id: int) -> dict:
        start = self._moment() - timedelta(
            days=self._random.randrange(45) if self._chance(0.6) else 0
        )
        if self._chance(0.03):
            start = datetime(2015, 2, 2, 22, 6, 59) + self._pick(OFFSETS)
        end = self._mostly(
            [start + self._pick(OFFSETS)],
            [None, None, datetime(2099, 1, 1, 0, 0, 1)],
            0.1,
        )
        return {
            "load_id": load_id,
            "process_id": self._random.randrange(26),
            "status": self._pick(STATUSES),
            "startdttm": start,
            "enddttm": end,
            "rowsprocessed": self._mostly(
                [0, 1, 9, 10, 11, -7, None], [2_000_000_000], 0.02
            ),
            "context": self._pick(["manual", None]),
            "batch_id": self._pick([None, *range(6)]),
        }

    def _load(self) -> dict:
        ids = {
            "load_id": self._random.randrange(-8, 40),
            "process_id": self._pick([1, 2, 3, 99]),
        }
        return {**ids, "load_dttm": self._moment()}

    def _transfer(self) -> dict:
        invalid_days = ["20230229", "2024031", "2024-03-10", "202403100"]
        day = self._mostly(["20240228", "20240229", "20240310"], invalid_days, 0.1)
        hour = self._mostly(
            ["00", "02", "03", "08", "23"],
            ["24", "7", "-1", " 2", "late", "", "1234567891"],
            0.2,
        )
        invalid_paths = [
            f"other/prod/feed/{day}/{hour}/f",
            f"exports/prod/feed/{day}",
            "",
            None,
        ]
        return {
            **self._load(),
            "processname": self._pick(
                [*PROCESS_NAMES[5:], "etl_extract_feed_etl_extract_feed_x", "ltd"]
            ),
            "context": self._pick(["sftp", "SFTP", ""]),
            "source": self._mostly(
                [f"exports/prod/feed/{day}/{hour}/f"], invalid_paths, 0.15
            ),
            "destination": self._pick(["staging/f", "staging", "a/b/c", "", None]),
            "filename": self._pick(FILES[:-3]).replace("control.txt", "part_01.txt.gz")
            + "part_01.txt.gz",
            "size_bytes": self._pick([None, -1, 0, 10, 5_000_000_000]),
            "rows_processed": self._pick([0, 1, 9, 10, -2_000_000_000]),
            "transfer_status": self._pick([*STATUSES, "", None]),
            "transfer_dtm": None if self._chance(0.1) else self._moment(),
            "duration_seconds": self._pick([None, 0, 5]),
            "batch_id": self._pick([None, 1]),
        }

    def _control_file(self) -> dict:
        filename = self._pick(FILES) + self._mostly(
            ["control.txt"], ["controlXtxt", "part_01.txt.gz"], 0.1
        )
        return {
            **self._load(),
            "extract_filename": filename,
            "extract_tbl": self._pick(["t", "T"]),
            "extract_ts": self._pick(BASE_TIMESTAMPS[:3]),
            "source_database": "db",
            "filename": "theirs.txt",
            "total_records": self._pick([-1, 0, 9, 10, 10, 2_000_000_000]),
            "data_profile": "{}",
            "data_profile_hash": self._pick(["aa", "AA"]),
        }

    def _loaded_file(self) -> dict:
        metadata = {
            "extract_filename": self._pick(FILES[:3]),
            "source": self._pick(["s", "S"]),
            "entity": self._pick(["e", ""]),
        }
        return {**self._load(), **metadata}

    def _tracked_load(self) -> dict:
        count_columns = (
            "noofprocessedrecs",
            "noofloadedrecs",
            "nooferrorrecs",
            "noofuniquekeys",
        )
        return {
            **self._loaded_file(),
            **{name: self._pick([None, 0, 1, 9]) for name in count_columns},
            "isbadfile": self._pick([None, True, False]),
            "badfilereason": self._pick([None, "", "too short"]),
        }

    def _load_error(self) -> dict:
        return {
            **self._loaded_file(),
            "linenumber": self._pick([1, 2]),
            "columnname": self._pick(["id", "ID"]),
            "rawfieldvalue": self._pick(NAMES),
            "errorcode": self._pick(["TYPE", None]),
        }
