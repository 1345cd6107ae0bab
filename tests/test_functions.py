"""Tests for column expressions against manually computed expected values."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import Decimal
from math import isqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from adloom.functions.actions import action_map, first_value, get_action_value
from adloom.functions.csv_text import split_csv
from adloom.functions.hashing import content_hash, row_hash
from adloom.functions.numbers import rounded_stddev, safe_int_divide
from adloom.functions.parsing import (
    parse_as,
    parse_compact_date,
    parse_count,
    parse_date,
    parse_money,
)
from adloom.functions.times import format_to_seconds, seconds_between, to_local
from adloom.schemas import ACTION_LIST_TYPE, LABEL_TYPE
from tests.support import create_df


def evaluate(spark, column_fn, data_type: str, values) -> list:
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


@pytest.mark.parametrize(
    ("parse", "valid", "invalid"),
    [
        (
            parse_count,
            {"0": 0, "007": 7, "-3": -3, "9" * 18: 10**18 - 1},
            ["", "2.0", " 1", "1\n", "+1", "1e3", "٣", "-", "0" * 19],
        ),
        (
            parse_money,
            {
                "1": Decimal(1),
                "0.005": Decimal("0.01"),
                "-0.005": Decimal("-0.01"),
                "0.004" + "9" * 60: Decimal(0),
            },
            ["", "1.", ".5", "1,5", "NaN", "1e2", "9" * 16 + ".995", "9" * 50],
        ),
        (
            parse_date,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
            [
                "",
                "2023-02-29",
                "2024-3-1",
                "2024-03",
                "2024-03-01 ",
                "2024-03-01T00:00",
                "0000-01-01",
            ],
        ),
        (
            parse_compact_date,
            {"20240229": date(2024, 2, 29)},
            ["20230229", "2024031", "202403100", "2024-3-1"],
        ),
        (
            lambda text: parse_as(text, LABEL_TYPE),
            {"🎬" * 50: "🎬" * 50, " a ": " a "},
            ["x" * 51, "x" * 50 + " "],
        ),
    ],
    ids=["count", "money", "date", "compact date", "label"],
)
def test_parsers_enforce_strict_formats(spark, parse, valid, invalid):
    assert evaluate(spark, parse, "string", [*valid, *invalid, None]) == [
        *valid.values(),
        *[None] * (len(invalid) + 1),
    ]


def test_extracts_values_from_action_lists(spark):
    action_lists = [
        None,
        [],
        [None, ("like", "2")],
        [("Like", "1"), ("like", "2"), (None, "3"), ("like", None)],
    ]
    data_type = ACTION_LIST_TYPE.simpleString()
    assert evaluate(spark, first_value, data_type, action_lists) == [
        None,
        None,
        None,
        "1",
    ]
    assert evaluate(
        spark,
        lambda actions: get_action_value(actions, "like"),
        data_type,
        action_lists,
    ) == [None, None, "2", None]
    assert evaluate(spark, action_map, data_type, action_lists) == [
        None,
        {},
        {"like": "2"},
        {"Like": "1", "like": None},
    ]


def test_split_csv_round_trips_csv_writer_output(spark):
    rng = Random(0)
    records = [
        ["".join(rng.choices('a,"\\\n\r é', k=rng.randrange(4))) for _ in range(4)]
        for _ in range(500)
    ]
    records.append(['"x",' * 100_000, ""])

    def to_csv_line(record: list[str]) -> str:
        csv.writer(buffer := io.StringIO()).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert evaluate(spark, split_csv, "string", map(to_csv_line, records)) == records


def test_split_csv_rejects_malformed_quotes_and_unquoted_line_breaks(spark):
    # These synthetic lines are intentionally malformed.
    lines = ['a"b', '"a"b', '"open', ' "a"', 'a,"b""', "a\nb", "a\r", '"a"\n']
    assert evaluate(spark, split_csv, "string", lines) == [None] * len(lines)


def test_time_functions_ignore_session_timezone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 999_999)
    rows = [
        (dst_gap_timestamp, datetime(2024, 3, 10, 3, 30, 1)),
        (
            datetime(1969, 12, 31, 23, 59, 59, 900_000),
            datetime(1970, 1, 1, 0, 0, 0, 100_000),
        ),
    ]
    durations_df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", rows).select(
        seconds_between(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in durations_df.collect()] == [3601, 1]
    assert evaluate(spark, format_to_seconds, "timestamp_ntz", [dst_gap_timestamp]) == [
        "2024-03-10 02:30:00"
    ]

    dst_boundary_timestamps = [datetime(2024, 3, 10, 9, 59), datetime(2024, 3, 10, 10)]
    local_timestamps = evaluate(
        spark,
        lambda ts: to_local(ts, "US/Pacific"),
        "timestamp_ntz",
        dst_boundary_timestamps,
    )
    assert local_timestamps == [datetime(2024, 3, 10, 1, 59), datetime(2024, 3, 10, 3)]


def test_safe_int_divide_truncates_toward_zero(spark):
    assert evaluate(
        spark, lambda x: safe_int_divide(F.lit(-7), x), "long", [2, -2, 0, None]
    ) == [-3, 3, None, None]


def test_rounded_stddev_rounds_half_up_without_precision_loss(spark):
    rng = Random(0)
    samples = [[0, 1], [5], [10**14, 10**14 + 3], [0, 10**15 + 1]]
    samples += [[rng.randrange(10**12) for _ in range(11)] for _ in range(50)]
    sample_stats = [
        (len(sample), sum(sample), sum(x * x for x in sample)) for sample in samples
    ]
    df = create_df(spark, "n long, total long, squares decimal(38,0)", sample_stats)
    actual = [
        row[0] for row in df.select(rounded_stddev(*map(F.col, df.columns))).collect()
    ]
    assert actual == [
        (isqrt(4 * (n * sum_squares - total**2)) + n) // (2 * n)
        for n, total, sum_squares in sample_stats
    ]


def test_row_hash_is_unique_per_distinct_row(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        ('a","1":"b', None),
        ("a", "b"),
    ]
    hashes = [
        row[0]
        for row in create_df(spark, "x string, y string", rows + rows)
        .select(row_hash(["x", "y"]))
        .collect()
    ]
    assert len(set(hashes)) == len(rows)
    assert max(map(len, hashes)) <= 50


def test_content_hash_depends_only_on_row_multiset(spark):
    row_a, row_b = ("a", None), ("b", "c")
    groups = [
        [row_a, row_b],
        [row_b, row_a],
        [row_a, row_b, row_b],
        [row_a, row_b, row_b, row_b],
        [row_a, row_a, row_b],
    ]
    groups += [[("a", ""), row_b], [(None, "a"), row_b], [("a", "c"), ("b", None)]]
    df = create_df(
        spark,
        "g int, x string, y string",
        [(group_id, *row) for group_id, group in enumerate(groups) for row in group],
    )
    hashes = dict(df.groupBy("g").agg(content_hash([F.col("x"), F.col("y")])).collect())
    assert hashes[0] == hashes[1]
    assert len(set(hashes.values())) == len(groups) - 1
