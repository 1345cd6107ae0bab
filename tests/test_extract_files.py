"""Tests for writing and reading CSV extracts and publishing them to the staging store."""

from __future__ import annotations

import csv
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from adloom.sinks import staging
from adloom.sinks.csv_extract import write_csv_extract, read_extract
from adloom.sources import extract_lines
from tests.support import (
    multiset,
    create_df,
    collect_row_multiset,
    list_visible_entries,
)


def test_extract_round_trips_special_characters_with_spark_and_csv_readers(
    spark, tmp_path
):
    rng = Random(0)
    alphabet = [
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "\ufeff",
        "\x00",
        "\u2028",
        "🎬",
    ]
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3))
        for _ in range(3000)
    ]
    path = write_csv_extract(
        create_df(spark, "a string, b string, c string", rows), str(tmp_path), "texts"
    )

    assert collect_row_multiset(
        read_extract(spark, path, "abc").fillna("")
    ) == multiset(*rows)
    parsed_rows = Counter()
    for file in Path(path).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as stream:
            header, *records = csv.reader(stream, strict=True)
        assert header == ["a", "b", "c"]
        parsed_rows.update(map(tuple, records))
    assert parsed_rows == multiset(*rows)


def test_empty_extract_includes_header(spark, tmp_path):
    path = write_csv_extract(
        create_df(spark, "a string, b string", []), str(tmp_path), "nothing"
    )
    assert [file.read_text() for file in Path(path).glob("*.csv")] == ["a,b\n"]


def test_failed_write_preserves_existing_extract(spark, tmp_path):
    path = write_csv_extract(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(PySparkException):
        write_csv_extract(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
            str(tmp_path),
            "numbers",
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["numbers"]
    assert read_extract(spark, path, ["id"]).count() == 3


@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_parses_staged_fields_by_header_name(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(extract_lines, "MAX_BROADCAST_LAYOUT_BYTES", broadcast_limit)
    # The malformed header and lines are synthetic test data.
    files = [
        ["a,b", "1,2", "a,b", "too,many,fields"],
        ['"b",extra,a,b', "4,x,3,5"],
        ["b", "6"],
        ['a,"b', "7,8"],
    ]
    lines = [
        (file_id, line_number, line)
        for file_id, file_lines in enumerate(files)
        for line_number, line in enumerate(file_lines, 1)
    ]
    parsed_df = extract_lines.parse_fields_by_header(
        create_df(spark, "file_id long, line_number int, raw_line string", lines), "ab"
    )
    assert collect_row_multiset(parsed_df, "a", "b") == multiset(
        ("1", "2"), ("3", "4"), (None, "6")
    )


def test_rejects_path_traversal_in_extract_name(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot name"):
        write_csv_extract(spark.range(1), str(tmp_path), "../elsewhere")


@pytest.fixture
def two_extracts(spark):
    return create_df(
        spark,
        "day string, text string",
        [("mon", "two\nlines"), ("mon", "x"), ("tue", "x")],
    )


def test_publish_to_staging_is_idempotent(spark, tmp_path, two_extracts):
    for _ in range(2):
        manifest_df = staging.publish_to_staging(
            two_extracts, str(tmp_path), F.col("day"), longest=F.max(F.length("text"))
        )
    assert collect_row_multiset(
        manifest_df, "extract_name", "rows_processed", "longest"
    ) == multiset(("mon", 2, 9), ("tue", 1, 1))
    assert list_visible_entries(tmp_path) == ["mon", "tue"]
    for entry in manifest_df.collect():
        file_sizes = [
            file.stat().st_size for file in Path(entry.destination).glob("*.csv")
        ]
        assert (entry.file_count, entry.size_bytes) == (
            len(file_sizes),
            sum(file_sizes),
        )
        assert (
            read_extract(spark, entry.destination, ["day", "text"]).count()
            == entry.rows_processed
        )


def test_encryption_is_configured_only_for_supported_filesystems():
    assert (
        staging.get_encryption_settings("s3a://bucket/staging")[
            "fs.s3a.encryption.algorithm"
        ]
        == "AES256"
    )
    assert (
        staging.get_encryption_settings("s3a://bucket/staging", "alias/ads")[
            "fs.s3a.encryption.key"
        ]
        == "alias/ads"
    )
    assert staging.get_encryption_settings("hdfs://cluster/staging") == {}
