"""Parsers for raw ads API responses.

A fetch is one HTTP response. It is *usable* if its status is 200 and its body is a single valid JSON
object with a ``data`` array: ``{"data": [record, ...], "paging": {"cursors": {"after": "..."}}}``.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from adloom.operators.reshape import evaluate_once
from adloom.schemas import RECORD_SCHEMA
from adloom.sources.tables import TABLE_SCHEMAS

# For jobs that only count records: the parser skips their fields without deserializing them.
EMPTY_RECORD_SCHEMA = StructType()

_CORRUPT_RECORD_COLUMN = "damaged"
# The last field of the envelope that wraps a body. Its name is random, so a body cannot spoof the envelope's end.
_SENTINEL_FIELD = f"whole_{uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_PAGING_SCHEMA = StructType().add("cursors", StructType().add("after", StringType()))
_LANDING_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}


def decode_pages(
    fetches_df: DataFrame, record_type: DataType = RECORD_SCHEMA
) -> DataFrame:
    """Add ``usable``, ``data``, ``next_cursor`` and ``stops`` to every fetch.

    Pagination stops when a page has no next cursor or repeats the request cursor. The last three
    columns are null for an unusable fetch, so a truncated body never yields partial data.

    Most bodies are parsed only once. A body that does not match the schema is reparsed with raw string
    fields to distinguish malformed JSON from a valid page containing a nonconforming record.
    """
    # Spark stops parsing after the first JSON value. Wrap the body in an envelope to detect trailing content.
    prefix = F.lit('{"pages":[')
    suffix = F.lit(f'],"{_SENTINEL_FIELD}":true}}')
    envelope_json = F.when(
        F.col("http_status") == 200, F.concat(prefix, "body", suffix)
    )
    parsed_df = evaluate_once(
        fetches_df,
        "_typed",
        _parse_envelope(envelope_json, record_type, _PAGING_SCHEMA),
    )
    parsed_df = evaluate_once(
        parsed_df,
        "_raw",
        _parse_envelope(
            F.col("_typed")[_CORRUPT_RECORD_COLUMN], StringType(), StringType()
        ),
    )

    (is_typed_valid, typed_page), (is_raw_valid, raw_page) = _extract_single_page(
        F.col("_typed")
    ), _extract_single_page(F.col("_raw"))
    fallback_records = F.transform(
        raw_page["data"],
        lambda text: F.when(text.startswith("{"), F.from_json(text, record_type)),
    )
    cursor = F.when(is_typed_valid, typed_page["paging"]["cursors"]["after"]).when(
        is_raw_valid, F.get_json_object(raw_page["paging"], "$.cursors.after")
    )
    is_usable = is_typed_valid | is_raw_valid
    return parsed_df.select(
        *fetches_df.columns,
        is_usable.alias("usable"),
        F.when(is_typed_valid, typed_page["data"])
        .when(is_raw_valid, fallback_records)
        .alias("data"),
        cursor.alias("next_cursor"),
        F.when(is_usable, cursor.isNull() | (cursor == F.col("after_cursor"))).alias(
            "stops"
        ),
    )


def _parse_envelope(
    envelope_json: Column, record_type: DataType, paging_type: DataType
) -> Column:
    page_schema = (
        StructType().add("data", ArrayType(record_type)).add("paging", paging_type)
    )
    envelope_schema = (
        StructType()
        .add("pages", ArrayType(page_schema))
        .add(_SENTINEL_FIELD, BooleanType())
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    return F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)


def _extract_single_page(envelope: Column) -> tuple[Column, Column]:
    """Return whether the envelope contains exactly one valid page, along with that page."""
    page = F.get(envelope["pages"], 0)
    is_valid = (
        envelope[_CORRUPT_RECORD_COLUMN].isNull()
        & envelope[_SENTINEL_FIELD]
        & (F.array_size(envelope["pages"]) == 1)
    )
    return (is_valid & page["data"].isNotNull()).eqNullSafe(True), page


def extract_page_metadata(fetches_df: DataFrame) -> DataFrame:
    """Replace each fetch's body with ``usable``, a ``records`` count, ``next_cursor`` and ``stops``."""
    return (
        decode_pages(fetches_df, EMPTY_RECORD_SCHEMA)
        .withColumn("records", F.array_size("data"))
        .drop("body", "data")
    )


def explode_page_records(pages_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode decoded pages into one row per record, with ``keep_columns``, a zero-based ``position`` and its fields."""
    return pages_df.select(
        *keep_columns, F.posexplode("data").alias("position", "record")
    ).select(*keep_columns, "position", "record.*")


def unusable_fetches(pages_df: DataFrame) -> DataFrame:
    """Return the decoded fetches that are unusable, with their bodies and the failure reason."""
    reason = (
        F.when(
            F.col("http_status") != 200, F.concat(F.lit("HTTP status "), "http_status")
        )
        .when(F.col("body").isNull(), "no body")
        .otherwise("the body is not valid JSON with a data array")
    )
    return (
        pages_df.filter(~F.col("usable"))
        .drop("usable", "data", "next_cursor", "stops")
        .withColumn("reason", reason)
    )


def land_fetches(fetches_df: DataFrame, path: str, compression: str = "none") -> None:
    """Write fetches to a new directory as JSON Lines. Bodies remain strings, so malformed ones are preserved as is."""
    fetches_df.write.options(compression=compression, **_LANDING_JSON_OPTIONS).json(
        path
    )


def read_landed_fetches(spark: SparkSession, path: str) -> DataFrame:
    """Read fetches from a landing directory. Fail fast on a corrupt line rather than treat it as a fetch."""
    return (
        spark.read.schema(TABLE_SCHEMAS["report_pages"])
        .options(mode="FAILFAST", **_LANDING_JSON_OPTIONS)
        .json(path)
    )


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records from all usable fetches in a landing directory, with lineage columns."""
    return explode_page_records(
        decode_pages(read_landed_fetches(spark, path)),
        ["fetch_id", "report_run_id", "page_number"],
    )
