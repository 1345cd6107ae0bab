"""Parsers for staged CSV extracts, stored as one row per CSV record with the header on line 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.csv_text import split_csv
from adloom.functions.numbers import sum_or_zero
from adloom.functions.parsing import empty_to_null
from adloom.operators.reshape import evaluate_once
from adloom.schemas import EXTRACT_COLUMNS
from adloom.workspace import materialize

HEADER_LINE = 1
MAX_BROADCAST_LAYOUT_BYTES = 32 << 20


def parse_fields_by_position(
    lines_df: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS
) -> DataFrame:
    """Parse each data line into ``columns`` by position, ignoring the header. Empty fields become null.

    ``malformed`` flags lines that are invalid CSV or have the wrong number of fields.
    """
    records_df = lines_df.filter(F.col("line_number") != HEADER_LINE)
    fields = F.col("_fields")
    return evaluate_once(records_df, "_fields", split_csv(F.col("raw_line"))).select(
        *lines_df.columns,
        (~F.array_size(fields).eqNullSafe(len(columns))).alias("malformed"),
        *[
            empty_to_null(F.get(fields, position)).alias(name)
            for position, name in enumerate(columns)
        ],
    )


def parse_fields_by_header(
    lines_df: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS
) -> DataFrame:
    """Align files with different headers to one schema by matching columns by name.

    Missing columns become null and extra columns are dropped. A line is skipped if it repeats
    the header, is malformed or has a different field count from the header.

    Many files share a few distinct headers, so each line is joined to its file's header hash and then to
    that header's layout. This keeps both lookup tables small, usually enough to avoid shuffling the lines.
    """
    is_header = F.col("line_number") == HEADER_LINE
    fields = F.col("_fields")
    header_hash = F.unhex(F.sha2("raw_line", 256)).alias("_digest")
    headers_df = materialize(
        lines_df.filter(is_header).select(
            "file_id", header_hash, F.col("raw_line").alias("_header")
        )
    )
    positions = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position(fields, name).cast("int") - 1,
    )
    layouts_df = materialize(
        evaluate_once(
            headers_df.drop("file_id").distinct(),
            "_fields",
            split_csv(F.col("_header")),
        ).select(
            "_digest",
            "_header",
            F.array_size(fields).alias("_width"),
            positions.alias("_at"),
        )
    )
    records_df = lines_df.filter(~is_header)
    files_df = headers_df.drop("_header")
    if (
        layouts_df.agg(
            sum_or_zero(F.octet_length("_header") + 8 * len(columns))
        ).first()[0]
        <= MAX_BROADCAST_LAYOUT_BYTES
    ):
        records_df = records_df.join(files_df, "file_id").join(
            F.broadcast(layouts_df), "_digest"
        )
    else:
        records_df = records_df.join(files_df.join(layouts_df, "_digest"), "file_id")
    return (
        evaluate_once(records_df, "_fields", split_csv(F.col("raw_line")))
        .filter(
            (F.col("raw_line") != F.col("_header"))
            & (F.array_size(fields) == F.col("_width"))
        )
        .select(
            "file_id",
            "line_number",
            *[
                empty_to_null(F.get(fields, F.col("_at")[i])).alias(name)
                for i, name in enumerate(columns)
            ],
        )
    )
