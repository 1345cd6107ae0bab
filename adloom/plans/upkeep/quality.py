"""Data quality constraints for the warehouse, and column statistics for choosing a table layout."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import safe_divide
from adloom.functions.parsing import parse_count, parse_date, parse_money
from adloom.functions.sketches import (
    distinct_sketch,
    frequency_sketch,
    merge_frequency_sketches,
    frequent_items,
)
from adloom.operators.profiling import Constraint, RowConstraint, UniqueConstraint
from adloom.schemas import LABEL_TYPE, RECORD_KEY

GENDERS = ("female", "male", "unknown")

_MERGE_FAN_IN = 1000


class Relationship(NamedTuple):
    """A foreign key relationship: every child row should match a parent row on the join keys in ``on``."""

    parent_table: str
    child_table: str
    on: Sequence[str]


RELATIONSHIPS = (
    Relationship("etl_processes", "etl_executions", ["process_id"]),
    Relationship("etl_processes", "etl_params", ["processname"]),
    Relationship("etl_executions", "file_transfers", ["load_id"]),
    Relationship("report_requests", "insight_records", ["report_run_id"]),
    Relationship("load_tracker", "load_error_log", ["load_id", "extract_filename"]),
)


def build_record_constraints() -> list[Constraint]:
    """Return the data quality constraints that every stored ad record should satisfy."""
    start_date = parse_date(F.col("date_start"))
    end_date = parse_date(F.col("date_stop"))
    impressions = parse_count(F.col("impressions"))
    reach = parse_count(F.col("reach"))

    def is_invalid_or_negative(name: str, parsed_value: Column) -> Column:
        return F.col(name).isNotNull() & (parsed_value.isNull() | (parsed_value < 0))

    return [
        RowConstraint("ad_id_not_null", ["ad_id"], F.col("ad_id").isNull()),
        RowConstraint("date_start_valid", ["date_start"], start_date.isNull()),
        RowConstraint(
            "single_day", ["date_start", "date_stop"], start_date != end_date
        ),
        RowConstraint(
            "impressions_valid",
            ["impressions"],
            is_invalid_or_negative("impressions", impressions),
        ),
        RowConstraint(
            "spend_valid",
            ["spend"],
            is_invalid_or_negative("spend", parse_money(F.col("spend"))),
        ),
        RowConstraint(
            "reach_within_impressions", ["reach", "impressions"], reach > impressions
        ),
        RowConstraint(
            "ad_name_length", ["ad_name"], F.length("ad_name") > LABEL_TYPE.length
        ),
        RowConstraint(
            "gender_known",
            ["gender"],
            F.col("gender").isNull() | ~F.col("gender").isin(*GENDERS),
        ),
        UniqueConstraint("grain_unique", ["report_run_id", *RECORD_KEY]),
    ]


def estimate_column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count and the share of its most frequent value, in one pass.

    A good distribution key has high cardinality and a low ``top_share``. Only sketches are shuffled. Each
    input partition yields sketches for every column, so they are merged in two stages rather than by a single task.
    """

    def build_sketches(name: str) -> Column:
        column = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(column).alias("filled_rows"),
            distinct_sketch(column).alias("distinct"),
            frequency_sketch(column.cast("string")).alias("frequencies"),
        )

    stats_df = (
        df.withColumn("_merger", F.spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("_merger")
        .agg(F.array(*map(build_sketches, columns)).alias("columns"))
        .select(F.inline("columns"))
        .groupBy("column_name")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct"),
            frequent_items(merge_frequency_sketches(F.col("frequencies"))).alias(
                "frequent"
            ),
        )
    )
    column_names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    non_null_count = F.zeroifnull("filled_rows")
    distinct_count = F.least("distinct", non_null_count)
    top_count = F.get(F.filter("frequent", lambda entry: entry["item"].isNotNull()), 0)[
        "count"
    ]
    # If no frequency exceeds the sketch's error bound, none is far above the average, so assume a uniform distribution.
    top_share = F.coalesce(
        safe_divide(top_count, non_null_count), safe_divide(F.lit(1), distinct_count)
    )
    return column_names_df.join(stats_df, "column_name", "left").select(
        "column_name",
        non_null_count.alias("filled_rows"),
        distinct_count.alias("distinct_values"),
        top_share.alias("top_share"),
    )
