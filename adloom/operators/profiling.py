"""Data profiling: column statistics, checksums, table sizes, constraints and referential integrity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from adloom.functions.columns import column_named, first_match
from adloom.functions.hashing import content_hash
from adloom.functions.numbers import sum_or_zero, safe_int_divide
from adloom.operators.reshape import split_leaves_and_overflow, union_extracts

_MEBIBYTE = 1 << 20


def control_profile(
    rows: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one control record per group with its row count, column profiles and an order-independent hash."""

    def profile_column(name: str) -> Column:
        column = column_named(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.min(column).cast("string").alias("min_value"),
            F.max(column).cast("string").alias("max_value"),
        )

    return rows.groupBy(*group_by).agg(
        F.count("*").alias("total_records"),
        F.array(*map(profile_column, columns)).alias("data_profile"),
        content_hash([column_named(name) for name in columns]).alias(
            "data_profile_hash"
        ),
    )


def leaf_profile(rows: DataFrame, sep: str = "_") -> DataFrame:
    """Return the non-null count, minimum and maximum of each column that ``flatten_nested`` would produce.

    Spark sorts all rows in a task to compute a grouped string minimum, but a global aggregation needs
    no sort, so leaves are profiled as separate columns. Each column adds a per-row cost even when null,
    so elements beyond an array's typical length are unpivoted and grouped by name instead.
    """
    leaves, long_arrays = split_leaves_and_overflow(rows, sep)
    overflow = [
        F.when(F.array_size(column) > length, column).alias(name)
        for name, column, length in long_arrays
    ]
    typical_length = first_match(
        (F.col("step_0") == name, length) for name, _, length in long_arrays
    )
    overflow_profiles = [
        unpivoted.filter(F.col("step_1") >= typical_length)
        .groupBy(F.concat_ws(sep, *unpivoted.columns[:-1]).alias("column_name"))
        .agg(*_leaf_aggregates("value"))
        for unpivoted in _unpivot_leaves(
            rows.select(F.struct(*overflow).alias("value"))
        )
    ]
    return union_extracts(_profile_columns(rows, leaves), *overflow_profiles)


def _leaf_aggregates(column: str) -> list[Column]:
    return [
        F.count(column).alias("filled_rows"),
        F.min(column).cast("string").alias("min_value"),
        F.max(column).cast("string").alias("max_value"),
    ]


def _profile_columns(
    rows: DataFrame, leaves: Sequence[tuple[str, Column]]
) -> DataFrame:
    """Return one profile row per leaf, using a single pass in which each task holds only three values per leaf."""
    flattened = rows.select(
        *[column.alias(f"leaf_{i}") for i, (_, column) in enumerate(leaves)]
    )
    profiles = [
        F.struct(F.lit(name), *_leaf_aggregates(f"leaf_{i}"))
        for i, (name, _) in enumerate(leaves)
    ]
    schema = "array<struct<column_name: string, filled_rows: bigint, min_value: string, max_value: string>>"
    return flattened.agg(F.array(*profiles).cast(schema).alias("profiles")).select(
        F.inline("profiles")
    )


def _unpivot_leaves(nodes: DataFrame) -> Iterator[DataFrame]:
    """Unpivot the last column, ``value``, adding a path column per level. Same-typed fields share a DataFrame."""
    *path, _ = nodes.columns
    step = f"step_{len(path)}"
    data_type = nodes.schema["value"].dataType
    if isinstance(data_type, ArrayType):
        yield from _unpivot_leaves(
            nodes.select(*path, F.posexplode("value").alias(step, "value"))
        )
    elif isinstance(data_type, StructType):
        fields_by_type = defaultdict(list)
        for field in data_type:
            fields_by_type[field.dataType] += [
                F.lit(field.name),
                F.col("value")[field.name],
            ]
        for pairs in fields_by_type.values():
            yield from _unpivot_leaves(
                nodes.select(
                    *path, F.stack(F.lit(len(pairs) // 2), *pairs).alias(step, "value")
                )
            )
    else:
        yield nodes


def table_fingerprint(rows: DataFrame) -> Row:
    """Return a table's row count and content hash, for reconciling it against a copy."""
    checksum = content_hash([column_named(name) for name in sorted(rows.columns)])
    return rows.agg(F.count("*").alias("rows"), checksum.alias("checksum")).first()


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each data file's ``path``, ``modificationTime`` and ``length`` without reading its content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .drop("content")
    )


def table_stats(
    spark: SparkSession, table_paths: Mapping[str, str], stats_date: date
) -> DataFrame:
    """Return the exact row count and storage size of each Parquet table in a name-to-path mapping.

    Counts come from Parquet footers and sizes from the file listing, so no column data is read.
    """
    stats_dfs = []
    for name, path in table_paths.items():
        table_name = F.lit(name).alias("tablename")
        rows = spark.read.schema("_no_column boolean").parquet(path)
        stats_dfs.append(rows.select(table_name, F.count("*").alias("rows")))
        stats_dfs.append(list_data_files(spark, path).select(table_name, "length"))
    size_bytes = sum_or_zero("length")
    return (
        union_extracts(*stats_dfs)
        .groupBy("tablename", F.lit(stats_date).alias("statsdate"))
        .agg(
            sum_or_zero("rows").alias("tablerowcount"),
            size_bytes.alias("size_bytes"),
            safe_int_divide(size_bytes + (_MEBIBYTE - 1), _MEBIBYTE).alias(
                "tablesize_mb"
            ),
        )
    )


def relationship_stats(
    child: DataFrame, parent: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return one row with counts of parents, children, orphans, childless parents and children per parent.

    The tables are aggregated by key rather than joined, so duplicate keys cause no fan-out. Keys
    containing a null never match. The maximum and mean only include parents that have children.
    """
    combined = parent.select(*join_keys, F.lit(True).alias("_is_parent")).unionByName(
        child.select(*join_keys, F.lit(False).alias("_is_parent"))
    )
    has_null_key = F.array_contains(
        F.array(*[F.col(key).isNull() for key in join_keys]), True
    )
    key_counts = combined.groupBy(*join_keys, has_null_key & F.col("_is_parent")).agg(
        F.count_if("_is_parent").alias("parents"),
        F.count_if(~F.col("_is_parent")).alias("children"),
    )
    parents = F.col("parents")
    children = F.col("children")
    is_matched = (parents > 0) & (children > 0)
    pair_count = F.sum(parents.cast("decimal(19,0)") * children)
    matched_parents = F.sum(F.when(is_matched, parents))
    mean_in_tenths = safe_int_divide(
        20 * pair_count + matched_parents, 2 * matched_parents
    )
    return key_counts.agg(
        sum_or_zero(parents).alias("cnt_parent"),
        sum_or_zero(children).alias("cnt_child"),
        sum_or_zero(F.when(parents == 0, children)).alias("cnt_orphaned_child"),
        sum_or_zero(F.when(children == 0, parents)).alias("cnt_childless_parent"),
        F.max(F.when(is_matched, children)).alias("max_children_per_parent"),
        (mean_in_tenths.cast("decimal(19,0)") / 10)
        .cast("decimal(11,1)")
        .alias("avg_children_per_parent"),
    )


@dataclass(frozen=True)
class RowConstraint:
    """A row-level constraint, violated when ``violated_when`` is true. A null result is not a violation."""

    name: str
    columns: Sequence[str]
    violated_when: Column | str


@dataclass(frozen=True)
class UniqueConstraint:
    """A uniqueness constraint on ``columns``, treating nulls as equal. Every row in a duplicate group violates it."""

    name: str
    columns: Sequence[str]


Constraint = RowConstraint | UniqueConstraint


def run_quality_checks(rows: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Return each constraint's violation count and status: ``P`` (passed) or ``F`` (failed).

    All row constraints are evaluated in a single pass. Each unique constraint needs its own aggregation.
    """

    def build_result(constraint: Constraint, violation_count: Column) -> Column:
        return F.struct(
            F.lit(constraint.name).alias("constraint_name"),
            F.lit(", ".join(constraint.columns)).alias("column_name"),
            violation_count.alias("cnt_rowsaffected"),
        )

    def count_violations(rule: RowConstraint) -> Column:
        return F.count_if(
            F.expr(rule.violated_when)
            if isinstance(rule.violated_when, str)
            else rule.violated_when
        )

    if not constraints:
        raise ValueError("there are no constraints to check")
    checks = []
    if row_rules := [rule for rule in constraints if isinstance(rule, RowConstraint)]:
        checks.append(
            rows.agg(
                F.array(
                    *[build_result(r, count_violations(r)) for r in row_rules]
                ).alias("results")
            )
        )
    for rule in constraints:
        if isinstance(rule, UniqueConstraint):
            duplicates = (
                rows.groupBy(*rule.columns)
                .agg(F.count("*").alias("_rows"))
                .filter(F.col("_rows") > 1)
            )
            checks.append(
                duplicates.agg(
                    F.array(build_result(rule, sum_or_zero("_rows"))).alias("results")
                )
            )
    results = union_extracts(*checks).select(F.inline("results"))
    return results.withColumn(
        "status", F.when(F.col("cnt_rowsaffected") == 0, "P").otherwise("F")
    )
