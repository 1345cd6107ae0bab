"""Skew-resistant running aggregates over ordered groups of any size.

A window function sorts each group in a single task, which fails once a group holds a third or
more of a large table. This module range-partitions rows by group and sort keys into partitions
of roughly equal size, then applies the window within each one. Only a partition's first and last
groups can span a boundary, so at most two rows per partition are needed to carry totals forward.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.workspace import materialize

_GROUP = "_group"
_SLICE = "_slice"
_POSITION = "_position"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` that ignores nulls."""

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a cumulative sum aggregate that starts at zero."""
    return RunningAggregate(
        value,
        F.sum,
        F.sum,
        lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later),
    )


def running_count() -> RunningAggregate:
    """Return a cumulative row count aggregate."""
    return running_sum(F.lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Return a cumulative minimum aggregate."""
    return RunningAggregate(value, F.min, F.min, F.least)


def running_last(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value. For a struct, this is the previous row's value."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda column: F.max_by(column, F.when(column.isNotNull(), F.col(_POSITION))),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the group's preceding rows and excluding the current row.

    ``order`` must be unique within a group. If ``keys`` is empty, the whole table is one group.
    """
    if not keys:
        return with_running_aggregates(
            rows.withColumn("_all", F.lit(0)), ["_all"], order, **aggregates
        ).drop("_all")
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    ).withColumn(_GROUP, F.struct(*keys))

    num_partitions = len(partitioned.inputFiles())
    carryover = _compute_partition_carryover(partitioned, aggregates)
    if num_partitions == 1:
        # A single partition has no carryover. The optimizer prunes the empty join and the scans that feed it.
        carryover = carryover.limit(0)

    window = (
        Window.partitionBy(_SLICE, *keys)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_columns = [
        agg.combine(
            F.col(f"_carried_{name}"), agg.over_window(agg.value).over(window)
        ).alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        partitioned.join(F.broadcast(carryover), [_SLICE, _GROUP], "left")
        .repartitionById(num_partitions, _SLICE)
        .select(*rows.columns, *running_columns)
    )


def _compute_partition_carryover(
    partitioned: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate over preceding partitions for the first and last group of each partition."""
    boundary_groups = (
        partitioned.groupBy(_SLICE)
        .agg(
            F.array(F.min_by(_GROUP, _POSITION), F.max_by(_GROUP, _POSITION)).alias(
                "groups"
            )
        )
        .select(_SLICE, F.explode("groups").alias(_GROUP))
    )
    partition_totals = (
        partitioned.join(F.broadcast(boundary_groups), [_SLICE, _GROUP], "left_semi")
        .groupBy(_SLICE, _GROUP)
        .agg(
            *[agg.over_slice(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partition_totals.select(
        _SLICE,
        _GROUP,
        *[
            agg.over_window(F.col(name)).over(window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ],
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a one-based row number within each group."""
    return with_running_aggregates(
        rows, keys, order, **{name: running_count()}
    ).withColumn(name, F.col(name) + 1)
