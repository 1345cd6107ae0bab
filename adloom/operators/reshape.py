"""Reshape DataFrames without shuffling rows: flatten, pivot arrays, conform schemas and union."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from adloom.functions.actions import (
    action_map,
    distinct_action_types,
    first_value,
    get_action_value,
)
from adloom.functions.columns import column_named
from adloom.schemas import FIRST_VALUE_SUFFIX

_Path = tuple[str | int, ...]
# Each index within an array's typical length becomes a column, and very wide plans are slow to compile.
_MAX_TYPICAL_ARRAY_LENGTH = 32


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and projections reuse it without recomputing it.

    Predicate pushdown inlines a regular column's expression into every filter.
    The optimizer cannot inline the output of a generator such as ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def flatten_nested(
    df: DataFrame,
    sep: str = "_",
    max_items: int | None = None,
    drop_prefixes: Sequence[str] = (),
    drop_regex: str | None = None,
) -> DataFrame:
    """Flatten to one column per leaf, named by its path and zero-based indexes, as in ``clicks_0_value``.

    Each array is expanded to its maximum length in the data, which takes one aggregation per nesting
    level. ``max_items`` sets a fixed length and skips that pass. ``drop_prefixes`` and ``drop_regex`` work
    like :func:`drop_matching_columns`, but an array fully excluded by a prefix is never expanded.
    """

    def should_keep(path: _Path, _column: Column, data_type: DataType) -> bool:
        name = sep.join(map(str, path))
        if isinstance(data_type, ArrayType):
            return not _matches_column_name(name + sep, drop_prefixes, None)
        return not _matches_column_name(name, drop_prefixes, drop_regex)

    pending = [
        ((field.name,), column_named(field.name), field.dataType) for field in df.schema
    ]
    while True:
        leaves = [
            leaf
            for node in pending
            for leaf in _flatten_structs(*node)
            if should_keep(*leaf)
        ]
        arrays = [
            column
            for _, column, data_type in leaves
            if isinstance(data_type, ArrayType)
        ]
        if not arrays:
            break
        lengths = iter(
            _get_max_array_lengths(df, arrays)
            if max_items is None
            else [max_items] * len(arrays)
        )
        pending = []
        for path, column, data_type in leaves:
            if isinstance(data_type, ArrayType):
                pending += [
                    ((*path, i), F.get(column, i), data_type.elementType)
                    for i in range(next(lengths))
                ]
            else:
                pending.append((path, column, data_type))

    columns = {sep.join(map(str, path)): column for path, column, _ in leaves}
    if len(columns) < len(leaves):
        raise ValueError(
            f"two paths flatten to the same name with the separator {sep!r}"
        )
    return df.select(*[column.alias(name) for name, column in columns.items()])


def split_leaves_and_overflow(
    df: DataFrame, sep: str = "_"
) -> tuple[list[tuple[str, Column]], list[tuple[str, Column, int]]]:
    """Return the leaves within each array's typical length, and the arrays that exceed that length in any row.

    Leaves are ``(name, column)`` and arrays are ``(name, column, typical_length)``, named as in :func:`flatten_nested`.
    """
    leaves, long_arrays = [], []
    pending = [
        ((field.name,), column_named(field.name), field.dataType) for field in df.schema
    ]
    while True:
        nodes = [child for node in pending for child in _flatten_structs(*node)]
        leaves += [
            (sep.join(path), column)
            for path, column, dtype in nodes
            if not isinstance(dtype, ArrayType)
        ]
        arrays = [
            (path, column, dtype)
            for path, column, dtype in nodes
            if isinstance(dtype, ArrayType)
        ]
        if not arrays:
            return leaves, long_arrays
        pending, lengths = (
            [],
            df.agg(
                *[_typical_and_max_length(column) for _, column, _ in arrays]
            ).first(),
        )
        for (path, column, dtype), (typical_length, max_length) in zip(
            arrays, lengths, strict=True
        ):
            pending += [
                ((*path, str(i)), F.get(column, i), dtype.elementType)
                for i in range(typical_length)
            ]
            if max_length > typical_length:
                long_arrays.append((sep.join(path), column, typical_length))


def _typical_and_max_length(array_column: Column) -> Column:
    """Return an array's typical and maximum lengths. Typical is twice the mean (covers half the rows), capped."""
    length = F.zeroifnull(F.array_size(array_column))
    max_length = F.zeroifnull(F.max(length))
    return F.struct(
        F.least(
            F.ceil(2 * F.avg(length)), max_length, F.lit(_MAX_TYPICAL_ARRAY_LENGTH)
        ),
        max_length,
    )


def _flatten_structs(
    path: _Path, column: Column, data_type: DataType
) -> Iterator[tuple[_Path, Column, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _flatten_structs(
                (*path, field.name), column[field.name], field.dataType
            )
    else:
        yield path, column, data_type


def _get_max_array_lengths(df: DataFrame, arrays: Sequence[Column]) -> list[int]:
    return [
        length or 0
        for length in df.agg(
            *[F.max(F.array_size(column)) for column in arrays]
        ).first()
    ]


def drop_matching_columns(
    df: DataFrame, prefixes: Sequence[str] = (), regex: str | None = None
) -> DataFrame:
    """Drop the columns whose name starts with one of ``prefixes`` or contains a match of ``regex``."""
    return df.drop(
        *[name for name in df.columns if _matches_column_name(name, prefixes, regex)]
    )


def _matches_column_name(name: str, prefixes: Sequence[str], regex: str | None) -> bool:
    return name.startswith(tuple(prefixes)) or bool(regex and re.search(regex, name))


def first_action_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each action array with ``<column>_0_value``, the value of its first element."""
    return df.withColumns(
        {name + FIRST_VALUE_SUFFIX: first_value(F.col(name)) for name in columns}
    ).drop(*columns)


def actions_to_map(
    df: DataFrame, columns: Sequence[str], suffix: str = "_record"
) -> DataFrame:
    """Replace each action array with ``<column>_record``, a map from action type to value."""
    return df.withColumns(
        {name + suffix: action_map(F.col(name)) for name in columns}
    ).drop(*columns)


def find_action_types(
    df: DataFrame, column: str = "actions", min_share: float = 0.0
) -> list[str]:
    """Return the sorted action types that occur in at least ``min_share`` of all rows.

    The types are intended as pivot columns, so exceeding ``spark.sql.pivotMaxValues`` raises ``ValueError``.
    """
    # Append a null sentinel to every row to get the total row count in the same pass.
    types = F.array_append(
        F.coalesce(distinct_action_types(F.col(column)), F.array()), None
    )
    counts = (
        df.select(F.explode(types).alias("action_type")).groupBy("action_type").count()
    )
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    ranked = counts.orderBy(F.desc("count"), F.asc_nulls_first("action_type")).take(
        limit + 2
    )
    frequent_types = [
        action_type
        for action_type, count in ranked[1:]
        if count / ranked[0]["count"] >= min_share
    ]
    if len(frequent_types) > limit:
        raise ValueError(
            f"{column} has over {limit} such types; raise min_share or spark.sql.pivotMaxValues"
        )
    return sorted(frequent_types)


def pivot_column_names(
    types: Iterable[str], reserved_names: Iterable[str] = ()
) -> dict[str, str]:
    """Map each action type to a column name, adding a numeric suffix on case-insensitive collisions."""
    used_names = {name.lower() for name in reserved_names} | {""}
    names = {}
    for action_type in types:
        name, suffix = action_type, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{action_type}_{suffix}"
        used_names.add(name.lower())
        names[action_type] = name
    return names


def pivot_actions(
    df: DataFrame, column: str = "actions", types: Sequence[str] | None = None
) -> DataFrame:
    """Pivot an action array into one column per type, preserving rows where the array is null.

    If ``types`` is omitted, they are inferred from the data. Each new column stores its exact type
    in the ``action_type`` metadata key, since column names cannot differ only by case.
    """
    passthrough_columns = [name for name in df.columns if name != column]
    names = pivot_column_names(
        find_action_types(df, column) if types is None else types, passthrough_columns
    )
    return df.select(
        *map(column_named, passthrough_columns),
        *[
            get_action_value(F.col(column), action_type).alias(
                name, metadata={"action_type": action_type}
            )
            for action_type, name in names.items()
        ],
    )


def conform_columns(
    df: DataFrame, columns: Sequence[str], defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select exactly ``columns``, in order, filling missing ones with their default or a string-typed null."""
    existing_columns, defaults = set(df.columns), defaults or {}

    def build_default(name: str) -> Column:
        return (
            F.lit(defaults[name]) if name in defaults else F.lit(None).cast("string")
        ).alias(name)

    return df.select(
        *[
            column_named(name) if name in existing_columns else build_default(name)
            for name in columns
        ]
    )


def union_extracts(
    first: DataFrame, *others: DataFrame, distinct: bool = False
) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. Set ``distinct`` to drop duplicates."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        others,
        first,
    )
    return combined.distinct() if distinct else combined
