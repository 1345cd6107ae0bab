"""Helpers for action lists: arrays of ``{action_type, value}`` that may have nulls or duplicates at any level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_value(entries: Column) -> Column:
    """Return the value of the first entry, regardless of its action type."""
    return F.get(entries["value"], 0)


def last_index_of(types: Column, action_type: str | Column) -> Column:
    """Return the last zero-based index of ``action_type``: the array size if absent, or null for a null type."""
    # array_position avoids a higher-order function, which Spark would interpret instead of using codegen.
    return F.array_size(types) - F.array_position(F.reverse(types), action_type).cast(
        "int"
    )


def get_action_value(entries: Column, action_type: str | Column) -> Column:
    """Return the value of the last entry that exactly matches ``action_type``, or null if there is none."""
    return F.get(entries, last_index_of(entries["action_type"], action_type))["value"]


def distinct_action_types(entries: Column) -> Column:
    """Return the distinct, non-null action types in the list."""
    return F.array_distinct(F.array_compact(entries["action_type"]))


def action_map(entries: Column) -> Column:
    """Convert the list to a map from action type to its last value. Return null for a null list."""
    types = entries["action_type"]
    return F.map_from_entries(
        F.filter(
            entries, lambda entry, i: last_index_of(types, entry["action_type"]) == i
        )
    )
