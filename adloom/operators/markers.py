"""Forward lookups from each row of a log to the marker rows that follow it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.operators.ordered import running_last, running_min, with_running_aggregates

MAX_BROADCAST_MARKERS = 100_000
MAX_BROADCAST_MARKERS_PER_DAY = 100


class Markers:
    """Marker rows, each with a ``value``, in a log ordered by ``time`` and the tiebreaker ``tie``.

    Markers are counted once. Within the broadcast limits, rows are matched by a broadcast join and
    the log is not shuffled. Otherwise, a distributed running minimum gives the same result.
    ``markers`` is read several times, so pass a materialized DataFrame.
    """

    def __init__(self, markers: DataFrame, time: str, tie: str, value: str):
        self._time = time
        self._tie = tie
        self._position = F.struct(time, tie)
        self._points = markers.select(time, tie, F.col(value).alias("_value"))
        count, max_daily_count, self._first_day = (
            self._points.groupBy(F.to_date(time).alias("day"))
            .count()
            .agg(F.sum("count"), F.max("count"), F.min("day"))
            .first()
        )
        self._few = not count or (
            count <= MAX_BROADCAST_MARKERS
            and max_daily_count <= MAX_BROADCAST_MARKERS_PER_DAY
        )

    @property
    def positions(self) -> DataFrame:
        """The markers' ``time`` and ``tie`` columns."""
        return self._points.drop("_value")

    def least_ahead(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the minimum marker value at or after each row, or null after the last marker."""
        matched = (
            self._by_broadcast(rows) if self._few else self._by_running_minimum(rows)
        )
        return matched.select(*rows.columns, F.col("_least").alias(name))

    @cached_property
    def _spans(self) -> DataFrame:
        """The interval from the previous marker to each marker, exploded to one row per day it overlaps.

        Running aggregates in descending order give each marker the next marker's position and the minimum
        value from there on, which define the following interval. A sentinel row produces the first interval.
        """
        sentinel = self._points.sparkSession.range(1).select(
            F.lit(None).alias("_after")
        )
        boundaries = self._points.select(self._position.alias("_after"), "_value")
        spans = with_running_aggregates(
            boundaries.unionByName(sentinel, allowMissingColumns=True),
            [],
            [F.desc_nulls_last("_after")],
            _until=running_last(F.col("_after")),
            _least=running_min(F.col("_value")),
        )
        days = F.sequence(
            self._day_of(F.col("_after")), F.to_date(F.col("_until")[self._time])
        )
        return spans.withColumn("_day", F.explode(days))

    def _day_of(self, position: Column) -> Column:
        """Return a position's date, clamped to be no earlier than the first marker's date."""
        return F.greatest(F.to_date(position[self._time]), F.lit(self._first_day))

    def _by_broadcast(self, rows: DataFrame) -> DataFrame:
        within_span = [
            self._day_of(self._position) == F.col("_day"),
            F.col("_after").isNull() | (self._position > F.col("_after")),
            self._position <= F.col("_until"),
        ]
        return rows.join(F.broadcast(self._spans), within_span, "left")

    def _by_running_minimum(self, rows: DataFrame) -> DataFrame:
        rows_and_markers = rows.withColumn("_is_row", F.lit(True)).unionByName(
            self._points.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        reverse_order = [F.desc(self._time), F.desc(self._tie), "_is_row"]
        return with_running_aggregates(
            rows_and_markers, [], reverse_order, _least=running_min(F.col("_value"))
        ).filter("_is_row")
