"""Streaming updates to volume alerts and run summaries from the execution log."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.times import timestamp_literal, week_start
from adloom.operators.merge import replace_by_key
from adloom.plans.runs.report import (
    RunBoundaries,
    RunRules,
    get_closing_executions,
    end_or_start,
    is_successful,
)
from adloom.plans.runs.volumes import (
    MEDIUM_FRAME,
    compute_daily_volume,
    get_triggered_alerts,
)
from adloom.sinks.layout import REBALANCED_LAYOUT
from adloom.sinks.table_store import (
    TableStore,
    build_daily_layout,
    collect_distinct_days,
)
from adloom.workspace import materialized

VOLUME_ALERTS = "volume_alerts"
RUN_SUMMARY = "run_summary"


def update_volume_alerts(
    store: TableStore, executions: DataFrame, processes: DataFrame, as_of: datetime
) -> None:
    """Merge a batch into the stored daily volumes and recompute alerts for its activities.

    A late-arriving execution changes the moving averages of subsequent days, so it can raise or clear
    alerts on those days. Weeks before the earliest week in the batch are not rewritten.

    Stored rows are reread by many batches. Files are sorted by activity so that the activity name,
    which accounts for most of the row size, compresses well in shuffles.
    """
    layout = build_daily_layout("week", "activity_name", "start_date")
    batch_volumes = compute_daily_volume(executions, processes, as_of).withColumn(
        "week", week_start(F.col("start_date"))
    )
    with materialized(batch_volumes) as batch_volumes, materialized(
        batch_volumes.select("activity_name").distinct()
    ) as activities:
        batch_weeks = collect_distinct_days(batch_volumes, "week")
        store.merge_days(
            "daily_volumes",
            batch_volumes,
            replace(layout, rebalance=False),
            _merge_volumes,
            batch_weeks,
        )

        affected_weeks = [
            week
            for week in store.days("daily_volumes")
            if batch_weeks and week >= min(batch_weeks)
        ]
        alerts = get_triggered_alerts(
            _read_volume_history(store, activities, affected_weeks)
        ).filter(F.col("week").isin(affected_weeks))
        if VOLUME_ALERTS in store:
            alerts = replace_by_key(
                store.read(VOLUME_ALERTS, affected_weeks),
                alerts,
                ["activity_name"],
                scope=activities,
            )
        store.replace_days(VOLUME_ALERTS, alerts, layout, affected_weeks)


def _read_volume_history(
    store: TableStore, activities: DataFrame, weeks: list[date]
) -> DataFrame:
    """Read volumes for ``activities`` in ``weeks``, plus enough history to fill their window frames.

    A two-week lookback covers activities that run daily. Older partitions are read only for sparse activities.
    """
    lookback_weeks = [
        min(weeks) - timedelta(weeks=offset) for offset in (1, 2) if weeks
    ]
    history = store.read("daily_volumes", [*lookback_weeks, *weeks]).join(
        activities, "activity_name", "left_semi"
    )
    if older_weeks := [
        week
        for week in store.days("daily_volumes")
        if lookback_weeks and week < min(lookback_weeks)
    ]:
        active_day_counts = (
            store.read("daily_volumes", lookback_weeks).groupBy("activity_name").count()
        )
        sparse_activities = activities.join(
            active_day_counts.filter(F.col("count") >= MEDIUM_FRAME - 1),
            "activity_name",
            "left_anti",
        )
        if not sparse_activities.isEmpty():
            return history.unionByName(
                store.read("daily_volumes", older_weeks).join(
                    sparse_activities, "activity_name", "left_semi"
                )
            )
    return history


def _merge_volumes(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Sum stored and new daily volumes, range-partitioned by week and activity.

    The partitions are balanced and each spans few weeks, so they can be written without rebalancing.
    """
    combined = stored.unionByName(added).repartitionByRange("week", "activity_name")
    # At most two rows per activity and day. Unlike groupBy, a window needs no memory beyond the sort the write requires.
    day_window = Window.partitionBy("week", "activity_name", "start_date")
    numbered = combined.withColumn(
        "_number", F.row_number().over(day_window.orderBy("daily_row_count"))
    )
    summed = numbered.withColumn(
        "daily_row_count", F.sum("daily_row_count").over(day_window)
    )
    return summed.filter(F.col("_number") == 1).drop("_number")


def update_run_summary(
    store: TableStore, executions: DataFrame, processes: DataFrame, rules: RunRules
) -> None:
    """Merge a batch of executions into the stored run summaries.

    Summaries are built from partial aggregates per run and start date, usually updated incrementally.
    A new marker can also reassign executions from an already aggregated run. These always include an
    aggregate's first execution, whose changed tag identifies the date, so only those dates are reread.
    """
    registered_executions = executions.filter(
        F.col("startdttm") >= timestamp_literal(rules.since)
    ).join(processes, "process_id", "left_semi")
    batch = registered_executions.select(
        F.to_date("startdttm").alias("start_date"),
        "startdttm",
        "load_id",
        end_or_start().alias("last_end"),
        is_successful().cast("long").alias("succeeded"),
        (~is_successful()).cast("long").alias("incomplete"),
        F.zeroifnull("rowsprocessed").cast("long").alias("extracted_rows"),
    )
    store.append("executions", batch, build_daily_layout("start_date"))
    store.append(
        "closing_executions",
        get_closing_executions(executions, processes, rules),
        REBALANCED_LAYOUT,
    )
    boundaries = RunBoundaries(store.read("closing_executions"), rules)

    if "run_days" in store:
        stored_totals = store.read("run_days")
        retagged = boundaries.tag(
            stored_totals.withColumnRenamed("runendtag", "stored_tag")
        )
        stale_days = collect_distinct_days(
            retagged.filter(F.col("runendtag") != F.col("stored_tag")), "start_date"
        )
        is_unaffected = ~F.col("start_date").isin(stale_days)
        pending_executions = batch.filter(is_unaffected).unionByName(
            store.read("executions", stale_days)
        )
        partial_totals = stored_totals.filter(is_unaffected).unionByName(
            boundaries.tag(pending_executions)
        )
    else:
        partial_totals = boundaries.tag(batch)
    store.replace(
        "run_days", _aggregate_runs(partial_totals, "runendtag", "start_date")
    )

    summary = _aggregate_runs(store.read("run_days"), "runendtag").select(
        "runendtag",
        (F.col("runendtag") != timestamp_literal(rules.open_tag)).alias("closed"),
        F.col("startdttm").alias("first_start"),
        "last_end",
        "succeeded",
        "incomplete",
        "extracted_rows",
    )
    store.replace(RUN_SUMMARY, summary)


def _aggregate_runs(partial_totals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ``keys``, keeping the first execution's start time and load id so results can be re-aggregated."""
    first_execution = F.min(F.struct("startdttm", "load_id"))
    return partial_totals.groupBy(*keys).agg(
        first_execution["startdttm"].alias("startdttm"),
        first_execution["load_id"].alias("load_id"),
        F.max("last_end").alias("last_end"),
        *[
            F.sum(name).alias(name)
            for name in ("succeeded", "incomplete", "extracted_rows")
        ],
    )
