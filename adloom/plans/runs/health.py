"""Failures, restarts, concurrency and run times in the execution log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.columns import first_match
from adloom.functions.sketches import approx_quantiles
from adloom.functions.times import descending_time_key, seconds_between
from adloom.operators.keyed import with_group_aggregates
from adloom.operators.ordered import (
    running_last,
    running_sum,
    with_running_aggregates,
    with_row_number,
)
from adloom.plans.runs.report import (
    LOAD_STAGES,
    SUCCESS_STATUS,
    end_or_start,
    is_successful,
)

RESTART_STAGES = (*LOAD_STAGES, "maintenance")


def last_attempt() -> Column:
    """Return an aggregate expression for the latest execution's ``startdttm``, ``load_id`` and ``status``."""
    return F.max(F.struct("startdttm", "load_id", "status"))


def find_failure_streaks(executions: DataFrame) -> DataFrame:
    """Find streaks of consecutive unsuccessful executions per process, and the success that ended each, if any.

    Failures are grouped into streaks by their next successful execution.
    """
    attempts = executions.select(
        "process_id",
        "startdttm",
        "load_id",
        F.when(is_successful(), end_or_start()).alias("succeeded_at"),
    )
    is_success = F.col("succeeded_at").isNotNull()
    with_next_success = with_running_aggregates(
        attempts,
        ["process_id"],
        [F.desc("startdttm"), F.desc("load_id")],
        recovery=running_last(F.when(is_success, F.struct("load_id", "succeeded_at"))),
    )
    first_failure = F.min(F.struct("startdttm", "load_id"))
    return (
        with_next_success.filter(~is_success)
        .groupBy("process_id", "recovery")
        .agg(
            first_failure["load_id"].alias("first_load_id"),
            first_failure["startdttm"].alias("first_start"),
            F.max("startdttm").alias("last_start"),
            F.count("*").alias("failures"),
        )
        .withColumns(
            {
                "recovery_load_id": F.col("recovery.load_id"),
                "seconds_to_recovery": seconds_between(
                    F.col("first_start"), F.col("recovery.succeeded_at")
                ),
            }
        )
        .drop("recovery")
    )


def build_batch_restart_plan(
    executions: DataFrame, processes: DataFrame, stages: Sequence[str] = RESTART_STAGES
) -> DataFrame:
    """Return the processes whose last attempt in a batch did not succeed, numbered in restart order."""
    stage_rank = first_match(
        ((F.col("processcategory") == name, rank) for rank, name in enumerate(stages)),
        len(stages),
    )
    process_attempts = (
        executions.filter(F.col("batch_id").isNotNull())
        .groupBy("batch_id", "process_id")
        .agg(F.count("*").alias("attempts"), last_attempt().alias("last"))
        .join(
            processes.select("process_id", "processname", stage_rank.alias("stage")),
            "process_id",
        )
    )
    incomplete_processes = with_group_aggregates(
        process_attempts, ["batch_id"], batch_processes=F.count("*")
    ).filter(F.col("last.status") != SUCCESS_STATUS)
    return with_row_number(
        incomplete_processes, ["batch_id"], ["stage", "process_id"], "restart_order"
    ).select(
        "batch_id",
        "process_id",
        "processname",
        "attempts",
        F.col("last.load_id").alias("last_load_id"),
        F.col("last.status").alias("last_status"),
        F.col("restart_order").cast("int"),
        "batch_processes",
    )


def compute_daily_peak_concurrency(executions: DataFrame) -> DataFrame:
    """Compute each day's peak concurrency, measured at execution start times, and when it was first reached.

    Uses a sweep line over start (+1) and end (-1) events to avoid an interval overlap join. Intervals
    are half-open: an execution that ends exactly when another starts does not overlap it.
    """
    delta = F.col("change")
    events = (
        executions.filter(F.col("enddttm") > F.col("startdttm"))
        .select(
            F.stack(F.lit(2), "startdttm", F.lit(1), "enddttm", F.lit(-1)).alias(
                "instant", "change"
            )
        )
        .groupBy("instant")
        .agg(F.count_if(delta > 0).alias("started"), F.sum(delta).alias("change"))
    )
    running_totals = with_running_aggregates(
        events, [], ["instant"], running_before=running_sum(delta)
    )
    concurrency = F.col("running_before") + delta
    return (
        running_totals.filter(F.col("started") > 0)
        .groupBy(F.to_date("instant").alias("start_date"))
        .agg(
            F.sum("started").alias("started"),
            F.max(concurrency).alias("peak_running"),
            F.max_by(
                "instant", F.struct(concurrency, descending_time_key(F.col("instant")))
            ).alias("peak_at"),
        )
    )


def estimate_duration_quantiles(
    executions: DataFrame, processes: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the exact maximum and approximate quantiles of successful run times per process, in seconds."""
    duration_seconds = seconds_between(F.col("startdttm"), F.col("enddttm"))
    quantiles = approx_quantiles(duration_seconds, percents)
    duration_stats = (
        executions.filter(is_successful() & (F.col("enddttm") >= F.col("startdttm")))
        .groupBy("process_id")
        .agg(
            F.count("*").alias("executions"),
            F.max(duration_seconds).alias("max_seconds"),
            *[
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percents)
            ],
        )
    )
    return processes.select("process_id", "processname").join(
        duration_stats, "process_id"
    )
