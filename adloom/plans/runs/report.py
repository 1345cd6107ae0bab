"""Split the execution log into runs and build run reports.

The log has no run ID. A marker process closes each run, so an execution's run tag is the earliest
end time among the markers that start at or after it. A failed marker still closes a run, but a
marker with no end time does not. Executions after the last marker form the open run.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.columns import first_match
from adloom.functions.numbers import safe_int_divide
from adloom.functions.times import (
    format_to_seconds,
    seconds_between,
    timestamp_literal,
    to_local,
)
from adloom.operators.keyed import filter_by_keys
from adloom.operators.markers import Markers
from adloom.workspace import materialize

SUCCESS_STATUS = "S"
LOAD_STAGES = ("extract", "stage", "ods", "core")

# Display labels for areas (by process category) and source systems (by LIKE pattern on the process name).
AREAS = {
    "extract": "1) Extract",
    "stage": "2) Stage",
    "ods": "3) ODS",
    "core": "4) Core",
    "maintenance": "5) Maint",
}
OTHER_AREA = "99) Other"
SOURCES = {"%_fxas_%": "FXAS", "%_fx_%": "FN", "%_fv_%": "FV"}
OTHER_SOURCE = "--"

_PLACEHOLDER_LOAD_ID = 999_999_999_999


@dataclass(frozen=True)
class RunRules:
    """Configuration for splitting the log into runs and labelling them.

    Attributes:
        marker: The exact name of the process that closes a run.
        since: Executions that started before this time are ignored.
        open_tag: The far-future sentinel timestamp used to tag the open run.
        zone, zone_label: The reporting time zone and its display name in run labels.
        sources: Source labels keyed by LIKE pattern. The first matching pattern is used.
        legacy: Reproduce the legacy report definitions, for comparison with old dashboards.
            These add a placeholder marker at the open tag, return no rows if no marker is registered,
            detect completed runs by the lower-cased marker name, and mix up seconds and minutes.
    """

    marker: str = "VacuumFull"
    since: datetime = datetime(2015, 2, 2, 22, 6, 59)
    open_tag: datetime = datetime(2099, 1, 1, 0, 0, 1)
    zone: str = "US/Pacific"
    zone_label: str = "PST"
    areas: Mapping[str, str] = field(default_factory=AREAS.copy)
    sources: Mapping[str, str] = field(default_factory=SOURCES.copy)
    legacy: bool = False


def is_successful() -> Column:
    """Return a predicate for successful executions. The check is case-sensitive, so ``s`` does not match."""
    return F.col("status") == SUCCESS_STATUS


def end_or_start() -> Column:
    """Return an execution's end time, falling back to its start time if null."""
    return F.coalesce("enddttm", "startdttm")


def build_activity_log(
    executions: DataFrame, processes: DataFrame, since: datetime
) -> DataFrame:
    """Return executions of registered processes from ``since`` onward, with name, status and duration in seconds."""
    return (
        executions.filter(F.col("startdttm") >= timestamp_literal(since))
        .join(processes, "process_id")
        .select(
            *[name for name in ("load_id", "runendtag") if name in executions.columns],
            F.col("processcategory").alias("activity_category"),
            F.col("processname").alias("activity_name"),
            F.when(is_successful(), "Succeeded")
            .otherwise("Incomplete")
            .alias("task_status"),
            F.col("startdttm").alias("start_time"),
            end_or_start().alias("end_time"),
            seconds_between(F.col("startdttm"), end_or_start()).alias(
                "activity_duration"
            ),
            F.col("rowsprocessed").alias("extracted_rows"),
        )
    )


def get_legacy_executions(
    executions: DataFrame, processes: DataFrame, rules: RunRules
) -> DataFrame:
    """Append an incomplete placeholder marker at the open tag, as the legacy reports did.

    Returns an empty DataFrame if the marker process is not registered.
    """
    marker_id = (
        processes.filter(F.col("processname") == rules.marker)
        .agg(F.min("process_id"))
        .first()[0]
    )
    if marker_id is None:
        return executions.limit(0)
    placeholder = executions.sparkSession.range(1).select(
        F.lit(_PLACEHOLDER_LOAD_ID).alias("load_id"),
        F.lit(marker_id).alias("process_id"),
        F.lit("I").alias("status"),
        timestamp_literal(rules.open_tag).alias("startdttm"),
        timestamp_literal(rules.open_tag).alias("enddttm"),
        F.lit(0).alias("rowsprocessed"),
    )
    return executions.unionByName(placeholder, allowMissingColumns=True)


def get_closing_executions(
    executions: DataFrame, processes: DataFrame, rules: RunRules
) -> DataFrame:
    """Return the executions of the marker process that close a run."""
    markers = filter_by_keys(
        executions, processes.filter(F.col("processname") == rules.marker), "process_id"
    )
    in_range = F.col("startdttm") >= timestamp_literal(rules.since)
    has_ended = F.col("enddttm") < timestamp_literal(rules.open_tag)
    return markers.filter(in_range & has_ended).select(
        "startdttm", "load_id", "enddttm"
    )


class RunBoundaries:
    """Run boundaries in the execution log, defined by a materialized table of closing executions."""

    def __init__(self, closing_executions: DataFrame, rules: RunRules):
        self._rules = rules
        self._markers = Markers(
            closing_executions, time="startdttm", tie="load_id", value="enddttm"
        )

    @classmethod
    def find(
        cls, executions: DataFrame, processes: DataFrame, rules: RunRules
    ) -> RunBoundaries:
        """Find all run boundaries in the log with a single column-pruned scan."""
        return cls(
            materialize(get_closing_executions(executions, processes, rules)), rules
        )

    def tag(self, executions: DataFrame) -> DataFrame:
        """Add ``runendtag`` and drop rows before the ``since`` cutoff. Requires ``startdttm`` and ``load_id``."""
        in_range = executions.filter(
            F.col("startdttm") >= timestamp_literal(self._rules.since)
        )
        tagged = self._markers.least_ahead(in_range, "runendtag")
        return tagged.withColumn(
            "runendtag",
            F.coalesce("runendtag", timestamp_literal(self._rules.open_tag)),
        )

    def tag_latest(self, executions: DataFrame, num_runs: int) -> DataFrame:
        """Return tagged rows for the latest ``num_runs`` runs. The open run counts as one even when it is empty.

        Tags are non-decreasing in log order, so the newest excluded run can be found from the markers
        alone. Filtering on its last start time lets the scan skip older data.
        """
        closed_runs = (
            self.tag(self._markers.positions)
            .groupBy("runendtag")
            .agg(F.max("startdttm"))
        )
        cutoff_run = (
            closed_runs.orderBy(F.desc("runendtag")).offset(num_runs - 1).first()
        )
        if cutoff_run is None:
            return self.tag(executions)
        cutoff_tag, cutoff_start_time = map(timestamp_literal, cutoff_run)
        recent_executions = executions.filter(F.col("startdttm") >= cutoff_start_time)
        return self.tag(recent_executions).filter(F.col("runendtag") > cutoff_tag)


def run_report(
    executions: DataFrame, processes: DataFrame, rules: RunRules = RunRules()
) -> DataFrame:
    """Return the activity log with each execution's ``runendtag``."""
    return get_latest_runs(executions, processes, None, rules)


def get_latest_runs(
    executions: DataFrame,
    processes: DataFrame,
    num_runs: int | None = 2,
    rules: RunRules = RunRules(),
) -> DataFrame:
    """Return the run report for the open run and the previous ``num_runs - 1`` runs, or all runs if ``None``."""
    if rules.legacy:
        executions = get_legacy_executions(executions, processes, rules)
    boundaries = RunBoundaries.find(executions, processes, rules)
    tagged = (
        boundaries.tag(executions)
        if num_runs is None
        else boundaries.tag_latest(executions, num_runs)
    )
    return build_activity_log(tagged, processes, rules.since)


def build_current_run_report(
    executions: DataFrame, processes: DataFrame, rules: RunRules = RunRules()
) -> DataFrame:
    """List activities in the last closed run and the open run by end time, with area, source and local times."""
    seconds = F.col("activity_duration").cast("decimal(18,0)")
    minutes = seconds + F.round(seconds % 60 / 60, 2) if rules.legacy else seconds / 60
    area_cases = (
        (F.col("activity_category") == category, label)
        for category, label in rules.areas.items()
    )
    source_cases = (
        (F.col("activity_name").like(pattern), label)
        for pattern, label in rules.sources.items()
    )
    activities = get_latest_runs(executions, processes, 2, rules).orderBy(
        "end_time", "load_id"
    )
    return activities.select(
        "load_id",
        _run_label(rules).alias("run_tag"),
        first_match(area_cases, OTHER_AREA).alias("area"),
        first_match(source_cases, OTHER_SOURCE).alias("source"),
        F.col("activity_name").alias("activity"),
        F.col("task_status").alias("status"),
        to_local(F.col("start_time"), rules.zone).alias("start_pst"),
        to_local(F.col("end_time"), rules.zone).alias("end_pst"),
        minutes.cast("decimal(18,2)").alias("minutes"),
        F.col("extracted_rows").alias("src_rows"),
    )


def summarize_runs_by_area(current_report: DataFrame) -> DataFrame:
    """Compute the earliest start, latest end and total minutes of successful activities, by area and source."""
    return (
        current_report.filter(F.col("status") == "Succeeded")
        .groupBy("area", "source")
        .agg(
            F.min("start_pst").alias("start_pst"),
            F.max("end_pst").alias("end_pst"),
            F.sum("minutes").alias("total_run_time"),
        )
        .orderBy("area", "source")
    )


def compute_run_stats(
    executions: DataFrame,
    processes: DataFrame,
    num_runs: int = 10,
    rules: RunRules = RunRules(),
) -> DataFrame:
    """Compute elapsed time, total activity seconds and status counts for the latest runs, newest first.

    The open run is included only if it has a successful execution.
    """
    is_success = F.col("task_status") == "Succeeded"
    runs = (
        get_latest_runs(executions, processes, num_runs, rules)
        .groupBy("runendtag")
        .agg(
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
            F.bool_or(F.col("activity_name") == rules.marker.lower()).alias(
                "has_lower_case_marker"
            ),
            F.sum("activity_duration").alias("activity_duration"),
            F.count_if(is_success).alias("activity_instances_succeeded"),
            F.count_if(~is_success).alias("activity_instances_failed"),
        )
    )
    seconds = seconds_between(F.col("first_start"), F.col("last_end"))
    if rules.legacy:
        is_completed = F.col("has_lower_case_marker")
        minutes = safe_int_divide(
            seconds + F.second("first_start") - F.second("last_end"), 60
        )
    else:
        is_completed = ~_is_open_run(rules)
        minutes = safe_int_divide(seconds, 60)
    formatted_duration = F.format_string(
        "%dh %dm %ds", safe_int_divide(minutes, 60), minutes % 60, seconds % 60
    )
    return (
        runs.filter(~_is_open_run(rules) | (F.col("activity_instances_succeeded") > 0))
        .select(
            "runendtag",
            _run_label(rules).alias("run_tag"),
            F.when(is_completed, "Yes").otherwise("No").alias("completed"),
            minutes.alias("run_minutes_duration"),
            formatted_duration.alias("run_duration"),
            "activity_duration",
            "activity_instances_succeeded",
            "activity_instances_failed",
        )
        .orderBy(F.desc("runendtag"))
    )


def _is_open_run(rules: RunRules) -> Column:
    return F.col("runendtag") == timestamp_literal(rules.open_tag)


def _run_label(rules: RunRules) -> Column:
    local_end_time = format_to_seconds(to_local(F.col("runendtag"), rules.zone))
    return F.when(_is_open_run(rules), "Partial Run").otherwise(
        F.concat(F.lit("Ended "), local_end_time, F.lit(f" ({rules.zone_label})"))
    )


def compute_stage_row_counts(
    executions: DataFrame, processes: DataFrame, rules: RunRules = RunRules()
) -> DataFrame:
    """Sum the rows successfully processed by each load stage, per table and run.

    ``first_loss`` is the first stage that processed fewer rows than the nearest upstream stage with a row count.
    """
    boundaries = RunBoundaries.find(executions, processes, rules)
    load_processes = processes.filter(
        F.col("table_name").isNotNull() & F.col("processcategory").isin(*LOAD_STAGES)
    )
    row_counts = {
        stage: F.sum(F.when(F.col("processcategory") == stage, F.col("rowsprocessed")))
        for stage in LOAD_STAGES
    }
    row_loss_cases = [
        (
            row_counts[stage]
            < F.coalesce(
                *[row_counts[upstream] for upstream in reversed(LOAD_STAGES[:index])]
            ),
            stage,
        )
        for index, stage in enumerate(LOAD_STAGES)
        if index
    ]
    # Pre-aggregate to one row per process and run so that high-volume processes do not skew the join.
    process_totals = (
        boundaries.tag(executions.filter(is_successful()))
        .groupBy("runendtag", "process_id")
        .agg(
            F.sum("rowsprocessed").alias("rowsprocessed"),
            F.min("startdttm").alias("first_start"),
            F.max(end_or_start()).alias("last_end"),
        )
    )
    return (
        process_totals.join(load_processes, "process_id")
        .groupBy("runendtag", "table_name")
        .agg(
            *[total.alias(f"{stage}_rows") for stage, total in row_counts.items()],
            first_match(row_loss_cases).alias("first_loss"),
            F.min("first_start").alias("first_start"),
            F.max("last_end").alias("last_end"),
        )
    )
