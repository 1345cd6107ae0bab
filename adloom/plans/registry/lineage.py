"""Table lineage graph. Each process defines an edge from its source to its target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.operators.graph import all_pairs_shortest_paths, find_reachable_nodes
from adloom.operators.keyed import join_lookup
from adloom.plans.runs.health import last_attempt
from adloom.plans.runs.report import SUCCESS_STATUS


def _get_lineage_edges(processes: DataFrame) -> DataFrame:
    return processes.select("source", F.col("table_name").alias("target")).filter(
        F.col("source") != F.col("target")
    )


def build_table_lineage(processes: DataFrame) -> DataFrame:
    """Return each table's direct and transitive upstream sources, with the shortest path length in hops.

    A source is an origin if it has no incoming edges. A pair is in a cycle if a reverse path also exists.
    """
    edges = _get_lineage_edges(processes)
    paths = all_pairs_shortest_paths(edges)
    reverse_paths = paths.select(
        F.col("target").alias("source"),
        F.col("source").alias("target"),
        F.lit(True).alias("back"),
    )
    target_tables = edges.select(
        F.col("target").alias("source"), F.lit(True).alias("fed")
    ).distinct()
    return join_lookup(
        paths.join(reverse_paths, ["source", "target"], "left"),
        target_tables,
        ["source"],
    ).select(
        F.col("source").alias("upstream"),
        F.col("target").alias("table_name"),
        "hops",
        F.col("fed").isNull().alias("is_origin"),
        F.col("back").isNotNull().alias("in_cycle"),
    )


def compute_failure_impact(processes: DataFrame, executions: DataFrame) -> DataFrame:
    """Return tables loaded by a process whose latest execution failed, and all their downstream tables.

    Each row includes the nearest failed table, its distance in hops, and the number of contributing failed tables.
    """
    failed_processes = (
        executions.groupBy("process_id")
        .agg(last_attempt().alias("last"))
        .filter(F.col("last.status") != SUCCESS_STATUS)
    )
    failed_tables = (
        processes.join(failed_processes, "process_id", "left_semi")
        .select(F.col("table_name").alias("source"))
        .dropna()
    )
    return find_reachable_nodes(_get_lineage_edges(processes), failed_tables).toDF(
        "table_name", "hops", "nearest_cause", "causes"
    )
