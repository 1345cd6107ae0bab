"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020), in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.files import TempDirectory
from adloom.operators.keyed import broadcast_if_few
from adloom.workspace import materialize, create_scratch_folder

_ROWS_PER_TASK = 250_000
_STEPS_PER_HASH = 3


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, the smallest node reachable from it.

    ``links`` is an edge list with ``source`` and ``target`` columns of the same orderable type. Edge
    direction and duplicates do not matter. Self-loops and edges with a null endpoint are ignored.

    Each iteration merges every node into its minimum-hash neighbour and drops the resulting self-loops.
    Each new hash seed shrinks any graph, even a long chain, by a constant fraction, and reusing a seed
    for a few iterations collapses a star of any size in two. The edges of high-degree nodes are partially
    aggregated before the shuffle, and the joins allow adaptive query execution to split skewed keys.
    """
    with create_scratch_folder(links.sparkSession) as temp_dir:
        links = materialize(_to_undirected_edges(links).hint("rebalance"), temp_dir)
        contractions: list[tuple[DataFrame, int]] = []
        while max_nodes := 2 * links.count():
            mapping_df = _store(
                _least_neighbours(links, seed=len(contractions) // _STEPS_PER_HASH),
                max_nodes,
                temp_dir,
            )
            links = _rename(
                _rename(links, "source", mapping_df, max_nodes),
                "target",
                mapping_df,
                max_nodes,
            )
            links = _store(_to_undirected_edges(links), max_nodes, temp_dir)
            contractions.append((mapping_df, max_nodes))
        if not contractions:
            return materialize(links.toDF("node", "component"))

        roots_df, max_roots = contractions.pop()
        for mapping_df, max_nodes in reversed(contractions):
            roots_df, max_roots = (
                _rename(mapping_df, "into", roots_df, max_roots),
                max_nodes,
            )
        roots_df = materialize(roots_df, temp_dir)
        min_nodes_df = _store(
            roots_df.groupBy("into").agg(F.min("node").alias("smallest")),
            max_roots,
            temp_dir,
        )
        return materialize(
            _rename(roots_df, "into", min_nodes_df, max_roots).toDF("node", "component")
        )


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return (
        links.filter(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )


def _least_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative (``into``): the minimum-hash node among itself and its neighbours."""
    source_hash, target_hash, choice_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("source", "target", "choice")
    )
    min_hash_node = F.when(source_hash < target_hash, F.col("source")).otherwise(
        F.col("target")
    )
    candidates_df = links.select(
        min_hash_node.alias("choice"),
        F.explode(F.array("source", "target")).alias("node"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("choice", choice_hash).alias("into")
    )


def _rename(
    rows: DataFrame, column: str, mapping_df: DataFrame, max_mapping_rows: int
) -> DataFrame:
    """Remap ``column`` using the (old, new) pairs in ``mapping_df``. Unmatched values are left unchanged."""
    joined_df = rows.join(
        broadcast_if_few(mapping_df.toDF("old", "new"), max_mapping_rows),
        F.col(column) == F.col("old"),
        "left",
    )
    return joined_df.withColumn(column, F.coalesce("new", column)).select(*rows.columns)


def _store(rows: DataFrame, max_rows: int, temp_dir: TempDirectory) -> DataFrame:
    """Coalesce and materialize ``rows``, reducing the number of tasks and files as the graph shrinks."""
    return materialize(rows.coalesce(1 + max_rows // _ROWS_PER_TASK), temp_dir)
