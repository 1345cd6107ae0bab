"""Graph traversal to any depth. Each iteration is materialized to keep query plans small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.operators.keyed import join_lookup
from adloom.operators.ordered import with_row_number
from adloom.workspace import materialize

MAX_LINKS_WALKED_AT_ONCE = 256
MAX_PAIRS_PER_KEY = 1 << 16
_STEPS_BETWEEN_COMPACTIONS = 12


def traverse_chains(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the distinct nodes reachable from each chain's start, with their zero-based ``position``.

    ``edges`` has at most one row per (``chain``, ``node``), holding its ``next`` node or null.
    ``start_nodes`` has one (``chain``, ``node``) per chain. Traversal stops when there is no next
    node or the next node has already been visited.

    Edges are counted per chain first. Short chains are collected into one row and traversed there.
    Long chains stay distributed: pointer doubling covers n nodes in log2(n) joins.
    """
    long_chains = (
        edges.groupBy("chain")
        .count()
        .filter(F.col("count") > MAX_LINKS_WALKED_AT_ONCE)
        .drop("count")
    )
    if long_chains.isEmpty():
        return _traverse_within_rows(edges, start_nodes)
    short_inputs = [
        join_lookup(df, long_chains, ["chain"], "left_anti")
        for df in (edges, start_nodes)
    ]
    long_inputs = [
        join_lookup(df, long_chains, ["chain"], "left_semi")
        for df in (edges, start_nodes)
    ]
    return _traverse_within_rows(*short_inputs).unionByName(
        _traverse_by_pointer_doubling(*map(materialize, long_inputs))
    )


def _traverse_within_rows(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    successors = edges.groupBy("chain").agg(
        F.map_from_entries(F.collect_list(F.struct("node", "next"))).alias("next")
    )

    def append_next_node(path: Column, _node: Column) -> Column:
        next_node = F.try_element_at("next", F.element_at(path, -1))
        return F.when(
            ~F.array_contains(path, next_node), F.array_append(path, next_node)
        ).otherwise(path)

    initial_path = F.array("node")
    path = F.coalesce(
        F.aggregate(F.map_keys("next"), initial_path, append_next_node), initial_path
    )
    visited = start_nodes.join(successors, "chain", "left").select(
        "chain", F.posexplode(path).alias("position", "node")
    )
    return visited.select("chain", "node", F.col("position").cast("long"))


def _traverse_by_pointer_doubling(
    edges: DataFrame, start_nodes: DataFrame
) -> DataFrame:
    """Traverse chains by doubling the stride on each iteration.

    Invariant: ``jumps`` points ``stride`` edges ahead, and ``visited`` holds all positions below ``stride``.
    """
    jumps = edges.select("chain", "node", "next").filter(F.col("next").isNotNull())
    visited = start_nodes.select(
        "chain", "node", F.lit(0).cast("long").alias("position")
    )
    stride = 1
    while True:
        new_nodes = materialize(
            visited.join(jumps, ["chain", "node"])
            .groupBy("chain", F.col("next").alias("node"))
            .agg((F.min("position") + stride).alias("position"))
            .join(visited, ["chain", "node"], "left_anti")
        )
        visited = visited.unionByName(new_nodes)
        stride = 2 * stride
        active_chains = new_nodes.filter(F.col("position") == stride - 1)
        if active_chains.isEmpty():
            return visited
        next_jumps = jumps.toDF("chain", "next", "landing")
        jumps = materialize(
            jumps.join(active_chains, "chain", "left_semi")
            .join(next_jumps, ["chain", "next"])
            .select("chain", "node", F.col("landing").alias("next"))
        )


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for every pair of distinct nodes with a path from ``source`` to ``target``.

    Each iteration extends the longest paths found so far by all known paths, which doubles the
    depth covered. Already known pairs are dropped, so the search terminates on cyclic graphs.
    """
    known_paths = materialize(_normalize_edges(edges).withColumn("hops", F.lit(1)))
    frontier, depth = known_paths, 1
    while not frontier.isEmpty():
        new_paths = materialize(_extend_paths(frontier, known_paths, known_paths))
        known_paths = known_paths.unionByName(new_paths)
        depth = 2 * depth
        frontier = new_paths.filter(F.col("hops") == depth)
    return known_paths


def find_reachable_nodes(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every ``target`` reachable from a ``source`` in ``origins``, including the origins themselves.

    Each row has the minimum ``hops`` from any origin, the smallest ``nearest`` origin at that distance,
    and the exact number of ``origins`` that reach it. Uses multi-source breadth-first search. Origins
    are encoded as bitmasks, 64 per row, and a node propagates only the bits it has not seen before.
    """
    adjacency = materialize(_normalize_edges(edges)).toDF("via", "target")
    origin_index = F.col("number")
    nearest = F.col("nearest")
    start_nodes = with_row_number(
        origins.select("source").distinct(), [], ["source"], "number"
    ).select(
        F.col("source").alias("target"),
        F.shiftright(origin_index, 6).alias("word"),
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), (origin_index % 64).cast("int")
        ).alias("bits"),
        F.struct(F.lit(0).alias("hops"), "source").alias("nearest"),
    )
    visited = frontier = materialize(start_nodes)
    is_visited, depth = F.col("known").isNotNull(), 0
    seen_bits = F.bit_or(F.when(is_visited, F.col("bits")))
    incoming_bits = F.bit_or(F.when(~is_visited, F.col("bits")))
    while not frontier.isEmpty():
        candidates = _skew_join_paths(
            frontier.withColumnRenamed("target", "via"), adjacency
        ).withColumn("nearest", nearest.withField("hops", nearest["hops"] + 1))
        frontier = materialize(
            candidates.unionByName(
                visited.withColumn("known", F.lit(True)), allowMissingColumns=True
            )
            .groupBy("target", "word")
            .agg(
                incoming_bits.bitwiseAND(F.bitwise_not(F.zeroifnull(seen_bits))).alias(
                    "bits"
                ),
                F.min(nearest).alias("nearest"),
            )
            .filter(F.col("bits") != 0)
        )
        visited = visited.unionByName(frontier)
        depth = depth + 1
        if depth % _STEPS_BETWEEN_COMPACTIONS == 0:
            visited = materialize(visited)
    return visited.groupBy("target").agg(
        F.min(nearest)["hops"].alias("hops"),
        F.min(nearest)["source"].alias("nearest"),
        F.sum(F.bit_count("bits")).alias("origins"),
    )


def _skew_join_paths(heads: DataFrame, tails: DataFrame) -> DataFrame:
    """Join two DataFrames on ``via``, salting hot keys to spread their output across tasks.

    A hot key can have few input rows but many output pairs, so adaptive execution would not split it.
    Instead, both sides are hashed into blocks, and each pair of blocks gets its own join key.
    """
    join_keys = heads.select("via", F.lit(True).alias("is_head")).union(
        tails.select("via", F.lit(False))
    )
    n_heads = F.count_if("is_head")
    n_tails = F.count_if(~F.col("is_head"))
    block_size = MAX_PAIRS_PER_KEY**0.5
    block_counts = F.array(
        *[F.ceil(count / block_size).cast("int") for count in (n_heads, n_tails)]
    )
    hot_keys = (
        join_keys.groupBy("via")
        .agg(F.when(n_heads * n_tails > MAX_PAIRS_PER_KEY, block_counts).alias("grid"))
        .dropna()
    )
    if hot_keys.isEmpty():
        return heads.join(tails, "via")

    hot_keys, salted_keys = materialize(hot_keys), ["via", "head_block", "tail_block"]
    n_partitions = int(heads.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, side: int) -> DataFrame:
        n_blocks, n_other_blocks = (
            F.coalesce(F.col("grid")[i], F.lit(1)) for i in (side, 1 - side)
        )
        return (
            join_lookup(df, hot_keys, ["via"])
            .withColumn(salted_keys[1 + side], F.pmod(F.hash(*df.columns), n_blocks))
            .withColumn(
                salted_keys[2 - side],
                F.explode(F.sequence(F.lit(0), n_other_blocks - 1)),
            )
            .drop("grid")
            .repartition(n_partitions, *salted_keys)
        )

    return (
        add_salt(heads, 0).join(add_salt(tails, 1), salted_keys).drop(*salted_keys[1:])
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("source", "target")
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )


def _extend_paths(
    heads: DataFrame, tails: DataFrame, known_paths: DataFrame
) -> DataFrame:
    """Extend ``heads`` by ``tails`` and return the minimum hops for each node pair not in ``known_paths``."""
    return (
        _skew_join_paths(
            heads.toDF("source", "via", "head_hops"),
            tails.toDF("via", "target", "tail_hops"),
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.min(F.col("head_hops") + F.col("tail_hops")).alias("hops"))
        .join(known_paths, ["source", "target"], "left_anti")
    )
