"""Graph algorithms that traverse links between keys in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, so query plans stay short and a lost
executor requires recomputing at most part of one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.skew import hot_keys, salted_join
from tallydock.sources.folders import Spool, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum node id in its connected component.

    ``edges`` has two columns of node ids. The algorithm alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step
    increases the edge count or collects all neighbours of a node in one task.
    """
    pairs = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    links = pairs.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    spools = _alternating_spools(edges, "components")
    while True:
        links = next(spools).hold(links.distinct())
        link_count, unconverged_count = _measure_convergence(links)
        if not unconverged_count:
            return links
        links = _small_star(_large_star(links, link_count), link_count)


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow ``target`` from each ``node`` to the end of its chain. Expects one row per node.

    Returns ``node, outcome, final, hops``. The outcome is ``resolved`` if the chain ends at a node
    without a target, ``dangling`` if it ends at an unknown id, or ``cycle`` if it never ends.
    Uses pointer jumping, so each iteration doubles the distance covered.
    """
    pointers = materialize(pointers, "pointers")
    walks = _init_walks(pointers)
    prev_active_count = None
    is_active = F.col("outcome").isNull()
    spools = _alternating_spools(pointers, "chains")
    while True:
        walks = next(spools).hold(walks)
        walk_count, active_count = walks.agg(
            F.count("*"), F.count_if(is_active)
        ).first()
        # Each iteration finishes at least one walk of every unfinished acyclic chain, so if the
        # count is unchanged, all remaining walks lead into cycles.
        if active_count in (0, prev_active_count):
            break
        walks = _extend_walks(walks, walk_count)
        prev_active_count = active_count
    result_cols = (
        F.when(~is_active, F.col(name)).alias(name) for name in ("final", "hops")
    )
    results = walks.select(
        "node", F.coalesce("outcome", F.lit("cycle")).alias("outcome"), *result_cols
    )
    terminal_nodes = pointers.filter(F.col("target").isNull())
    return results.union(
        terminal_nodes.select("node", F.lit("resolved"), "node", F.lit(0))
    )


def _alternating_spools(df: DataFrame, purpose: str) -> Iterator[Spool]:
    """Alternate between two spools. Two suffice, as each iteration reads only the previous one."""
    return cycle([Spool(df.sparkSession, purpose) for _ in range(2)])


def _init_walks(pointers: DataFrame) -> DataFrame:
    """Create a one-hop walk per node with a target. It is active if the target also has one."""
    first_hops = pointers.filter(F.col("target").isNotNull()).withColumnRenamed(
        "target", "final"
    )
    targets = pointers.select(
        F.col("node").alias("final"), F.col("target").isNull().alias("ends")
    )
    outcome = F.when(F.col("ends").isNull(), "dangling").when(F.col("ends"), "resolved")
    return salted_join(
        first_hops, targets, ["final"], "left", hot_keys(first_hops, ["final"])
    ).select(
        "node", outcome.alias("outcome"), "final", F.lit(1).cast("long").alias("hops")
    )


def _extend_walks(walks: DataFrame, walk_count: int) -> DataFrame:
    """Extend each active walk with the walk that starts at its current endpoint."""
    is_active = F.col("outcome").isNull()
    # A finished walk joins to itself with a zero-hop prefix, which leaves it unchanged.
    prefixes = walks.select(
        "node",
        F.when(is_active, F.col("final")).otherwise(F.col("node")).alias("via"),
        F.when(is_active, F.col("hops")).otherwise(0).alias("hops_so_far"),
    )
    suffixes = walks.withColumnRenamed("node", "via")
    hot_nodes = hot_keys(prefixes, ["via"], walk_count)
    return salted_join(prefixes, suffixes, ["via"], "inner", hot_nodes).select(
        "node", "outcome", "final", (F.col("hops_so_far") + F.col("hops")).alias("hops")
    )


def _measure_convergence(links: DataFrame) -> tuple[int, int]:
    """Count the links and the unconverged nodes, which have multiple roots or are node and root."""
    endpoints = links.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.count_if(F.col("is_root") == 0).alias("roots"),
        F.max("is_root").alias("is_root"),
    )
    unconverged_count = F.count_if(F.col("roots") + F.col("is_root") > 1)
    return tuple(node_stats.agg(F.sum("roots"), unconverged_count).first())


def _large_star(links: DataFrame, link_count: int) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood."""
    min_roots = links.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = salted_join(
        links, min_roots, ["root"], "left", hot_keys(links, ["root"], link_count)
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame, link_count: int) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("least"))
    joined = salted_join(
        links, min_roots, ["node"], "inner", hot_keys(links, ["node"], link_count)
    )
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(relinked_node.alias("node"), F.col("least").alias("root"))
