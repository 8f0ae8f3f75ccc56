"""Iterative graph algorithms using joins. Each iteration is checkpointed, so executor loss costs one iteration."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tagtide.operators.joins import ROWS_PER_LANE, Lookup
from tagtide.session import (
    cached,
    materialize,
    materialize_with_metrics,
    shuffle_partitions,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each node of an undirected ``(node, neighbour)`` edge list.

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each node merges into the lowest-hashed of itself and its neighbours, with a new
    seed per iteration. Each iteration shrinks the graph by a constant factor, regardless of its diameter.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) as (node, neighbour)"
    )
    remaining_edges, n_edges = materialize_with_metrics(symmetric_edges, count("*"))
    mappings = []
    while n_edges:
        seed = lit(len(mappings))
        mapping = Lookup.of(
            remaining_edges.withColumn("candidate", explode(array("node", "neighbour")))
            .groupBy("node")
            .agg(min_by("candidate", xxhash64(seed, "candidate")).alias("component"))
        )
        mappings.append(mapping)
        contracted_edges = (
            mapping.renamed("neighbour", "neighbour_component")
            .join_to(mapping.join_to(remaining_edges, ["node"]), ["neighbour"])
            .filter("component != neighbour_component")
            .selectExpr("component as node", "neighbour_component as neighbour")
            .distinct()
        )
        remaining_edges, n_edges = materialize_with_metrics(
            contracted_edges, count("*")
        )
    if not mappings:
        return remaining_edges.toDF("node", "component")
    return reduce(_compose_mappings, reversed(mappings)).table


def _compose_mappings(later: Lookup, earlier: Lookup) -> Lookup:
    """Compose two node-to-component mappings, applying ``earlier`` and then ``later``."""
    joined = later.renamed("component", "final").join_to(
        earlier.table, ["component"], "left"
    )
    return Lookup.of(
        joined.selectExpr("node", "coalesce(final, component) as component")
    )


def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_lane: int = ROWS_PER_LANE,
) -> DataFrame:
    """Compute weighted PageRank over ``(source, target, weight)`` edges.

    Returns ``node``, ``incoming`` weight and ``rank``. A rank is a uniform base rank plus the
    contributions ``received`` over incoming edges. Most nodes in a social graph have no incoming
    edges, so base rank contributions are aggregated once, and each iteration joins only the edges
    whose source has incoming weight.
    """
    edges, n_edges = materialize_with_metrics(edges, count("*"))
    nodes = _compute_degrees(edges, edges_per_lane)
    if not n_edges:
        return nodes.table.selectExpr("node", "incoming", "0D as rank")

    transitions = nodes.join_to(
        edges.withColumnRenamed("source", "node"), ["node"]
    ).withColumns(
        {
            "share": damping * col("weight") / col("outgoing"),
            "lane": pmod(xxhash64("target"), "n_lanes"),
        }
    )
    inflows = transitions.groupBy("target").sum("share").toDF("node", "inflow")
    target_nodes = materialize(
        inflows.join(nodes.table, "node").select("node", "n_lanes", "inflow")
    )
    n_partitions = min(shuffle_partitions(edges), math.ceil(n_edges / edges_per_lane))

    base_rank = 1 / nodes.n_rows
    received = target_nodes.toDF("node", "n_lanes", "received").limit(0)
    # Cache the edges partitioned by the join key to avoid reshuffling them in every iteration.
    with cached(
        transitions.filter("incoming > 0").repartition(n_partitions, "node", "lane")
    ) as links:
        for _ in range(iterations):
            salted_sources = received.withColumn(
                "lane", expr("explode(sequence(0, n_lanes - 1))")
            )
            contributions = links.join(
                salted_sources.hint("shuffle_hash"), ["node", "lane"]
            )
            totals = (
                target_nodes.select(
                    "node", "n_lanes", (col("inflow") * base_rank).alias("amount")
                )
                .unionByName(
                    contributions.selectExpr(
                        "target as node", "1L as n_lanes", "share * received as amount"
                    )
                )
                .groupBy("node")
                .agg(
                    F.max("n_lanes").alias("n_lanes"), F.sum("amount").alias("received")
                )
            )
            received, total_received = materialize_with_metrics(
                totals, F.sum("received")
            )
            # Redistribute the rank lost to damping and dangling nodes uniformly.
            base_rank = (1 - total_received) / nodes.n_rows

    rank = coalesce("received", lit(0.0)) + base_rank
    return nodes.table.join(received, "node", "left").select(
        "node", "incoming", rank.alias("rank")
    )


def _compute_degrees(edges: DataFrame, edges_per_lane: int) -> Lookup:
    """Compute each node's weighted out-degree and in-degree, and the salt bucket count for its outgoing edges."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) as (node, outgoing, incoming)"
    )
    return Lookup.of(
        endpoints.groupBy("node").agg(
            F.sum("outgoing").alias("outgoing"),
            F.sum("incoming").alias("incoming"),
            expr(f"1 + count_if(outgoing > 0) div {edges_per_lane} as n_lanes"),
        )
    )


def find_roots(links: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` links, one per node, to ``node``, ``root`` and ``depth``.

    ``root`` and ``depth`` are null for nodes that lead into a cycle. Uses pointer jumping, so the
    number of iterations is logarithmic in the path length.
    """
    initial_paths = Lookup.of(
        links.selectExpr("node", "parent as ancestor", "1L as depth", "false as rooted")
    )
    resolved = initial_paths.table.limit(0)
    unresolved = initial_paths.table
    n_unresolved = initial_paths.n_rows
    prev_n_unresolved = None
    # Each iteration resolves at least one path, unless all remaining paths lead into cycles.
    while n_unresolved not in (0, prev_n_unresolved):
        ancestor_paths = resolved.union(unresolved).toDF(
            "ancestor", "further", "further_depth", "further_rooted"
        )
        extended_paths = (
            Lookup.of(ancestor_paths)
            .join_to(unresolved, ["ancestor"], "left")
            .selectExpr(
                "node",
                "coalesce(further, ancestor) as ancestor",
                "depth + coalesce(further_depth, 0) as depth",
                "coalesce(further_rooted, true) as rooted",
            )
        )
        prev_n_unresolved = n_unresolved
        paths, n_unresolved = materialize_with_metrics(
            extended_paths, expr("count_if(not rooted)")
        )
        resolved = resolved.union(paths.filter("rooted"))
        unresolved = paths.filter("not rooted")
    node_roots = resolved.selectExpr("node", "ancestor as root", "depth")
    return node_roots.unionByName(unresolved.select("node"), allowMissingColumns=True)
