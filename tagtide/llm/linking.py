"""Find connected components of matching group members without materializing all matching pairs.

Pairs are compared in tiles, and each task emits only a spanning forest of its matches. A group that is too large
for one tile is hash-partitioned into blocks and processed in two passes:

1. Compare members within each block, adding the group's most central member to every block. When most members
   match, as in a large group of duplicates, this connects them in linear time.
2. Compare members outside the group's largest component against all blocks. Tiles within that component and
   pairs that are already connected are skipped, since they cannot change the result.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tagtide.llm.relations import join_groups
from tagtide.llm.tasks import Batches, Columns, map_partitions
from tagtide.operators.graphs import connected_components
from tagtide.session import materialize, materialize_with_metrics

BLOCK_MEMBERS = 512
# Graphs with up to this many edges (8 MB) are solved in one task. Larger graphs use join-based contraction.
EDGES_PER_TASK = 2**19

# Takes tiles as two list columns of members and yields matching pairs as indices into the flattened
# columns. When a block is compared with itself, both arguments are the same object.
Matcher = Callable[
    [pa.ListArray, pa.ListArray], Iterator[tuple[np.ndarray, np.ndarray]]
]


def cluster_group_members(
    members: DataFrame, matcher: Matcher, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return the ``component`` of each ``node`` that matches another node in any group.

    ``members`` must already be materialized. It has ``group``, ``node``, ``centrality``, ``room`` (the block
    capacity the member uses, 1 for a typical member) and any columns that ``matcher`` reads.
    """
    members = members.withColumn("room", least(col("room") / block_members, lit(0.5)))
    groups, max_blocks = materialize_with_metrics(
        members.groupBy("group")
        .agg(
            count("*").alias("n"),
            ceil(F.sum("room")).alias("n_blocks"),
            max_by("node", "centrality").alias("centre"),
        )
        .filter("n > 1"),
        F.max("n_blocks"),
    )
    matcher_cols = [
        name
        for name in members.columns
        if name not in ("group", "node", "centrality", "room")
    ]
    joined = join_groups(members, groups, "group", "n", ["node"])
    all_block_ids = expr("sequence(0L, n_blocks - 1)")
    block_ids = when(expr("node = centre"), all_block_ids).otherwise(
        array(_block_id("n_blocks"))
    )
    blocks = _packed(
        joined.withColumn("label", col("node")).withColumn("block", explode(block_ids)),
        matcher_cols,
    )
    initial_components = components(
        _find_edges(blocks.select(col("members").alias("left")), matcher)
    )
    if (max_blocks or 0) <= 1:
        return initial_components

    large_groups = joined.filter("n_blocks > 1").join(
        initial_components, "node", "left"
    )
    labelled = materialize(
        large_groups.select(
            "group",
            "node",
            "room",
            coalesce("component", "node").alias("label"),
            *matcher_cols,
        )
    )
    return components(
        _find_edges(_remaining_tiles(labelled, matcher_cols), matcher).union(
            initial_components
        )
    )


def components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` of every node in the ``(node, neighbour)`` edge list."""
    # Materialize before any shuffle: a retried task may emit a different spanning forest, and a shuffle could mix both.
    edges, n_edges = materialize_with_metrics(edges, count("*"))
    if n_edges > EDGES_PER_TASK:
        return connected_components(edges.distinct())
    return materialize(
        map_partitions(
            edges.coalesce(1), _find_local_components, "node long, component long"
        )
    )


def _block_id(n_blocks: str) -> Column:
    return pmod(xxhash64("group", "node"), n_blocks)


def _packed(
    members: DataFrame, matcher_cols: list[str], *extra_group_cols: str
) -> DataFrame:
    return members.groupBy("group", "block", *extra_group_cols).agg(
        collect_list(struct("label", *matcher_cols)).alias("members")
    )


def _remaining_tiles(labelled: DataFrame, matcher_cols: list[str]) -> DataFrame:
    """Pair each block outside the largest component with itself, later outside blocks and that component's blocks."""
    component_sizes = labelled.groupBy("group", "label").agg(
        F.sum("room").alias("room"), count("*").alias("n")
    )
    groups = materialize(
        component_sizes.groupBy("group")
        .agg(
            count("*").alias("n_labels"),
            F.sum("n").alias("n"),
            max_by("label", "room").alias("largest"),
            ceil(F.max("room")).alias("n_inside"),
            ceil(F.sum("room") - F.max("room")).alias("n_outside"),
        )
        .filter("n_labels > 1")
    )
    block_id = when(
        expr("label = largest"), col("n_outside") + _block_id("n_inside")
    ).otherwise(_block_id("n_outside"))
    with_block_ids = join_groups(labelled, groups, "group", "n", ["node"]).withColumn(
        "block", block_id
    )
    blocks = _packed(with_block_ids, matcher_cols, "n_outside", "n_inside")
    left = blocks.selectExpr(
        "group",
        "block as row",
        "explode(if(block < n_outside, sequence(block, n_outside + n_inside - 1), array())) as column",
        "members as left",
    )
    right = blocks.selectExpr(
        "group",
        "explode(sequence(0L, least(block, n_outside - 1))) as row",
        "block as column",
        "members as right",
    )
    return left.join(right.hint("merge"), ["group", "row", "column"]).select(
        "left", "right"
    )


def _find_edges(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    return map_partitions(
        tiles, partial(_build_spanning_forests, matcher), "node long, neighbour long"
    )


def _build_spanning_forests(matcher: Matcher, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        left = batch["left"]
        right = batch["right"] if batch.num_columns > 1 else left
        n_left = len(left.flatten())
        labels, label_idx = np.unique(
            np.concatenate([side.flatten().field("label") for side in (left, right)]),
            return_inverse=True,
        )
        roots = np.arange(len(labels))
        for left_idx, right_idx in matcher(left, right):
            roots = _union_roots(
                roots, label_idx[left_idx], label_idx[n_left + right_idx]
            )
        is_non_root = labels != labels[roots]
        yield labels[is_non_root], labels[roots][is_non_root]


def _find_local_components(batches: Batches) -> Iterator[Columns]:
    endpoints = np.hstack(
        [np.zeros((2, 0), np.int64), *[np.vstack(batch.columns) for batch in batches]]
    )
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    yield nodes, nodes[
        _union_roots(np.arange(len(nodes)), *node_idx.reshape(endpoints.shape))
    ]


def _union_roots(
    roots: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Add the edges and map each node to its component's smallest node, using union-find with pointer jumping."""
    while (roots_differ := roots[first] != roots[second]).any():
        first = roots[first[roots_differ]]
        second = roots[second[roots_differ]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
