import random
from collections import defaultdict

import numpy as np
import pytest

from tagtide.operators.graphs import connected_components, pagerank, find_roots
from tagtide.plans.people import reply_threads
from tagtide.plans.people_sql import REPLY_THREADS
from tagtide.session import estimated_bytes, materialize
from tests.support import assert_same_rows, create_df, rows, fetch_sql_rows

EDGE_SCHEMA = "node bigint, neighbour bigint"
WEIGHTED_EDGE_SCHEMA = "source bigint, target bigint, weight bigint"
PARENT_LINK_SCHEMA = "node bigint, parent bigint"


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(99)]
    star = [(100, leaf) for leaf in range(101, 150)]

    nodes_by_component = defaultdict(set)
    for node, component in rows(
        connected_components(create_df(spark, EDGE_SCHEMA, [*chain, *star, (200, 201)]))
    ):
        nodes_by_component[component].add(node)

    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(100)),
        set(range(100, 150)),
        {200, 201},
    ]


def test_salted_pagerank_matches_matrix_power_iteration(spark):
    rng, n = random.Random(1), 30
    weights = {
        (source, rng.randrange(10)): rng.randint(1, 5)
        for source in range(3, n)
        for _ in range(4)
    }
    adjacency = np.zeros((n, n))
    for (source, target), weight in weights.items():
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(n, 1 / n)
    for _ in range(5):
        expected = 0.15 / n + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    edges_df = create_df(
        spark,
        WEIGHTED_EDGE_SCHEMA,
        [(*edge, weight) for edge, weight in weights.items()],
    )
    ranks_df = pagerank(edges_df, iterations=5, damping=0.85, edges_per_lane=2)

    assert [rank for _, _, rank in sorted(rows(ranks_df))] == pytest.approx(expected)


def test_find_roots_handles_deep_chain_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 1100)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]

    roots_df = find_roots(create_df(spark, PARENT_LINK_SCHEMA, chain + cycles))

    assert_same_rows(
        rows(roots_df),
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles],
    )
    assert roots_df.rdd.getNumPartitions() < 200


def test_size_estimates_do_not_compound_across_iterations(spark):
    nodes_df = spark.range(3, numPartitions=1)
    for _ in range(12):
        nodes_df = materialize(nodes_df.join(nodes_df.hint("broadcast"), "id"))

    assert estimated_bytes(nodes_df).bit_length() <= 1000
    assert nodes_df.count() == 3


def test_empty_graphs(spark):
    assert rows(connected_components(create_df(spark, EDGE_SCHEMA, []))) == []
    assert (
        rows(
            pagerank(
                create_df(spark, WEIGHTED_EDGE_SCHEMA, []), iterations=3, damping=0.85
            )
        )
        == []
    )
    assert rows(find_roots(create_df(spark, PARENT_LINK_SCHEMA, []))) == []


def test_reply_threads_match_reference_without_adaptive_execution(
    spark, odd_dir, odd_db
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        threads = rows(reply_threads(spark, odd_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")

    assert_same_rows(threads, fetch_sql_rows(odd_db, REPLY_THREADS))
