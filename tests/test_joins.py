"""Tests for joins on tables that are too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tagtide.operators import joins
from tagtide.plans.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    create_df,
    rows,
    fetch_sql_rows,
    get_reference_sql,
)


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 2)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def skewed(spark):
    keys = ["hot"] * 200 + ["absent"] * 20 + [None] * 20 + list("aaaabbbc")
    return create_df(
        spark, "key string, place int", [(key, index) for index, key in enumerate(keys)]
    )


@pytest.fixture
def per_key(spark):
    return create_df(
        spark,
        "key string, note int",
        [("hot", 1), ("hot", 2), ("a", 3), ("c", None), (None, 4), ("z", 5)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, per_key, how):
    salted_df = joins.Lookup.of(per_key).join_to(skewed, ["key"], how)

    assert_same_rows(rows(salted_df), rows(skewed.join(per_key, "key", how)))


def test_lookup_reports_row_count_and_byte_size(spark):
    lookup = joins.Lookup.of(
        create_df(spark, "key string, note bigint", [("é" * 1000, 1), (None, 2)])
    )

    assert (lookup.n_rows, lookup.n_bytes) == (2, 2000 + 4 * 8)


def test_salting_spreads_hot_key_across_partitions(skewed, per_key, many_slices):
    joined_df = joins.Lookup.of(per_key).join_to(skewed, ["key"])

    rows_per_partition = Counter(rows(joined_df.select(spark_partition_id())))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_salting_does_not_recompute_hashtag_pairs(spark, odd_dir):
    pairs_df = QUERIES["hashtag_pairs"](spark, odd_dir)
    pairs_df.toArrow()

    assert get_physical_plan(pairs_df).count("partial_sum(posts") == 1


@pytest.mark.parametrize(
    "name",
    [
        "trending_hashtags",
        "hashtag_rollups",
        "hashtag_communities",
        "reply_threads",
        "stream_early_reposts",
    ],
)
def test_queries_do_not_depend_on_broadcasts(spark, odd_dir, odd_db, name):
    assert_same_rows(
        rows(QUERIES[name](spark, odd_dir)),
        fetch_sql_rows(odd_db, get_reference_sql(name)),
    )
