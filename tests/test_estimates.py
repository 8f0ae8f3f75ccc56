"""Approximate aggregations stay within their error bounds of the exact results."""

import math
import random
from collections import Counter

from pyspark.sql.functions import desc

from tagtide.operators import sketches
from tagtide.plans import common_sql as sql
from tagtide.plans.catalog import QUERIES
from tagtide.sources.folders import AppendFolder
from tagtide.sources.store import Store
from tagtide.streaming import heavy
from tagtide.streaming.run import Run
from tests.support import create_df, rows, fetch_sql_rows

HASHTAG_OCCURRENCES_SQL = (
    f"(select *, unnest({sql.tags('content')}) as hashtag from {sql.POST_WRITES})"
)


def assert_close(estimated: dict, exact: dict, rel_tol: float) -> None:
    assert estimated.keys() == exact.keys()
    assert [
        key
        for key in exact
        if abs(estimated[key] - exact[key]) > max(1, rel_tol * exact[key])
    ] == []


def test_hashtag_audience(spark, medium_dir, medium_db):
    estimated = rows(QUERIES["approx_hashtag_audience"](spark, medium_dir))

    exact = fetch_sql_rows(
        medium_db,
        f"select hashtag, posted_at::date, count(distinct user_name) n from {HASHTAG_OCCURRENCES_SQL} group by all having n > 0",
    )
    assert_close(
        {row[:2]: row[2] for row in estimated}, {row[:2]: row[2] for row in exact}, 0.05
    )


def test_rolling_users(spark, medium_dir, medium_db):
    estimated = rows(QUERIES["approx_rolling_users"](spark, medium_dir))

    exact = fetch_sql_rows(
        medium_db,
        f"""
        with seen as (select distinct date_trunc('hour', posted_at) as seen_at, user_name from {sql.ACTIVITY_WRITES})
        select hour_start, count(*) filter (seen_at = hour_start), count(distinct user_name)
        from (select distinct seen_at as hour_start from seen)
        join seen on seen_at between hour_start - interval 23 hour and hour_start group by hour_start
        """,
    )
    for column_index in (1, 2):
        assert_close(
            {row[0]: row[column_index] for row in estimated},
            {row[0]: row[column_index] for row in exact},
            0.05,
        )


def test_large_cardinality_estimate_is_independent_of_order_duplicates_and_partitioning(
    spark,
):
    users_df = spark.range(50_000, numPartitions=1).selectExpr(
        "concat('user', id) as user_name"
    )
    variants = [
        users_df,
        users_df.orderBy(desc("user_name")).coalesce(1),
        users_df.union(users_df).repartition(7),
    ]

    (estimate,) = {
        df.agg(sketches.estimate_cardinality(sketches.user_sketch())).first()[0]
        for df in variants
    }

    assert abs(estimate - 50_000) < 0.03 * 50_000


def test_delay_quantiles(spark, medium_dir, medium_db):
    estimated = rows(QUERIES["approx_delay_quantiles"](spark, medium_dir))

    delay_expr = "(epoch_us(written_at) - epoch_us(posted_at)) / 1e6"
    hourly_delays_sql = f"select date_trunc('hour', written_at), list_sort(list({delay_expr})) from {sql.POST_WRITES} group by 1"
    delays_by_hour = dict(fetch_sql_rows(medium_db, hourly_delays_sql))
    assert {row[:3] for row in estimated} == {
        (hour, percentile, len(delays))
        for hour, delays in delays_by_hour.items()
        for percentile in (50, 90, 95, 99)
    }
    for hour, percentile, n, seconds in estimated:
        min_rank = max(math.floor((percentile / 100 - 0.005) * n), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.005) * n) + 1, n)
        assert (
            delays_by_hour[hour][min_rank - 1]
            <= seconds
            <= delays_by_hour[hour][max_rank - 1]
        )


def test_hashtag_heavy_hitters(spark, medium_dir, medium_db):
    reported = rows(QUERIES["approx_heavy_hashtags"](spark, medium_dir))

    exact = dict(
        fetch_sql_rows(
            medium_db,
            f"select hashtag, count(*) from {HASHTAG_OCCURRENCES_SQL} group by hashtag",
        )
    )
    total = sum(exact.values())
    assert {tag for tag, n in exact.items() if n >= 0.005 * total} <= {
        tag for tag, _, _ in reported
    }
    for tag, estimate, reported_total in reported:
        assert reported_total == total
        assert (
            exact[tag] >= 0.003 * total and abs(estimate - exact[tag]) <= 0.001 * total
        )


def test_heavy_hitter_summary_keeps_size_and_error_bounds_across_batches_and_replays(
    spark, tmp_path
):
    rng = random.Random(1)
    capacity = 10
    exact = Counter()
    posts = AppendFolder(spark, str(tmp_path / "posts"), "content string")
    store = Store(spark, str(tmp_path / "store"))
    run = Run(str(tmp_path / "checkpoint"), interval=None)
    for batch_id in range(3):
        tags = [f"#{int(rng.paretovariate(0.7)) + batch_id}" for _ in range(500)]
        exact.update(tags)
        posts.append(create_df(spark, "content string", zip(tags)), str(batch_id))
        heavy.summarise_hashtags(posts.stream(), store, run, capacity)
        # Delete the checkpoint commit file so that the next run replays the batch.
        for commit_file in (tmp_path / "checkpoint" / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()

    summary = heavy.read_latest_summary(store).first()
    counters = Counter({tag: n for n, tag in summary.counters})
    assert summary.total == exact.total() and len(counters) <= capacity < len(exact)
    assert all(
        0 <= exact[tag] - counters[tag] <= summary.total / (capacity + 1)
        for tag in exact
    )
