"""Graph analysis of reposts and replies between posts and authors."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod

from tagtide.functions.times import seconds_between
from tagtide.operators.events import EVENT, accepted, latest_events, validate
from tagtide.operators.graphs import pagerank, find_roots
from tagtide.operators.joins import Lookup


def author_influence(
    messages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each author's PageRank in the repost graph, excluding self-reposts."""
    events = latest_events(
        messages,
        source=EVENT["user.id"].integer(),
        target=EVENT["retweeted_status.user.id"].integer(),
    )
    edges = (
        events.filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return pagerank(edges, iterations, damping).toDF(
        "user_id", "reposts_received", "influence"
    )


def reply_threads(messages: DataFrame) -> DataFrame:
    """Return the thread root, reply depth and thread size for each event.

    A reply whose parent is missing from the archive is treated as a root. All three values are null
    for reply chains that lead into a cycle.
    """
    events = latest_events(messages, parent=EVENT["in_reply_to_status_id_str"].string())
    post_lookup = Lookup.of(events.selectExpr("post_id as node", "parent"))
    posts = post_lookup.table
    archived_ids = post_lookup.holding(posts.selectExpr("node as parent"))
    replies = find_roots(
        archived_ids.join_to(
            posts.filter("parent is not null"), ["parent"], "left_semi"
        )
    )
    resolved = replies.filter("root is not null").selectExpr(
        "node as post_id", "root as root_id", "int(depth) as reply_depth"
    )
    thread_sizes = Lookup.of(
        resolved.groupBy("root_id").agg((count("*") + 1).alias("thread_size"))
    )
    # Most posts are roots. Both joins use the post's own id as the key, so posts are shuffled once without skew.
    roots = (
        posts.join(replies, "node", "left_anti")
        .join(thread_sizes.table.withColumnRenamed("root_id", "node"), "node", "left")
        .selectExpr(
            "node as post_id",
            "node as root_id",
            "0 as reply_depth",
            "coalesce(thread_size, 1) as thread_size",
        )
    )
    cyclic = replies.filter("root is null").selectExpr("node as post_id")
    return roots.unionByName(thread_sizes.join_to(resolved, ["root_id"])).unionByName(
        cyclic, allowMissingColumns=True
    )


def extract_repost_links(messages: DataFrame) -> DataFrame:
    """Extract ``post_id``, ``posted_at`` and ``original_id`` (null unless a repost) from valid raw events."""
    validated = validate(
        messages, original_id=EVENT["retweeted_status.id_str"].string()
    )
    return accepted(validated).select("post_id", "posted_at", "original_id")


def early_reposts(links: DataFrame, max_lag: timedelta, n_salts: int = 8) -> DataFrame:
    """Return the distinct pairs of an original post and a repost made within ``max_lag`` of it.

    ``links`` is the batch or streaming output of :func:`extract_repost_links`. Reposts are salted into
    ``n_salts`` buckets so that a viral post does not skew the join.
    """
    originals = (
        links.filter("original_id is null")
        .selectExpr("post_id as original_id", "posted_at as original_at")
        .distinct()
        .withColumn("lane", explode(lit(list(range(n_salts)))))
    )
    reposts = links.filter("original_id is not null").withColumn(
        "lane", pmod(F.hash("post_id"), lit(n_salts))
    )
    lag = seconds_between("original_at", "posted_at").cast("bigint")
    return (
        reposts.join(originals, ["original_id", "lane"])
        .select(
            "original_id", col("post_id").alias("repost_id"), lag.alias("lag_seconds")
        )
        .filter(col("lag_seconds").between(0, max_lag.total_seconds()))
        .distinct()
    )
