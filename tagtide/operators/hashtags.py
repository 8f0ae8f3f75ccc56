"""Hashtag counts and trends over time.

``tagged_posts`` is the output of :func:`with_hashtags`. ``window_counts`` has the schema of the stored
hashtag table: ``hashtag``, ``window_end`` and ``counts``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    posexplode,
    struct,
    try_divide,
    unix_micros,
)

from tagtide.functions.columns import once
from tagtide.functions.text import hashtags
from tagtide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    shift_timestamp,
    window_end,
    window_start,
)
from tagtide.operators.grouping import top_n_per_group
from tagtide.operators.joins import Lookup
from tagtide.session import materialize


def with_hashtags(posts: DataFrame) -> DataFrame:
    """Add a ``hashtags`` array extracted from each post's ``content``, preserving order and duplicates."""
    return posts.select("*", once(hashtags=hashtags("content")))


def occurrences(tagged_posts: DataFrame) -> DataFrame:
    """Return one row per hashtag occurrence, with its 1-based position among the post's hashtags."""
    exploded = tagged_posts.select(
        "post_id", "posted_at", posexplode("hashtags").alias("tag_no", "hashtag")
    )
    return exploded.withColumn("tag_no", col("tag_no") + 1)


def count_per_window(
    tagged_posts: DataFrame, time_col: str = "posted_at", length: timedelta = MINUTE
) -> DataFrame:
    """Count occurrences of each hashtag per tumbling window, including duplicates within a post."""
    exploded = tagged_posts.select(
        explode("hashtags").alias("hashtag"),
        window_end(time_col, length).alias("window_end"),
    )
    return exploded.groupBy("hashtag", "window_end").agg(count("*").alias("counts"))


def count_per_hour(tagged_posts: DataFrame) -> DataFrame:
    """Count occurrences of each hashtag per clock hour, keyed by ``hour_start``."""
    return count_per_window(tagged_posts, length=HOUR).select(
        "hashtag",
        shift_timestamp("window_end", -HOUR).alias("hour_start"),
        col("counts").alias("occurrences"),
    )


def count_per_sliding_window(
    tagged_posts: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Count hashtags in windows of ``length`` ending at each multiple of ``slide``. Supports batch and streaming."""
    if length % slide:
        raise ValueError("The window length must be a multiple of the slide")
    window_ends = array(
        *[shift_timestamp("first_end", step * slide) for step in range(length // slide)]
    )
    return (
        tagged_posts.select(
            explode("hashtags").alias("hashtag"),
            window_end("posted_at", slide).alias("first_end"),
        )
        .withColumn("window_end", explode(window_ends))
        .groupBy("hashtag", "window_end")
        .agg(count("*").alias("counts"))
    )


def top_per_window(window_counts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent hashtags in each window, with their ``tag_rank``."""
    counts = window_counts.select("window_end", "hashtag", "counts")
    return top_n_per_group(
        counts, ["window_end"], [desc("counts"), "hashtag"], n, "tag_rank"
    )


def rank_trending(window_counts: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` hashtags per window, with their rank among all hashtags a minute earlier.

    The previous rank is computed by counting higher-ranked hashtags, which avoids sorting a full window.
    """
    counts = materialize(
        window_counts.filter("counts is not null").select(
            "window_end", "hashtag", "counts"
        )
    )
    top_tags = Lookup.of(top_per_window(counts, n))
    prev_counts = counts.withColumn("window_end", shift_timestamp("window_end", MINUTE))
    top_with_prev = top_tags.join_to(
        prev_counts.withColumnRenamed("counts", "earlier_counts"),
        ["window_end", "hashtag"],
    )
    prev_ranks = (
        top_tags.holding(top_with_prev)
        .join_to(
            prev_counts.toDF("window_end", "rival", "rival_counts"), ["window_end"]
        )
        .filter(
            "rival_counts > earlier_counts or (rival_counts = earlier_counts and rival <= hashtag)"
        )
        .groupBy("window_end", "hashtag")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_tags.table.join(prev_ranks, ["window_end", "hashtag"], "left")


def history(window_counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recent windows for each hashtag."""
    latest_windows = top_n_per_group(
        window_counts, ["hashtag"], [desc("window_end")], n, "recency"
    )
    return latest_windows.select("hashtag", "recency", "window_end", "counts")


def detect_spikes(
    tagged_posts: DataFrame, min_lift: float = 3, hours: int = 24
) -> DataFrame:
    """Return the hours in which a hashtag's count is at least ``min_lift`` times its baseline.

    ``lift`` is ``count / (mean + 1)``, using the hourly mean of the preceding ``hours``. The add-one
    smoothing prevents a single occurrence of a new hashtag from being flagged as a spike.
    """
    tag_window = Window.partitionBy("hashtag").orderBy(unix_micros("hour_start"))
    baseline_window = tag_window.rangeBetween(
        -to_micros(hours * HOUR), -to_micros(HOUR)
    )
    return (
        count_per_hour(tagged_posts)
        .withColumn(
            "earlier", coalesce(F.sum("occurrences").over(baseline_window), lit(0))
        )
        .withColumn("lift", hours * col("occurrences") / (col("earlier") + hours))
        .filter(col("lift") >= min_lift)
    )


def hourly_totals(window_counts: DataFrame) -> DataFrame:
    """Aggregate ``occurrences`` and ``n_windows`` per hashtag and hour, keyed by ``period_start``."""
    hour = window_start(shift_timestamp("window_end", -MINUTE), HOUR).alias(
        "period_start"
    )
    return window_counts.groupBy(hour, "hashtag").agg(
        coalesce(F.sum("counts"), lit(0)).alias("occurrences"),
        count("*").alias("n_windows"),
    )


def build_rollups(hourly_counts: DataFrame) -> DataFrame:
    """Roll up :func:`hourly_totals` to hourly and daily grains, with each hashtag's share of the period total."""
    periods = create_map(
        lit("hour"), "period_start", lit("day"), window_start("period_start", DAY)
    )
    tag_totals = materialize(
        hourly_counts.select(
            explode(periods).alias("grain", "period_start"),
            "hashtag",
            "occurrences",
            "n_windows",
        )
        .groupBy("grain", "period_start", "hashtag")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("n_windows").alias("n_windows"),
        )
    )
    period_totals = Lookup.of(
        tag_totals.groupBy("grain", "period_start").agg(
            F.sum("occurrences").alias("total")
        )
    )
    share = try_divide("occurrences", "total").alias("tag_share")
    return period_totals.join_to(tag_totals, ["grain", "period_start"]).select(
        *tag_totals.columns, share
    )


def summarize_lifetimes(window_counts: DataFrame) -> DataFrame:
    """Return each hashtag's first, last and peak minute, and its longest run of consecutive minutes.

    Skew is bounded because the input has at most one row per hashtag and minute.
    """
    # Gaps and islands: timestamp minus row number is constant across consecutive minutes.
    row_number = (
        F.row_number()
        .over(Window.partitionBy("hashtag").orderBy("window_end"))
        .cast("bigint")
    )
    run_id = unix_micros("window_end") - row_number * to_micros(MINUTE)
    peak_sort_key = struct((-col("counts")).alias("negated"), "window_end", "counts")
    runs = (
        window_counts.withColumn("run", run_id)
        .groupBy("hashtag", "run")
        .agg(
            F.sum("counts").alias("counts"),
            F.min("window_end").alias("first"),
            F.max("window_end").alias("last"),
            count("*").alias("length"),
            F.min(peak_sort_key).alias("peak"),
        )
    )
    return runs.groupBy("hashtag").agg(
        F.sum("counts").alias("occurrences"),
        F.min("first").alias("first_window"),
        F.max("last").alias("last_window"),
        F.sum("length").alias("n_windows"),
        F.min("peak")["window_end"].alias("peak_window"),
        F.min("peak")["counts"].alias("peak_count"),
        F.max("length").alias("longest_run"),
    )


def top_per_keyword(tagged_posts: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` hashtags by post count for each keyword in the ``keywords`` column."""
    # Append a null hashtag to every post to compute each keyword's total in the same aggregation.
    tags_with_sentinel = array_append(
        array_distinct("hashtags"), lit(None).cast("string")
    )
    counts = (
        tagged_posts.withColumn("keyword", explode("keywords"))
        .withColumn("hashtag", explode(tags_with_sentinel))
        .groupBy("keyword", "hashtag")
        .agg(count("*").alias("n_posts"))
    )
    ranked = top_n_per_group(
        counts,
        ["keyword"],
        [desc("n_posts"), asc_nulls_first("hashtag")],
        n + 1,
        "place",
    )
    return (
        ranked.withColumn("total", F.max("n_posts").over(Window.partitionBy("keyword")))
        .filter("hashtag is not null")
        .selectExpr(
            "keyword",
            "hashtag",
            "n_posts",
            "n_posts / total as post_share",
            "place - 1 as tag_rank",
        )
    )
