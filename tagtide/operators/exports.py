"""Export of stored rows as the parallel arrays and text that chart clients consume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
)

from tagtide.functions.times import HOUR, MINUTE, display_time, window_start
from tagtide.operators.grouping import rank_within_groups, top_n
from tagtide.sources.schemas import SENTIMENTS


def get_latest_posts(posts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` latest rows of the post or activity table, with their rank in ``recency``."""
    return top_n(posts, [desc("posted_at"), "post_id"], n, "recency")


def recent_posts(posts: DataFrame, n: int = 100) -> DataFrame:
    """Return the formatted date and text of the ``n`` latest posts."""
    return get_latest_posts(posts, n).select(
        "recency", "post_id", display_time("posted_at").alias("date_text"), "content"
    )


def recent_posts_document(posts: DataFrame) -> DataFrame:
    """Aggregate :func:`recent_posts` output into one row: ``length`` and the arrays ``date`` and ``content``."""
    aggregated = posts.agg(
        sort_array(collect_list(struct("recency", "date_text", "content"))).alias(
            "rows"
        )
    )
    return aggregated.selectExpr(
        "size(rows) as length", "rows.date_text as date", "rows.content"
    )


def sentiment_hours(sentiments: DataFrame) -> DataFrame:
    """Aggregate the sentiment series to one row per hour, with per-minute values in parallel arrays, oldest first."""
    counts = [
        coalesce(name, lit(0)).cast("double").alias(name) for name in SENTIMENTS.values
    ]
    minute_entry = struct(
        "window_end", display_time("window_end").alias("dates"), *counts
    )
    return (
        sentiments.groupBy(window_start("window_end", HOUR).alias("hour_start"))
        .agg(sort_array(collect_list(minute_entry)).alias("rows"))
        .selectExpr(
            "hour_start",
            "size(rows) as entries",
            "rows.dates",
            *[f"rows.{name}" for name in SENTIMENTS.values],
        )
    )


def hashtag_text(windows: DataFrame, page_size: int | None = None) -> DataFrame:
    """Concatenate each window's tags into a space-separated string, in code-point order.

    A window's text is a single value containing each of its tags once. If a minute can have too
    many distinct tags for one value, set ``page_size`` to split the text into numbered pages.
    """
    tags = windows.select("window_end", "hashtag")
    group_cols = ["window_end"]
    if page_size:
        tags = _paginate(tags, "window_end", ["hashtag"], page_size)
        group_cols = ["window_end", "page_no"]
    return tags.groupBy(*group_cols).agg(
        count("*").alias("entries"),
        array_join(sort_array(collect_list("hashtag")), " ").alias("hashtags"),
    )


def activity_pages(activity: DataFrame, page_size: int = 100) -> DataFrame:
    """Paginate each minute's activity in chronological order, with one row of parallel arrays per page."""
    minute_start = window_start("posted_at", MINUTE).alias("minute_start")
    posts = activity.select(minute_start, "posted_at", "post_id", "user_name")
    entry = struct(
        "posted_at", "post_id", "user_name", display_time("posted_at").alias("date")
    )
    return (
        _paginate(posts, "minute_start", ["posted_at", "post_id"], page_size)
        .groupBy("minute_start", "page_no")
        .agg(sort_array(collect_list(entry)).alias("rows"))
        .selectExpr(
            "minute_start",
            "page_no",
            "rows.post_id as ids",
            "rows.date as dates",
            "rows.user_name as users",
        )
    )


def _paginate(
    df: DataFrame, group_col: str, order_cols: list[str], page_size: int
) -> DataFrame:
    page_no = ceil(col("place") / page_size).cast("int")
    return rank_within_groups(df, group_col, order_cols, "place").withColumn(
        "page_no", page_no
    )
