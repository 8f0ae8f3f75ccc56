"""User activity: post history, most active users and sessionization. User names are matched exactly."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    pmod,
    unix_micros,
)

from tagtide.functions.times import (
    DAY,
    HOUR,
    to_micros,
    seconds_between,
    shift_timestamp,
    utc_date,
    window_start,
)
from tagtide.operators.grouping import rank_with_lead, top_n_per_group, with_group_share

SESSION_GAP = timedelta(minutes=30)


def history(posts: DataFrame) -> DataFrame:
    """Rank each user's posts newest first and add the seconds since the previous post. Null users are dropped."""
    user_posts = posts.filter("user_name is not null").select(
        "user_name", "post_id", "posted_at"
    )
    newest_first = [desc("posted_at"), "post_id"]
    ranked = rank_with_lead(
        user_posts, "user_name", newest_first, "recency", look_ahead=["posted_at"]
    )
    gap_seconds = floor(seconds_between("next_posted_at", "posted_at"))
    return ranked.select(
        "user_name",
        "recency",
        "post_id",
        "posted_at",
        gap_seconds.alias("pause_seconds"),
    )


def rank_most_active(activity: DataFrame, n: int = 20) -> DataFrame:
    """Return each day's top ``n`` users by post count, with their share of posts and distinct active hours."""
    hour_of_day = floor(
        pmod(unix_micros("posted_at"), lit(to_micros(DAY))) / to_micros(HOUR)
    )
    # Use a bitmask with one bit per hour to count distinct hours without a second shuffle.
    hour_bitmask = bit_or(F.pow(lit(2), hour_of_day).cast("int"))
    daily_counts = activity.groupBy(
        utc_date("posted_at").alias("post_day"), "user_name"
    ).agg(count("*").alias("n_posts"), bit_count(hour_bitmask).alias("active_hours"))
    top_users = top_n_per_group(
        daily_counts, ["post_day"], [desc("n_posts"), "user_name"], n, "user_rank"
    )
    return with_group_share(
        top_users, daily_counts, "post_day", "n_posts", "post_share"
    ).select(
        "post_day", "user_name", "n_posts", "post_share", "active_hours", "user_rank"
    )


def to_single_post_sessions(activity: DataFrame) -> DataFrame:
    """Convert each post to a single-post session, as input for :func:`merge_sessions`."""
    return activity.selectExpr(
        "user_name",
        "posted_at as session_start",
        "posted_at as session_end",
        "1L as n_posts",
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``gap`` apart."""
    session_aggs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_posts").alias("n_posts"),
    )
    # Sessions that start in the same gap-sized bucket always merge, so pre-aggregate to one row
    # per bucket to limit skew from very active users before partitioning by user.
    buckets = sessions.groupBy(
        "user_name", window_start("session_start", gap).alias("slot")
    ).agg(*session_aggs)
    user_window = Window.partitionBy("user_name").orderBy("slot")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "after_pause", col("session_start") > shift_timestamp(max_previous_end, gap)
        )
        .withColumn("session_no", count_if("after_pause").over(user_window))
        .groupBy("user_name", "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )
