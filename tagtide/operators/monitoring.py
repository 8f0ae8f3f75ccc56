"""Health and data quality metrics for the feed and the stored tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    min_by,
    size,
)

from tagtide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_literal,
    seconds_between,
    shift_timestamp,
    utc_date,
    window_end,
    window_start,
)
from tagtide.operators.events import EVENT, json_objects, validate
from tagtide.operators.wordlists import Keywords
from tagtide.sources.schemas import HASHTAGS
from tagtide.sources.tables import WriteLog


def hourly_quality(messages: DataFrame) -> DataFrame:
    """Count accepted, rejected and redelivered raw events per arrival hour.

    An event is redelivered if a valid message with a lower ``msg_id``, in any hour, has the same ``post_id``.
    """
    deliveries = (
        validate(messages)
        .groupBy(
            window_start("received_at", HOUR).alias("hour_start"),
            expr("if(reason is null, post_id, null) as valid_id"),
        )
        .agg(count("*").alias("n"), F.min("msg_id").alias("msg_id"))
    )
    # After aggregation each id has at most one row per hour, so redeliveries cannot skew this window.
    is_first = col("msg_id") == F.min("msg_id").over(Window.partitionBy("valid_id"))
    return (
        deliveries.withColumn("is_first", is_first)
        .groupBy("hour_start")
        .agg(
            F.sum("n").alias("messages"),
            expr("sum(if(valid_id is null, 0, n)) as accepted"),
            expr("count_if(is_first and valid_id is not null) as first_deliveries"),
        )
        .selectExpr(
            "hour_start",
            "messages",
            "accepted",
            "messages - accepted as rejected",
            "accepted - first_deliveries as redelivered",
            "(messages - accepted) / messages as reject_share",
        )
    )


def feed_gaps(writes: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Find gaps of at least ``min_minutes`` whole minutes without writes, with the next minute's write count."""
    minute_counts = writes.groupBy(
        window_start("written_at", MINUTE).alias("minute")
    ).count()
    # Sessionize each day in parallel, so only the few resulting sessions need a global sort.
    day_window = Window.partitionBy("day").orderBy("minute")
    idle_minutes = seconds_between(lag("minute").over(day_window), "minute") / 60 - 1
    sessions = (
        minute_counts.withColumn("day", window_start("minute", DAY))
        .withColumn("after_gap", idle_minutes >= min_minutes)
        .withColumn("stretch", count_if("after_gap").over(day_window))
        .groupBy("day", "stretch")
        .agg(
            F.min("minute").alias("gap_end"),
            shift_timestamp(F.max("minute"), MINUTE).alias("stretch_end"),
            min_by("count", "minute").alias("rows_after"),
        )
    )
    return (
        sessions.withColumn(
            "gap_start", lag("stretch_end").over(Window.orderBy("gap_end"))
        )
        .withColumn(
            "gap_minutes", (seconds_between("gap_start", "gap_end") / 60).cast("bigint")
        )
        .filter(col("gap_minutes") >= min_minutes)
        .select("gap_start", "gap_end", "gap_minutes", "rows_after")
    )


def post_volume(writes: DataFrame, delay_threshold: timedelta = MINUTE) -> DataFrame:
    """Return the post count, the count delayed beyond ``delay_threshold`` and the maximum delay per arrival minute."""
    delay = seconds_between("posted_at", "written_at")
    return writes.groupBy(window_end("written_at").alias("window_end")).agg(
        count("*").alias("n_posts"),
        count_if(delay > delay_threshold.total_seconds()).alias("n_delayed"),
        F.max(delay).alias("max_delay"),
    )


def retention(write_log: WriteLog, as_of: datetime) -> DataFrame:
    """Count duplicate, superseded, expired and live rows in the write log per day."""
    write_day = utc_date("written_at").alias("write_day")
    logged_counts = (
        write_log.writes.groupBy("write_id", write_day)
        .count()
        .groupBy("write_day")
        .agg(F.sum("count").alias("logged"), count("*").alias("writes"))
    )
    is_expired = write_log.is_expired(as_of)
    current_counts = (
        write_log.standing()
        .groupBy(write_day)
        .agg(count_if(is_expired).alias("expired"), count_if(~is_expired).alias("live"))
    )
    return (
        logged_counts.join(current_counts, "write_day", "left")
        .fillna(0)
        .selectExpr(
            "write_day",
            "logged",
            "logged - writes as repeats",
            "writes - expired - live as superseded",
            "expired",
            "live",
        )
    )


def keyword_yield(messages: DataFrame, keywords: Keywords) -> DataFrame:
    """Count the raw events matching each tracked keyword, and those that match no other keyword."""
    events = keywords.attach(
        json_objects(messages, text=EVENT["text"].string()), "text"
    )
    match_counts = (
        events.select(
            explode("keywords").alias("keyword"),
            (size("keywords") == 1).alias("alone"),
            "received_at",
        )
        .groupBy("keyword")
        .agg(
            count("*").alias("caught"),
            count_if("alone").alias("caught_alone"),
            F.max("received_at").alias("last_caught_at"),
        )
    )
    return (
        keywords.words.toDF("keyword")
        .distinct()
        .join(match_counts, "keyword", "left")
        .fillna(0)
    )


def hashtag_drift(
    stored: DataFrame, recomputed: DataFrame, expiry_cutoff: datetime | None = None
) -> DataFrame:
    """Reconcile the hashtag table with counts recomputed from posts, per day, to show which days need repair.

    A window whose ``last_arrival`` is at or before ``expiry_cutoff`` is not reported missing, as it may have expired.
    """
    joined = stored.select(*HASHTAGS.columns, lit(True).alias("is_stored")).join(
        recomputed.withColumnRenamed("counts", "recount"), HASHTAGS.key, "full"
    )
    if expiry_cutoff:
        joined = joined.filter(
            isnotnull("is_stored")
            | (col("last_arrival") > timestamp_literal(expiry_cutoff))
        )
    return joined.groupBy(HASHTAGS.day().alias("window_day")).agg(
        expr("count_if(counts = recount) as agreeing"),
        expr(
            "count_if(is_stored and recount is not null and counts is distinct from recount) as differing"
        ),
        expr("count_if(is_stored is null) as missing"),
        expr("count_if(recount is null) as surplus"),
        expr("sum(abs(coalesce(counts, 0) - coalesce(recount, 0))) as miscounted_uses"),
    )
