"""Digest job: populate the four stored tables from the stream of post messages."""

from functools import cache

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import MINUTE, shift_timestamp, window_end
from tagtide.operators import events, hashtags, sentiment
from tagtide.operators.sentiment import Scorer
from tagtide.operators.series import fill_missing_windows, get_time_range
from tagtide.session import cache_and_fan_out
from tagtide.sources.channels import Source
from tagtide.sources.schemas import ACTIVITY, HASHTAGS, POSTS, SENTIMENTS, STORED_TABLES
from tagtide.sources.store import Store
from tagtide.streaming.run import Run


def digest(source: Source, store: Store, scorer: Scorer, run: Run) -> StreamingQuery:
    """Upsert posts and activity, and maintain hashtag and sentiment counts per arrival minute.

    If a post is delivered more than once, the delivery with the highest ``msg_id`` is stored, but
    all deliveries are counted. Undecodable messages are quarantined in the store.
    """
    store.create_tables()
    for spec in (HASHTAGS, SENTIMENTS):
        store.table(spec).counting_by("arrival")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        decoded = events.clear_valid_payloads(events.decode_posts(batch_df))
        posts = events.accepted(decoded).withColumnRenamed("msg_id", "write_id")
        get_bounds = cache(lambda: _get_batch_time_bounds(posts))
        cache_and_fan_out(
            decoded,
            lambda: store.table(POSTS).upsert(posts, batch_label),
            lambda: store.table(ACTIVITY).upsert(
                posts, batch_label, get_bounds().last_written
            ),
            lambda: store.table(HASHTAGS).accumulate(
                _count_batch_hashtags(posts), batch_label
            ),
            lambda: store.table(SENTIMENTS).accumulate(
                _count_batch_sentiments(posts, get_bounds(), scorer, store), batch_label
            ),
            lambda: store.undecodable().append(events.rejected(decoded), batch_label),
            first=get_bounds,
        )

    # In a streaming query, current_timestamp() is the batch timestamp, which is stable across replays.
    messages = source.stream().withColumn("written_at", current_timestamp())
    return run.for_each_batch(messages, write_batch, *map(store.table, STORED_TABLES))


def _get_batch_time_bounds(posts: DataFrame) -> Row:
    """Return the first and last arrival minute and last write time in epoch microseconds (nulls if no posts)."""
    arrival_minute = unix_micros(window_end("received_at"))
    return posts.agg(
        F.min(arrival_minute).alias("first_minute"),
        F.max(arrival_minute).alias("last_minute"),
        F.max(unix_micros("written_at")).alias("last_written"),
    ).first()


def _count_batch_hashtags(posts: DataFrame) -> DataFrame:
    return hashtags.count_per_window(hashtags.with_hashtags(posts), "received_at")


def _count_batch_sentiments(
    posts: DataFrame, bounds: Row, scorer: Scorer, store: Store
) -> DataFrame:
    """Count sentiment classes, zero-filling empty minutes within the batch and between it and the stored series."""
    # The result runs in fill_range's session. Use the batch's session, since only it has the settings
    # the batch was cached with.
    table = Store(posts.sparkSession, store.root).table(SENTIMENTS)
    days = table.days()
    stored_range = get_time_range(table.log(days[:1] + days[-1:]).writes, "window_end")
    fill_range = stored_range.select(
        least(
            timestamp_micros(lit(bounds.first_minute)), shift_timestamp("last", MINUTE)
        ),
        greatest(
            timestamp_micros(lit(bounds.last_minute)), shift_timestamp("first", -MINUTE)
        ),
    ).toDF("first", "last")
    return fill_missing_windows(
        sentiment.count_per_window(sentiment.score_posts(posts, scorer), "received_at"),
        fill_range,
    )
