"""Queries that run each streaming job over a dataset's entire stream and return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.plans.common import (
    READ_TIME,
    load_lexicon_scorer,
    create_temp_store,
    create_available_now_run,
    load_tracked_keywords,
)
from tagtide.session import new_scratch_path
from tagtide.sources.dataset import open_dataset
from tagtide.sources.folders import read_table
from tagtide.sources.schemas import ACTIVITY, HASHTAGS, POSTS, SENTIMENTS
from tagtide.streaming import activity, closing, counts, heavy, reposts, trends


def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running hashtag counts per event-time minute, including late posts."""
    store = create_temp_store(spark)
    counts.count_hashtags(
        open_dataset(spark, data_dir).stream("posts"),
        store,
        create_available_now_run(spark),
    )
    return store.table(HASHTAGS).read()


def stream_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running sentiment counts per event-time minute, including late posts."""
    data = open_dataset(spark, data_dir)
    store = create_temp_store(spark)
    counts.count_sentiments(
        data.stream("posts"),
        store,
        load_lexicon_scorer(data),
        create_available_now_run(spark),
    )
    return store.table(SENTIMENTS).read()


def stream_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the throughput and delay of the post stream per arrival minute."""
    store = create_temp_store(spark)
    counts.measure_volume(
        open_dataset(spark, data_dir).stream("posts"),
        store,
        create_available_now_run(spark),
    )
    return store.table(counts.POST_VOLUME).read()


def stream_lateness_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late hashtag counts per minute, with two minutes of allowed lateness."""
    store = create_temp_store(spark)
    counts.count_on_time(
        open_dataset(spark, data_dir).stream("posts"),
        store,
        create_available_now_run(spark),
    )
    return store.table(counts.ON_TIME_HASHTAGS).read()


def stream_closed_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final hashtag counts for closed one-minute windows, with two minutes of allowed lateness."""
    output_path = new_scratch_path(spark, "closed-hashtags")
    closing.close_hashtag_windows(
        open_dataset(spark, data_dir).stream("posts"),
        output_path,
        create_available_now_run(spark),
    )
    return read_table(spark, output_path, HASHTAGS.schema)


def stream_closed_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final sentiment counts for closed one-minute windows, with two minutes of allowed lateness."""
    data = open_dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "closed-sentiments")
    closing.close_sentiment_windows(
        data.stream("posts"),
        load_lexicon_scorer(data),
        output_path,
        create_available_now_run(spark),
    )
    return read_table(spark, output_path, SENTIMENTS.schema)


def stream_sliding_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags per 15-minute window, sliding every five minutes."""
    store = create_temp_store(spark)
    trends.rank_sliding_trends(
        open_dataset(spark, data_dir).stream("posts"),
        store,
        create_available_now_run(spark),
    )
    return store.table(trends.SLIDING_TRENDS).read()


def stream_negativity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-minute windows in which posts mentioning a tracked keyword are mostly negative."""
    data = open_dataset(spark, data_dir)
    store = create_temp_store(spark)
    keywords = load_tracked_keywords(data)
    scorer = load_lexicon_scorer(data)
    trends.alert_on_negativity(
        data.stream("posts"), store, keywords, scorer, create_available_now_run(spark)
    )
    return store.table(trends.NEGATIVITY_ALERTS).read()


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy-hitter hashtags of the entire stream using a bounded-size sketch."""
    store = create_temp_store(spark)
    heavy.summarise_hashtags(
        open_dataset(spark, data_dir).stream("posts"),
        store,
        create_available_now_run(spark),
    )
    return heavy.get_heavy_hitters(store)


def stream_activity_table(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Build an activity table from the post stream and return its unexpired rows."""
    store = create_temp_store(spark)
    activity.record_activity(
        open_dataset(spark, data_dir).stream("posts"),
        store,
        create_available_now_run(spark),
    )
    log = store.log(ACTIVITY)
    return log.live(as_of).select(*ACTIVITY.columns, log.expires_at())


def stream_dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the post stream, keeping the first delivery of each post."""
    output_path = new_scratch_path(spark, "first-deliveries")
    activity.deduplicate(
        open_dataset(spark, data_dir).stream("posts"),
        output_path,
        create_available_now_run(spark),
    )
    return (
        activity.open_deduplicated_posts(spark, output_path)
        .read()
        .select(*POSTS.key, "write_id", *POSTS.values)
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user activity, starting a new session after a gap of more than 30 minutes."""
    store = create_temp_store(spark)
    activity.track_sessions(
        open_dataset(spark, data_dir).stream("activity_writes"),
        store,
        create_available_now_run(spark),
    )
    sessions = store.table(activity.SESSIONS).read()
    return sessions.select("user_name", "session_start", "session_end", "n_posts")


def stream_early_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reposts made within an hour of the original post."""
    output_path = new_scratch_path(spark, "early-reposts")
    reposts.match_early_reposts(
        open_dataset(spark, data_dir).channel("raw_events"),
        output_path,
        create_available_now_run(spark),
    )
    return reposts.open_repost_pairs(spark, output_path).read()
