"""Queries that run the pipeline from raw feed to stored tables and monitor feed health."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_millis

from tagtide.functions.times import utc_date
from tagtide.jobs.archive import quarantine_rejects, write_authors
from tagtide.operators import events, monitoring, sketches
from tagtide.plans.common import (
    load_lexicon_scorer,
    create_temp_store,
    raw_events,
    create_available_now_run,
    load_tracked_keywords,
)
from tagtide.session import new_scratch_path
from tagtide.sources.dataset import open_dataset
from tagtide.sources.folders import AppendFolder
from tagtide.sources.schemas import ACTIVITY, HASHTAGS, MESSAGES, POSTS, SENTIMENTS
from tagtide.sources.store import Store
from tagtide.streaming.chain import chain, reconcile_hourly_counts
from tagtide.streaming.collect import collect, open_archive
from tagtide.streaming.digest import digest
from tagtide.streaming.ingest import ingest


def collect_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collect stage on the full raw feed and return the archive."""
    dataset = open_dataset(spark, data_dir)
    root = new_scratch_path(spark, "collect")
    sink = AppendFolder(spark, f"{root}/collected", MESSAGES)
    collect(
        dataset.channel("raw_events"),
        load_tracked_keywords(dataset),
        f"{root}/archive",
        sink,
        create_available_now_run(spark),
    )
    archive = open_archive(spark, f"{root}/archive").read()
    return archive.select(
        "msg_id", utc_date("received_at").alias("archive_day"), "payload"
    )


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stage on the full raw feed and decode the post messages it publishes."""
    root = new_scratch_path(spark, "ingest")
    sink = AppendFolder(spark, f"{root}/post_messages", MESSAGES)
    ingest(
        open_dataset(spark, data_dir).channel("raw_events"),
        sink,
        f"{root}/quarantine",
        create_available_now_run(spark),
    )
    posts = events.decode_posts(sink.read())
    return posts.select(
        "post_id", unix_millis("posted_at").alias("date_ms"), "user_name", "content"
    )


def digest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the digest stage on all post messages and return the union of its four output tables."""
    dataset = open_dataset(spark, data_dir)
    store = create_temp_store(spark)
    digest(
        dataset.channel("post_messages"),
        store,
        load_lexicon_scorer(dataset),
        create_available_now_run(spark),
    )
    return _union_tables(store)


def raw_feed_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collect, ingest and digest stages and reconcile their hourly message counts."""
    dataset = open_dataset(spark, data_dir)
    root = new_scratch_path(spark, "chain")
    feed = dataset.channel("raw_events")
    chain(
        spark,
        feed,
        load_tracked_keywords(dataset),
        load_lexicon_scorer(dataset),
        root,
        create_available_now_run(spark),
    )
    return reconcile_hourly_counts(spark, root)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events that fail validation, each with its first failed rule."""
    rejects = quarantine_rejects(
        raw_events(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return rejects.select("msg_id", "reason", "payload")


def undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post messages that the digest stage would reject, with the rejection reason."""
    decoded = events.decode_posts(
        open_dataset(spark, data_dir).read_texts("post_messages")
    )
    return events.rejected(decoded).select("msg_id", "reason", "payload")


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each author in the raw events."""
    return write_authors(
        raw_events(spark, data_dir), new_scratch_path(spark, "authors")
    )


def ingest_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and redelivered raw events per hour."""
    return monitoring.hourly_quality(raw_events(spark, data_dir))


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages matched by each tracked keyword, to help prune the keyword list."""
    dataset = open_dataset(spark, data_dir)
    return monitoring.keyword_yield(
        dataset.read_texts("raw_events"), load_tracked_keywords(dataset)
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed outages: gaps of ten minutes or more in which no post arrived."""
    return monitoring.feed_gaps(open_dataset(spark, data_dir).read("posts"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of post arrival delay, to help choose the allowed lateness for windows."""
    return sketches.delay_quantiles(open_dataset(spark, data_dir).read("posts"))


def _union_tables(store: Store) -> DataFrame:
    """Union all four tables into a common schema, filling missing columns with null."""
    sentiments = (
        store.table(SENTIMENTS).read().withColumnRenamed("window_end", "moment")
    )
    tables = {
        POSTS.name: store.table(POSTS)
        .read()
        .toDF("item", "moment", "user_name", "content"),
        ACTIVITY.name: store.table(ACTIVITY).read().toDF("item", "moment", "user_name"),
        HASHTAGS.name: store.table(HASHTAGS).read().toDF("item", "moment", "n"),
        SENTIMENTS.name: sentiments.unpivot("moment", SENTIMENTS.values, "item", "n"),
    }
    table_dfs = [
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs)
