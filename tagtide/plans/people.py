"""User and author queries: post history, active user counts, and reply and repost graphs."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs.maintenance import sketch_users
from tagtide.operators import networks, users
from tagtide.plans.common import create_temp_store, raw_events
from tagtide.sources.dataset import open_dataset
from tagtide.sources.schemas import ACTIVITY, POSTS


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's posts newest first and add the seconds since the previous post."""
    return users.history(open_dataset(spark, data_dir).log(POSTS).standing())


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 users by post count, with their share of posts."""
    return users.rank_most_active(
        open_dataset(spark, data_dir).log(ACTIVITY).standing()
    )


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active users per hour and over a rolling 24-hour window."""
    return sketch_users(open_dataset(spark, data_dir), create_temp_store(spark))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank in the repost graph."""
    return networks.author_influence(raw_events(spark, data_dir))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each archived post to the root post of its reply thread."""
    return networks.reply_threads(raw_events(spark, data_dir))
