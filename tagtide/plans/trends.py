"""Hashtag queries: frequency, trends over time and co-occurrence."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import charts, cooccurrence, hashtags, sketches
from tagtide.plans.common import READ_TIME, load_tracked_keywords
from tagtide.sources.dataset import open_dataset
from tagtide.sources.schemas import HASHTAGS, POSTS


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag occurrence in the stored posts, with its position in the post."""
    return hashtags.occurrences(_tagged_posts(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each hashtag per minute."""
    return hashtags.count_per_window(_tagged_posts(spark, data_dir))


def trending_hashtags(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Return the top five hashtags per unexpired window, with their rank in the previous minute."""
    return hashtags.rank_trending(
        open_dataset(spark, data_dir).log(HASHTAGS).live(as_of)
    )


def hashtag_history(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Return the ten latest unexpired windows for each hashtag."""
    return hashtags.history(open_dataset(spark, data_dir).log(HASHTAGS).live(as_of))


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a hashtag's usage spikes relative to the preceding 24 hours."""
    return hashtags.detect_spikes(_tagged_posts(spark, data_dir))


def hashtag_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's first, last and peak minute, and its longest run of consecutive minutes."""
    return hashtags.summarize_lifetimes(hashtag_counts(spark, data_dir))


def hashtag_streamgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly streamgraph layers for the top ten hashtags, stacked around a centre line."""
    return charts.streamgraph(_tagged_posts(spark, data_dir))


def keyword_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty hashtags that co-occur most often with each tracked keyword."""
    data = open_dataset(spark, data_dir)
    post_log = data.log(POSTS).derive(
        hashtags.with_hashtags, load_tracked_keywords(data).attach
    )
    return hashtags.top_per_keyword(post_log.standing())


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least two posts, with their Jaccard similarity."""
    return cooccurrence.tag_pairs(_tagged_posts(spark, data_dir))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into connected components, using high-similarity pairs as edges."""
    return cooccurrence.find_tag_communities(hashtag_pairs(spark, data_dir))


def approx_hashtag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per hashtag and day, across all versions of each post."""
    return sketches.estimate_hashtag_audience(
        hashtags.with_hashtags(open_dataset(spark, data_dir).read_texts("posts"))
    )


def _tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        open_dataset(spark, data_dir)
        .log(POSTS)
        .derive(hashtags.with_hashtags)
        .standing()
    )
