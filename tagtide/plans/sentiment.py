"""Lexicon-based sentiment queries: sentence and post scores, and aggregates by time, topic, user and location."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import charts, sentiment
from tagtide.operators.hashtags import with_hashtags
from tagtide.operators.series import fill_missing_windows
from tagtide.plans.common import load_lexicon_scorer, load_tracked_keywords
from tagtide.sources.dataset import Dataset, open_dataset
from tagtide.sources.schemas import POSTS


def score_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence of the stored posts with its lexicon weight and sentiment class."""
    data = open_dataset(spark, data_dir)
    return load_lexicon_scorer(data).weigh(
        sentiment.split_sentences(data.log(POSTS).standing())
    )


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored post with the sentiment class of its longest sentence."""
    return _scored_posts(open_dataset(spark, data_dir)).select(
        *POSTS.key, "sentence", "score"
    )


def sentiment_counts_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute per-minute sentiment counts from the posts, zero-filling empty minutes."""
    return fill_missing_windows(
        sentiment.count_per_window(_scored_posts(open_dataset(spark, data_dir)))
    )


def sentiment_stack_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly diverging sentiment chart over the full history."""
    return charts.hourly_sentiment_stack(_scored_posts(open_dataset(spark, data_dir)))


def keyword_sentiment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post volume and sentiment by tracked keyword and hour."""
    data = open_dataset(spark, data_dir)
    return sentiment.aggregate_by_keyword_and_hour(
        _scored_posts(data, load_tracked_keywords(data).attach)
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post volume and sentiment by hashtag and day."""
    return sentiment.aggregate_by_hashtag_and_day(
        _scored_posts(open_dataset(spark, data_dir), with_hashtags)
    )


def user_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by user to identify consistently hostile or positive users."""
    return sentiment.aggregate_by_user(_scored_posts(open_dataset(spark, data_dir)))


def language_sentiment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post volume and follower reach by author language and sentiment class."""
    data = open_dataset(spark, data_dir)
    return sentiment.aggregate_by_language(
        data.read_texts("raw_events"), load_lexicon_scorer(data)
    )


def geo_sentiment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume and mean score of geotagged posts on a one-degree grid."""
    data = open_dataset(spark, data_dir)
    return sentiment.aggregate_by_grid_cell(
        data.read_texts("raw_events"), load_lexicon_scorer(data)
    )


def _scored_posts(
    data: Dataset, *transforms: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    score_posts = partial(sentiment.score_posts, scorer=load_lexicon_scorer(data))
    return data.log(POSTS).derive(score_posts, *transforms).standing()
