"""Sentiment scoring and aggregation for posts.

``scored_posts`` is the output of :func:`score_posts`. Its ``score`` ranges from 0 (hostile) to 4
(very positive) and is null for a post without text.
"""

from datetime import timedelta
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from tagtide.functions.text import longest_sentence, sentences
from tagtide.functions.times import HOUR, MINUTE, utc_date, window_end, window_start
from tagtide.operators.events import EVENT, accepted, latest_events, validate
from tagtide.operators.geo import event_point
from tagtide.operators.grouping import latest_per_key

CLASSES = ("hostile", "negative", "neutral", "positive", "very_positive")

# Follower counts that are negative or above this limit are treated as invalid.
MAX_FOLLOWERS = 2**31 - 1

# How very positive posts are counted: excluded, merged into ``positive``, or kept in their own column.
TopClassPolicy = Literal["drop", "fold", "keep"]


class Scorer(Protocol):
    """Interface for sentence classifiers. See :mod:`tagtide.models` for three implementations."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the sentiment class of the ``sentence`` column. Null sentences get a null score."""


def split_sentences(posts: DataFrame) -> DataFrame:
    """Return one row per sentence of each post, with its 1-based position."""
    exploded = posexplode(sentences("content")).alias("sentence_no", "sentence")
    return posts.select("post_id", "posted_at", exploded).withColumn(
        "sentence_no", col("sentence_no") + 1
    )


def score_posts(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Add each post's longest ``sentence`` and its ``score``. The other sentences are never scored."""
    return scorer.score(posts.withColumn("sentence", longest_sentence("content")))


def class_counts(top_class: TopClassPolicy = "drop") -> list[Column]:
    """Build a count aggregate for each sentiment class. The stored series has no ``very_positive`` column."""
    scores_by_class = {name: [score] for score, name in enumerate(CLASSES)}
    if top_class == "fold":
        scores_by_class["positive"] += scores_by_class["very_positive"]
    if top_class != "keep":
        del scores_by_class["very_positive"]
    return [
        count_if(col("score").isin(scores)).alias(name)
        for name, scores in scores_by_class.items()
    ]


def count_per_window(
    scored_posts: DataFrame,
    time_col: str = "posted_at",
    length: timedelta = MINUTE,
    top_class: TopClassPolicy = "drop",
) -> DataFrame:
    """Count posts in each sentiment class per window. ``n_posts`` counts all posts, including unscored ones."""
    by_window = scored_posts.groupBy(window_end(time_col, length).alias("window_end"))
    return by_window.agg(*class_counts(top_class), count("*").alias("n_posts"))


def aggregate_sentiment(
    scored_posts: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Compute total, negative and positive post counts and the mean score for each group."""
    return scored_posts.groupBy(*group_cols).agg(
        count("*").alias("n_posts"),
        expr("count_if(score < 2) as n_negative"),
        expr("count_if(score > 2) as n_positive"),
        avg("score").alias("mean_score"),
    )


def aggregate_by_keyword(scored_posts: DataFrame, period: Column) -> DataFrame:
    """Aggregate sentiment per period for each keyword in the ``keywords`` column."""
    return aggregate_sentiment(
        scored_posts.withColumn("keyword", explode("keywords")), "keyword", period
    )


def aggregate_by_keyword_and_hour(scored_posts: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_by_keyword` per clock hour of ``posted_at``."""
    return aggregate_by_keyword(
        scored_posts, window_start("posted_at", HOUR).alias("hour_start")
    )


def aggregate_by_hashtag_and_day(scored_posts: DataFrame) -> DataFrame:
    """Aggregate sentiment per UTC date for each distinct hashtag in the ``hashtags`` column."""
    exploded = scored_posts.withColumn("hashtag", explode(array_distinct("hashtags")))
    return aggregate_sentiment(
        exploded, "hashtag", utc_date("posted_at").alias("post_day")
    )


def aggregate_by_user(scored_posts: DataFrame) -> DataFrame:
    """Compute the mean score, share of hostile posts and latest score for each non-null ``user_name``."""
    return (
        scored_posts.filter("score is not null and user_name is not null")
        .groupBy("user_name")
        .agg(
            count("*").alias("n_posts"),
            avg("score").alias("mean_score"),
            expr("count_if(score = 0) / count(*) as hostile_share"),
            max_by("score", struct("posted_at", "post_id")).alias("latest_score"),
        )
    )


def aggregate_by_language(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the post count and follower reach of valid raw events per author language and sentiment class."""
    user = EVENT["user"]
    validated = validate(
        messages,
        lang=user["lang"].string(),
        followers=user["followers_count"].truncated_number(),
    )
    posts = latest_per_key(
        score_posts(accepted(validated), scorer), ["post_id"], "msg_id"
    )
    reach = when(
        col("followers").between(0, MAX_FOLLOWERS), col("followers")
    ).otherwise(0)
    return (
        posts.filter("score is not null")
        .groupBy("lang", "score")
        .agg(count("*").alias("n_posts"), F.sum(reach).alias("reach"))
        .withColumn(
            "reach_share",
            try_divide("reach", F.sum("reach").over(Window.partitionBy("lang"))),
        )
    )


def aggregate_by_grid_cell(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the post count and mean score of geolocated raw events per one-degree grid cell."""
    point = event_point()
    events = latest_events(
        messages, point=point, content=when(point.isNotNull(), EVENT["text"].string())
    )
    cell_cols = [
        floor(f"point.{axis}").cast("int").alias(f"cell_{axis}")
        for axis in ("lon", "lat")
    ]
    return (
        score_posts(events.filter("content is not null"), scorer)
        .groupBy(*cell_cols)
        .agg(count("score").alias("n_posts"), avg("score").alias("mean_score"))
        .filter("n_posts > 0")
    )
