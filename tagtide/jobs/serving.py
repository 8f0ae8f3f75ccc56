"""Serving layer for chart clients: four JSON exports and three chart datasets.

Each export writes a new version under ``output`` and returns the exported rows. ``as_of`` is the read time
used to apply the TTL: rows expire 24 hours after they are written.
"""

from datetime import datetime

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagtide.functions.times import DAY, as_utc
from tagtide.operators import charts, exports
from tagtide.session import materialize
from tagtide.sources.folders import publish_documents
from tagtide.sources.schemas import ACTIVITY, HASHTAGS, POSTS, SENTIMENTS
from tagtide.sources.store import LogProvider


def export_sentiments(store: LogProvider, as_of: datetime, output: str) -> DataFrame:
    """Export one document per hour with ``length``, ``date`` and an array of counts for each sentiment class."""
    hourly = exports.sentiment_hours(store.log(SENTIMENTS).live(as_of))
    return _export(hourly, output, entries="length", dates="date")


def export_hashtag_text(
    store: LogProvider, as_of: datetime, output: str, page_size: int | None = None
) -> DataFrame:
    """Export one document per window with its ``hashtags`` as space-separated text."""
    return _export(
        exports.hashtag_text(store.log(HASHTAGS).live(as_of), page_size), output
    )


def export_activity(
    store: LogProvider, as_of: datetime, output: str, page_size: int = 100
) -> DataFrame:
    """Export one document per minute and page with the parallel arrays ``id``, ``date`` and ``user``."""
    pages = exports.activity_pages(store.log(ACTIVITY).live(as_of), page_size)
    return _export(pages, output, ids="id", dates="date", users="user")


def export_recent_posts(store: LogProvider, output: str, n: int = 100) -> DataFrame:
    """Export the latest ``n`` posts as one document with ``length`` and parallel ``date`` and ``content`` arrays."""
    recent = materialize(exports.recent_posts(store.log(POSTS).newest(n).standing(), n))
    publish_documents(exports.recent_posts_document(recent), output)
    return recent


def sentiment_timeline(
    store: LogProvider, as_of: datetime, fill: bool = False
) -> DataFrame:
    """Compute diverging sentiment bands for the last ten stored minutes.

    If ``fill`` is set, use the ten minutes before ``as_of`` instead, so that an idle feed shows as zeros.
    """
    return charts.sentiment_timeline(
        store.log(SENTIMENTS).live(as_of), until=as_of if fill else None
    )


def tag_cloud(
    store: LogProvider, as_of: datetime, stop_words: DataFrame | None = None
) -> DataFrame:
    """Return the 250 terms that appear in the most unexpired windows. Stop words default to Spark's English list."""
    windows = store.log(HASHTAGS).live(as_of)
    if stop_words is None:
        stop_words = _english_stop_words(windows.sparkSession)
    return charts.tag_cloud(windows, stop_words)


def activity_histogram(store: LogProvider, as_of: datetime) -> DataFrame:
    """Count posts per clock hour over the 24 hours before ``as_of``."""
    return charts.activity_histogram(
        store.log(ACTIVITY).around(as_utc(as_of) - DAY, as_of).live(as_of), as_of
    )


def _export(df: DataFrame, output: str, **column_mapping: str) -> DataFrame:
    return publish_documents(df.withColumnsRenamed(column_mapping), output).toDF(
        *df.columns
    )


def _english_stop_words(spark: SparkSession) -> DataFrame:
    return spark.tvf.explode(
        lit(StopWordsRemover.loadDefaultStopWords("english"))
    ).toDF("word")
