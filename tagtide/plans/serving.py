"""Serving queries over the stored tables: exports, charts and row-limited series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs import serving
from tagtide.operators import charts, exports
from tagtide.plans.common import READ_TIME
from tagtide.session import new_scratch_path
from tagtide.sources.dataset import open_dataset
from tagtide.sources.schemas import ACTIVITY, HASHTAGS

ACTIVITY_CHART_ROWS = 7_000


def export_sentiments(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Export the unexpired sentiment series as parallel arrays, one document per hour."""
    return serving.export_sentiments(
        open_dataset(spark, data_dir), as_of, new_scratch_path(spark, "export")
    )


def export_hashtag_text(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Export unexpired hashtags as space-separated text, one document per window."""
    return serving.export_hashtag_text(
        open_dataset(spark, data_dir), as_of, new_scratch_path(spark, "export")
    )


def export_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Export all unexpired activity as parallel arrays, splitting each minute into pages of 100 rows."""
    return serving.export_activity(
        open_dataset(spark, data_dir), as_of, new_scratch_path(spark, "export")
    )


def export_recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the date and text of the 100 latest posts."""
    return serving.export_recent_posts(
        open_dataset(spark, data_dir), new_scratch_path(spark, "export")
    )


def sentiment_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Return diverging sentiment bands and their axis range for the last ten stored minutes."""
    return serving.sentiment_timeline(open_dataset(spark, data_dir), as_of)


def tag_cloud(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Return the 250 terms that appear in the most unexpired windows, with font sizes."""
    data = open_dataset(spark, data_dir)
    return serving.tag_cloud(data, as_of, data.read("stop_words"))


def term_weights_by_occurrence(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Return all tag cloud terms weighted by hashtag occurrence count, with font sizes."""
    data = open_dataset(spark, data_dir)
    terms = charts.term_frequencies(
        data.log(HASHTAGS).live(as_of), data.read("stop_words"), "occurrences"
    )
    return charts.with_font_size(terms).withColumnRenamed("n", "occurrences")


def activity_histogram(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Return post counts per clock hour over the last day, along with the peak count."""
    return serving.activity_histogram(open_dataset(spark, data_dir), as_of)


def latest_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Return the 7,000 latest unexpired activity rows."""
    latest = exports.get_latest_posts(
        open_dataset(spark, data_dir).log(ACTIVITY).live(as_of), ACTIVITY_CHART_ROWS
    )
    return latest.select("recency", *ACTIVITY.columns)
