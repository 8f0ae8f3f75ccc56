"""Queries for exploring and searching the raw event archive."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs.archive import catalog_fields, write_typed_archive
from tagtide.operators import archive, geo, search
from tagtide.plans.common import raw_events
from tagtide.session import new_scratch_path
from tagtide.sources.dataset import open_dataset


def archive_typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's declared fields as typed columns."""
    typed_archive = write_typed_archive(
        raw_events(spark, data_dir), new_scratch_path(spark, "typed-archive")
    )
    return typed_archive.drop("received_at", "payload")


def archive_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages matching each saved full-text search."""
    dataset = open_dataset(spark, data_dir)
    return search.search_text(
        dataset.read_texts("raw_events"), dataset.read("saved_searches")
    )


def archive_field_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages matching each saved exact-value search."""
    dataset = open_dataset(spark, data_dir)
    return search.match_fields(
        dataset.read_texts("raw_events"), dataset.read("saved_searches")
    )


def archive_within_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages within each map area's bounding box."""
    dataset = open_dataset(spark, data_dir)
    return geo.filter_within_areas(
        dataset.read_texts("raw_events"), dataset.read("map_areas")
    )


def area_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent platform hashtags in each map area."""
    dataset = open_dataset(spark, data_dir)
    return geo.top_hashtags_per_area(
        dataset.read_texts("raw_events"), dataset.read("map_areas")
    )


def archive_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all archive fields with their types, index mappings and type conflicts."""
    return catalog_fields(
        raw_events(spark, data_dir), new_scratch_path(spark, "fields")
    )


def archive_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each of the archive's main string fields."""
    return archive.facets(raw_events(spark, data_dir))


def entity_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived posts per platform hashtag."""
    return archive.platform_tag_counts(raw_events(spark, data_dir))


def hashtag_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hashtags extracted from the text with those provided by the platform."""
    return archive.tag_source_agreement(raw_events(spark, data_dir))


def most_reposted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most reposted posts."""
    return archive.most_reposted(raw_events(spark, data_dir))
