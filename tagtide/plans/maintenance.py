"""Table maintenance queries. Datasets are read-only, so their write logs are first loaded into a new store."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs import maintenance
from tagtide.plans.common import READ_TIME, create_temp_store
from tagtide.sources.dataset import LOG_NAMES, open_dataset
from tagtide.sources.schemas import HASHTAGS, POSTS

REPAIR_DAY = date(2025, 3, 11)


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the post write log in daily increments and return the resulting table."""
    table = create_temp_store(spark).table(POSTS)
    maintenance.load_increments(open_dataset(spark, data_dir).read("posts"), table)
    return table.log().standing().select(*POSTS.columns, "write_id", "written_at")


def compact_hashtags(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Compact the hashtag table and return all rows remaining in its files."""
    store = create_temp_store(spark)
    table = store.table(HASHTAGS).create()
    table.upsert(open_dataset(spark, data_dir).read("hashtag_writes"))
    maintenance.compact(store, HASHTAGS, as_of)
    compacted_log = table.log()
    return compacted_log.writes.select(
        *HASHTAGS.columns, "write_id", compacted_log.expires_at()
    )


def retention_report(
    spark: SparkSession, data_dir: str, as_of: datetime = READ_TIME
) -> DataFrame:
    """Count duplicate, superseded, expired and live rows per write log and day."""
    report = maintenance.retention_report(open_dataset(spark, data_dir), as_of)
    return report.replace(LOG_NAMES, subset="table_name")


def backfill_posts_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the post table from the raw archive and return each post with its merge action."""
    dataset = open_dataset(spark, data_dir)
    store = create_temp_store(spark)
    table = store.table(POSTS).create()
    table.upsert(dataset.read("posts"))
    changes = maintenance.backfill_posts(
        dataset.read_texts("raw_events"), store, f"{store.root}/quarantine"
    )
    return (
        table.read()
        .join(changes, POSTS.key, "left")
        .fillna({"merge_action": "unchanged"})
    )


def hashtag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drift between the hashtag table and a recount on the same basis, excluding expired minutes."""
    dataset = open_dataset(spark, data_dir)
    return maintenance.check_hashtags(dataset, dataset.deliveries())


def repair_hashtag_day(
    spark: SparkSession, data_dir: str, day: date = REPAIR_DAY
) -> DataFrame:
    """Recompute one day of hashtag counts from the posts and return the full hashtag table."""
    dataset = open_dataset(spark, data_dir)
    store = create_temp_store(spark)
    table = store.table(HASHTAGS).create()
    table.upsert(dataset.read("hashtag_writes"))
    maintenance.repair_hashtag_day(store, day, posts_from=dataset)
    return table.read().withColumn("recounted", HASHTAGS.is_on(day.isoformat()))


def hashtag_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the per-minute hashtag table to hourly and daily counts."""
    return maintenance.roll_up_hashtags(
        open_dataset(spark, data_dir), create_temp_store(spark)
    )
