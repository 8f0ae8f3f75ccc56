"""Heavy-hitter hashtags over an entire stream, with memory use independent of the number of distinct tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, current_timestamp, desc, explode
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import DAY, window_start
from tagtide.operators.hashtags import with_hashtags
from tagtide.operators.sketches import heavy_hashtags, merge_heavy_hitters
from tagtide.session import cached
from tagtide.sources.schemas import TableSpec
from tagtide.sources.store import Store
from tagtide.streaming.run import Run

# With this many counters, a count is underestimated by at most 0.05% of all occurrences. A 0.4%
# threshold therefore reports every tag with a share of at least 0.45%, and none below 0.4%.
CAPACITY = 2_000
MIN_SHARE = 0.004

# One row per processing day, holding the cumulative summary as of that day's last batch.
HASHTAG_SUMMARY = TableSpec(
    "hashtag_summary",
    key_types={"run_day": "timestamp"},
    value_types={
        "total": "bigint",
        "counters": "array<struct<n: bigint, hashtag: string>>",
    },
    time="run_day",
)


def summarise_hashtags(
    posts: DataFrame, store: Store, run: Run, capacity: int = CAPACITY
) -> StreamingQuery:
    """Merge each batch into a summary of ``capacity`` counters, the only state kept between batches."""
    table = store.table(HASHTAG_SUMMARY).create()

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        occurrences = with_hashtags(batch_df).select(
            explode("hashtags").alias("hashtag")
        )
        with cached(
            occurrences.groupBy("hashtag").agg(count("*").alias("n"))
        ) as counts:
            summary = merge_heavy_hitters(read_latest_summary(store), counts, capacity)
            # The total increases whenever the summary changes, so it can be used to order writes.
            metadata_columns = {
                "run_day": window_start(current_timestamp(), DAY),
                "write_id": col("total"),
            }
            table.upsert(summary.withColumns(metadata_columns), batch_label)

    return run.for_each_batch(posts.select("content"), write_batch, table)


def read_latest_summary(store: Store) -> DataFrame:
    """Return the latest summary as a single row, or an empty DataFrame before the first batch."""
    table = store.table(HASHTAG_SUMMARY)
    # Read the last two days in case the clock was set back across midnight.
    return table.log(table.days()[-2:]).writes.orderBy(desc("write_id")).limit(1)


def get_heavy_hitters(store: Store, min_share: float = MIN_SHARE) -> DataFrame:
    """Return tags with at least ``min_share`` of all occurrences so far, with their counts and the exact total."""
    return heavy_hashtags(read_latest_summary(store), min_share)
