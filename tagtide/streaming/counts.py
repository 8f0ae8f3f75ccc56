"""Running count tables over the stream of post writes.

Every row is counted, including duplicates, updates and late arrivals. Each micro-batch is aggregated
independently and appended as partial aggregates, which are merged on read and during compaction.
Batches therefore read no stored data and build up no state on the executors. See
:mod:`tagtide.streaming.closing` for counts that finalize their windows instead.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import shift_timestamp, window_end
from tagtide.operators import hashtags, monitoring, sentiment
from tagtide.operators.sentiment import CLASSES, Scorer
from tagtide.session import run_concurrently
from tagtide.sources.folders import AppendFolder
from tagtide.sources.schemas import HASHTAGS, POSTS, SENTIMENTS, TableSpec
from tagtide.sources.store import Store
from tagtide.streaming.run import Run

POST_VOLUME = TableSpec(
    "post_volume",
    SENTIMENTS.key_types,
    {"n_posts": "bigint", "n_delayed": "bigint", "max_delay": "double"},
    merged_by={"max_delay": "max"},
)
ARRIVAL_SENTIMENTS = TableSpec(
    "arrival_sentiments",
    SENTIMENTS.key_types,
    dict.fromkeys(("scored", *CLASSES), "bigint"),
)
ON_TIME_HASHTAGS = TableSpec(
    "on_time_hashtags", HASHTAGS.key_types, {"counts": "bigint", "missed": "bigint"}
)


def count_hashtags(posts: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Maintain per-minute hashtag counts by event time (the digest job uses arrival time)."""
    table = store.table(HASHTAGS).counting_by("posting")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.accumulate(
            hashtags.count_per_window(hashtags.with_hashtags(batch_df)), batch_label
        )

    return run.for_each_batch(posts.select("posted_at", "content"), write_batch, table)


def count_sentiments(
    posts: DataFrame, store: Store, scorer: Scorer, run: Run
) -> StreamingQuery:
    """Maintain per-minute sentiment counts by event time (the digest job uses arrival time)."""
    table = store.table(SENTIMENTS).counting_by("posting")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.accumulate(
            sentiment.count_per_window(sentiment.score_posts(batch_df, scorer)),
            batch_label,
        )

    return run.for_each_batch(posts.select("posted_at", "content"), write_batch, table)


def count_arrival_sentiments(
    posts: DataFrame, store: Store, scorer: Scorer, run: Run
) -> StreamingQuery:
    """Count all five sentiment classes for each arrival minute with at least one scored post."""
    table = store.table(ARRIVAL_SENTIMENTS).create()

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        counts = sentiment.count_per_window(
            sentiment.score_posts(batch_df, scorer), "written_at", top_class="keep"
        )
        table.accumulate(
            counts.withColumn("scored", sum(map(col, CLASSES))).filter("scored > 0"),
            batch_label,
        )

    return run.for_each_batch(posts.select("written_at", "content"), write_batch, table)


def measure_volume(posts: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Track the stream's throughput and delay per arrival minute."""
    table = store.table(POST_VOLUME).create()

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.accumulate(monitoring.post_volume(batch_df), batch_label)

    return run.for_each_batch(
        posts.select("posted_at", "written_at"), write_batch, table
    )


def late_posts(store: Store) -> AppendFolder:
    """Return the folder where :func:`count_on_time` stores late rows in full."""
    return AppendFolder(store.spark, f"{store.root}/late_posts", POSTS.write_schema)


def count_on_time(
    posts: DataFrame, store: Store, run: Run, grace: timedelta = timedelta(minutes=2)
) -> StreamingQuery:
    """Count hashtags in one-minute windows that close ``grace`` after they end; late uses count as ``missed``.

    Lateness is based on each row's ``written_at``. Unlike a watermark, this makes the result
    independent of micro-batch boundaries and allows late rows to be retained.
    """
    table = store.table(ON_TIME_HASHTAGS).create()
    minute_end = window_end("posted_at")
    is_late = col("written_at") >= shift_timestamp(minute_end, grace)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        counts = (
            hashtags.with_hashtags(batch_df)
            .withColumn("hashtag", explode("hashtags"))
            .groupBy("hashtag", minute_end.alias("window_end"))
            .agg(count_if(~is_late).alias("counts"), count_if(is_late).alias("missed"))
        )
        run_concurrently(
            store.spark,
            lambda: table.accumulate(counts, batch_label),
            lambda: late_posts(store).append(batch_df.filter(is_late), batch_label),
        )

    return run.for_each_batch(posts, write_batch, table)
