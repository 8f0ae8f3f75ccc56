"""Append-only counts, emitted once when each one-minute window closes, for consumers that cannot handle updates.

A window closes ``lateness`` after its end. Each post's own ``written_at`` determines whether it is late, and
windows are published only after the job has caught up with its backlog. So, unlike with a watermark, the counts
do not depend on micro-batch boundaries. Late posts are not counted and are written in full to a side output.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import (
    EPOCH,
    MAX_MICROS,
    MICROSECOND,
    to_micros,
    overlaps,
    shift_timestamp,
    window_end,
)
from tagtide.operators import hashtags, sentiment
from tagtide.operators.sentiment import Scorer
from tagtide.session import cache_and_fan_out
from tagtide.sources.folders import AppendFolder
from tagtide.sources.schemas import HASHTAGS, POSTS, SENTIMENTS, TableSpec
from tagtide.sources.store import Store
from tagtide.streaming.activity import for_first_deliveries
from tagtide.streaming.run import Run

ALLOWED_LATENESS = timedelta(minutes=2)


def late_posts(spark: SparkSession, output: str) -> AppendFolder:
    """Open the side output of posts excluded from the counts at ``output`` for arriving after their window closed."""
    return AppendFolder(spark, f"{output}/_aside/late_posts", POSTS.write_schema)


def close_hashtag_windows(
    posts: DataFrame,
    output: str,
    run: Run,
    lateness: timedelta = ALLOWED_LATENESS,
    deduplicate: bool = False,
) -> StreamingQuery:
    """Append each minute's final hashtag counts to a Parquet folder, optionally deduplicating redelivered posts."""

    def count_hashtags(batch: DataFrame) -> DataFrame:
        return hashtags.count_per_window(hashtags.with_hashtags(batch))

    return _close_windows(
        posts, count_hashtags, HASHTAGS, output, run, lateness, deduplicate
    )


def close_sentiment_windows(
    posts: DataFrame,
    scorer: Scorer,
    output: str,
    run: Run,
    lateness: timedelta = ALLOWED_LATENESS,
    deduplicate: bool = False,
) -> StreamingQuery:
    """Append each minute's final sentiment counts to a Parquet folder, optionally deduplicating redelivered posts."""

    def count_sentiments(batch: DataFrame) -> DataFrame:
        return sentiment.count_per_window(sentiment.score_posts(batch, scorer))

    return _close_windows(
        posts, count_sentiments, SENTIMENTS, output, run, lateness, deduplicate
    )


def _close_windows(
    posts: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    spec: TableSpec,
    output: str,
    run: Run,
    lateness: timedelta,
    deduplicate: bool,
) -> StreamingQuery:
    spark = posts.sparkSession
    window_end_col = window_end("posted_at")
    sink = AppendFolder(spark, output, spec.schema)
    totals = (
        Store(spark, f"{output}/_aside").table(replace(spec, retention=None)).create()
    )

    def get_published_cutoff() -> int:
        """Return the time up to which windows have been published. Each batch's label is its cutoff."""
        return max(
            (int(name.removeprefix("batch=")) for name in sink.root.names("batch=*")),
            default=-MAX_MICROS,
        )

    def accumulate_batch(batch: DataFrame, label: str) -> None:
        is_on_time = (col("written_at") < shift_timestamp(window_end_col, lateness)) & (
            unix_micros(window_end_col) > get_published_cutoff()
        )
        last_arrival, *_ = cache_and_fan_out(
            batch,
            lambda: batch.agg(F.max(unix_micros("written_at"))).first()[0],
            lambda: totals.accumulate(aggregate(batch.filter(is_on_time)), label),
            lambda: late_posts(spark, output).append(
                batch.filter(~is_on_time.eqNullSafe(True)), label
            ),
        )
        if last_arrival is not None:
            totals.notes.raise_to({"closed": last_arrival - to_micros(lateness)})

    def publish_closed_windows() -> None:
        since = get_published_cutoff()
        until = int(totals.notes.read().get("closed", -MAX_MICROS))
        if until > since:
            write_log = (
                totals.log_since((EPOCH + since * MICROSECOND).date().isoformat())
                if since > 0
                else totals.log()
            )
            closed_windows = write_log.standing().filter(
                overlaps(col("window_end"), col("window_end"), since + 1, until)
            )
            sink.append(closed_windows.select(*spec.columns), str(until))

    def accumulate_and_publish(batch: DataFrame, label: str) -> None:
        accumulate_batch(batch, label)
        publish_closed_windows()

    start_query = for_first_deliveries if deduplicate else Run.for_each_batch
    catch_up_query = start_query(
        replace(run, interval=None), posts, accumulate_batch, totals
    )
    publish_closed_windows()
    return (
        catch_up_query
        if run.interval is None
        else start_query(run, posts, accumulate_and_publish, totals)
    )
