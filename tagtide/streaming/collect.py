"""Collection stage: filter raw events by tracked keyword, archive the matches and forward them downstream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.payloads import starts_like_json_object
from tagtide.functions.times import HOUR, window_start
from tagtide.operators.events import EVENT, with_fields
from tagtide.operators.wordlists import Keywords
from tagtide.session import cache_and_fan_out
from tagtide.sources.channels import Channel, Source
from tagtide.sources.folders import AppendFolder, DailyFolder
from tagtide.sources.schemas import MESSAGES
from tagtide.streaming.run import Run


def open_archive(spark: SparkSession, location: str) -> DailyFolder:
    """Open the archive of raw messages that matched a keyword, partitioned by UTC arrival date."""
    return DailyFolder(spark, location, MESSAGES, time="received_at")


def open_unparseable_messages(spark: SparkSession, archive_path: str) -> AppendFolder:
    """Open the side output of messages that start like a JSON object but are malformed or exceed parser limits."""
    return AppendFolder(spark, f"{archive_path}/_aside/unreadable", MESSAGES)


def open_intake_counts(spark: SparkSession, location: str) -> AppendFolder:
    """Open the per-batch hourly counts of received messages, including those that were filtered out."""
    return AppendFolder(spark, location, "hour_start timestamp, received bigint")


def collect(
    source: Source,
    keywords: Keywords,
    archive_path: str,
    downstream: Channel,
    run: Run,
    intake_path: str | None = None,
) -> StreamingQuery:
    """Archive and forward every JSON object whose ``text`` mentions a keyword. Nothing else is validated.

    Payloads that look like JSON objects but fail to parse go to a side output; see :func:`open_unparseable_messages`.
    """
    messages = source.stream()
    spark = messages.sparkSession
    downstream.create()

    def write_batch(batch: DataFrame, label: str) -> None:
        events = keywords.attach(
            with_fields(batch, text=EVENT["text"].string()), "text"
        )
        # Filtered-out messages remain as rows with a null payload, so they can still be counted.
        should_keep = when(col("is_object"), size("keywords") > 0).otherwise(
            starts_like_json_object("payload")
        )
        classified = events.select(
            "msg_id",
            "received_at",
            when(should_keep, col("payload")).alias("payload"),
            "is_object",
        )
        matched, unparseable = (
            classified.filter(f"payload is not null and is_object = {is_object}").drop(
                "is_object"
            )
            for is_object in (True, False)
        )
        outputs = [(open_archive(spark, archive_path), matched), (downstream, matched)]
        if intake_path:
            hourly_counts = classified.groupBy(
                window_start("received_at", HOUR)
            ).count()
            outputs.append(
                (
                    open_intake_counts(spark, intake_path),
                    hourly_counts.toDF("hour_start", "received"),
                )
            )
        write_unparseable = partial(
            open_unparseable_messages(spark, archive_path).append, unparseable, label
        )
        cache_and_fan_out(
            classified,
            *[partial(sink.append, df, label) for sink, df in outputs],
            first=write_unparseable,
        )

    return run.for_each_batch(messages, write_batch)
