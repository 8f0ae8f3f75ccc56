"""Ingestion job: validate raw events, convert each to a post and publish it as a JSON message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators import events
from tagtide.session import cache_and_fan_out
from tagtide.sources.channels import Channel, Source
from tagtide.sources.folders import AppendFolder
from tagtide.sources.schemas import REJECTED_MESSAGES
from tagtide.streaming.run import Run


def open_quarantine(spark: SparkSession, path: str) -> AppendFolder:
    """Return the folder of rejected messages, each stored in full with the first validation rule it failed."""
    return AppendFolder(spark, path, REJECTED_MESSAGES)


def ingest(
    source: Source, sink: Channel, quarantine_path: str, run: Run
) -> StreamingQuery:
    """Publish a post message for each valid event and quarantine invalid events."""
    messages = source.stream()
    quarantine = open_quarantine(messages.sparkSession, quarantine_path)
    sink.create()

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        validated = events.clear_valid_payloads(events.validate(batch_df))
        cache_and_fan_out(
            validated,
            lambda: sink.append(
                events.encode_posts(events.accepted(validated)), batch_label
            ),
            first=lambda: quarantine.append(events.rejected(validated), batch_label),
        )

    return run.for_each_batch(messages, write_batch)
