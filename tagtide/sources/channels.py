"""Message sources and sinks for streaming jobs: Parquet directories, Kafka topics and text files."""

from collections.abc import Mapping
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    struct,
    unix_millis,
)

from tagtide.operators.grouping import rank_within_groups
from tagtide.sources.folders import MAX_BYTES_PER_BATCH, AppendFolder
from tagtide.sources.schemas import MESSAGES

# Maximum supported number of partitions per topic.
_PARTITION_SLOTS = 2**16
# Upper bound on the ingestion rate, so the ID ranges of consecutive batches do not overlap.
_LINES_PER_MILLISECOND = 2**21
_LINE_METADATA_COLUMNS = [
    "taken_at",
    "file_modification_time",
    "file_path",
    "file_block_start",
]


class Source(Protocol):
    """A streaming source of ``(msg_id, received_at, payload)`` messages."""

    def stream(self) -> DataFrame: ...


class Channel(Source, Protocol):
    """A source that jobs can also write to."""

    def create(self) -> None: ...

    def append(self, df: DataFrame, label: str) -> None: ...


class JsonLines:
    """A directory of text files with one payload per line, such as the output of an external collector.

    ``received_at`` is the file's modification time. The text source has no line offsets, so the streamed
    ``msg_id`` only locates a line's file and block. :func:`assign_line_ids` makes it numeric in each micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def stream(self) -> DataFrame:
        lines = self.spark.readStream.option(
            "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
        ).text(self.folder)
        batch_time_col, *file_cols = _LINE_METADATA_COLUMNS
        metadata = struct(
            current_timestamp().alias(batch_time_col),
            *[f"_metadata.{name}" for name in file_cols],
        )
        messages = lines.select(metadata, "_metadata.file_modification_time", "value")
        return messages.toDF("msg_id", "received_at", "payload")


def assign_line_ids(batch: DataFrame) -> DataFrame:
    """Assign unique IDs, increasing by file and line, to a micro-batch read from :class:`JsonLines`.

    Each ID combines the batch timestamp with the line's rank in the batch. Both are stable across replays.
    """
    metadata_cols = [
        field.name
        for field in batch.schema
        if getattr(field.dataType, "names", None) == _LINE_METADATA_COLUMNS
    ]
    if not metadata_cols:
        return batch
    (metadata_col,) = metadata_cols
    lines = batch.withColumns(
        {"_batch": lit(0), "_line": monotonically_increasing_id()}
    )
    line_id = unix_millis(f"{metadata_col}.taken_at") * _LINES_PER_MILLISECOND + col(
        "_rank"
    )
    return (
        rank_within_groups(lines, "_batch", [metadata_col, "_line"], "_rank")
        .withColumn(metadata_col, line_id)
        .select(*batch.columns)
    )


class KafkaTopic:
    """A Kafka topic of keyless JSON messages. Requires Spark's Kafka connector on the classpath.

    Unlike directory writes, topic writes are at-least-once: a batch can be duplicated if the producer stops midway.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str],
    ):
        self.spark = spark
        self.topic = topic
        self.options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "startingOffsets": "earliest",
            **options,
        }

    def create(self) -> None:
        """Do nothing, since topics are created on the broker."""

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.options)
        return from_kafka_records(reader.option("subscribe", self.topic).load())

    def append(self, df: DataFrame, label: str) -> None:
        records = df.select(col("payload").alias("value"))
        records.write.format("kafka").options(**self.options).option(
            "topic", self.topic
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with unique IDs that increase within each partition."""
    return records.select(
        (col("offset") * _PARTITION_SLOTS + col("partition")).alias("msg_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def open_channel(spark: SparkSession, location: str) -> Channel:
    """Open ``location`` as a topic if it looks like ``kafka://host:9092/topic?option=value``, else as a directory."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(
            spark, url.netloc, url.path.lstrip("/"), dict(parse_qsl(url.query))
        )
    return AppendFolder(spark, location, MESSAGES)


def open_source(spark: SparkSession, location: str) -> Source:
    """Open ``lines:<folder>`` as a JSON Lines source, delegating other locations to :func:`open_channel`."""
    scheme, _, folder = location.partition(":")
    return (
        JsonLines(spark, folder) if scheme == "lines" else open_channel(spark, location)
    )
