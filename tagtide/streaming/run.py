"""Checkpoint and trigger configuration for running streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide.functions.times import MINUTE
from tagtide.session import STATE_SETTINGS, cache_and_fan_out, repartition_if_small
from tagtide.sources.channels import assign_line_ids
from tagtide.sources.tables import KeyedTable

# Callback that receives a micro-batch and its label.
BatchWriter = Callable[[DataFrame, str], None]
# Given a batch label, returns whether the writer will scan that micro-batch in full exactly once.
ReadsOncePredicate = Callable[[str], bool]
OutputMode = Literal["append", "update"]


@dataclass(frozen=True)
class Run:
    """Run settings for a streaming job.

    A micro-batch is triggered every ``interval``. If it is None, the job processes the available
    data and stops. If ``compact_every`` is set, the job's keyed tables are compacted every
    ``compact_every`` batches.
    """

    checkpoint: str
    interval: timedelta | None = MINUTE
    compact_every: int | None = None

    def stage(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one of several jobs that run together."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query. If ``interval`` is None, block until it terminates."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.interval is not None:
            return writer.trigger(
                processingTime=f"{self.interval.total_seconds()} seconds"
            ).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def for_each_batch(
        self,
        stream: DataFrame,
        write_batch: BatchWriter,
        *tables: KeyedTable,
        mode: OutputMode = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its label.

        ``tables`` are the output tables to compact. A batch replayed after a restart keeps its label,
        which sinks use as an idempotency key. The label includes the checkpoint's query ID, so batches
        from a new checkpoint are never mistaken for replays.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query has its own session. These settings let small cached batches use few partitions
            # and give written timestamps the Parquet statistics needed for data skipping.
            batch_df.sparkSession.conf.set(
                "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
            )
            batch_df.sparkSession.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
            )
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(
                repartition_if_small(assign_line_ids(batch_df)),
                f"{query_id}-{batch_id}",
            )
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                for table in tables:
                    table.compact(datetime.now(UTC))

        return self.start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def for_each_change(
        self,
        stream: DataFrame,
        write_batch: BatchWriter,
        *tables: KeyedTable,
        mode: OutputMode = "update",
        reads_once: ReadsOncePredicate | None = None,
    ) -> StreamingQuery:
        """Like :meth:`for_each_batch`, but for stateful streams. State is stored in RocksDB by default.

        Each batch is cached for ``write_batch`` unless ``reads_once`` returns True for its label.
        """
        for name, value in STATE_SETTINGS.items():
            stream.sparkSession.conf.set(
                name, stream.sparkSession.conf.get(name, value)
            )

        # Evaluating a batch commits its state. This must happen exactly once, even if a replay has nothing to write.
        def materialize_and_write(batch_df: DataFrame, batch_label: str) -> None:
            if reads_once and reads_once(batch_label):
                write_batch(batch_df, batch_label)
            else:
                cache_and_fan_out(batch_df, lambda: write_batch(batch_df, batch_label))

        return self.for_each_batch(stream, materialize_and_write, *tables, mode=mode)


def deduplicate_keys(
    stream: DataFrame, key_columns: Sequence[str], flag: str | None = None
) -> DataFrame:
    """Emit each distinct key once, as an update in the batch where it first appears. Nulls compare equal.

    If ``flag`` is set, each batch emits all its distinct keys, with a column of that name marking new ones.
    Unlike ``dropDuplicates``, this partially aggregates hot keys before the shuffle.
    """
    # In a streaming query, current_timestamp() is the batch timestamp. A key is new if it has only one.
    timestamped = stream.select(*key_columns, current_timestamp().alias("batch_time"))
    bounds = timestamped.groupBy(*key_columns).agg(
        F.min("batch_time").alias("first"), F.max("batch_time").alias("last")
    )
    is_new = col("first") == col("last")
    return (
        bounds.select(*key_columns, is_new.alias(flag))
        if flag
        else bounds.filter(is_new).select(*key_columns)
    )
