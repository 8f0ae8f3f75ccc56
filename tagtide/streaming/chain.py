"""The end-to-end collect, ingest and digest pipeline, from the raw feed to the stored tables.

All outputs share one ``root``: the ``archive``, the ``collected`` events, the ``quarantine``, the published
``post_messages``, the ``store`` and the ``intake`` counts.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import HOUR, MINUTE, shift_timestamp, window_start
from tagtide.operators.sentiment import Scorer
from tagtide.operators.wordlists import Keywords
from tagtide.sources.channels import Source
from tagtide.sources.folders import AppendFolder
from tagtide.sources.schemas import HASHTAGS, MESSAGES, SENTIMENTS
from tagtide.sources.store import Store
from tagtide.streaming.collect import collect, open_archive, open_intake_counts
from tagtide.streaming.digest import digest
from tagtide.streaming.ingest import ingest, open_quarantine
from tagtide.streaming.run import Run

METRIC_COLUMNS = (
    "received",
    "archived",
    "rejected",
    "published",
    "tag_occurrences",
    *SENTIMENTS.values,
)


def chain(
    spark: SparkSession,
    source: Source,
    keywords: Keywords,
    scorer: Scorer,
    root: str,
    run: Run,
) -> list[StreamingQuery]:
    """Start all three stages, each reading the previous stage's output. Messages keep their arrival time."""
    collected = AppendFolder(spark, f"{root}/collected", MESSAGES)
    post_messages = _open_post_messages(spark, root)
    return [
        collect(
            source,
            keywords,
            f"{root}/archive",
            collected,
            run.stage("collect"),
            f"{root}/intake",
        ),
        ingest(collected, post_messages, f"{root}/quarantine", run.stage("ingest")),
        digest(
            post_messages, Store(spark, f"{root}/store"), scorer, run.stage("digest")
        ),
    ]


def reconcile_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile message counts per arrival hour across the outputs of all pipeline stages."""
    store = Store(spark, f"{root}/store")
    arrival_hour = window_start("received_at", HOUR).alias("hour_start")
    window_hour = window_start(shift_timestamp("window_end", -MINUTE), HOUR).alias(
        "hour_start"
    )

    def read_message_metric(folder: AppendFolder, metric: str) -> DataFrame:
        return folder.read().select(arrival_hour, lit(1).alias(metric))

    stage_metrics = [
        open_intake_counts(spark, f"{root}/intake").read(),
        read_message_metric(open_archive(spark, f"{root}/archive"), "archived"),
        read_message_metric(open_quarantine(spark, f"{root}/quarantine"), "rejected"),
        read_message_metric(_open_post_messages(spark, root), "published"),
        store.table(HASHTAGS)
        .read()
        .select(window_hour, col("counts").alias("tag_occurrences")),
        store.table(SENTIMENTS).read().select(window_hour, *SENTIMENTS.values),
    ]
    all_metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stage_metrics
    )
    hourly_counts = all_metrics.groupBy("hour_start").agg(
        *[F.sum(metric).alias(metric) for metric in METRIC_COLUMNS]
    )
    # Exclude hours with no arrivals, for which the sentiment table still has zero-filled rows.
    return hourly_counts.filter("received > 0").fillna(0)


def _open_post_messages(spark: SparkSession, root: str) -> AppendFolder:
    return AppendFolder(spark, f"{root}/post_messages", MESSAGES)
