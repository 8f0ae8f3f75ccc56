"""Streaming job that matches reposts to their original posts."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import HOUR
from tagtide.operators.networks import early_reposts, extract_repost_links
from tagtide.sources.channels import Source
from tagtide.sources.folders import AppendFolder
from tagtide.streaming.run import Run


def open_repost_pairs(spark: SparkSession, output_path: str) -> AppendFolder:
    """Return the folder of original/repost pairs written by :func:`match_early_reposts`."""
    return AppendFolder(
        spark,
        f"{output_path}/pairs",
        "original_id string, repost_id string, lag_seconds bigint",
    )


def match_early_reposts(
    source: Source, output_path: str, run: Run, max_lag: timedelta = HOUR
) -> StreamingQuery:
    """Append each original/repost pair once, if the repost was made within ``max_lag`` of the original.

    Either post may arrive first and arbitrarily late, so IDs and timestamps stay in Spark's state
    store indefinitely. Each batch looks up only its own keys.
    """
    pairs = early_reposts(extract_repost_links(source.stream()), max_lag)
    return run.for_each_change(
        pairs, open_repost_pairs(pairs.sparkSession, output_path).append, mode="append"
    )
