"""Time series generation and gap filling."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from tagtide.functions.times import MINUTE, to_micros
from tagtide.session import materialize

# Long ranges are generated in blocks of this many steps to limit the size of each array.
_STEPS_PER_BLOCK = 100_000


def get_time_range(df: DataFrame, time_col: str) -> DataFrame:
    """Return one row with the minimum (``first``) and maximum (``last``) of ``time_col``."""
    return df.agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))


def generate_time_series(
    time_range: DataFrame, step: timedelta, time_col: str, short: bool = False
) -> DataFrame:
    """Generate timestamps from ``first`` to ``last`` (inclusive) of a single-row ``time_range``.

    An empty range yields no rows. Generation is parallelized across all cores unless ``short`` is set.
    """
    step_micros = to_micros(step)
    block_micros = to_micros(step) * _STEPS_PER_BLOCK
    first = unix_micros("first")
    last = unix_micros("last")
    blocks = time_range.filter(first <= last).withColumn(
        "block", explode(sequence(first, last, lit(block_micros)))
    )
    if not short:
        blocks = blocks.repartition(
            time_range.sparkSession.sparkContext.defaultParallelism, "block"
        )
    timestamps = sequence(
        "block",
        least(col("block") + (block_micros - step_micros), last),
        lit(step_micros),
    )
    return blocks.select(explode(timestamps).alias(time_col)).select(
        timestamp_micros(time_col).alias(time_col)
    )


def fill_missing_windows(
    counts: DataFrame,
    time_range: DataFrame | None = None,
    length: timedelta = MINUTE,
    short: bool = False,
) -> DataFrame:
    """Return one row per ``window_end`` in ``time_range`` (default: the range of ``counts``), filling gaps with 0."""
    if time_range is None:
        counts = materialize(counts)
        time_range = get_time_range(counts, "window_end")
    return (
        generate_time_series(time_range, length, "window_end", short)
        .join(counts, "window_end", "left")
        .fillna(0)
    )
