"""Skew-tolerant joins using broadcasting or key salting.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing
downstream relies on the partitioning. The common case here, joining rows to per-key totals, does not qualify.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from tagtide.session import materialize_with_metrics

MAX_BROADCAST_BYTES = 16 * 2**20
ROWS_PER_LANE = 250_000
# Maximum number of hot keys to salt. Any key beyond this limit has less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with few rows per key, and its size statistics."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        table, n_rows, n_bytes = materialize_with_metrics(
            df, count("*"), F.sum(_estimate_row_bytes(df))
        )
        return cls(table, n_rows, n_bytes or 0)

    def holding(self, table: DataFrame) -> "Lookup":
        """Wrap ``table``, reusing this lookup's size statistics. Its rows and strings must come from this lookup."""
        return replace(self, table=table)

    def renamed(self, *columns: str) -> "Lookup":
        return self.holding(self.table.toDF(*columns))

    def join_to(
        self, df: DataFrame, key: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Perform a skew-tolerant ``df.join(table, key, how)``. Supports inner, left, semi and anti joins.

        A small lookup table is broadcast. Otherwise hot keys in ``df`` are salted, and the matching
        lookup rows are replicated to each salt bucket (``_lane``).
        """
        key = list(key)
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return df.join(broadcast(self.table), key, how)
        salt_counts = df.groupBy(*key).agg(
            ceil(count("*") / ROWS_PER_LANE).alias("_n_lanes")
        )
        hot_keys = broadcast(
            salt_counts.filter("_n_lanes > 1")
            .orderBy(desc("_n_lanes"), *key)
            .limit(MAX_HOT_KEYS)
        )
        n_salts = coalesce("_n_lanes", lit(1))
        salted = df.join(hot_keys, key, "left").withColumn(
            "_lane", pmod(xxhash64(*df.columns), n_salts)
        )
        replicated = self.table.join(hot_keys, key, "left").withColumn(
            "_lane", explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*key, "_lane"], how).drop("_lane", "_n_lanes")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as eight bytes per column, plus the byte length of strings and stringified arrays."""
    variable_width_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | ArrayType)
    ]
    concatenated = concat_ws(
        "", *[col(name).cast("string") for name in variable_width_cols]
    )
    return octet_length(concatenated) + 8 * len(df.columns)
