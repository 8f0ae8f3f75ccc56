"""Skew-resistant joins and running totals, implemented without Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tagtide.operators.joins import MAX_BROADCAST_BYTES, MAX_HOT_KEYS
from tagtide.session import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    shuffle_partitions,
    repartition_if_small,
)

_ROWS_PER_LANE = 64
# Estimated size of one row (a key and a few numeric columns) in a broadcast hash table.
_BYTES_PER_FACT = 256


def document_key() -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated."""
    text = col("text").cast("string")
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64(text).alias("text_hash")
    ).alias("key")


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, repartitioning small inputs for expensive per-row work."""
    return repartition_if_small(
        documents.select(
            col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
        )
    )


def join_documents(rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` on ``key`` to a narrow ``lookup`` table with a few numeric columns.

    The lookup is counted and, if small enough, broadcast to avoid shuffling the texts. Otherwise it is shuffled.
    """
    lookup, n_lookup_rows = materialize_with_metrics(lookup, count("*"))
    can_broadcast = n_lookup_rows * _BYTES_PER_FACT <= MAX_BROADCAST_BYTES
    return rows.join(broadcast(lookup) if can_broadcast else lookup, "key", how)


def exclude_keys(rows: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in ``excluded``, with all their columns."""
    packed = rows.select(struct("*").alias("row"), key.alias("key"))
    return join_documents(
        packed, excluded.select("key").distinct(), "left_anti"
    ).select("row.*")


def deduplicate_by_key(packed: DataFrame) -> DataFrame:
    """Keep one row per ``key``, chosen deterministically by a hash of the ``row`` struct."""
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    return packed.withColumn("place", row_number).filter("place = 1").drop("place")


def write_and_reload(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back. Unlike a checkpoint, this allows partial reads."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def find_skewed_groups(groups: DataFrame, size: str) -> DataFrame:
    """Return the ``groups`` that are large enough to salt and hold over 0.01% of all rows (at most 10,000 groups)."""
    skew_threshold = greatest(
        groups.agg(F.sum(size)).scalar() / MAX_HOT_KEYS, lit(_ROWS_PER_LANE)
    )
    return groups.filter(col(size) > skew_threshold)


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    size: str,
    salt_by: Sequence[str],
    how: str = "inner",
    bulky: bool = False,
) -> DataFrame:
    """Join each row to its group's columns, salting skewed keys to spread them across tasks.

    ``groups`` must already be materialized, with one row per ``key`` and the group's ``size``. Rows of a large
    group are salted by a hash of the ``salt_by`` columns, and the group's row is replicated for each salt value.
    Only the salt counts are broadcast, for the keys returned by :func:`find_skewed_groups`.

    Set ``bulky`` to force a sort-merge join when the groups have large columns. Spark might otherwise broadcast
    a small ``rows`` table, leaving the task that holds a group to produce every copy of those columns.
    """
    key_hash = xxhash64(key)
    n_salts = least(
        ceil(F.max(size) / _ROWS_PER_LANE), lit(4 * shuffle_partitions(rows))
    )
    hot_keys = (
        find_skewed_groups(groups, size)
        .select(key_hash.alias("_hash"), size)
        .repartition(1)
    )
    salt_counts = broadcast(hot_keys.groupBy("_hash").agg(n_salts.alias("_n_lanes")))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = (
            df.withColumn("_hash", key_hash)
            .join(salt_counts, "_hash", "left")
            .fillna(1, "_n_lanes")
        )
        return with_salt_count.withColumn("_lane", salt).drop("_hash", "_n_lanes")

    salted_rows = add_salt(rows, pmod(xxhash64(*salt_by), "_n_lanes"))
    salted_groups = add_salt(groups, expr("explode(sequence(0L, _n_lanes - 1))"))
    return salted_rows.join(
        salted_groups.hint("merge") if bulky else salted_groups, [key, "_lane"], how
    ).drop("_lane")


def with_offsets(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add an exclusive running total of ``amount`` per group, or over the whole table if ``group_by`` is empty.

    Rows are range-partitioned into equally sized partitions. Only the first group in a partition can start in
    an earlier one, so just one carry-over total per partition needs to be broadcast.
    """
    group_hash = xxhash64(
        lit(0), *group_by, *[col(column).cast("string") for column in group_by]
    )
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_group": group_hash}
        )
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    carry_over = (
        partitioned.groupBy(*group_by, "_group", "_slice")
        .agg(F.sum(amount).alias("_part"))
        .withColumn(
            "_carried",
            F.sum("_part").over(
                preceding_rows.partitionBy(*group_by, "_group").orderBy("_slice")
            ),
        )
        .filter("_carried > 0")
        .select("_group", "_slice", "_carried")
    )
    local_offset = F.sum(amount).over(
        preceding_rows.partitionBy(*group_by, "_slice").orderBy(*order_by)
    )
    offset = coalesce("_carried", lit(0)) + coalesce(local_offset, lit(0))
    return partitioned.join(broadcast(carry_over), ["_group", "_slice"], "left").select(
        *df.columns, offset.alias(name)
    )
