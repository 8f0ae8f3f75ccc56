"""Skew-tolerant deduplication, aggregation and ranking by group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from tagtide.operators.joins import ROWS_PER_LANE, Lookup
from tagtide.session import materialize

SortOrder = Sequence[Column | str]


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key. Tied rows must be exact duplicates.

    Using an aggregation reduces hot keys before the shuffle and lets Spark prune unused columns.
    """
    value_cols = [
        column for column in df.columns if column not in (*key_cols, version_col)
    ]
    latest_values = [max_by(column, version_col).alias(column) for column in value_cols]
    return df.groupBy(*key_cols).agg(
        *latest_values, F.max(version_col).alias(version_col)
    )


def top_n(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits at most ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    For ``n`` below 1,000, Spark applies the group limit before the shuffle. To rank entire
    groups, use :func:`rank_within_groups`.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def rank_within_groups(
    df: DataFrame,
    group_col: str,
    order_by: SortOrder,
    rank_col: str,
    look_ahead: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each non-null group from 1, without shuffling a whole group to one task.

    Rows are range-partitioned, sorted and numbered within each partition. A group that spans
    partitions is then offset by its row count in the preceding ones. For each column in ``look_ahead``,
    ``next_<column>`` holds its value in the group's next row.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(group_col).orderBy("_slice")
    partition_stats = (
        partitioned.groupBy(group_col, "_slice")
        .agg(
            count("*").alias("_size"),
            F.min("_row").alias("_first"),
            *[min_by(column, "_row").alias(column) for column in look_ahead],
        )
        .withColumn("_before", F.sum("_size").over(group_window) - col("_size"))
    )
    if not look_ahead:
        # Row ids already follow the sort order within a partition, so no further sort or shuffle is needed.
        offsets = Lookup.of(
            partition_stats.selectExpr(
                group_col, "_slice", "_before - _first + 1 as _shift"
            )
        )
        return offsets.join_to(partitioned, [group_col, "_slice"]).select(
            *df.columns, expr("_row + _shift").alias(rank_col)
        )

    # Only a partition's first and last groups can cross a boundary, so this has at most two rows per partition.
    boundary_groups = partition_stats.select(
        group_col,
        "_slice",
        "_before",
        lead("_size").over(group_window).alias("_after"),
        *[
            lead(column).over(group_window).alias(f"next_{column}")
            for column in look_ahead
        ],
    ).filter("_before > 0 or _after > 0")

    local_window = Window.partitionBy(group_col, "_slice").orderBy("_row")
    is_last = lead("_row").over(local_window).isNull()
    lead_cols = {
        f"next_{column}": when(is_last, col(f"next_{column}")).otherwise(
            lead(column).over(local_window)
        )
        for column in look_ahead
    }
    return (
        partitioned.join(broadcast(boundary_groups), [group_col, "_slice"], "left")
        .withColumns(
            {
                rank_col: coalesce("_before", lit(0))
                + F.row_number().over(local_window),
                **lead_cols,
            }
        )
        .select(*df.columns, rank_col, *lead_cols)
    )


def rank_with_lead(
    df: DataFrame,
    group_col: str,
    order_by: SortOrder,
    rank_col: str,
    look_ahead: Sequence[str],
    rows_per_task: int = ROWS_PER_LANE,
) -> DataFrame:
    """Rank like :func:`rank_within_groups`, using one shuffle for groups of at most ``rows_per_task`` rows.

    Computing lead values across partitions needs a second shuffle, so only larger groups are range-partitioned.
    """
    rows = materialize(df)
    hot_keys = Lookup.of(
        rows.groupBy(group_col)
        .count()
        .filter(col("count") > rows_per_task)
        .select(group_col)
    )
    group_window = Window.partitionBy(group_col).orderBy(*order_by)
    ranked = hot_keys.join_to(rows, [group_col], "left_anti").select(
        *df.columns,
        F.row_number().over(group_window).cast("long").alias(rank_col),
        *[
            lead(column).over(group_window).alias(f"next_{column}")
            for column in look_ahead
        ],
    )
    if not hot_keys.n_rows:
        return ranked
    return ranked.unionByName(
        rank_within_groups(
            hot_keys.join_to(rows, [group_col], "left_semi"),
            group_col,
            order_by,
            rank_col,
            look_ahead,
        )
    )


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates computed over all of ``df`` as columns on every row."""
    global_aggs = df.agg(
        struct(*[value.alias(name) for name, value in aggregates.items()])
    )
    return df.withColumn("_overall", global_aggs.scalar()).select(
        *df.columns, "_overall.*"
    )


def with_group_share(
    top_rows: DataFrame,
    all_rows: DataFrame,
    group_col: str,
    value_col: str,
    share_col: str,
) -> DataFrame:
    """Add ``share_col`` to ``top_rows``: ``value_col`` as a fraction of its group's total in ``all_rows``."""
    totals = all_rows.groupBy(group_col).agg(F.sum(value_col).alias("_total"))
    return top_rows.join(totals, group_col).select(
        *top_rows.columns, try_divide(value_col, "_total").alias(share_col)
    )
