"""Maintenance jobs that load, compact, repair and aggregate the stored tables.

Tables support only one writer at a time, so stop any stream writing to a table before running these jobs on it.
Every job is safe to rerun after an interruption.
"""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, explode, lit, struct

from tagtide.functions.times import on_day, window_end
from tagtide.operators import events, hashtags, monitoring, sketches
from tagtide.operators.grouping import latest_per_key
from tagtide.session import cached, materialize
from tagtide.sources.folders import collect_distinct_days, publish_table
from tagtide.sources.schemas import ACTIVITY, HASHTAGS, POSTS, STORED_TABLES, TableSpec
from tagtide.sources.store import LogProvider, Store
from tagtide.sources.tables import TimeBasis, KeyedTable, next_write_id

ROLLUPS = TableSpec(
    "hashtag_rollups",
    key_types={"grain": "string", "period_start": "timestamp", "hashtag": "string"},
    value_types={"occurrences": "bigint", "n_windows": "bigint", "tag_share": "double"},
    time="period_start",
)
USER_SKETCHES = TableSpec(
    "user_sketches",
    key_types={"hour_start": "timestamp"},
    value_types={"users": "binary"},
    time="hour_start",
    merged_by={"users": "hll_union_agg"},
)


def load_increments(writes: DataFrame, table: KeyedTable) -> None:
    """Upsert a write log into a table, one increment per UTC day of ``written_at``.

    The highest ``write_id`` per key wins, so increments can be replayed or loaded out of order.
    """
    table.create().load(writes)


def compact(store: Store, spec: TableSpec, as_of: datetime) -> list[str]:
    """Compact a table by dropping duplicate, superseded and expired rows, and return the obsolete folders."""
    table = store.table(spec)
    table.compact(as_of)
    return table.superseded_folders()


def recompute_hashtag_counts(
    store: LogProvider,
    time_basis: TimeBasis | None,
    deliveries: DataFrame | None = None,
    day: date | None = None,
) -> DataFrame:
    """Compute the expected hashtag counts for ``time_basis``, with each row's latest arrival as ``last_arrival``.

    Streaming jobs count every delivery, so their tables are recomputed from ``deliveries``, the post writes
    they consumed. If ``deliveries`` is omitted, each stored post is counted once in its event-time minute.
    """
    time_col = "written_at" if time_basis == "arrival" else "posted_at"
    if deliveries is not None:
        tagged = hashtags.with_hashtags(
            deliveries.filter(on_day(col(time_col), day.isoformat()) if day else "true")
        )
    elif time_basis == "arrival":
        raise ValueError(
            "This table counts by arrival, which stored posts do not tell. Name the digested messages"
        )
    else:
        tagged = store.log(POSTS, day).derive(hashtags.with_hashtags).standing()
    tags = tagged.select(
        explode("hashtags").alias("hashtag"),
        window_end(time_col).alias("window_end"),
        "written_at",
    )
    return tags.groupBy(*HASHTAGS.key).agg(
        count("*").alias("counts"), F.max("written_at").alias("last_arrival")
    )


def check_hashtags(
    store: LogProvider,
    deliveries: DataFrame | None = None,
    time_basis: TimeBasis | None = None,
) -> DataFrame:
    """Report daily drift between stored and recomputed hashtag counts. ``time_basis`` defaults to the table's own."""
    log = store.log(HASHTAGS)
    recomputed = recompute_hashtag_counts(store, time_basis or log.basis, deliveries)
    return monitoring.hashtag_drift(log.standing(), recomputed, log.horizon)


def repair_hashtag_day(
    store: Store,
    day: date,
    posts_from: LogProvider | None = None,
    deliveries: DataFrame | None = None,
) -> None:
    """Overwrite one day of the hashtag table using :func:`recompute_hashtag_counts` with the table's time basis.

    Stored posts are read from ``posts_from`` if given, otherwise from ``store``.
    """
    days = [day.isoformat()]
    table = store.table(HASHTAGS)
    recomputed = recompute_hashtag_counts(
        posts_from or store, table.log(days).basis, deliveries, day
    )
    # Use a higher write_id so that the recomputed rows still win if the old writes are replayed.
    max_write_id = table.log(days).writes.agg(F.max("write_id")).scalar()
    table.rewrite(recomputed.withColumn("write_id", next_write_id(max_write_id)), days)


def backfill_posts(archive: DataFrame, store: Store, quarantine_path: str) -> DataFrame:
    """Replay raw events into the post table, inserting missing posts and updating those that differ.

    Returns the upserted keys with their ``merge_action``. Idempotent: a second replay writes no posts.
    """
    table = store.table(POSTS).create()
    with cached(events.clear_valid_payloads(events.validate(archive))) as validated:
        publish_table(events.rejected(validated), quarantine_path)
        valid_posts = events.accepted(validated).select(*POSTS.columns, "msg_id")
        replayed = materialize(latest_per_key(valid_posts, POSTS.key, "msg_id"))
    values = struct(*POSTS.values)
    stored = table.last_writes(replayed.select(*POSTS.key)).select(
        *POSTS.key, "write_id", values.alias("old")
    )
    changes = materialize(
        replayed.join(stored, POSTS.key, "left")
        .filter(~equal_null(values, "old"))
        .selectExpr(
            *POSTS.columns,
            "if(write_id is null, 'inserted', 'updated') as merge_action",
            "coalesce(write_id + 1, 0) as write_id",
        )
    )
    table.upsert(changes)
    return changes.select(*POSTS.key, "merge_action")


def roll_up_hashtags(
    store: LogProvider,
    summary_store: Store,
    day: date | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write hourly and daily hashtag rollups for ``day`` (default: all days) to a table with no TTL, and return it.

    A stored hourly total is never replaced by one covering fewer minute windows, and daily totals are summed
    from hourly totals. Rollups therefore survive compaction, provided their windows were rolled up first.
    After a repair, set ``overwrite`` to discard the stored totals for the days being rolled up.
    """
    table = summary_store.table(ROLLUPS).create()
    hourly = hashtags.hourly_totals(store.log(HASHTAGS, day).standing())
    days = [day.isoformat()] if day else None
    if table.days() and not overwrite:
        hourly = materialize(hourly)
        days = collect_distinct_days(hourly, ROLLUPS.day())
        stored = (
            table.log(days)
            .writes.filter("grain = 'hour'")
            .select(*hourly.columns, lit(False).alias("is_new"))
        )
        hourly = (
            stored.unionByName(hourly.withColumn("is_new", lit(True)))
            .groupBy("period_start", "hashtag")
            .agg(F.max(struct("n_windows", "is_new", "occurrences")).alias("fullest"))
            .select("period_start", "hashtag", "fullest.*")
        )
    table.rewrite(hashtags.build_rollups(hourly).withColumn("write_id", lit(1)), days)
    return table.log().writes.select(*ROLLUPS.columns)


def sketch_users(store: LogProvider, summary_store: Store) -> DataFrame:
    """Merge the activity log into hourly HyperLogLog sketches with no TTL, and return rolling distinct user estimates.

    Sketch merges are idempotent, so runs can safely cover overlapping hours.
    """
    table = summary_store.table(USER_SKETCHES).create()
    hourly = sketches.hourly_user_sketches(store.log(ACTIVITY).writes)
    table.accumulate(hourly, label=None)
    return sketches.estimate_rolling_users(table.read())


def retention_report(store: LogProvider, as_of: datetime) -> DataFrame:
    """Count duplicate, superseded, expired and live rows per table and write date."""
    reports = [
        monitoring.retention(store.log(spec), as_of).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in STORED_TABLES
    ]
    return reduce(DataFrame.union, reports)
