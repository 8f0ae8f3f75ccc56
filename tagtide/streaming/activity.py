"""Post- and user-level streaming jobs: activity tracking, deduplication and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import shift_timestamp, utc_date
from tagtide.operators import users
from tagtide.session import cached
from tagtide.sources.folders import DailyFolder
from tagtide.sources.schemas import ACTIVITY, POSTS, TableSpec
from tagtide.sources.store import Store
from tagtide.sources.tables import KeyedTable, WriteLog, build_pruning_filter
from tagtide.streaming.run import ReadsOncePredicate, Run, BatchWriter, deduplicate_keys

# Sessions are partitioned by end time: a new post can only affect those that end near or after it.
SESSIONS = TableSpec(
    "sessions",
    key_types={"user_name": "string", "session_end": "timestamp"},
    value_types={"session_start": "timestamp", "n_posts": "bigint"},
    time="session_end",
)


def record_activity(posts: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Upsert a stream of post writes into the activity table. Rewriting a row resets its 24-hour retention."""
    table = store.table(ACTIVITY).create()
    return run.for_each_batch(
        posts.select(*ACTIVITY.columns, "write_id", "written_at"), table.upsert, table
    )


def open_deduplicated_posts(spark: SparkSession, location: str) -> DailyFolder:
    """Open the output of :func:`deduplicate`, partitioned by posting date."""
    return DailyFolder(spark, location, POSTS.write_schema, time="posted_at")


def for_first_deliveries(
    run: Run,
    posts: DataFrame,
    write: BatchWriter,
    *tables: KeyedTable,
    reads_once: ReadsOncePredicate | None = None
) -> StreamingQuery:
    """Pass the first delivery of each post to ``write``, dropping duplicates however late they arrive.

    Spark's state store holds the keys but not the post text, and each batch looks up only its own keys.
    ``posts`` must not have a watermark, which would evict keys from the state store.
    """
    # Each marker is an extra row to sort and shuffle, so mark only the rarer case: keys seen in an earlier batch.
    seen_keys = deduplicate_keys(posts, POSTS.key, flag="is_new").filter("not is_new")
    earliest_write = min_by(
        struct(*POSTS.values, "write_id", "written_at"), "write_id"
    ).alias("first")

    def write_new_posts(batch: DataFrame, label: str) -> None:
        first_deliveries = batch.groupBy(*POSTS.key).agg(
            earliest_write, bool_and("is_new").alias("is_new")
        )
        write(
            first_deliveries.filter("is_new is not false").select(
                *POSTS.key, "first.*"
            ),
            label,
        )

    posts_with_markers = posts.unionByName(seen_keys, allowMissingColumns=True)
    return run.for_each_change(
        posts_with_markers, write_new_posts, *tables, reads_once=reads_once
    )


def deduplicate(posts: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Deduplicate posts by key and append the first delivery of each to ``output``."""
    folder = open_deduplicated_posts(posts.sparkSession, output)
    return for_first_deliveries(run, posts, folder.append, reads_once=folder.needs_rows)


def track_sessions(
    activity: DataFrame, store: Store, run: Run, gap: timedelta = users.SESSION_GAP
) -> StreamingQuery:
    """Incrementally sessionize each user's activity. A late post may extend a session or merge two."""
    sessions = store.table(SESSIONS).create()

    def update_sessions(new_posts: DataFrame, label: str) -> None:
        with cached(
            _find_adjacent_sessions(sessions, new_posts, gap)
        ) as adjacent_sessions:
            existing_sessions = adjacent_sessions.filter("not deleted").select(
                *SESSIONS.columns
            )
            sessions.replace(
                adjacent_sessions,
                users.merge_sessions(
                    users.to_single_post_sessions(new_posts).unionByName(
                        existing_sessions
                    ),
                    gap,
                ),
                label,
            )

    return run.for_each_change(
        deduplicate_keys(activity.filter("user_name is not null"), ACTIVITY.columns),
        update_sessions,
        sessions,
    )


def _find_adjacent_sessions(
    sessions: KeyedTable, posts: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the latest writes for the post authors' sessions within ``gap`` of an hour with new posts."""
    posted_at, start, end = map(col, ("posted_at", "session_start", "session_end"))
    days, pruning_filter = build_pruning_filter(
        posts, posted_at, utc_date(shift_timestamp(posted_at, -gap)), start, end, gap
    )
    # Filtering before deduplication is safe: a key's session_start never increases and its tombstone retains it,
    # so if a write passes the filter, all later writes for that key do too.
    candidate_writes = (
        sessions.log_since(days[0]) if days else sessions.log([])
    ).writes.filter(pruning_filter)
    return (
        WriteLog(SESSIONS, candidate_writes)
        .last_writes()
        .join(posts.select("user_name").distinct(), "user_name", "left_semi")
    )
