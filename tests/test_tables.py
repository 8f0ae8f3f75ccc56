"""Tests for keyed tables and their maintenance jobs."""

import re
from datetime import date, timedelta
from pathlib import Path

import pytest

from tagtide.jobs import maintenance, serving
from tagtide.sources.files import Location
from tagtide.sources.folders import read_table
from tagtide.sources.schemas import ACTIVITY, HASHTAGS, POSTS, REJECTED_MESSAGES
from tagtide.sources.store import Store
from tests.support import (
    assert_same_rows,
    utc_time,
    make_event,
    get_physical_plan,
    create_df,
    messages,
    rows,
)

MINUTE_1 = utc_time("00:01:00")
NEXT_DAY = utc_time("00:01:00", day=11)
AS_OF = utc_time("12:00:00", day=11)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store")).create_tables()


@pytest.fixture
def table(store):
    return store.table(HASHTAGS)


def upsert(table, *records):
    table.upsert(create_df(table.spark, table.spec.write_schema, records))


def get_scanned_day_partitions(df) -> set[str]:
    return {re.search("day=([^/]+)", file)[1] for file in df.inputFiles()}


def counts(spark, *records):
    return create_df(spark, HASHTAGS.schema, records)


def test_new_table_is_empty_and_missing_table_raises(spark, table, tmp_path):
    assert rows(table.log().live(AS_OF)) == []
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "typo")).log(HASHTAGS)


def test_highest_write_id_wins_regardless_of_upsert_order(table):
    upsert(table, ("#a", MINUTE_1, 5, 2, AS_OF), ("#b", MINUTE_1, None, 4, AS_OF))
    upsert(table, ("#a", MINUTE_1, 2, 1, AS_OF), ("#b", MINUTE_1, 7, 3, AS_OF))

    assert_same_rows(rows(table.read()), [("#a", MINUTE_1, 5), ("#b", MINUTE_1, None)])


def test_row_expires_24_hours_after_last_write(table):
    ttl_cutoff = AS_OF - timedelta(hours=24)
    upsert(
        table,
        ("#stays", MINUTE_1, 1, 1, ttl_cutoff + timedelta(seconds=1)),
        ("#goes", MINUTE_1, 1, 2, AS_OF),
        ("#goes", MINUTE_1, 1, 3, ttl_cutoff),
    )

    assert rows(table.log().live(AS_OF).select("hashtag")) == [("#stays",)]


def test_accumulate_is_idempotent_per_label_after_compaction(spark, table):
    table.accumulate(counts(spark, ("#a", MINUTE_1, 2)), "first")
    table.accumulate(counts(spark, ("#a", MINUTE_1, 3)), "second")
    table.compact(AS_OF)
    table.accumulate(counts(spark, ("#a", MINUTE_1, 3)), "second")

    assert rows(table.read()) == [("#a", MINUTE_1, 5)]


def test_deleted_row_can_be_reinserted(spark, table):
    table.replace(
        table.log().last_writes(),
        counts(spark, ("#a", MINUTE_1, 1), ("#b", MINUTE_1, 1)),
        None,
    )
    table.replace(table.log().last_writes(), counts(spark, ("#b", MINUTE_1, 1)), None)
    assert rows(table.read()) == [("#b", MINUTE_1, 1)]

    table.replace(
        table.log().last_writes(),
        counts(spark, ("#a", MINUTE_1, 9), ("#b", MINUTE_1, 1)),
        None,
    )
    assert_same_rows(rows(table.read()), [("#a", MINUTE_1, 9), ("#b", MINUTE_1, 1)])
    assert table.log().writes.filter("hashtag = '#b'").count() == 1


def test_lookup_prunes_day_partitions(spark, table):
    upsert(table, ("#a", MINUTE_1, 1, 1, AS_OF), ("#a", NEXT_DAY, 1, 2, AS_OF))

    result_df = table.last_writes(
        create_df(spark, "window_end timestamp", [(NEXT_DAY,)])
    )

    assert get_scanned_day_partitions(result_df) == {"2025-03-11"}


def test_reads_prune_partitions_and_recent_update_resets_ttl(store):
    activity_table = store.table(ACTIVITY)
    now = utc_time("12:00:00", day=30)
    upsert(
        activity_table,
        *[
            (str(day), utc_time("06:00:00", day), "Ann", day, utc_time("06:00:00", day))
            for day in range(1, 31)
        ],
    )
    upsert(activity_table, ("2", utc_time("06:00:00", day=2), "Bo", 99, now))

    live_df = activity_table.log().live(now)
    latest_df = activity_table.log().newest(3).standing()

    assert_same_rows(
        rows(live_df.select("post_id", "user_name")), [("2", "Bo"), ("30", "Ann")]
    )
    assert get_scanned_day_partitions(live_df) == {"2025-03-02", "2025-03-30"}
    assert get_scanned_day_partitions(serving.activity_histogram(store, now)) == {
        "2025-03-30"
    }
    assert_same_rows(rows(latest_df.select("post_id")), [("28",), ("29",), ("30",)])
    assert len(get_scanned_day_partitions(latest_df)) <= 4


def test_partial_aggregates_add_to_current_row_until_overwritten(spark, table):
    upsert(table, ("#a", MINUTE_1, 100, 1, AS_OF), ("#a", MINUTE_1, 10, 2, AS_OF))
    table.accumulate(counts(spark, ("#a", MINUTE_1, 1), ("#b", MINUTE_1, 1)), None)
    assert_same_rows(rows(table.read()), [("#a", MINUTE_1, 11), ("#b", MINUTE_1, 1)])

    upsert(table, ("#a", MINUTE_1, 7, 2**62, AS_OF))
    assert_same_rows(rows(table.read()), [("#a", MINUTE_1, 7), ("#b", MINUTE_1, 1)])


def test_read_merges_partial_aggregates_in_single_pass(spark, table):
    table.accumulate(counts(spark, ("#a", MINUTE_1, 1)), None)

    plan = get_physical_plan(table.read())

    assert plan.count("FileScan") == 1 and "max_by" not in plan


def test_read_merges_increments_and_upserts_with_null_keys_and_duplicates(spark, table):
    updated_row = ("#a", NEXT_DAY, 5, 2, AS_OF)
    upsert(
        table,
        ("#a", NEXT_DAY, 9, 1, AS_OF),
        updated_row,
        updated_row,
        (None, NEXT_DAY, None, 3, None),
    )
    upsert(
        table,
        ("#unnumbered", NEXT_DAY, 1, None, AS_OF),
        ("#unnumbered", MINUTE_1, 1, None, AS_OF),
    )
    for _ in range(2):
        table.accumulate(
            counts(spark, ("#a", MINUTE_1, None), (None, MINUTE_1, 1), ("#a", None, 2)),
            None,
        )

    expected_totals = [("#a", MINUTE_1, None), (None, MINUTE_1, 2), ("#a", None, 4)]
    assert_same_rows(
        rows(table.read()),
        [("#a", NEXT_DAY, 5), (None, NEXT_DAY, None), *expected_totals],
    )
    assert table.log().last_writes().columns == [
        *HASHTAGS.columns,
        "written_at",
        "deleted",
        "write_id",
    ]


def test_reloading_log_appends_only_new_increments(spark, table):
    increments = [
        ("#a", MINUTE_1, 1, 1, MINUTE_1),
        ("#b", MINUTE_1, 1, 2, None),
        ("#a", MINUTE_1, 2, 3, NEXT_DAY),
    ]

    for n_rows in (2, 3, 3):
        maintenance.load_increments(
            create_df(spark, HASHTAGS.write_schema, increments[:n_rows]), table
        )

    assert_same_rows(rows(table.log().writes.drop("deleted")), increments)


def test_interrupted_compaction_can_be_retried(table, monkeypatch):
    expired_row = (
        "#old",
        utc_time("00:01:00", day=9),
        1,
        1,
        utc_time("00:01:00", day=9),
    )
    upsert(
        table,
        expired_row,
        ("#a", MINUTE_1, 1, 2, AS_OF),
        ("#a", MINUTE_1, 2, 3, AS_OF),
        ("#a", NEXT_DAY, 3, 4, AS_OF),
    )
    live_rows = rows(table.log().live(AS_OF))
    original_touch = Location.touch

    def fail_on_last_day(marker: Location) -> None:
        if "day=2025-03-11" in marker.uri:
            raise OSError("planned interruption")
        original_touch(marker)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "touch", fail_on_last_day)
        table.compact(AS_OF)
    assert_same_rows(rows(table.log().live(AS_OF)), live_rows)

    table.compact(AS_OF)
    assert_same_rows(rows(table.log().live(AS_OF)), live_rows)
    assert table.log().writes.count() == len(live_rows) == 2
    active_folders = {
        str(Path(file.removeprefix("file://")).parent)
        for file in table.log().writes.inputFiles()
    }
    assert table.superseded_folders() and active_folders.isdisjoint(
        table.superseded_folders()
    )


def test_compaction_skips_unchanged_partitions(store):
    posts_table = store.table(POSTS)
    upsert(
        posts_table,
        ("1", MINUTE_1, "Ann", "a", 1, AS_OF),
        ("2", NEXT_DAY, "Ann", "b", 2, AS_OF),
    )
    posts_table.compact(AS_OF)
    upsert(posts_table, ("2", NEXT_DAY, "Ann", "c", 3, AS_OF))

    posts_table.compact(AS_OF)

    versions = sorted(
        Path(file).parts[-3:-1] for file in posts_table.log().writes.inputFiles()
    )
    assert versions == [
        ("day=2025-03-10", "v00000001"),
        ("day=2025-03-11", "v00000002"),
    ]


def test_repair_replaces_only_target_day_and_is_idempotent(store, table):
    midnight = utc_time("00:00:00", day=11)
    upsert(
        table,
        ("#wrong", MINUTE_1, 9, 1, AS_OF),
        ("#a", midnight, 9, 2, AS_OF),
        ("#a", NEXT_DAY, 9, 3, AS_OF),
    )
    upsert(store.table(POSTS), ("1", utc_time("23:59:59"), "Ann", "#a #A", 1, AS_OF))

    for _ in range(2):
        maintenance.repair_hashtag_day(store, date(2025, 3, 10))
        assert_same_rows(rows(table.read()), [("#a", midnight, 2), ("#a", NEXT_DAY, 9)])

    maintenance.repair_hashtag_day(store, date(2025, 3, 11))
    assert rows(table.read()) == [("#a", midnight, 2)]


def test_backfill_is_idempotent(spark, store, tmp_path):
    posted_at = utc_time("18:19:24")
    quarantine_path = str(tmp_path / "quarantine")
    upsert(store.table(POSTS), ("1", posted_at, "Example One", "cut sh", 50, AS_OF))
    archive_df = messages(
        spark,
        [
            make_event(id_str="1", text="cut short"),
            make_event(id_str="2", text="new"),
            "{",
        ],
    )

    first_changes_df = maintenance.backfill_posts(archive_df, store, quarantine_path)
    second_changes_df = maintenance.backfill_posts(archive_df, store, quarantine_path)

    assert_same_rows(
        rows(first_changes_df),
        [("1", posted_at, "updated"), ("2", posted_at, "inserted")],
    )
    assert rows(second_changes_df) == []
    assert_same_rows(
        rows(store.table(POSTS).read().select("content")), [("cut short",), ("new",)]
    )
    assert rows(
        read_table(spark, quarantine_path, REJECTED_MESSAGES).select("reason")
    ) == [("malformed_json",)]


def test_rollups_are_retained_after_minute_counts_expire(store, table):
    upsert(table, ("#a", MINUTE_1, 2, 1, MINUTE_1), ("#a", NEXT_DAY, 3, 2, NEXT_DAY))
    maintenance.roll_up_hashtags(store, store, date(2025, 3, 10))
    table.compact(AS_OF)

    rollups_df = maintenance.roll_up_hashtags(store, store).filter("grain = 'day'")

    assert_same_rows(rows(rollups_df.select("occurrences")), [(2,), (3,)])


def test_mid_hour_compaction_preserves_rollups(store, table):
    window_ends = [
        utc_time(time_str)
        for time_str in ("11:10:00", "12:10:00", "12:40:00", "13:10:00")
    ]
    upsert(
        table,
        *[
            (tag, window_end, 5 + n, n, window_end)
            for n, window_end in enumerate(window_ends)
            for tag in ("#a", f"#{n}")
        ],
    )
    initial_rollups = rows(maintenance.roll_up_hashtags(store, store))

    table.compact(utc_time("12:30:00", day=11))

    assert table.read().count() == 4
    assert_same_rows(rows(maintenance.roll_up_hashtags(store, store)), initial_rollups)
    upsert(table, ("#a", window_ends[-1], 1, 9, AS_OF))
    daily_rollup_df = maintenance.roll_up_hashtags(
        store, store, date(2025, 3, 10)
    ).filter("grain = 'day' and hashtag = '#a'")
    assert rows(daily_rollup_df.select("occurrences", "n_windows")) == [
        (5 + 6 + 7 + 1, 4)
    ]


def test_user_sketches_are_retained_after_activity_expires(store):
    activity_table = store.table(ACTIVITY)
    upsert(
        activity_table,
        ("1", MINUTE_1, "Ann", 1, MINUTE_1),
        ("2", MINUTE_1, "", 2, AS_OF),
    )
    maintenance.sketch_users(store, store)
    activity_table.compact(AS_OF)
    upsert(activity_table, ("3", MINUTE_1, "Cy", 3, AS_OF))

    assert rows(maintenance.sketch_users(store, store)) == [
        (utc_time("00:00:00"), 3, 3)
    ]
