"""Tests for jobs that run against a store with existing data."""

import shutil
import uuid
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tagtide import session
from tagtide.functions.times import DAY
from tagtide.jobs import maintenance, serving
from tagtide.operators.events import post_writes
from tagtide.plans import streams
from tagtide.plans.common import load_lexicon_scorer
from tagtide.sources.dataset import open_dataset
from tagtide.sources.schemas import HASHTAGS
from tagtide.sources.store import Store
from tagtide.streaming import counts
from tagtide.streaming.digest import digest
from tagtide.streaming.run import Run
from tests.support import (
    assert_same_rows,
    utc_time,
    rows,
    fetch_sql_rows,
    get_reference_sql,
)


@pytest.fixture
def data(spark, odd_dir):
    return open_dataset(spark, odd_dir)


@pytest.fixture
def digested(spark, data, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    digest(
        data.channel("post_messages"),
        store,
        load_lexicon_scorer(data),
        Run(str(tmp_path / "checkpoint"), None),
    )
    return store


@pytest.mark.parametrize(
    ("query", "table", "n_fixed_columns"),
    [
        (streams.stream_hashtag_counts, "posts", 3),
        (streams.stream_lateness_cutoff, "posts", 4),
        (streams.stream_dedupe_posts, "posts", 2),
        (streams.stream_early_reposts, "raw_events", 3),
    ],
)
def test_late_batch_does_not_read_stored_data(
    spark, odd_dir, odd_db, tmp_path, monkeypatch, query, table, n_fixed_columns
):
    fixed_uuid = uuid.uuid4()
    source_dir = tmp_path / f"{table}.parquet"
    full_table = pq.read_table(f"{odd_dir}/{table}.parquet")
    monkeypatch.setattr(session, "uuid", SimpleNamespace(uuid4=lambda: fixed_uuid))
    monkeypatch.setattr(
        session, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    source_dir.mkdir()
    pq.write_table(
        full_table.filter([i % 9 > 0 for i in range(len(full_table))]),
        source_dir / "history.parquet",
    )
    query(spark, str(tmp_path))
    stored_files = {
        file: file.read_bytes() for file in Path(tmp_path / "shared").rglob("*.parquet")
    }

    # Deliberately corrupt the stored files while the batch runs so that any attempt to read them fails.
    for file in stored_files:
        shutil.copy(__file__, file)
    pq.write_table(full_table[::9], source_dir / "late.parquet")
    query(spark, str(tmp_path))
    for file, content in stored_files.items():
        file.write_bytes(content)

    actual = rows(query(spark, str(tmp_path)))
    expected = fetch_sql_rows(odd_db, get_reference_sql(query.__name__))
    assert stored_files
    assert_same_rows(
        [row[:n_fixed_columns] for row in actual],
        [row[:n_fixed_columns] for row in expected],
    )


def test_hashtag_check_reports_drift_only_for_corrupted_day(data, digested):
    table = digested.table(HASHTAGS)
    deliveries_df = post_writes(data.read("post_messages"))

    def get_days_with_drift() -> list[tuple]:
        return rows(
            maintenance.check_hashtags(digested, deliveries_df)
            .filter("miscounted_uses > 0")
            .select("window_day")
        )

    assert get_days_with_drift() == []
    duplicate_count_df = (
        table.log(["2025-03-11"]).standing().orderBy(*HASHTAGS.key).limit(1)
    )
    table.accumulate(duplicate_count_df, None)
    assert get_days_with_drift() == [(date(2025, 3, 11),)]
    maintenance.repair_hashtag_day(
        digested, date(2025, 3, 11), deliveries=deliveries_df
    )
    assert get_days_with_drift() == []
    table.compact(datetime.now(UTC) + 2 * DAY)
    assert get_days_with_drift() == [] and table.read().isEmpty()


def test_arrival_time_table_rejects_event_time_counts(spark, data, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.table(HASHTAGS).counting_by("arrival")

    with pytest.raises(ValueError, match="counts by arrival"):
        counts.count_hashtags(
            data.stream("posts"), store, Run(str(tmp_path / "checkpoint"), None)
        )
    with pytest.raises(ValueError, match="counts by arrival"):
        maintenance.repair_hashtag_day(store, date(2025, 3, 11))


def test_gap_filled_timeline_shows_zeros_during_outage(data):
    as_of = utc_time("20:00:30", day=13)

    stale_df, filled_df = (
        serving.sentiment_timeline(data, as_of, fill_gaps)
        for fill_gaps in (False, True)
    )

    assert not stale_df.filter("signed_count != 0").isEmpty()
    bounds_df = filled_df.selectExpr(
        "min(window_end)", "max(window_end)", "max(abs(signed_count))"
    )
    assert rows(bounds_df) == [
        (utc_time("19:51:00", day=13), utc_time("20:00:00", day=13), 0)
    ]
