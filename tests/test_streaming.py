"""Tests for window finalization, streaming sources, side outputs and long-running queries."""

import json
import os
from dataclasses import replace
from datetime import timedelta

import pytest

from tagtide.jobs import serving
from tagtide.models.lexicon import LexiconScorer
from tagtide.operators.events import post_writes
from tagtide.operators.wordlists import Keywords
from tagtide.sources import folders
from tagtide.sources.channels import from_kafka_records, open_channel, open_source
from tagtide.sources.folders import AppendFolder, read_table
from tagtide.sources.schemas import (
    HASHTAGS,
    LEXICON,
    MESSAGES,
    POSTS,
    SENTIMENTS,
    TRACK_KEYWORDS,
)
from tagtide.sources.store import Store
from tagtide.streaming import activity, closing, collect, counts, trends
from tagtide.streaming.chain import chain, reconcile_hourly_counts
from tagtide.streaming.digest import digest
from tagtide.streaming.run import Run
from tests.support import (
    assert_same_rows,
    utc_time,
    make_event,
    create_df,
    messages,
    rows,
)


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "checkpoint"), interval=None)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def scorer(spark):
    return LexiconScorer(create_df(spark, LEXICON, [("bad", -1), ("good", 1)]))


@pytest.fixture
def keywords(spark):
    return Keywords(create_df(spark, TRACK_KEYWORDS, [("rail",)]))


@pytest.fixture
def post(spark, tmp_path):
    """Provide a function that appends ``(event_time, content)`` posts to a feed and returns the feed as a stream."""
    feed = AppendFolder(spark, str(tmp_path / "posts"), POSTS.write_schema)

    def append_posts(*posts: tuple[str, str], written_at: str = "02:00:00"):
        records = [
            (content, utc_time(event_time), "Ann", content, 1, utc_time(written_at))
            for event_time, content in posts
        ]
        feed.append(
            create_df(spark, POSTS.write_schema, records), str(len(feed.root.names()))
        )
        return feed.stream()

    return append_posts


def test_windows_close_once_and_exclude_late_and_duplicate_posts(
    spark, post, run, tmp_path
):
    output_path = str(tmp_path / "closed")
    post(("00:00:05", "#a #a"), ("00:01:00", "#b"), written_at="00:02:59")
    closing.close_hashtag_windows(
        post(("00:10:00", "#c"), written_at="00:10:00"),
        output_path,
        run,
        deduplicate=True,
    )
    expected = [("#a", utc_time("00:01:00"), 2), ("#b", utc_time("00:02:00"), 1)]
    assert_same_rows(rows(read_table(spark, output_path, HASHTAGS.schema)), expected)

    post(
        ("00:00:30", "#a"),
        ("00:09:30", "#d"),
        ("00:10:00", "#c"),
        written_at="00:10:30",
    )
    post(("00:00:40", "#held_up"), written_at="00:00:41")
    closing.close_hashtag_windows(
        post(("01:00:00", "flush"), written_at="01:00:00"),
        output_path,
        run,
        deduplicate=True,
    )
    expected += [("#d", utc_time("00:10:00"), 1), ("#c", utc_time("00:11:00"), 1)]
    assert_same_rows(rows(read_table(spark, output_path, HASHTAGS.schema)), expected)
    assert_same_rows(
        rows(closing.late_posts(spark, output_path).read().select("content")),
        [("#a",), ("#held_up",)],
    )


def test_multi_batch_backlog_closes_complete_windows_with_large_lexicon(
    spark, post, run, tmp_path, monkeypatch
):
    lexicon_df = create_df(
        spark, LEXICON, [*[(f"filler{n}", 1) for n in range(50_000)], ("bad", -1)]
    )
    monkeypatch.setattr(folders, "MAX_BYTES_PER_BATCH", 1)
    for event_time in ("00:30:00", "00:20:00", "00:00:01", "00:00:02"):
        backlog_df = post((event_time, "bad"), written_at=event_time)

    query = closing.close_sentiment_windows(
        backlog_df, LexiconScorer(lexicon_df), str(tmp_path / "closed"), run
    )

    assert query.lastProgress.batchId == 3
    closed_windows_df = read_table(
        spark, str(tmp_path / "closed"), SENTIMENTS.schema
    ).select("window_end", "negative")
    assert_same_rows(
        rows(closed_windows_df), [(utc_time("00:01:00"), 2), (utc_time("00:21:00"), 1)]
    )


def test_running_query_closes_windows_after_catching_up(spark, post, run, tmp_path):
    output_path = str(tmp_path / "closed")
    interval_run = replace(run, interval=timedelta(milliseconds=200))

    query = closing.close_hashtag_windows(
        post(("00:00:05", "#a"), written_at="00:00:05"), output_path, interval_run
    )
    try:
        post(("00:03:00", "#b"), written_at="00:03:00")
        query.processAllAvailable()
    finally:
        query.stop()

    assert rows(read_table(spark, output_path, HASHTAGS.schema)) == [
        ("#a", utc_time("00:01:00"), 1)
    ]


def test_digest_supports_full_timestamp_range(spark, store, scorer, run, tmp_path):
    max_epoch_ms = (2**63 - 1) // 1000
    feed = open_channel(spark, str(tmp_path / "messages"))
    timestamps = [max_epoch_ms, 1741564800000000, 0, -max_epoch_ms, max_epoch_ms + 1]
    payloads = [
        json.dumps({"id": str(epoch_ms), "date": epoch_ms, "content": "#a"})
        for epoch_ms in timestamps
    ]
    feed.append(messages(spark, payloads), "all")

    digest(feed, store, scorer, run)

    assert rows(store.table(HASHTAGS).read().select("counts")) == [(4,)]
    assert rows(store.undecodable().read().select("msg_id", "reason")) == [
        (4, "malformed_date")
    ]
    latest_post_df = serving.export_recent_posts(store, str(tmp_path / "export"), n=1)
    assert rows(latest_post_df.select("post_id")) == [(str(max_epoch_ms),)]


def test_last_line_wins_and_duplicate_lines_get_unique_ids(
    spark, store, scorer, run, tmp_path
):
    (tmp_path / "lines").mkdir()
    for filename, versions in {
        "a": ["old", "old", "newer"],
        "b": ["new", "newest"],
    }.items():
        lines = [
            json.dumps({"id": str(n), "date": 0, "content": text})
            for text in versions
            for n in range(200)
        ]
        (tmp_path / "lines" / filename).write_text("\n".join(lines))
        os.utime(tmp_path / "lines" / filename, (1e9, 1e9))

    digest(open_source(spark, f"lines:{tmp_path}/lines"), store, scorer, run)

    assert rows(store.table(POSTS).read().select("content")) == [("newest",)] * 200
    assert store.log(POSTS).writes.select("write_id").distinct().count() == 1000
    posts_df = post_writes(open_source(spark, f"lines:{tmp_path}/lines").stream())
    deduplicated_path = str(tmp_path / "firsts")
    activity.deduplicate(posts_df, deduplicated_path, run.stage("firsts"))
    assert (
        rows(
            activity.open_deduplicated_posts(spark, deduplicated_path)
            .read()
            .select("content")
        )
        == [("old",)] * 200
    )


def test_collector_archives_duplicate_json_keys_and_quarantines_unparseable_payloads(
    spark, keywords, run, tmp_path
):
    # These payloads are synthetic, and the last one is deliberately malformed.
    payloads = [
        '{"text": "rail", "extra": {"a": 1, "a": 2}}',
        '{"text": "rail", "extra": %s}' % ("[" * 1200 + "]" * 1200),
        '{"text": "rail", "extra": %s}' % ("9" * 1200),
        '{"text": "rail"},"end of payload 7f3c9a"] junk',
    ]
    feed = open_channel(spark, str(tmp_path / "feed"))
    archive_path = str(tmp_path / "archive")
    feed.append(messages(spark, payloads), "all")

    collect.collect(
        feed,
        keywords,
        archive_path,
        open_channel(spark, str(tmp_path / "collected")),
        run,
    )

    assert rows(collect.open_archive(spark, archive_path).read().select("msg_id")) == [
        (0,)
    ]
    assert_same_rows(
        rows(
            collect.open_unparseable_messages(spark, archive_path)
            .read()
            .select("payload")
        ),
        zip(payloads[1:]),
    )


def test_late_rows_are_stored_with_all_columns(post, store, run):
    counts.count_on_time(
        post(("00:00:59", "#late"), ("00:01:00", "#just"), written_at="00:03:00"),
        store,
        run,
    )

    assert rows(counts.late_posts(store).read()) == [
        ("#late", utc_time("00:00:59"), "Ann", "#late", 1, utc_time("00:03:00"))
    ]


def test_stream_compacts_table_between_batches(post, store, run):
    for _ in range(2):
        counts.count_hashtags(
            post(("00:00:05", "#a")), store, replace(run, compact_every=2)
        )

    assert rows(store.log(HASHTAGS).writes.select(*HASHTAGS.columns)) == [
        ("#a", utc_time("00:01:00"), 2)
    ]


def test_subsequent_posts_retract_alert(post, store, keywords, scorer, run):
    alerts_table = store.table(trends.NEGATIVITY_ALERTS)
    mostly_negative_df = post(
        *[("00:01:00", "bad rail")] * 3, *[("00:02:00", "rail")] * 2
    )
    trends.alert_on_negativity(mostly_negative_df, store, keywords, scorer, run)
    assert rows(alerts_table.read()) == [("rail", utc_time("00:10:00"), 5, 3)]

    trends.alert_on_negativity(
        post(("00:09:59", "good rail")), store, keywords, scorer, run
    )
    assert rows(alerts_table.read()) == []


def test_digest_zero_fills_gaps_before_and_after_existing_windows(
    spark, store, scorer, run, tmp_path
):
    feed = open_channel(spark, str(tmp_path / "messages"))
    valid_payload = '{"id": "1", "date": 0, "content": "good"}'
    for minute, payload in [
        (3, valid_payload),
        (5, valid_payload),
        (30, "{"),
        (0, valid_payload),
    ]:
        feed.append(
            create_df(
                spark, MESSAGES, [(minute, utc_time(f"00:{minute:02d}:30"), payload)]
            ),
            str(minute),
        )
        digest(feed, store, scorer, run)

    series = sorted(
        rows(store.table(SENTIMENTS).read().select("window_end", "positive"))
    )
    assert series == [
        (utc_time(f"00:0{minute}:00"), n)
        for minute, n in enumerate([1, 0, 0, 1, 0, 1], start=1)
    ]
    assert rows(store.undecodable().read().select("msg_id", "reason")) == [
        (30, "malformed_json")
    ]


def test_running_pipeline_ingests_new_json_lines(spark, keywords, scorer, tmp_path):
    source_dir = tmp_path / "lines"
    output_root = str(tmp_path / "chain")
    source_dir.mkdir()
    interval_run = Run(
        str(tmp_path / "checkpoint"), interval=timedelta(milliseconds=200)
    )
    queries = chain(
        spark,
        open_source(spark, f"lines:{source_dir}"),
        keywords,
        scorer,
        output_root,
        interval_run,
    )
    try:
        (tmp_path / "events").write_text(
            "\n".join(
                [make_event(), make_event(text="elsewhere"), make_event(id_str=5)]
            )
        )
        (tmp_path / "events").rename(source_dir / "events")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    assert rows(reconcile_hourly_counts(spark, output_root).drop("hour_start")) == [
        (3, 2, 1, 1, 1, 0, 0, 0, 1)
    ]


def test_parses_kafka_uri_and_records(spark):
    channel = open_channel(
        spark, "kafka://a.example:9092,b.example:9092/posts?startingOffsets=latest"
    )
    assert channel.topic == "posts"
    assert channel.options == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "startingOffsets": "latest",
    }

    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records = [
        (partition, offset, utc_time("00:00:00"), "é".encode())
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    ids, _, payloads = zip(*rows(from_kafka_records(create_df(spark, schema, records))))
    assert list(ids) == sorted(set(ids)) and set(payloads) == {"é"}
