"""Streaming jobs go over a batch no more often than their outputs need, and still treat odd rows rightly."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tagtide.functions.times import DAY
from tagtide.models.lexicon import LexiconScorer
from tagtide.operators.wordlists import Keywords
from tagtide.session import cache_and_fan_out
from tagtide.sources.files import Location
from tagtide.sources.folders import AppendFolder
from tagtide.sources.schemas import (
    ACTIVITY,
    LEXICON,
    MESSAGES,
    POSTS,
    SENTIMENTS,
    TRACK_KEYWORDS,
)
from tagtide.sources.store import Store
from tagtide.streaming import activity
from tagtide.streaming.chain import chain, reconcile_hourly_counts
from tagtide.streaming.collect import collect, open_unparseable_messages
from tagtide.streaming.digest import digest
from tagtide.streaming.ingest import ingest
from tagtide.streaming.run import Run
from tests.support import (
    assert_same_rows,
    utc_time,
    make_event,
    create_df,
    messages,
    rows,
)

NOON = utc_time("12:00:00")


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "checkpoint"), interval=None)


@pytest.fixture
def feed(spark, tmp_path):
    return AppendFolder(spark, str(tmp_path / "feed"), MESSAGES)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def keywords(spark):
    return Keywords(create_df(spark, TRACK_KEYWORDS, [("rail",)]))


@pytest.fixture
def scorer(spark):
    return LexiconScorer(create_df(spark, LEXICON, [("bad", -1), ("good", 1)]))


@pytest.fixture
def calls(spark, monkeypatch):
    """The name of each call that caches a DataFrame or goes over its rows."""
    names, frames = [], type(spark.range(0))

    def recording(action):
        def record(*arguments):
            names.append(action.__name__)
            return action(*arguments)

        return record

    for name in ("persist", "count", "collect"):
        monkeypatch.setattr(frames, name, recording(getattr(frames, name)))
    monkeypatch.setattr(DataFrameWriter, "parquet", recording(DataFrameWriter.parquet))
    return names


@pytest.fixture
def deliver(spark, run, tmp_path):
    """Deduplicate one more batch of post writes, and return all that has been passed on."""
    feed = AppendFolder(spark, str(tmp_path / "posts"), POSTS.write_schema)
    output = str(tmp_path / "firsts")

    def add(*writes: tuple) -> list[tuple]:
        feed.append(
            create_df(spark, POSTS.write_schema, writes), str(len(feed.root.names()))
        )
        activity.deduplicate(feed.stream(), output, run)
        return rows(activity.open_deduplicated_posts(spark, output).read())

    return add


def make_post_row(post_id, write_id, content="text", posted_at=NOON) -> tuple:
    # The post is made up for the tests.
    return post_id, posted_at, "Ann", content, write_id, NOON


def make_post_message(post_id, date=0, content="good") -> str:
    # The post message is made up for the tests.
    return json.dumps({"id": post_id, "date": date, "content": content})


def test_only_posts_of_earlier_batches_add_a_row_to_a_batch(deliver, monkeypatch):
    sizes, for_each_change = [], Run.for_each_change

    def measuring(run, stream, write, *tables, **options):
        def measure_and_write(batch, label):
            sizes.append(batch.count())
            write(batch, label)

        return for_each_change(run, stream, measure_and_write, *tables)

    monkeypatch.setattr(Run, "for_each_change", measuring)
    deliver(make_post_row("a", 1), make_post_row("b", 2), make_post_row("c", 3))
    deliver(
        make_post_row("a", 4),
        make_post_row("a", 5),
        make_post_row("d", 6),
        make_post_row("e", 7),
    )

    assert sizes == [3, 4 + 1]


def test_first_deliveries_of_null_keys_null_texts_copies_and_empty_batches(deliver):
    firsts = [
        make_post_row("a", 2, None),
        make_post_row("a", 3, posted_at=None),
        make_post_row(None, 4),
        make_post_row("", 5, ""),
    ]
    unnumbered = ("b", NOON, None, None, None, None)

    passed = deliver(
        make_post_row("a", 9),
        make_post_row(None, 8),
        make_post_row("b", None),
        *firsts,
        *firsts,
    )
    assert_same_rows(passed, [*firsts, unnumbered])
    assert_same_rows(deliver(), passed)

    repeats = [
        make_post_row("a", 1),
        make_post_row("a", 1, posted_at=None),
        make_post_row(None, 1),
        make_post_row("b", 1),
        *firsts,
    ]
    assert_same_rows(
        deliver(*repeats, make_post_row("A", 7)), [*passed, make_post_row("A", 7)]
    )


def test_first_deliveries_are_written_in_one_pass_without_a_cache(deliver, calls):
    deliver(make_post_row("a", 1), make_post_row("a", 2))

    # One write adds to the feed, and the other is the job's.
    assert calls == ["parquet", "parquet"]


def test_a_replay_with_nothing_left_to_write_still_remembers_its_posts(
    deliver, monkeypatch
):
    move = Location.move_files_into

    def fail_on_output(source: Location, target: Location) -> None:
        if "/day=" in target.uri:
            raise OSError("planned interruption")
        move(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned interruption"
    ):
        patch.setattr(Location, "move_files_into", fail_on_output)
        deliver(make_post_row("a", 2))

    assert_same_rows(
        deliver(make_post_row("a", 1), make_post_row("b", 3)),
        [make_post_row("a", 2), make_post_row("b", 3)],
    )


def test_a_first_action_that_keeps_no_row_still_fills_the_cache(spark, tmp_path):
    spark.range(0, 100, numPartitions=4).write.parquet(str(tmp_path / "numbers"))
    numbers = spark.read.parquet(str(tmp_path / "numbers"))

    def first() -> None:
        numbers.filter("id < 0").write.parquet(str(tmp_path / "negative"))
        # The source is corrupted on purpose, so that any further read of it would fail.
        for file in (tmp_path / "numbers").glob("*.parquet"):
            file.write_text("corrupted")

    assert cache_and_fan_out(
        numbers, lambda: rows(numbers.selectExpr("sum(id)")), first=first
    ) == [[(4950,)]]


def test_collection_and_ingestion_go_over_a_batch_once_for_each_output(
    spark, feed, keywords, run, calls, tmp_path
):
    collected, published = (
        AppendFolder(spark, str(tmp_path / name), MESSAGES)
        for name in ("collected", "published")
    )
    feed.append(messages(spark, [make_event()]), "all")

    calls.clear()
    collect(
        feed,
        keywords,
        str(tmp_path / "archive"),
        collected,
        run.stage("collect"),
        str(tmp_path / "intake"),
    )
    assert calls == ["persist", *["parquet"] * 4]

    calls.clear()
    ingest(collected, published, str(tmp_path / "quarantine"), run.stage("ingest"))
    assert calls == ["persist", *["parquet"] * 2]


def test_a_chain_accounts_for_null_broken_and_repeated_messages(
    spark, feed, keywords, scorer, run, tmp_path
):
    # These payloads are made up for the test, and the last one is cut short on purpose.
    payloads = [
        make_event(),
        make_event(),
        make_event(id_str=None),
        make_event(text=None),
        None,
        "",
        "{",
    ]
    root = str(tmp_path / "chain")
    for label, batch in {"empty": [], "odd": payloads}.items():
        feed.append(messages(spark, batch), label)
        chain(spark, feed, keywords, scorer, root, run)

    assert rows(reconcile_hourly_counts(spark, root)) == [
        (utc_time("00:00:00"), 7, 3, 1, 2, 2, 0, 0, 0, 2)
    ]
    assert rows(
        open_unparseable_messages(spark, f"{root}/archive").read().select("payload")
    ) == [("{",)]


def test_the_digest_takes_one_pass_beside_its_five_writes(
    spark, feed, store, scorer, run, calls
):
    feed.append(messages(spark, [make_post_message("a")]), "all")

    calls.clear()
    query = digest(feed, store, scorer, run)

    assert query.lastProgress.numInputRows == 1
    assert calls == ["persist", "collect", *["parquet"] * 5]


def test_the_digest_notes_days_and_fills_minutes_across_empty_and_odd_batches(
    spark, feed, store, scorer, run
):
    odd = [
        (3, utc_time("00:00:30"), make_post_message("a")),
        (3, utc_time("00:00:30"), make_post_message("a")),
        (4, utc_time("00:02:00"), make_post_message("b", date=-1, content=None)),
        (5, utc_time("00:09:00"), make_post_message(None)),
        (
            6,
            utc_time("00:00:40"),
            '{"id": "a", "date": 0, "content": "bad", "content": "good"}',
        ),
    ]
    batches = [
        [],
        [(1, NOON, None)],
        [(2, None, make_post_message("c", date=86_400_000))],
        odd,
    ]
    for label, batch in enumerate(batches):
        feed.append(create_df(spark, MESSAGES, batch), str(label))
        digest(feed, store, scorer, run)

    table = store.table(ACTIVITY)
    now = datetime.now(UTC)
    written = dict(
        rows(
            table.log().writes.selectExpr("post_id", "string(unix_micros(written_at))")
        )
    )
    assert table.notes.read() == {
        "1969-12-31": written["b"],
        "1970-01-01": written["a"],
        "1970-01-02": written["c"],
    }
    assert table.log().live(now).count() == 3 and table.log().live(now + DAY).isEmpty()
    series = store.table(SENTIMENTS).read().select("window_end", "positive")
    assert_same_rows(
        rows(series),
        [
            (utc_time("00:01:00"), 3),
            (utc_time("00:02:00"), 0),
            (utc_time("00:03:00"), 0),
        ],
    )
