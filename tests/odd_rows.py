"""Edge-case rows for every table. All posts, accounts and corrupted payloads here are synthetic test data."""

import json
from datetime import timedelta
from itertools import count, cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import MISSING, account, utc_time, make_event

TEXTS = [
    None,
    "",
    " \t\r\n",
    "#a,#b #a.b:c ...#a (#a) x#b # ## #b…",
    "rail\n#Rail #rail\r\n#a\t#b #no-deal #eu's #stop-the-plan",
    "Superb! The rest of the RAIL day was bad.",
    "So good. Too bad. #a #b",
    "awful awful rail, awful #a #b",
    "3.5 good\nbad bad?!  \x0b🙂🙂🙂🙂 superb. rail #x",
    "railway good good good #Größe #ÉTÉ #🚆 #￮",
    " ".join(f"#pile{number}" for number in range(70)),
]
NAMES = [None, "", "Ann", "ann", "Ann ", "🚆", "￮"]
EXPIRY_CUTOFF = utc_time("12:30:00", day=12)
READ_TIME = utc_time("12:30:00", day=13)
TICK = timedelta(microseconds=1)
FIRST_ID = 10**12


def write_edge_case_dataset(source_dir: Path, target_dir: Path) -> None:
    for name, records in _build_tables().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, record)) for record in records], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )


def _build_tables() -> dict[str, list[tuple]]:
    posts = _post_writes()
    return {
        "raw_events": _to_messages(_raw_payloads()),
        "post_messages": _to_messages(_post_payloads()),
        "posts": posts,
        "activity_writes": [
            (write_id, post_id, event_time, name or "", written_at)
            for write_id, post_id, event_time, name, _, written_at in posts
        ],
        "hashtag_writes": _to_write_log(
            ("#revived", EXPIRY_CUTOFF, 5, EXPIRY_CUTOFF),
            ("#revived", EXPIRY_CUTOFF, 2, EXPIRY_CUTOFF + TICK),
            ("#buried", READ_TIME, 9, READ_TIME),
            ("#buried", READ_TIME, 8, EXPIRY_CUTOFF),
            ("#midnight", utc_time("00:00:00", day=11), 3, READ_TIME),
            ("#midnight", utc_time("00:00:00", day=12), 4, READ_TIME),
            ("#nothing", utc_time("00:01:00", day=2), None, READ_TIME),
            *[
                (tag, READ_TIME, 7, READ_TIME)
                for tag in ("#🚆", "#￮", "#", "#A-the-b(cd)cd", '#"q"\t\r')
            ],
            *[
                (tag, utc_time("12:29:00", day=13), 0, READ_TIME)
                for tag in ("#🚆", "#￮", *"#1 #2 #3 #4 #5".split())
            ],
        ),
        "sentiment_writes": _to_write_log(
            (READ_TIME, None, 2, None, 4, READ_TIME),
            (utc_time("12:27:00", day=13), 1, 1, 1, 1, EXPIRY_CUTOFF),
        ),
        "labelled_sentences": list(
            zip(count(FIRST_ID), TEXTS * 10, cycle([0, 4, None, 3, -1, 5, 1]))
        ),
        "lexicon": [("timetable", 0), ("größe", -3), ("5", 1)],
        "stop_words": [("the",), ("#1",)],
        "track_keywords": [("Rail",), ("RAIL",), ("two words",), ("",)],
        "saved_searches": _assign_ids(
            ("text", "GOOD, rail good", True),
            ("text", "", False),
            ("entities.hashtags.text", "rail two", True),
            ("user.description", "404", False),
            ("odd key.it's[0]?", "found", True),
            ("entities.user_mentions.screen_name", "example1", False),
            ("user.id", "7", False),
            ("source", "", False),
        ),
        "map_areas": _assign_ids(
            ("dot", 8.5, 47.25, 8.5, 47.25),
            ("date line", 179.0, -90.0, -179.0, 90.0),
            ("beyond the globe", -500.0, -100.0, 500.0, 100.0),
            (None, -1.0, -1.0, 0.0, 0.0),
        ),
    }


def _post_writes() -> list[tuple]:
    event_times = [
        utc_time("00:00:00", day=11),
        utc_time("23:59:59", day=11),
        utc_time("00:00:00", day=12),
        EXPIRY_CUTOFF,
        READ_TIME,
    ]
    delays = cycle(
        timedelta(seconds=seconds)
        for seconds in (0, 60, 60.000001, 179.999999, 180, -5, 90_000)
    )
    names = cycle(NAMES)
    inserts = [
        (f"odd{i}", event_time, next(names), text, event_time + next(delays))
        for event_time in event_times
        for i, text in enumerate(TEXTS)
    ]
    updates = [
        (post_id, event_time, next(names), text, EXPIRY_CUTOFF + i % 2 * TICK)
        for i, ((post_id, event_time, *_), text) in enumerate(
            zip(inserts[::4], cycle(TEXTS))
        )
    ]
    session_gap_posts = [
        (
            f"pause{i}",
            utc_time(time_of_day),
            "Pauser",
            "awful rail",
            utc_time(time_of_day),
        )
        for i, time_of_day in enumerate(
            ["01:00:00", "01:30:00", "02:00:01", "02:29:00", *["02:59:00"] * 5]
        )
    ]
    return _to_write_log(*inserts, *updates, *session_gap_posts)


def _raw_payloads() -> list[str | None]:
    points = [
        [8.5, 47.25],
        [180, -90],
        [-180.0, 90],
        [-0.5, -0.5],
        [181, 0],
        [1],
        [1, 2, 3],
        ["1", 2],
        [1, None],
    ]
    tag_lists = [
        [{"text": "Rail"}, {"text": "RAIL"}, {"text": 5}, "x", None, {"text": "two"}],
        [],
        "rail",
        None,
    ]
    original_post = {"id_str": "1001", "text": "Original", "user": {"id": 7}}
    repost_times = [
        "20:19:23 +0200",
        "20:19:24 +0200",
        "19:19:24 +0000",
        "19:19:25 +0000",
    ]
    return [
        *[
            None,
            "",
            "null",
            "42",
            "{}",
            f"[{make_event()}]",
            make_event()[:-5],
            make_event() + " x",
            make_event() + make_event(),
        ],
        f" \n{make_event()}\n",
        make_event(id_str=1001),
        make_event(text=MISSING, created_at="yesterday"),
        make_event(created_at="Sun Feb 30 10:00:00 +0000 2025", user=MISSING),
        make_event(
            id_str="",
            text="",
            source="",
            **{"odd key": {"it's[0]?": "found"}, "user.lang": ""},
        ),
        make_event(id_str="no language", user=account(lang=None)),
        make_event(
            id_str="quoted", user=account(followers_count="42", description=404)
        ),
        make_event(id_str="huge", user=account(id=2**63)),
        *[
            make_event(
                id_str=f"reach{i}",
                user=account(id=2**40 + i, followers_count=followers, lang="xx"),
            )
            for i, followers in enumerate([42.9, -1, 2**31 - 1, 2**31, 1e30])
        ],
        *[
            make_event(
                id_str=f"point{i}",
                text=text,
                coordinates={"coordinates": point},
                entities={"hashtags": tags},
            )
            for i, (point, text, tags) in enumerate(
                zip(points * 2, cycle(TEXTS), cycle(tag_lists))
            )
        ],
        *[
            make_event(id_str=f"stamp{i}", **{"@timestamp": timestamp})
            for i, timestamp in enumerate(
                ["2025-03-10", "2025-03-10T01:02:03+02:00", "2025-02-30", 5]
            )
        ],
        *[
            make_event(
                id_str=f"re{i}",
                created_at=f"Fri Mar 10 {repost_time} 2025",
                retweeted_status=original_post,
                user=user,
            )
            for i, (repost_time, user) in enumerate(
                zip(repost_times, cycle([account(id=8), account()]))
            )
        ]
        * 2,
        *[
            make_event(id_str=post_id, in_reply_to_status_id_str=parent_id)
            for post_id, parent_id in [
                ("me", "me"),
                ("x", "y"),
                ("y", "x"),
                ("z", "y"),
                ("lost", "gone"),
                ("kid", "lost"),
            ]
        ],
    ]


def _post_payloads() -> list[str | None]:
    cutoff_ms = int(EXPIRY_CUTOFF.timestamp()) * 1000
    payloads = [
        *[
            {"id": f"odd{n % 8}", "date": cutoff_ms, "user": "Ann", "content": text}
            for n, text in enumerate(TEXTS)
        ],
        {"id": "odd0", "date": cutoff_ms + 1, "user": 5, "content": {"text": "#a"}},
        {"id": "before 1970", "date": -1},
        {"id": 1, "date": cutoff_ms},
        {"id": "quoted", "date": str(cutoff_ms)},
        {"id": "fraction", "date": cutoff_ms + 0.5},
        {"id": "huge", "date": 10**30},
    ]
    return [None, "{", "[]", *map(json.dumps, payloads)]


def _to_messages(payloads: list[str | None]) -> list[tuple]:
    return _assign_ids(
        *[
            (EXPIRY_CUTOFF + timedelta(seconds=20 * i), payload)
            for i, payload in enumerate(payloads)
        ]
    )


def _assign_ids(*records: tuple) -> list[tuple]:
    return [(FIRST_ID + i, *record) for i, record in enumerate(records)]


def _to_write_log(*records: tuple) -> list[tuple]:
    """Assign sequential write IDs and duplicate every third record."""
    writes = _assign_ids(*records)
    return writes + writes[::3]
