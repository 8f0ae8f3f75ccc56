"""Input schemas and the definitions of the four stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from tagtide.functions.times import MICROSECOND, on_day, shift_timestamp, utc_date

# A message is one JSON payload with its offset in the feed and its arrival time.
MESSAGES = "msg_id bigint, received_at timestamp, payload string"
REJECTED_MESSAGES = f"{MESSAGES}, reason string"
LABELLED_SENTENCES = "label_id bigint, sentence string, label int"
LEXICON = "word string, weight int"
STOP_WORDS = "word string"
TRACK_KEYWORDS = "keyword string"
SAVED_SEARCHES = (
    "search_id bigint, field_path string, search_text string, match_all boolean"
)
MAP_AREAS = "area_id bigint, area_name string, west double, south double, east double, north double"

RETENTION = timedelta(hours=24)


@dataclass(frozen=True)
class TableSpec:
    """The definition of a keyed table: its columns, their types, and its retention period from write time.

    Every write also has a ``write_id`` and a ``written_at``; the highest ``write_id`` per key wins.
    ``time`` is the key column that determines a row's day partition. Partial aggregates are summed
    per key, unless ``merged_by`` specifies another aggregate function for a value column.
    """

    name: str
    key_types: Mapping[str, str]
    value_types: Mapping[str, str]
    time: str = "window_end"
    retention: timedelta | None = None
    merged_by: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> list[str]:
        return list(self.key_types)

    @property
    def values(self) -> list[str]:
        return list(self.value_types)

    @property
    def columns(self) -> list[str]:
        return self.key + self.values

    @property
    def schema(self) -> str:
        types = {**self.key_types, **self.value_types}
        return ", ".join(f"{column} {sql_type}" for column, sql_type in types.items())

    @property
    def write_schema(self) -> str:
        return f"{self.schema}, write_id bigint, written_at timestamp"

    def day(self) -> Column:
        """Return an expression for a row's UTC partition date."""
        return utc_date(shift_timestamp(self.time, -self._day_offset))

    def is_on(self, day: str) -> Column:
        """Return a predicate matching rows whose partition date is the given ISO date."""
        return on_day(col(self.time), day, self._day_offset)

    @property
    def _day_offset(self) -> timedelta:
        """The offset that assigns a window ending at midnight to the preceding day."""
        return MICROSECOND if self.time == "window_end" else timedelta()


POSTS = TableSpec(
    "posts",
    key_types={"post_id": "string", "posted_at": "timestamp"},
    value_types={"user_name": "string", "content": "string"},
    time="posted_at",
)
ACTIVITY = TableSpec(
    "activity",
    key_types={"post_id": "string", "posted_at": "timestamp"},
    value_types={"user_name": "string"},
    time="posted_at",
    retention=RETENTION,
)
HASHTAGS = TableSpec(
    "hashtags",
    key_types={"hashtag": "string", "window_end": "timestamp"},
    value_types={"counts": "bigint"},
    retention=RETENTION,
)
SENTIMENTS = TableSpec(
    "sentiments",
    key_types={"window_end": "timestamp"},
    value_types={
        "hostile": "bigint",
        "negative": "bigint",
        "neutral": "bigint",
        "positive": "bigint",
    },
    retention=RETENTION,
)
STORED_TABLES = (POSTS, ACTIVITY, HASHTAGS, SENTIMENTS)
