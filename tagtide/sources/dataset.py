"""Read-only collections of named tables, used as input by the queries in :mod:`tagtide.plans`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.events import post_writes
from tagtide.session import repartition_if_small
from tagtide.sources import schemas
from tagtide.sources.files import Location
from tagtide.sources.folders import AppendFolder
from tagtide.sources.schemas import ACTIVITY, HASHTAGS, POSTS, SENTIMENTS, TableSpec
from tagtide.sources.store import Store
from tagtide.sources.tables import WriteLog

LOGS = {
    "posts": POSTS,
    "activity_writes": ACTIVITY,
    "hashtag_writes": HASHTAGS,
    "sentiment_writes": SENTIMENTS,
}
LOG_NAMES = {spec.name: name for name, spec in LOGS.items()}
SCHEMAS = {
    "raw_events": schemas.MESSAGES,
    "post_messages": schemas.MESSAGES,
    **{name: spec.write_schema for name, spec in LOGS.items()},
    "labelled_sentences": schemas.LABELLED_SENTENCES,
    "lexicon": schemas.LEXICON,
    "stop_words": schemas.STOP_WORDS,
    "track_keywords": schemas.TRACK_KEYWORDS,
    "saved_searches": schemas.SAVED_SEARCHES,
    "map_areas": schemas.MAP_AREAS,
}


class Dataset:
    """A directory of ``<name>.parquet`` tables: feeds, write logs and analyst-maintained reference tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            self._location(name), recursiveFileLookup=True
        )

    def read_texts(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if small to parallelize per-row parsing."""
        return repartition_if_small(self.read(name))

    def stream(self, name: str) -> DataFrame:
        return self.channel(name).stream()

    def channel(self, name: str) -> AppendFolder:
        return AppendFolder(self.spark, self._location(name), SCHEMAS[name])

    def log(self, spec: TableSpec, day: date | None = None) -> WriteLog:
        writes = self.read(LOG_NAMES[spec.name])
        return WriteLog(
            spec, writes.filter(spec.is_on(day.isoformat())) if day else writes
        )

    def deliveries(self) -> DataFrame | None:
        """Return the post writes that a stream has aggregated into the tables, or ``None`` if unknown."""
        return None

    def _location(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"


class ChainDataset(Dataset):
    """The output of :mod:`tagtide.streaming.chain`, plus the reference tables stored alongside it."""

    _FEEDS = {"raw_events": "archive", "post_messages": "post_messages"}

    def read(self, name: str) -> DataFrame:
        return (
            self.log(LOGS[name]).writes.drop("deleted")
            if name in LOGS
            else super().read(name)
        )

    def stream(self, name: str) -> DataFrame:
        if name not in LOGS:
            return super().stream(name)
        return post_writes(super().stream("post_messages")).select(
            *LOGS[name].columns, "write_id", "written_at"
        )

    def log(self, spec: TableSpec, day: date | None = None) -> WriteLog:
        return Store(self.spark, f"{self.root}/store").log(spec, day)

    def deliveries(self) -> DataFrame:
        return post_writes(self.read_texts("post_messages"))

    def _location(self, name: str) -> str:
        return (
            f"{self.root}/{self._FEEDS[name]}"
            if name in self._FEEDS
            else super()._location(name)
        )


def open_dataset(spark: SparkSession, root: str) -> Dataset:
    """Return a :class:`ChainDataset` if ``root`` has a ``store`` directory, otherwise a :class:`Dataset`."""
    dataset_cls = ChainDataset if Location(spark, f"{root}/store").exists() else Dataset
    return dataset_cls(spark, root)
