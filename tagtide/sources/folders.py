"""Parquet outputs that are safe to retry after a crash. Existing data is never overwritten or deleted."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from tagtide.functions.times import HOUR, utc_date, window_start
from tagtide.sources.files import Location

# Caps the Parquet input per micro-batch while a stream processes a backlog.
MAX_BYTES_PER_BATCH = 32 * 2**30

_COMPLETE = "_COMPLETE"
# Small Parquet pages let a time-range scan skip the parts of a file outside that range.
_ROWS_PER_PAGE = 1_000


class VersionedOutput:
    """A full-refresh output: each run writes a numbered version folder, and readers use the latest committed one."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Location(spark, root)

    def latest(self) -> Location | None:
        """Return the latest committed version, or None if there is none."""
        newest_first = (self.root / name for name in reversed(self._names()))
        return next(
            (version for version in newest_first if (version / _COMPLETE).exists()),
            None,
        )

    def current(self) -> Location:
        """Like :meth:`latest`, but raise ``FileNotFoundError`` if no version has been committed."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been published at {self.root.uri}")
        return latest

    def superseded(self) -> list[str]:
        """Return the URIs of older versions, which new reads no longer use."""
        latest = self.latest()
        versions = [f"{self.root.uri}/{name}" for name in self._names()]
        return [version for version in versions if latest and version < latest.uri]

    @contextmanager
    def publishing(self) -> Iterator[Location]:
        """Yield the location of a new version, and commit it if the block exits without error."""
        number = max((int(name[1:]) for name in self._names()), default=0) + 1
        version = self.numbered(number)
        yield version
        (version / _COMPLETE).touch()

    def numbered(self, number: int) -> Location:
        return self.root / f"v{number:08d}"

    def _names(self) -> list[str]:
        return self.root.names("v" + "[0-9]" * 8)


class MarkerFiles:
    """Key-value metadata encoded in the names of empty files, so one directory listing reads all of it."""

    def __init__(self, root: Location):
        self._folder = root / "_notes"

    def read(self) -> dict[str, str]:
        return dict(name.split("=", 1) for name in self._folder.names("[^.]*=*"))

    def put(self, values: Mapping[str, str]) -> None:
        existing = self.read()
        for key, value in values.items():
            if key not in existing:
                (self._folder / f"{key}={value}").touch()
            elif existing[key] != value:
                (self._folder / f"{key}={existing[key]}").rename(
                    self._folder / f"{key}={value}"
                )

    def raise_to(self, values: Mapping[str, int]) -> None:
        """Update each key's high-water mark to the maximum of its stored and new values."""
        existing = self.read()
        self.put(
            {
                key: str(max(value, int(existing.get(key, value))))
                for key, value in values.items()
            }
        )


def publish_table(df: DataFrame, output: str) -> DataFrame:
    """Write ``df`` as the next version of a Parquet table and return a DataFrame that reads that version."""
    with VersionedOutput(df.sparkSession, output).publishing() as version:
        df.write.parquet(version.uri)
    return df.sparkSession.read.schema(df.schema).parquet(version.uri)


def publish_documents(df: DataFrame, output: str) -> DataFrame:
    """Write ``df`` as JSON Lines to the next version of ``output`` and return a DataFrame that reads that version."""
    with VersionedOutput(df.sparkSession, output).publishing() as version:
        df.write.json(
            version.uri,
            ignoreNullFields=False,
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )
    # By default the reader would turn a string of over 20 million characters into null.
    reader = df.sparkSession.read.schema(df.schema).option("maxStringLen", 2**31 - 1)
    return reader.json(version.uri, mode="FAILFAST")


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder, or the latest version of a published table."""
    latest = VersionedOutput(spark, location).latest()
    return spark.read.schema(schema).parquet(
        latest.uri if latest else location, recursiveFileLookup=True
    )


def stream_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Stream a Parquet folder, starting from its earliest file. A single file is read as a bounded stream."""
    source = Location(spark, location)
    parent, slash, name = source.uri.rpartition("/")
    # The file source only accepts directories and glob patterns.
    path = f"{parent}{slash}{{{name}}}" if source.is_file() else source.uri
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(path, recursiveFileLookup=True)


def new_batch_label() -> str:
    """Generate a unique label for a write that will not be retried."""
    return uuid.uuid4().hex


def stage(
    df: DataFrame,
    root: Location,
    label: str,
    time: str | None = None,
    by: Sequence[str] = ("day",),
) -> Location:
    """Write ``df`` to a hidden staging folder under ``root``, unless this label is already fully staged.

    The caller then moves the staged folders into place. This gives exactly-once writes per label: a
    retry reuses the staged output and moves only the remaining folders. If ``time`` is given, the
    output is partitioned by the ``by`` columns and each file is sorted by ``time``.
    """
    attempts = VersionedOutput(df.sparkSession, f"{root.uri}/_staged/{label}")
    if staged := attempts.latest():
        return staged / "rows"
    writer = df.write
    if time:
        # Rebalancing by hour produces few files, each with a narrow time range, and still splits skewed hours.
        rebalanced_df = df.withColumn("_hour", window_start(time, HOUR)).hint(
            "rebalance", "_hour"
        )
        writer = (
            rebalanced_df.drop("_hour")
            .sortWithinPartitions(*by, time)
            .write.partitionBy(*by)
        )
        writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
    with attempts.publishing() as staged:
        writer.parquet((staged / "rows").uri)
    return staged / "rows"


def collect_distinct_days(df: DataFrame, day: Column) -> list[str]:
    """Return the distinct values of a date expression as ISO strings. One row per date is safe to collect."""
    return sorted(row[0] for row in df.select(day.cast("string")).distinct().collect())


class AppendFolder:
    """An append-only Parquet folder that writes each labelled batch exactly once, to a ``batch=`` subfolder."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.schema = schema

    def create(self) -> None:
        """Create the folder if it does not exist, so a stream can start reading it before the first batch."""
        self.root.make_folder()

    def append(self, df: DataFrame, label: str) -> None:
        stage(df, self.root, label).move_files_into(self.root / f"batch={label}")

    def needs_rows(self, label: str) -> bool:
        """Return whether :meth:`append` would evaluate its input. False once :func:`stage` has committed ``label``."""
        return (
            VersionedOutput(self.spark, f"{self.root.uri}/_staged/{label}").latest()
            is None
        )

    def read(self) -> DataFrame:
        return read_folders(
            self.spark, [self.root] if self.root.exists() else [], self.schema
        )

    def stream(self) -> DataFrame:
        return stream_table(self.spark, self.root.uri, self.schema)


class DailyFolder(AppendFolder):
    """An :class:`AppendFolder` with a ``day=`` partition for each UTC date of a timestamp column."""

    def __init__(self, spark: SparkSession, root: str, schema: str, time: str):
        super().__init__(spark, root, schema)
        self.time = time

    def append(self, df: DataFrame, label: str) -> None:
        dated_df = df.withColumn("day", utc_date(self.time))
        staged = stage(dated_df, self.root, label, self.time)
        for partition in staged.names("day=*"):
            (staged / partition).move_files_into(
                self.root / partition / f"batch={label}"
            )


def read_folders(
    spark: SparkSession, folders: Iterable[Location], schema: str
) -> DataFrame:
    """Read Parquet folders recursively. With no folders, return a DataFrame that the optimizer knows is empty."""
    paths = [folder.uri for folder in folders]
    df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    return df if paths else df.limit(0)
