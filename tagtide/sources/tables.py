"""Merge-on-read keyed tables on plain Parquet: writes are appended, and reads apply last-write-wins per key."""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from functools import cached_property, reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    current_timestamp,
    desc,
    expr,
    greatest,
    lit,
    struct,
    unix_date,
    unix_micros,
    xxhash64,
)

from tagtide.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    as_utc,
    timestamp_literal,
    to_micros,
    overlaps,
    shift_timestamp,
    utc_date,
    window_start,
)
from tagtide.operators.grouping import latest_per_key
from tagtide.session import repartition_if_small
from tagtide.sources.files import Location
from tagtide.sources.folders import (
    MarkerFiles,
    VersionedOutput,
    new_batch_label,
    read_folders,
    stage,
)
from tagtide.sources.schemas import TableSpec

# Whether a counts table assigns posts to one-minute windows by arrival time or by event (posting) time.
TimeBasis = Literal["arrival", "posting"]

# Subfolders of a day partition for the full rows and partial aggregates written since its last rewrite.
_APPENDED, _ADDED = "appended", "added"
# Maximum number of time ranges in a pruning filter. Above this, the closest ranges are merged.
_MAX_FILTER_RANGES = 48


class WriteLog:
    """A queryable log of all writes to a keyed table, including duplicate and superseded ones."""

    basis: TimeBasis | None = None
    # Rows written at or before this time may have expired and been removed by compaction.
    horizon: datetime | None = None

    def __init__(self, spec: TableSpec, writes: DataFrame):
        self.spec = spec
        self.writes = writes

    def derive(self, *transforms: Callable[[DataFrame], DataFrame]) -> "WriteLog":
        """Add derived columns to every write, so a read shuffles a post's tags or score instead of its text."""
        return WriteLog(
            self.spec,
            reduce(DataFrame.transform, transforms, repartition_if_small(self.writes)),
        )

    def newest(self, n: int) -> "WriteLog":
        """Filter to the ``n`` latest distinct timestamps, which cover the ``n`` newest rows if there are no deletes."""
        time_col = self.spec.time
        latest_times = (
            self.writes.select(time_col).distinct().orderBy(desc(time_col)).limit(n)
        )
        return WriteLog(
            self.spec,
            self.writes.filter(
                col(time_col) >= latest_times.agg(F.min(time_col)).scalar()
            ),
        )

    def around(self, start: datetime, end: datetime) -> "WriteLog":
        """Return at least the writes whose time column is between ``start`` and ``end``, inclusive."""
        return WriteLog(
            self.spec,
            self.writes.filter(
                col(self.spec.time).between(
                    timestamp_literal(start), timestamp_literal(end)
                )
            ),
        )

    def last_writes(self) -> DataFrame:
        """Return the latest write per key, including tombstones."""
        return latest_per_key(self.writes, self.spec.key, "write_id")

    def standing(self) -> DataFrame:
        """Return the table's current rows, ignoring expiry."""
        latest_writes = self.last_writes()
        return (
            latest_writes.filter("not deleted").drop("deleted")
            if "deleted" in latest_writes.columns
            else latest_writes
        )

    def live(self, as_of: datetime) -> DataFrame:
        """Return the current rows that have not expired at ``as_of``. Expiry never restores a superseded write."""
        if self.spec.retention is None:
            return self.standing()
        is_unexpired = ~self.is_expired(as_of)
        # A write with a lower ID than every unexpired write can neither be live nor supersede a live row,
        # so filter out that history before the shuffle.
        min_unexpired_id = (
            self.writes.filter(is_unexpired).agg(F.min("write_id")).scalar()
        )
        recent_writes = self.writes.filter(col("write_id") >= min_unexpired_id)
        return WriteLog(self.spec, recent_writes).standing().filter(is_unexpired)

    def is_expired(self, as_of: datetime) -> Column:
        """Return a predicate matching rows that have expired at ``as_of``."""
        if self.spec.retention is None:
            return lit(False)
        return col("written_at") <= timestamp_literal(
            as_utc(as_of) - self.spec.retention
        )

    def expires_at(self) -> Column:
        """Return each row's expiry timestamp. The table must have a retention period."""
        return shift_timestamp("written_at", self.spec.retention).alias("expires_at")


class StoredLog(WriteLog):
    """The write log for selected day partitions of a :class:`KeyedTable`. Reads prune partitions they do not need."""

    def __init__(self, table: "KeyedTable", days: list[str]):
        self.spec = table.spec
        self._table = table
        self._days = days

    @cached_property
    def _flagged(self) -> DataFrame:
        return self._table.writes_of(self._days, flag="_is_total")

    @cached_property
    def writes(self) -> DataFrame:
        return self._flagged.drop("_is_total")

    @property
    def basis(self) -> TimeBasis | None:
        return self._table.notes.read().get("basis")

    @property
    def horizon(self) -> datetime | None:
        horizon_micros = self._table.notes.read().get("horizon")
        return horizon_micros and EPOCH + int(horizon_micros) * MICROSECOND

    def newest(self, n: int) -> WriteLog:
        n_days = 1
        while n_days < len(self._days):
            writes = self._table.writes_of(self._days[-n_days:])
            if writes.select(self.spec.time).distinct().limit(n).count() == n:
                return WriteLog(self.spec, writes).newest(n)
            n_days *= 4
        return super().newest(n)

    def around(self, start: datetime, end: datetime) -> WriteLog:
        bounds = [
            _day_sort_key(as_utc(timestamp).date().isoformat())
            for timestamp in (start - MICROSECOND, end)
        ]
        return StoredLog(
            self._table,
            [day for day in self._days if bounds[0] <= _day_sort_key(day) <= bounds[1]],
        )

    def last_writes(self) -> DataFrame:
        """Return the latest write per key. Merged totals are already unique per key, so they skip deduplication."""
        totals, other_writes = (
            self._flagged.filter(predicate).drop("_is_total")
            for predicate in ("_is_total", "not _is_total")
        )
        return WriteLog(self.spec, other_writes).last_writes().unionByName(totals)

    def live(self, as_of: datetime) -> DataFrame:
        """Return the unexpired current rows. A key never spans partitions, so fully expired ones can be pruned."""
        if self.spec.retention is None:
            return self.standing()
        cutoff = to_micros(as_utc(as_of) - self.spec.retention - EPOCH)
        last_written = self._table.notes.read()
        days = [
            day
            for day in self._days
            if day not in last_written or int(last_written[day]) > cutoff
        ]
        return StoredLog(self._table, days).standing().filter(~self.is_expired(as_of))


class KeyedTable:
    """A write log stored in ``day=`` partitions. Supports a single writer and any number of concurrent readers.

    Writes with a ``label`` are idempotent. Compacting or repairing a partition publishes a new
    version of its folder, so the partition stays readable if the job is interrupted.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.root = Location(spark, root)
        self.spec = spec
        self.notes = MarkerFiles(self.root)

    def create(self) -> "KeyedTable":
        """Create the table if it does not exist."""
        self.root.make_folder()
        return self

    def counting_by(self, basis: TimeBasis) -> "KeyedTable":
        """Create a counts table with the given time basis. Raise ``ValueError`` if it already uses the other one."""
        if (stored_basis := self.notes.read().get("basis", basis)) != basis:
            raise ValueError(
                f"{self.root.uri} counts by {stored_basis}; counts by {basis} need a store of their own"
            )
        self.notes.put({"basis": basis})
        return self

    def days(self) -> list[str]:
        """List the table's day partitions as ISO dates, in chronological order."""
        if not self.root.exists():
            raise FileNotFoundError(
                f"There is no {self.spec.name} table at {self.root.uri}"
            )
        return _list_day_partitions(self.root)

    def log(self, days: Iterable[str] | None = None) -> WriteLog:
        """Return the write log for the given day partitions, or for all of them by default."""
        stored_days = self.days()
        return StoredLog(
            self,
            (
                stored_days
                if days is None
                else sorted(set(stored_days).intersection(days), key=_day_sort_key)
            ),
        )

    def log_since(self, day: str) -> WriteLog:
        """Return the write log for partitions on or after ``day``."""
        return StoredLog(
            self,
            [
                stored_day
                for stored_day in self.days()
                if _day_sort_key(stored_day) >= _day_sort_key(day)
            ],
        )

    def writes_of(self, days: Iterable[str], flag: str | None = None) -> DataFrame:
        """Read the writes in existing day partitions. Those with partial aggregates are merged to one total per key.

        If ``flag`` is given, add a boolean column of that name marking the merged totals.
        """

        def with_total_flag(writes: DataFrame, is_total: bool) -> DataFrame:
            return writes.withColumn(flag, lit(is_total)) if flag else writes

        full_row_folders, unmerged_folders = [], []
        for folder in map(self._current_folder, days):
            (
                unmerged_folders if (folder / _ADDED).exists() else full_row_folders
            ).append(folder)
        schema = f"{self.spec.write_schema}, deleted boolean"
        full_row_writes = with_total_flag(
            read_folders(self.spark, full_row_folders, schema), is_total=False
        )
        if not unmerged_folders:
            return full_row_writes
        partial_aggs = read_folders(
            self.spark, [folder / _ADDED for folder in unmerged_folders], schema
        )
        mixed_writes = read_folders(
            self.spark,
            [folder for folder in unmerged_folders if folder.names() != [_ADDED]],
            schema,
        )
        # A null ``deleted`` flag distinguishes a partial aggregate from a full row.
        base_rows = WriteLog(
            self.spec, mixed_writes.filter("deleted is not null")
        ).standing()
        totals = (
            partial_aggs.drop("deleted")
            .unionByName(base_rows)
            .groupBy(*self.spec.key)
            .agg(
                *[
                    call_function(self.spec.merged_by.get(column, "sum"), column).alias(
                        column
                    )
                    for column in self.spec.values
                ],
                F.max("write_id").alias("write_id"),
                F.max("written_at").alias("written_at"),
            )
        )
        return with_total_flag(
            totals.withColumn("deleted", lit(False)), is_total=True
        ).unionByName(full_row_writes)

    def read(self) -> DataFrame:
        """Return the key and value columns of the current rows, ignoring expiry."""
        return self.log().standing().select(*self.spec.columns)

    def last_writes(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the latest write per key matching ``lookup_keys``: the time column plus any other key columns.

        Only the hours covered by ``lookup_keys`` are scanned, so the cost does not grow with the table's history.
        """
        time_col = col(self.spec.time)
        days, pruning_filter = (
            build_pruning_filter(
                lookup_keys, time_col, self.spec.day(), time_col, time_col
            )
            if self.days()
            else ([], lit(False))
        )
        pruned_log = WriteLog(self.spec, self.log(days).writes.filter(pruning_filter))
        # Spark pushes this join below the aggregate if the lookup keys are small enough to broadcast.
        return pruned_log.last_writes().join(
            lookup_keys, lookup_keys.columns, "left_semi"
        )

    def upsert(
        self,
        writes: DataFrame,
        label: str | None = None,
        last_written: int | None = None,
    ) -> None:
        """Upsert rows that already have a ``write_id``. A missing ``written_at`` column defaults to the current time.

        A table with a retention period rereads the staged rows to record each partition's last write time. To skip
        that scan, pass ``last_written``: the maximum ``written_at`` across all rows, in epoch microseconds.
        """
        label = label or new_batch_label()
        self._append(
            stage(self._completed(writes), self.root, label, self.spec.time),
            label,
            last_written,
        )

    def load(self, writes: DataFrame) -> None:
        """Upsert a write log in one increment per UTC day of ``written_at``, scanning the input only once.

        Each increment is labelled with a checksum of its keys and write IDs, so reloading it is idempotent.
        """
        increments = self._completed(writes).withColumn(
            "increment", unix_date(utc_date("written_at"))
        )
        staged = stage(
            increments,
            self.root,
            new_batch_label(),
            self.spec.time,
            by=["increment", "day"],
        )
        checksum_expr = F.sum(xxhash64(*self.spec.key, "write_id").cast("decimal(20)"))
        checksums = (
            self.spark.read.schema(increments.schema)
            .parquet(staged.uri)
            .groupBy("increment")
            .agg(checksum_expr)
        )
        for increment, checksum in checksums.orderBy("increment").collect():
            partition_value = (
                "__HIVE_DEFAULT_PARTITION__" if increment is None else increment
            )
            self._append(
                staged / f"increment={partition_value}", f"load-{increment}-{checksum}"
            )

    def accumulate(self, partial_aggs: DataFrame, label: str | None) -> None:
        """Append partial aggregates without reading the table. They are merged on read and during compaction."""
        label = label or new_batch_label()
        now = datetime.now(UTC)
        metadata_cols = {
            "write_id": next_write_id(lit(0)),
            "written_at": timestamp_literal(now),
            "deleted": expr("boolean(null)"),
        }
        staged = stage(
            self._completed(partial_aggs.withColumns(metadata_cols)),
            self.root,
            label,
            self.spec.time,
        )
        self._note_writes(
            dict.fromkeys(_list_day_partitions(staged), to_micros(now - EPOCH))
        )
        for day in _list_day_partitions(staged):
            (staged / f"day={day}").move_files_into(
                self._current_folder(day) / _ADDED / f"batch={label}"
            )

    def replace(
        self, existing_writes: DataFrame, new_rows: DataFrame, label: str | None
    ) -> None:
        """Replace ``existing_writes``, the latest writes for a subset of this table, with ``new_rows``.

        The subset must cover the keys in ``new_rows``. Keys missing from ``new_rows`` get a tombstone that
        retains their values. Unchanged rows are not rewritten.
        """
        key_cols = self.spec.key
        value_cols = self.spec.values
        before = existing_writes.select(
            *key_cols, "write_id", struct(*value_cols, "deleted").alias("before")
        )
        after = new_rows.select(
            *key_cols, struct(*value_cols, lit(False).alias("deleted")).alias("after")
        )
        changes = (
            after.join(before, key_cols, "full")
            .withColumn(
                "after",
                coalesce("after", col("before").withField("deleted", lit(True))),
            )
            .filter("after is distinct from before")
        )
        self.upsert(
            changes.select(
                *key_cols, "after.*", next_write_id(col("write_id")).alias("write_id")
            ),
            label,
        )

    def rewrite(self, writes: DataFrame, days: Iterable[str] | None = None) -> None:
        """Replace the given day partitions with ``writes``. Defaults to the partitions present in ``writes``."""
        staged = stage(
            self._completed(writes), self.root, new_batch_label(), self.spec.time
        )
        self._note_writes(self._last_written(staged))
        for day in _list_day_partitions(staged) if days is None else days:
            with self._versions(day).publishing() as version:
                (staged / f"day={day}").move_files_into(version)

    def compact(self, as_of: datetime) -> None:
        """Merge partial aggregates and drop duplicate, superseded, deleted and expired rows.

        Only partitions that may contain any of these are rewritten.
        """
        entries_by_day = {day: self._current_folder(day).names() for day in self.days()}
        has_retention = self.spec.retention is not None
        days = [
            day
            for day, names in entries_by_day.items()
            if {_APPENDED, _ADDED} & set(names) or (names and has_retention)
        ]
        if has_retention:
            self.notes.raise_to(
                {"horizon": to_micros(as_utc(as_of) - self.spec.retention - EPOCH)}
            )
        self.rewrite(self.log(days).live(as_of), days)

    def superseded_folders(self) -> list[str]:
        """List the partition versions superseded by rewrites, for the storage owner to clean up."""
        return [
            folder for day in self.days() for folder in self._versions(day).superseded()
        ]

    def _completed(self, writes: DataFrame) -> DataFrame:
        input_cols = writes.columns
        return writes.select(
            *self.spec.columns,
            col("write_id").cast("bigint"),
            (
                "written_at"
                if "written_at" in input_cols
                else current_timestamp().alias("written_at")
            ),
            "deleted" if "deleted" in input_cols else lit(False).alias("deleted"),
            self.spec.day().alias("day"),
        )

    def _append(
        self, staged: Location, label: str, last_written: int | None = None
    ) -> None:
        days = _list_day_partitions(staged)
        # Partial aggregates apply to whichever row is current, so merge them before an upsert can replace that row.
        if unmerged_days := [
            day for day in days if (self._current_folder(day) / _ADDED).exists()
        ]:
            self.rewrite(self.writes_of(unmerged_days), unmerged_days)
        self._note_writes(self._last_written(staged, last_written))
        for day in days:
            (staged / f"day={day}").move_files_into(
                self._current_folder(day) / _APPENDED / f"batch={label}"
            )

    def _last_written(
        self, staged: Location, last_written: int | None = None
    ) -> dict[str, int]:
        if self.spec.retention is None:
            return {}
        if last_written is not None:
            return dict.fromkeys(_list_day_partitions(staged), last_written)
        writes = read_folders(self.spark, [staged], self.spec.write_schema).filter(
            "written_at is not null"
        )
        return dict(
            writes.groupBy(self.spec.day().cast("string"))
            .agg(F.max(unix_micros("written_at")))
            .collect()
        )

    def _note_writes(self, last_written: dict[str, int]) -> None:
        """Record each partition's last write time before its rows are committed.

        An existing partition without a marker stays untracked, so it is never pruned as expired.
        """
        if self.spec.retention is not None:
            untracked_days = (
                set(_list_day_partitions(self.root)) - self.notes.read().keys()
            )
            self.notes.raise_to(
                {
                    day: written_at
                    for day, written_at in last_written.items()
                    if day not in untracked_days
                }
            )

    def _versions(self, day: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.root.uri}/day={day}")

    def _current_folder(self, day: str) -> Location:
        versions = self._versions(day)
        return versions.latest() or versions.numbered(0)


def build_pruning_filter(
    df: DataFrame,
    time_col: Column,
    day: Column,
    start: Column,
    end: Column,
    margin: timedelta = timedelta(),
) -> tuple[list[str], Column]:
    """Return the distinct ``day`` values in order and a data-skipping filter on stored ``start`` to ``end`` ranges.

    The filter matches at least the ranges within ``margin`` of any ``time_col`` value in ``df``.
    """
    bound_exprs = F.min(unix_micros(shift_timestamp(time_col, -margin))), F.max(
        unix_micros(shift_timestamp(time_col, margin))
    )
    hour = unix_micros(window_start(time_col, HOUR))
    hourly_bounds = (
        df.filter(time_col.isNotNull())
        .groupBy(hour, day.cast("string"))
        .agg(*bound_exprs)
        .collect()
    )
    if not hourly_bounds:
        return [], lit(False)
    _, days, min_times, max_times = zip(*sorted(hourly_bounds))
    widest_gap_indices = sorted(
        range(1, len(hourly_bounds)), key=lambda i: max_times[i - 1] - min_times[i]
    )[: _MAX_FILTER_RANGES - 1]
    splits = [0, *sorted(widest_gap_indices), len(hourly_bounds)]
    range_filters = [
        overlaps(start, end, min_times[lo], max_times[hi - 1])
        for lo, hi in zip(splits, splits[1:])
    ]
    return list(dict.fromkeys(days)), reduce(or_, range_filters)


def next_write_id(previous_id: Column) -> Column:
    """Generate a write ID that always exceeds ``previous_id``, based on the clock so IDs increase across keys."""
    return greatest(previous_id + 1, unix_micros(current_timestamp()))


def _list_day_partitions(folder: Location) -> list[str]:
    return sorted(
        (name.removeprefix("day=") for name in folder.names("day=*")), key=_day_sort_key
    )


def _day_sort_key(day: str) -> tuple[int, str]:
    """Return a sort key for ISO dates, including those with signed years. The null partition sorts first."""
    year = day[: -len("-MM-DD")]
    return (int(year) if year.lstrip("+-").isdigit() else -(10**6)), day[len(year) :]
