"""The store: keyed tables under a single root folder."""

from datetime import date
from typing import Protocol

from pyspark.sql import SparkSession

from tagtide.sources.folders import AppendFolder
from tagtide.sources.schemas import REJECTED_MESSAGES, STORED_TABLES, TableSpec
from tagtide.sources.tables import KeyedTable, WriteLog


class LogProvider(Protocol):
    """Read-only access to the stored tables, backed by a store or a dataset of exported logs."""

    def log(self, spec: TableSpec, day: date | None = None) -> WriteLog:
        """Return a table's write log, optionally limited to one day partition."""


class Store:
    """The tables maintained by the digest job: posts, activity, hashtags, sentiments and undecodable messages."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def create_tables(self) -> "Store":
        """Create any of the four tables that do not exist yet."""
        for spec in STORED_TABLES:
            self.table(spec).create()
        return self

    def table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{spec.name}", spec)

    def log(self, spec: TableSpec, day: date | None = None) -> WriteLog:
        return self.table(spec).log([day.isoformat()] if day else None)

    def undecodable(self) -> AppendFolder:
        return AppendFolder(self.spark, f"{self.root}/undecodable", REJECTED_MESSAGES)
