"""Helpers for building small test inputs and comparing results."""

import importlib
import json
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.plans.catalog import QUERIES
from tagtide.sources.dataset import SCHEMAS

MISSING = object()


def utc_time(time_of_day: str, day: int = 10) -> datetime:
    """Return a UTC datetime for the given time and day in March 2025."""
    return datetime.fromisoformat(f"2025-03-{day:02d}T{time_of_day}+00:00")


def account(**overrides) -> dict:
    # This account is synthetic test data.
    defaults = {
        "id": 7,
        "name": "Example One",
        "screen_name": "example1",
        "lang": "en",
        "followers_count": 42,
    }
    return {
        name: value
        for name, value in {**defaults, **overrides}.items()
        if value is not MISSING
    }


def make_event(**overrides) -> str:
    """Build a synthetic raw event as JSON from valid defaults and overrides, omitting fields set to ``MISSING``."""
    defaults = {
        "id_str": "1001",
        "created_at": "Mon Mar 10 20:19:24 +0200 2025",
        "text": "Ok. The new rail timetable is good. #Rail",
        "user": account(),
    }
    return json.dumps(
        {
            name: value
            for name, value in {**defaults, **overrides}.items()
            if value is not MISSING
        }
    )


def create_df(spark, schema: str, records) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        dict(zip(arrow_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def messages(spark, payloads) -> DataFrame:
    records = [(i, utc_time("00:00:00"), payload) for i, payload in enumerate(payloads)]
    return create_df(spark, SCHEMAS["raw_events"], records)


def rows(df: DataFrame) -> list[tuple]:
    return [
        tuple(map(_normalize_value, record.values()))
        for record in df.toArrow().to_pylist()
    ]


def evaluate(spark, column_fn, values, sql_type: str = "string") -> list:
    """Apply a column function to each value and collect the results."""
    input_df = create_df(spark, f"value {sql_type}", [(value,) for value in values])
    return [result for (result,) in rows(input_df.select(column_fn("value")))]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def fetch_sql_rows(conn, statement: str) -> list[tuple]:
    return [
        tuple(map(_normalize_value, record))
        for record in conn.sql(statement).fetchall()
    ]


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a query, or ``None`` if its companion SQL module defines none."""
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


def assert_same_rows(actual, expected) -> None:
    actual = Counter(actual)
    expected = Counter(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}, missing: {missing[:5]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's executed physical plan, or its initial plan if it has not run yet."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value
