"""Registry of all named queries, used to list them and run one by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.plans import (
    archive,
    feed,
    learning,
    maintenance,
    people,
    sentiment,
    serving,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        feed,
        serving,
        maintenance,
        trends,
        sentiment,
        archive,
        people,
        streams,
        learning,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
