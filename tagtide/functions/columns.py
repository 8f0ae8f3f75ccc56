"""Helpers for selecting columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def once(**columns: Column) -> Column:
    """Project several columns so that each is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it, which would
    re-parse a payload for each field tested. The optimizer does not inline a generator's output.
    """
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )
