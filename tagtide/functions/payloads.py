"""Strictly typed access to JSON payloads.

``from_json`` and ``variant_get`` coerce between the number 42 and the string "42". The feed's validation
rules distinguish the two, so these accessors check the JSON type and return null on a mismatch.
"""

import secrets
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

JSON_WHITE_SPACE = " \t\n\r"
# Randomly generated per application so that a payload cannot spoof the sentinel.
_END_SENTINEL = secrets.token_hex(12)


@dataclass(frozen=True, eq=False)
class Json:
    """A JSON path into a variant column. Use ``value["user.name"]`` or ``value[0]`` to access nested values."""

    column: Column | str
    path: str = "$"

    def __getitem__(self, key: str | int) -> "Json":
        return Json(
            self.column,
            f"{self.path}[{key}]" if isinstance(key, int) else f"{self.path}.{key}",
        )

    def variant(self) -> Column:
        """Return the raw variant. A missing value yields SQL null, which is distinct from JSON null."""
        return self._as("variant")

    def type_name(self) -> Column:
        """Return the value's Spark type name, such as ``STRING``, ``DECIMAL(4,2)`` or ``ARRAY<BIGINT>``."""
        return schema_of_variant(self.variant())

    def is_string(self) -> Column:
        """Return whether the value is a JSON string, or null if it is missing."""
        return self.type_name() == "STRING"

    def is_number(self) -> Column:
        """Return whether the value is a JSON number, or null if it is missing."""
        return self.type_name().rlike("^(BIGINT|DECIMAL|DOUBLE)")

    def string(self) -> Column:
        """Return the decoded JSON string."""
        return when(self.is_string(), self._as("string"))

    def number(self) -> Column:
        """Return any JSON number as a double."""
        return when(self.is_number(), self._as("double"))

    def truncated_number(self) -> Column:
        """Return any JSON number truncated to a bigint, or null on overflow."""
        return when(self.is_number(), self._as("bigint"))

    def integer(self) -> Column:
        """Return the value as a bigint if it is an integer literal that fits in 64 bits."""
        return when(self.type_name() == "BIGINT", self._as("bigint"))

    def elements(self) -> Column:
        """Return a JSON array as an array of variants."""
        return self._as("array<variant>")

    def members(self) -> Column:
        """Return a JSON object as a map from field name to variant."""
        return self._as("map<string,variant>")

    def _as(self, sql_type: str) -> Column:
        return try_variant_get(self.column, self.path, sql_type)


def allow_repeated_fields(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. This can only be configured at session level."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_payload(payload: Column | str) -> Column:
    """Parse a payload into a variant, to be read through :func:`payload_root`.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped
    in an array ending in a sentinel, which is the second element only if there is no trailing content.
    """
    return try_parse_json(concat(lit("["), payload, lit(f',"{_END_SENTINEL}"]')))


def payload_root(parsed: Column | str) -> Json:
    """Return an accessor for the top-level value of a parsed payload."""
    return Json(parsed)[0]


def starts_like_json_object(payload: Column | str) -> Column:
    """Return whether a payload starts with ``{``, ignoring leading JSON whitespace."""
    return btrim(payload, lit(JSON_WHITE_SPACE)).startswith("{")


def is_json_object(payload: Column | str, parsed: Column | str) -> Column:
    """Return whether a payload is exactly one JSON object. The result is never null."""
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    ) & starts_like_json_object(payload)
