"""Schema discovery for archived events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    exists,
    expr,
    flatten,
    inline,
    lit,
    lower,
    map_entries,
    map_from_arrays,
    regexp_count,
    struct,
    transform,
    when,
)

from tagtide.functions.payloads import Json
from tagtide.operators.events import EVENT, json_objects
from tagtide.operators.search import TEXT_FIELDS

# Index mappings for the declared fields, and the maximum total number of fields in an archive.
DECLARED_FIELDS = {
    "@timestamp": "date",
    "coordinates.coordinates": "geo_point",
    **dict.fromkeys(TEXT_FIELDS, "text"),
}
FIELD_LIMIT = 10_000

_NODE_ARRAY_TYPE = (
    "array<struct<field_path: string, json_type: string, value: variant>>"
)


def build_field_catalog(messages: DataFrame) -> DataFrame:
    """Count messages per dotted field path and JSON type, add the index mapping, and flag type conflicts."""
    declared_types = map_from_arrays(
        lit(list(DECLARED_FIELDS)), lit(list(DECLARED_FIELDS.values()))
    )
    inferred_type = expr("if(json_type = 'string', 'keyword', json_type)")
    return (
        json_objects(
            messages.select("payload"), leaves=_extract_leaf_fields(EVENT.variant())
        )
        .select(inline("leaves"))
        .groupBy("field_path", "json_type")
        .agg(count("*").alias("messages"))
        .withColumn(
            "mapped_as", coalesce(declared_types[col("field_path")], inferred_type)
        )
        .withColumn(
            "type_conflict", count("*").over(Window.partitionBy("field_path")) > 1
        )
    )


def field_limit_report(catalog: DataFrame, limit: int = FIELD_LIMIT) -> DataFrame:
    """Return a single row reporting whether the catalog exceeds the field limit."""
    n_fields = count_distinct("field_path")
    return catalog.agg(
        n_fields.alias("n_fields"),
        lit(limit).alias("field_limit"),
        (n_fields > limit).alias("over_limit"),
    )


def _extract_leaf_fields(event: Column) -> Column:
    """Return the distinct paths and types of an event's leaf fields. Paths omit array indices.

    Each iteration flattens one level of nesting. The number of opening brackets bounds the payload's depth.
    """

    def expand_level(nodes: Column, _: Column) -> Column:
        has_unexpanded = exists(nodes, lambda node: node.json_type.isNull())
        return when(has_unexpanded, flatten(transform(nodes, _expand_node))).otherwise(
            nodes
        )

    iterations = array_repeat(lit(0), regexp_count("payload", lit(r"[{\[]")) + 1)
    leaves = aggregate(
        iterations,
        array(_make_node(lit(None), event)).cast(_NODE_ARRAY_TYPE),
        expand_level,
    )
    return array_distinct(transform(leaves, lambda leaf: leaf.dropFields("value")))


def _make_node(path: Column, value: Column, json_type: Column | None = None) -> Column:
    return struct(
        path.alias("field_path"),
        lit(json_type).cast("string").alias("json_type"),
        value.alias("value"),
    )


def _expand_node(node: Column) -> Column:
    """Expand an object or array to its children, a scalar to a typed leaf, and a null to an empty array."""
    value, path = Json(node.value), node.field_path
    members = transform(
        map_entries(value.members()),
        lambda entry: _make_node(concat_ws(".", path, entry.key), entry.value),
    )
    elements = transform(value.elements(), lambda element: _make_node(path, element))

    def make_leaf(type_name: Column) -> Column:
        return _make_node(
            path,
            node.value,
            when(type_name.isin("STRING", "BOOLEAN"), lower(type_name)).otherwise(
                "number"
            ),
        )

    expanded = coalesce(
        members,
        elements,
        transform(array_remove(array(value.type_name()), "VOID"), make_leaf),
    )
    return when(node.json_type.isNull(), expanded).otherwise(array(node))
