"""Saved searches over the archive, evaluated together as joins in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    size,
    split,
)

from tagtide.functions.columns import once
from tagtide.functions.payloads import Json
from tagtide.functions.text import words
from tagtide.operators.events import EVENT, entity_hashtags, json_objects

# Fields tokenized for full-text search. All other fields use exact matching.
TAG_FIELD = "entities.hashtags.text"
TEXT_FIELDS = ("text", "user.description", "retweeted_status.text", TAG_FIELD)


def search_text(messages: DataFrame, searches: DataFrame) -> DataFrame:
    """Find messages whose text field contains all (``match_all``) or any search terms, ignoring case and order."""
    terms = (
        searches.filter(col("field_path").isin(*TEXT_FIELDS))
        .withColumn("words", array_distinct(words("search_text")))
        .selectExpr(
            "search_id",
            "field_path",
            "if(match_all, size(words), 1) as needed",
            "explode(words) as word",
        )
    )
    text_cols = [
        (
            array_join(entity_hashtags(), " ")
            if field == TAG_FIELD
            else EVENT[field].string()
        )
        for field in TEXT_FIELDS
    ]
    return (
        json_objects(
            messages, texts=map_from_arrays(lit(list(TEXT_FIELDS)), array(*text_cols))
        )
        .select("msg_id", explode("texts").alias("field_path", "text"))
        .select(
            "msg_id", "field_path", explode(array_distinct(words("text"))).alias("word")
        )
        .join(terms, ["field_path", "word"])
        .groupBy("search_id", "msg_id", "needed")
        .agg(count("*").cast("int").alias("words_matched"))
        .filter("words_matched >= needed")
        .drop("needed")
    )


def match_fields(messages: DataFrame, searches: DataFrame) -> DataFrame:
    """Find messages where the JSON string at a search's dotted path exactly matches its search text.

    Paths traverse objects only. They are treated as data rather than query text, so they may name any field.
    """
    exact_searches = searches.filter(
        ~col("field_path").isin(*TEXT_FIELDS) & col("search_text").isNotNull()
    )
    segments = split("field_path", r"\.")
    paths = exact_searches.select(
        "field_path",
        segments[0].alias("key"),
        F.slice(segments, 2, size(segments)).alias("further"),
    ).distinct()
    value_at_path = aggregate(
        "further",
        "value",
        lambda value, segment: Json(value).members()[segment],
        lambda leaf: Json(leaf).string(),
    )
    return (
        json_objects(
            messages, post_id=EVENT["id_str"].string(), members=EVENT.members()
        )
        .select("msg_id", "post_id", explode("members"))
        .join(paths, "key")
        .select("msg_id", "post_id", "field_path", once(search_text=value_at_path))
        .join(exact_searches, ["field_path", "search_text"])
        .select("search_id", "msg_id", "post_id")
    )
