"""Exploratory queries over the raw event archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    transform,
)

from tagtide.functions.text import hashtags
from tagtide.functions.times import parse_iso_time
from tagtide.operators.events import (
    EVENT,
    entity_hashtags,
    json_objects,
    latest_events,
    platform_tags,
)
from tagtide.operators.geo import event_point
from tagtide.operators.grouping import top_n, top_n_per_group, with_group_share
from tagtide.session import materialize

FACET_FIELDS = (
    "lang",
    "source",
    "place.name",
    "user.lang",
    "user.location",
    "user.screen_name",
)


def typed_view(messages: DataFrame) -> DataFrame:
    """Extract the declared fields of each JSON object as typed columns, keeping the message columns.

    Missing fields and fields of the wrong type are null.
    """
    parsed = json_objects(
        messages,
        collected_at=EVENT["@timestamp"].string(),
        post_text=EVENT["text"].string(),
        user_description=EVENT["user.description"].string(),
        reposted_text=EVENT["retweeted_status.text"].string(),
        point=event_point(),
        entity_hashtags=entity_hashtags(),
    )
    return parsed.select(
        *messages.columns,
        parse_iso_time("collected_at").alias("collected_at"),
        "post_text",
        "user_description",
        "reposted_text",
        "point.*",
        "entity_hashtags",
    )


def facets(
    messages: DataFrame, fields: Sequence[str] = FACET_FIELDS, n: int = 10
) -> DataFrame:
    """Return each field's ``n`` most frequent string values and their share of the events with such a value."""
    values_by_field = map_from_arrays(lit(list(fields)), "strings")
    counts = (
        latest_events(
            messages, strings=array(*[EVENT[field].string() for field in fields])
        )
        .select(explode(values_by_field).alias("field_path", "field_value"))
        .filter("field_value is not null")
        .groupBy("field_path", "field_value")
        .agg(count("*").alias("n_posts"))
    )
    top_values = top_n_per_group(
        counts, ["field_path"], [desc("n_posts"), "field_value"], n, "value_rank"
    )
    return with_group_share(
        top_values, counts, "field_path", "n_posts", "post_share"
    ).select("field_path", "field_value", "n_posts", "post_share", "value_rank")


def platform_tag_counts(messages: DataFrame) -> DataFrame:
    """Count events per platform-provided hashtag."""
    events = latest_events(messages, tags=platform_tags())
    return (
        events.select(explode("tags").alias("hashtag"))
        .groupBy("hashtag")
        .agg(count("*").alias("n_posts"))
    )


def tag_source_agreement(messages: DataFrame) -> DataFrame:
    """Count the events where each hashtag appears in the text only, the platform's list only, or both."""
    events = latest_events(
        messages,
        in_text=array_distinct(hashtags(EVENT["text"].string())),
        listed=transform(platform_tags(), lambda tag: concat(lit("#"), tag)),
    ).filter("in_text is not null")
    sources = {
        "in_both": array_intersect("in_text", "listed"),
        "text_only": array_except("in_text", "listed"),
        "platform_only": array_except("listed", "in_text"),
    }
    return (
        events.select(posexplode(array(*sources.values())).alias("source", "tags"))
        .select("source", explode("tags").alias("hashtag"))
        .groupBy("hashtag")
        .agg(
            *[
                count_if(col("source") == index).alias(name)
                for index, name in enumerate(sources)
            ]
        )
    )


def most_reposted(messages: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` most reposted posts, flagging whether each original is in the archive."""
    events = materialize(
        latest_events(
            messages,
            original_id=EVENT["retweeted_status.id_str"].string(),
            original_text=EVENT["retweeted_status.text"].string(),
            reposter=EVENT["user.screen_name"].string(),
        )
    )
    repost_counts = (
        events.filter("original_id is not null")
        .groupBy("original_id")
        .agg(
            count("*").alias("reposts"),
            count_distinct("reposter").alias("reposters"),
            max_by("original_text", "msg_id").alias("original_text"),
        )
    )
    top_originals = top_n(
        repost_counts, [desc("reposts"), "original_id"], n, "repost_rank"
    )
    archived_ids = events.selectExpr("post_id as original_id", "true as original_seen")
    matched_ids = archived_ids.join(
        broadcast(top_originals), "original_id", "left_semi"
    )
    return (
        top_originals.join(broadcast(matched_ids), "original_id", "left")
        .fillna({"original_seen": False})
        .select(
            "original_id",
            "reposts",
            "reposters",
            "original_text",
            "original_seen",
            "repost_rank",
        )
    )
