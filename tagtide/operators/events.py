"""Parsing and validation of raw feed events, and serialization of post messages.

All functions except :func:`latest_events` and :func:`author_profiles` also support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    expr,
    lower,
    struct,
    timestamp_millis,
    to_json,
    transform,
    unix_millis,
    when,
)

from tagtide.functions.columns import once
from tagtide.functions.payloads import (
    Json,
    allow_repeated_fields,
    is_json_object,
    parse_payload,
    payload_root,
)
from tagtide.functions.times import MAX_MICROS, parse_created_at
from tagtide.operators.grouping import latest_per_key

# The parsed payload, for use in the ``fields`` of the functions below: ``EVENT["user.lang"].string()``.
EVENT = payload_root("_parsed")

_MAX_MILLISECONDS = MAX_MICROS // 1000


def with_fields(messages: DataFrame, **fields: Column) -> DataFrame:
    """Parse each payload once, and add ``is_object`` and the given fields of :data:`EVENT`."""
    allow_repeated_fields(messages.sparkSession)
    parsed = messages.withColumn("_parsed", parse_payload("payload"))
    return parsed.select(
        *messages.columns,
        once(is_object=is_json_object("payload", "_parsed"), **fields),
    )


def json_objects(messages: DataFrame, **fields: Column) -> DataFrame:
    """Return the messages whose payload is a JSON object, with the given fields. Redeliveries are kept."""
    return with_fields(messages, **fields).filter("is_object").drop("is_object")


def latest_events(messages: DataFrame, **fields: Column) -> DataFrame:
    """Return ``post_id``, ``msg_id`` and the given fields for the latest delivery of each event with a string id."""
    events = json_objects(messages, post_id=EVENT["id_str"].string(), **fields).filter(
        "post_id is not null"
    )
    return latest_per_key(
        events.select("post_id", "msg_id", *fields), ["post_id"], "msg_id"
    )


def entity_hashtags() -> Column:
    """Extract an event's platform-provided hashtags verbatim, or null if it has no hashtag array."""
    entries = EVENT["entities.hashtags"].elements()
    return array_compact(transform(entries, lambda entry: Json(entry)["text"].string()))


def platform_tags() -> Column:
    """Extract an event's distinct platform-provided hashtags, lowercased and without ``#``. Never null."""
    lowercase_tags = transform(entity_hashtags(), lambda tag: lower(tag))
    return coalesce(array_distinct(lowercase_tags), array())


def validate(messages: DataFrame, **fields: Column) -> DataFrame:
    """Validate raw events, setting ``reason`` to the first failed rule, or null for a valid event.

    A valid event's post is extracted into ``post_id``, ``posted_at``, ``user_name`` (the display
    name) and ``content``. Type checks are strict: null is not a string and "42" is not a number.
    """
    user = EVENT["user"]
    parsed = with_fields(
        messages,
        post_id=EVENT["id_str"].string(),
        _created_at=EVENT["created_at"].string(),
        user_name=user["name"].string(),
        content=EVENT["text"].string(),
        _has_account=(
            user["id"].is_number()
            & user["followers_count"].is_number()
            & user["screen_name"].is_string()
            & user["lang"].is_string()
        ),
        **fields,
    ).select("*", once(posted_at=parse_created_at("_created_at")))
    reason = expr("""
        case
            when not is_object then 'malformed_json'
            when post_id is null or _created_at is null or content is null then 'malformed_post'
            when posted_at is null then 'malformed_date'
            when user_name is null or _has_account is not true then 'malformed_user'
        end
    """)
    return parsed.withColumn("reason", reason).drop(
        "is_object", "_created_at", "_has_account"
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid rows from the output of :func:`validate` or :func:`decode_posts`."""
    return validated.filter("reason is null")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid rows as the original messages with their rejection reason."""
    return validated.filter("reason is not null").select(
        "msg_id", "received_at", "payload", "reason"
    )


def clear_valid_payloads(validated: DataFrame) -> DataFrame:
    """Null out the payloads of valid rows, which no longer need them, making a batch much smaller to cache."""
    return validated.withColumn("payload", expr("if(reason is null, null, payload)"))


def encode_posts(posts: DataFrame) -> DataFrame:
    """Serialize posts as JSON messages ``{"id", "date", "user", "content"}``, with the date in epoch milliseconds."""
    message = struct(
        col("post_id").alias("id"),
        unix_millis("posted_at").alias("date"),
        col("user_name").alias("user"),
        "content",
    )
    return posts.select("msg_id", "received_at", to_json(message).alias("payload"))


def decode_posts(messages: DataFrame) -> DataFrame:
    """Deserialize post messages, adding a ``reason`` to those that lack a string id or an integer date."""
    decoded = with_fields(
        messages,
        post_id=EVENT["id"].string(),
        _date=EVENT["date"].integer(),
        user_name=EVENT["user"].string(),
        content=EVENT["content"].string(),
    )
    date_in_range = col("_date").between(-_MAX_MILLISECONDS, _MAX_MILLISECONDS)
    reason = expr("""
        case
            when not is_object then 'malformed_json'
            when post_id is null then 'malformed_post'
            when posted_at is null then 'malformed_date'
        end
    """)
    return (
        decoded.withColumn("posted_at", when(date_in_range, timestamp_millis("_date")))
        .withColumn("reason", reason)
        .drop("is_object", "_date")
    )


def post_writes(messages: DataFrame) -> DataFrame:
    """Convert valid post messages into post table writes, using the arrival time as the write time."""
    return accepted(decode_posts(messages)).selectExpr(
        "post_id",
        "posted_at",
        "user_name",
        "content",
        "msg_id as write_id",
        "received_at as written_at",
    )


def author_profiles(messages: DataFrame) -> DataFrame:
    """Return each author's latest profile by event time, so a late-arriving older event never overwrites it.

    Events whose account id or follower count overflows 64 bits are skipped.
    """
    user = EVENT["user"]
    validated = validate(
        messages,
        user_id=user["id"].truncated_number(),
        screen_name=user["screen_name"].string(),
        lang=user["lang"].string(),
        followers=user["followers_count"].truncated_number(),
    )
    profile = struct(
        "posted_at", "msg_id", "user_name", "screen_name", "lang", "followers"
    )
    return (
        accepted(validated)
        .filter("user_id is not null and followers is not null")
        .groupBy("user_id")
        .agg(F.max(profile).alias("newest"), count_distinct("post_id").alias("n_posts"))
        .selectExpr(
            "user_id",
            "newest.user_name as display_name",
            "newest.screen_name",
            "newest.lang",
            "newest.followers",
            "newest.posted_at as last_posted_at",
            "n_posts",
        )
    )
