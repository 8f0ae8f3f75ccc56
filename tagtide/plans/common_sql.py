"""Shared SQL fragments for the DuckDB reference queries used in tests.

The queries read views named after the dataset's tables. They favour readability over performance.
"""

READ_TIME = "timestamp '2025-03-13 12:30:00'"
EXPIRY_CUTOFF = f"({READ_TIME} - interval 24 hour)"


def to_utc(column: str) -> str:
    """Return SQL that converts a column to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def minute_end(time_col: str) -> str:
    return f"(date_trunc('minute', {time_col}) + interval 1 minute)"


def tags(text: str) -> str:
    tokens = rf"regexp_split_to_array(regexp_replace(lower({text}), '[,.!?:;]', '', 'g'), '[ \n]')"
    return f"[piece for piece in {tokens} if starts_with(piece, '#')]"


def words(text: str) -> str:
    return rf"[lower(run) for run in regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+')]"


def trim_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def split_sentences(text: str) -> str:
    delimited = rf"regexp_replace(nullif({trim_whitespace(text)}, ''), '([.!?])[\s\v]+', '\1' || chr(1), 'g')"
    return f"string_split({delimited}, chr(1))"


def weight_sum(text: str) -> str:
    lexicon_matches = f"unnest({words(text)}) as used(word) join lexicon using (word)"
    return f"(select coalesce(sum(weight), 0)::bigint from {lexicon_matches})"


def score(text: str) -> str:
    return f"(case when {text} is not null then least(greatest({weight_sum(text)}, -2), 2) + 2 end)::int"


def scored(posts: str) -> str:
    """Return a subquery that adds the longest ``sentence`` in ``content`` and its ``score``."""
    lengths = "[length(piece) for piece in pieces]"
    return f"""(
        select *, {score("sentence")} as score
        from (
            select * exclude (pieces), pieces[list_position({lengths}, list_max({lengths}))] as sentence
            from (select *, {split_sentences("content")} as pieces from {posts})
        )
    )"""


def keyword_mentions(posts: str) -> str:
    """Return a subquery that explodes each row into one row per distinct tracked ``keyword`` in ``content``."""
    return f"""(
        select * from (select *, unnest(list_distinct({words("content")})) as keyword from {posts})
        where keyword in (select lower(keyword) from track_keywords)
    )"""


def string_at(path: str, json_col: str = "doc") -> str:
    return f"(case when json_type({json_col}, '$.{path}') = 'VARCHAR' then {json_col} ->> '$.{path}' end)"


def is_number(path: str) -> str:
    return f"coalesce(json_type(doc, '$.{path}') in ('BIGINT', 'UBIGINT', 'DOUBLE'), false)"


def integer_at(path: str) -> str:
    is_integer = f"json_type(doc, '$.{path}') in ('BIGINT', 'UBIGINT')"
    return f"(case when {is_integer} then try_cast(doc ->> '$.{path}' as bigint) end)"


def truncated_integer_at(path: str) -> str:
    return f"coalesce({integer_at(path)}, try_cast(trunc(try_cast(doc ->> '$.{path}' as double)) as bigint))"


def parse_messages(table: str) -> str:
    """Return a subquery that parses each payload into ``doc``, which is null unless it is a JSON object."""
    return f"""(
        select msg_id, {to_utc("received_at")} as received_at, payload,
            case when json_type(try_cast(payload as json)) = 'OBJECT' then payload::json end as doc
        from {table}
    )"""


def writes(table: str, time_col: str) -> str:
    return f"(select * replace ({to_utc(time_col)} as {time_col}, {to_utc('written_at')} as written_at) from {table})"


def latest_per_key(key: str, relation: str, order_col: str = "write_id") -> str:
    window_spec = f"partition by {key} order by {order_col} desc"
    return f"(select * from {relation} qualify row_number() over ({window_spec}) = 1)"


def live(latest_writes: str) -> str:
    return f"(select * from {latest_writes} where written_at > {EXPIRY_CUTOFF})"


def diverging_bands(counts: str, time_col: str) -> str:
    return f"""(
        with counted as {counts}, bands as (
            select {time_col}, 'hostile' as sentiment, hostile as n_posts, -hostile as signed_count,
                -hostile as band_low, 0::bigint as band_high from counted
            union all select {time_col}, 'negative', negative, -negative, -hostile - negative, -hostile from counted
            union all select {time_col}, 'neutral', neutral, neutral, 0, neutral from counted
            union all select {time_col}, 'positive', positive, positive, neutral, neutral + positive from counted
        )
        select *, min(band_low) over () as axis_low, max(band_high) over () as axis_high from bands
    )"""


POST_WRITES = writes("posts", "posted_at")
ACTIVITY_WRITES = writes("activity_writes", "posted_at")
STORED_POSTS = latest_per_key("post_id, posted_at", POST_WRITES)
STORED_ACTIVITY = latest_per_key("post_id, posted_at", ACTIVITY_WRITES)
STORED_HASHTAGS = latest_per_key(
    "hashtag, window_end", writes("hashtag_writes", "window_end")
)
STORED_SENTIMENTS = latest_per_key(
    "window_end", writes("sentiment_writes", "window_end")
)

CLASS_COUNTS = """
    count(*) filter (score = 0) as hostile, count(*) filter (score = 1) as negative,
    count(*) filter (score = 2) as neutral, count(*) filter (score = 3) as positive
"""

MESSAGES = f"""(
    select *, {string_at("id_str")} as post_id, {string_at("text")} as content,
        {string_at("user.name")} as user_name, {string_at("created_at")} as created_at
    from {parse_messages("raw_events")}
)"""
EVENTS = latest_per_key(
    "post_id", f"(select * from {MESSAGES} where post_id is not null)", "msg_id"
)
CHECKED_EVENTS = f"""(
    select *, {to_utc("try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')")} as posted_at,
        case
            when doc is null then 'malformed_json'
            when post_id is null or created_at is null or content is null then 'malformed_post'
            when posted_at is null then 'malformed_date'
            when not ({is_number("user.id")} and {is_number("user.followers_count")}) or user_name is null
                or {string_at("user.screen_name")} is null or {string_at("user.lang")} is null
                then 'malformed_user'
        end as reason
    from {MESSAGES}
)"""
VALID_EVENTS = f"(select * from {CHECKED_EVENTS} where reason is null)"

ENTITY_HASHTAGS = f"""(
    case when json_type(doc, '$.entities.hashtags') = 'ARRAY' then [
        entry ->> '$.text' for entry in json_extract(doc, '$.entities.hashtags[*]')
        if json_type(entry, '$.text') = 'VARCHAR'
    ] end
)"""
PLATFORM_TAGS = (
    f"list_distinct([lower(tag) for tag in coalesce({ENTITY_HASHTAGS}, [])])"
)


def with_coordinates(messages: str) -> str:
    """Return a subquery that filters to rows with valid coordinates in ``doc`` and adds ``lon`` and ``lat``."""
    path = "coordinates.coordinates"
    return f"""(
        select *, try_cast(doc ->> '$.{path}[0]' as double) as lon, try_cast(doc ->> '$.{path}[1]' as double) as lat
        from {messages}
        where json_array_length(doc, '$.{path}') = 2 and {is_number(path + "[0]")} and {is_number(path + "[1]")}
            and abs(lon) <= 180 and abs(lat) <= 90
    )"""
