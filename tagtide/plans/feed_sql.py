"""DuckDB reference queries for :mod:`tagtide.plans.feed`."""

from tagtide.plans import common_sql as sql

_COLLECTED_IDS = f"(select msg_id from {sql.keyword_mentions(sql.MESSAGES)})"

_DECODED = f"""(
    select *, {sql.string_at("id")} as post_id, epoch_ms({sql.integer_at("date")}) as posted_at,
        {sql.string_at("user")} as user_name, {sql.string_at("content")} as content
    from {sql.parse_messages("post_messages")}
)"""

COLLECT_AND_ARCHIVE = f"""
select msg_id, received_at::date as archive_day, payload from {sql.MESSAGES} where msg_id in {_COLLECTED_IDS}
"""

INGEST_POSTS = f"select post_id, epoch_ms(posted_at) as date_ms, user_name, content from {sql.VALID_EVENTS}"

DIGEST_POSTS = f"""
with used as (
    select *, {sql.minute_end("received_at")} as moment
    from {_DECODED} where post_id is not null and posted_at is not null
),
stored as {sql.latest_per_key("post_id, posted_at", "used", "msg_id")},
minutes as (select unnest(generate_series(min(moment), max(moment), interval 1 minute)) as moment from used),
classes(score, item) as (values (0, 'hostile'), (1, 'negative'), (2, 'neutral'), (3, 'positive'))
select 'posts' as table_name, post_id as item, posted_at as moment, user_name, content, null::bigint as n
from stored
union all
select 'activity', post_id, posted_at, user_name, null, null from stored
union all
select 'hashtags', tag, moment, null, null, count(*)
from (select moment, unnest({sql.tags("content")}) as tag from used) group by tag, moment
union all
select 'sentiments', item, moment, null, null, count(msg_id)
from (select * from minutes, classes) left join {sql.scored("used")} using (moment, score)
group by item, moment
"""

RAW_FEED_TO_TABLES = f"""
with followed as (
    select received_at, reason, msg_id in {_COLLECTED_IDS} as kept,
        case when msg_id in {_COLLECTED_IDS} and reason is null then content end as content
    from {sql.CHECKED_EVENTS}
)
select date_trunc('hour', received_at) as hour_start, count(*) as received,
    count(*) filter (kept) as archived,
    count(*) filter (kept and reason is not null) as rejected,
    count(*) filter (kept and reason is null) as published,
    coalesce(sum(len({sql.tags("content")})), 0)::bigint as tag_occurrences, {sql.CLASS_COUNTS}
from {sql.scored("followed")} group by hour_start
"""

REJECTED_EVENTS = (
    f"select msg_id, reason, payload from {sql.CHECKED_EVENTS} where reason is not null"
)

UNDECODABLE_MESSAGES = f"""
select msg_id,
    case when doc is null then 'malformed_json' when post_id is null then 'malformed_post'
        else 'malformed_date' end as reason,
    payload
from {_DECODED} where post_id is null or posted_at is null
"""

AUTHOR_PROFILES = f"""
with authored as (
    select *, {sql.truncated_integer_at("user.id")} as user_id, {sql.truncated_integer_at("user.followers_count")} as followers
    from {sql.VALID_EVENTS}
)
select user_id, user_name as display_name, doc ->> '$.user.screen_name' as screen_name,
    doc ->> '$.user.lang' as lang, followers, posted_at as last_posted_at,
    count(distinct post_id) over (partition by user_id) as n_posts
from authored where user_id is not null and followers is not null
qualify row_number() over (partition by user_id order by posted_at desc, msg_id desc) = 1
"""

INGEST_QUALITY_HOURLY = f"""
select date_trunc('hour', received_at) as hour_start, count(*) as messages,
    count(*) filter (reason is null) as accepted, count(reason) as rejected,
    count(*) filter (reason is null and delivery > 1) as redelivered, count(reason) / count(*) as reject_share
from (select *, row_number() over (partition by post_id, reason order by msg_id) as delivery from {sql.CHECKED_EVENTS})
group by hour_start
"""

KEYWORD_YIELD = f"""
select keyword, count(msg_id) as caught, count(*) filter (n_keywords = 1) as caught_alone,
    max(received_at) as last_caught_at
from (select distinct lower(keyword) as keyword from track_keywords)
left join (select *, count(*) over (partition by msg_id) as n_keywords from {sql.keyword_mentions(sql.MESSAGES)})
    using (keyword)
group by keyword
"""

FEED_GAPS = f"""
with busy as (
    select date_trunc('minute', written_at) as gap_end, count(*) as rows_after from {sql.POST_WRITES} group by 1
)
select gap_start, gap_end, date_diff('minute', gap_start, gap_end) as gap_minutes, rows_after
from (select *, lag(gap_end) over (order by gap_end) + interval 1 minute as gap_start from busy)
where gap_minutes >= 10
"""
