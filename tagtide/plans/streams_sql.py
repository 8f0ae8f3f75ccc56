"""DuckDB SQL equivalents of the queries in :mod:`tagtide.plans.streams`, run as one batch over the full input."""

from tagtide.plans import common_sql as sql

_WINDOWED_POSTS = (
    f"(select *, {sql.minute_end('posted_at')} as window_end from {sql.POST_WRITES})"
)
_HASHTAG_OCCURRENCES = (
    f"(select *, unnest({sql.tags('content')}) as hashtag from {_WINDOWED_POSTS})"
)
# The post arrived before its window closed, and the latest arrival time has reached that cutoff.
_IN_CLOSED_WINDOW = f"""
written_at < window_end + interval 2 minute
and window_end + interval 2 minute <= (select max(written_at) from {sql.POST_WRITES})
"""

STREAM_HASHTAG_COUNTS = f"select hashtag, window_end, count(*) as counts from {_HASHTAG_OCCURRENCES} group by all"

STREAM_SENTIMENT_COUNTS = f"select window_end, {sql.CLASS_COUNTS} from {sql.scored(_WINDOWED_POSTS)} group by all"

STREAM_CLOSED_HASHTAG_COUNTS = f"""
select hashtag, window_end, count(*) as counts from {_HASHTAG_OCCURRENCES} where {_IN_CLOSED_WINDOW} group by all
"""

STREAM_CLOSED_SENTIMENT_COUNTS = f"""
select window_end, {sql.CLASS_COUNTS} from {sql.scored(_WINDOWED_POSTS)} where {_IN_CLOSED_WINDOW} group by all
"""

STREAM_POST_VOLUME = f"""
select {sql.minute_end("written_at")} as window_end, count(*) as n_posts,
    count(*) filter (delay > 60) as n_delayed, max(delay) as max_delay
from (select written_at, (epoch_us(written_at) - epoch_us(posted_at)) / 1e6 as delay from {sql.POST_WRITES})
group by window_end
"""

STREAM_LATENESS_CUTOFF = f"""
select hashtag, window_end, count(*) filter (written_at < window_end + interval 2 minute) as counts,
    count(*) filter (written_at >= window_end + interval 2 minute) as missed
from {_HASHTAG_OCCURRENCES} group by hashtag, window_end
"""

STREAM_SLIDING_TRENDS = f"""
select window_end, hashtag, count(*) as counts,
    row_number() over (partition by window_end order by count(*) desc, hashtag)::int as tag_rank
from (
    select hashtag, time_bucket(interval 5 minute, posted_at) + to_minutes(unnest([5, 10, 15])) as window_end
    from {_HASHTAG_OCCURRENCES}
)
group by window_end, hashtag qualify tag_rank <= 10
"""

STREAM_NEGATIVITY_ALERTS = f"""
select keyword, time_bucket(interval 10 minute, posted_at) + interval 10 minute as window_end,
    count(*) as n_posts, count(*) filter (score in (0, 1)) as n_negative
from {sql.keyword_mentions(sql.scored(sql.POST_WRITES))}
group by keyword, window_end having n_posts >= 5 and 5 * n_negative >= 3 * n_posts
"""

STREAM_ACTIVITY_TABLE = f"""
select post_id, posted_at, user_name, written_at + interval 86400 second as expires_at
from {sql.live(sql.STORED_POSTS)}
"""

# Within a micro-batch, the earliest write counts as the first delivery.
STREAM_DEDUPE_POSTS = f"""
select post_id, posted_at, write_id, user_name, content from {sql.POST_WRITES}
qualify row_number() over (partition by post_id, posted_at order by write_id) = 1
"""

STREAM_USER_SESSIONS = f"""
with paused as (
    select *, posted_at - lag(posted_at) over (partition by user_name order by posted_at) as pause
    from (select distinct post_id, posted_at, user_name from {sql.ACTIVITY_WRITES})
),
numbered as (
    select *, count(*) filter (pause > interval 30 minute) over (partition by user_name order by posted_at)
        as session_no
    from paused
)
select user_name, min(posted_at) as session_start, max(posted_at) as session_end, count(*) as n_posts
from numbered group by user_name, session_no
"""

STREAM_EARLY_REPOSTS = f"""
with linked as (
    select post_id, posted_at, {sql.string_at("retweeted_status.id_str")} as original_id from {sql.VALID_EVENTS}
)
select distinct repost.original_id, repost.post_id as repost_id,
    date_diff('second', original.posted_at, repost.posted_at) as lag_seconds
from linked as repost join linked as original on repost.original_id = original.post_id
where original.original_id is null and lag_seconds between 0 and 3600
"""
