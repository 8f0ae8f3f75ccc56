"""DuckDB SQL equivalents of the queries in :mod:`tagtide.plans.serving`."""

from tagtide.plans import common_sql as sql

_DISPLAY_TIME_FORMAT = "'%a %b %d %H:%M:%S UTC %Y'"
_ACTIVITY = sql.live(sql.STORED_ACTIVITY)
_HASHTAGS = sql.live(sql.STORED_HASHTAGS)
_SENTIMENTS = sql.live(sql.STORED_SENTIMENTS)

_TERMS = rf"""(
    select lower(piece) as term, counts
    from (
        select unnest(regexp_split_to_array(hashtag, '[ ''\-()*":;\[\]|{{}},.!?]+')) as piece, counts
        from {_HASHTAGS}
    )
    where length(term) >= 2 and term not in (select word from stop_words)
)"""

_LAST_TEN_MINUTES = f"""(
    select window_end, coalesce(hostile, 0) as hostile, coalesce(negative, 0) as negative,
        coalesce(neutral, 0) as neutral, coalesce(positive, 0) as positive
    from (
        select unnest(generate_series(newest - interval 9 minute, newest, interval 1 minute)) as window_end
        from (select max(window_end) as newest from {_SENTIMENTS})
    ) left join {_SENTIMENTS} using (window_end)
)"""

EXPORT_SENTIMENTS = f"""
select date_trunc('hour', window_end) as hour_start, count(*)::int as entries,
    list(strftime(window_end, {_DISPLAY_TIME_FORMAT}) order by window_end) as dates,
    list(coalesce(hostile, 0)::double order by window_end) as hostile,
    list(coalesce(negative, 0)::double order by window_end) as negative,
    list(coalesce(neutral, 0)::double order by window_end) as neutral,
    list(coalesce(positive, 0)::double order by window_end) as positive
from {_SENTIMENTS} group by hour_start
"""

EXPORT_HASHTAG_TEXT = f"""
select window_end, count(*) as entries, string_agg(hashtag, ' ' order by hashtag) as hashtags
from {_HASHTAGS} group by window_end
"""

EXPORT_ACTIVITY = f"""
with placed as (
    select *, date_trunc('minute', posted_at) as minute_start,
        row_number() over (partition by minute_start order by posted_at, post_id) as place
    from {_ACTIVITY}
)
select minute_start, ((place - 1) // 100 + 1)::int as page_no, list(post_id order by place) as ids,
    list(strftime(posted_at, {_DISPLAY_TIME_FORMAT}) order by place) as dates, list(user_name order by place) as users
from placed group by minute_start, page_no
"""

EXPORT_RECENT_POSTS = f"""
select row_number() over (order by posted_at desc, post_id)::int as recency, post_id,
    strftime(posted_at, {_DISPLAY_TIME_FORMAT}) as date_text, content
from {sql.STORED_POSTS} qualify recency <= 100
"""

SENTIMENT_TIMELINE = f"select * exclude (n_posts) from {sql.diverging_bands(_LAST_TEN_MINUTES, 'window_end')}"

TAG_CLOUD = f"""
select term, n, 10 + 90 * n / max(n) over () as font_size,
    row_number() over (order by n desc, term)::int as term_rank
from (select term, count(*) as n from {_TERMS} group by term) qualify term_rank <= 250
"""

TERM_WEIGHTS_BY_OCCURRENCE = f"""
select term, occurrences, 10 + 90 * occurrences / max(occurrences) over () as font_size
from (select term, sum(counts)::bigint as occurrences from {_TERMS} where counts > 0 group by term)
"""

ACTIVITY_HISTOGRAM = f"""
with bins as (
    select greatest(clock_hour, {sql.EXPIRY_CUTOFF}) as bin_start,
        least(clock_hour + interval 1 hour, {sql.READ_TIME}) as bin_end
    from generate_series(date_trunc('hour', {sql.EXPIRY_CUTOFF}), {sql.READ_TIME}, interval 1 hour) t(clock_hour)
)
select bin_start, bin_end, count(posted_at) as n_posts, max(count(posted_at)) over () as peak
from bins left join {_ACTIVITY}
    on posted_at between bin_start and bin_end and (posted_at < bin_end or bin_end = {sql.READ_TIME})
group by bin_start, bin_end
"""

LATEST_ACTIVITY = f"""
select row_number() over (order by posted_at desc, post_id)::int as recency, post_id, posted_at, user_name
from {_ACTIVITY} qualify recency <= 7000
"""
