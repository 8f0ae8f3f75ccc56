"""DuckDB SQL equivalents of the queries in :mod:`tagtide.plans.trends`."""

from tagtide.plans import common_sql as sql

_LIVE_HASHTAGS = sql.live(sql.STORED_HASHTAGS)

EXTRACT_HASHTAGS = f"""
select post_id, posted_at, generate_subscripts(tags, 1)::int as tag_no, unnest(tags) as hashtag
from (select *, {sql.tags("content")} as tags from {sql.STORED_POSTS})
"""

HASHTAG_COUNTS = f"""
select hashtag, {sql.minute_end("posted_at")} as window_end, count(*) as counts
from ({EXTRACT_HASHTAGS}) group by all
"""

_HOURLY_COUNTS = f"""(
    select hashtag, date_trunc('hour', posted_at) as hour_start, count(*) as occurrences
    from ({EXTRACT_HASHTAGS}) group by all
)"""

TRENDING_HASHTAGS = f"""
with ranked as (
    select window_end, hashtag, counts,
        row_number() over (partition by window_end order by counts desc, hashtag)::int as tag_rank
    from {_LIVE_HASHTAGS} where counts is not null
)
select ranked.*, earlier.tag_rank as previous_rank
from ranked left join ranked as earlier
    on earlier.hashtag = ranked.hashtag and earlier.window_end = ranked.window_end - interval 1 minute
where ranked.tag_rank <= 5
"""

HASHTAG_HISTORY = f"""
select hashtag, row_number() over (partition by hashtag order by window_end desc)::int as recency,
    window_end, counts
from {_LIVE_HASHTAGS} qualify recency <= 10
"""

RISING_HASHTAGS = f"""
select *, 24 * occurrences / (earlier + 24) as lift
from (
    select *, coalesce(sum(occurrences) over (
        partition by hashtag order by hour_start
        range between interval 24 hour preceding and interval 1 hour preceding
    ), 0)::bigint as earlier
    from {_HOURLY_COUNTS}
)
where lift >= 3
"""

HASHTAG_LIFETIMES = f"""
with marked as (
    select *, window_end - to_minutes(row_number() over (partition by hashtag order by window_end)) as run
    from ({HASHTAG_COUNTS})
)
select hashtag, sum(counts)::bigint as occurrences, min(window_end) as first_window,
    max(window_end) as last_window, count(*) as n_windows,
    first(window_end order by counts desc, window_end) as peak_window, max(counts) as peak_count,
    max(run_length) as longest_run
from (select *, count(*) over (partition by hashtag, run) as run_length from marked) group by hashtag
"""

HASHTAG_STREAMGRAPH = f"""
with hourly as {_HOURLY_COUNTS},
layers as (
    select hashtag, row_number() over (order by sum(occurrences) desc, hashtag)::int as layer
    from hourly group by hashtag qualify layer <= 10
),
every_hour as (
    select unnest(generate_series(date_trunc('hour', min(posted_at)), max(posted_at), interval 1 hour))
        as hour_start
    from {sql.POST_WRITES}
),
grid as (
    select hour_start, hashtag, layer, coalesce(occurrences, 0) as occurrences
    from (select * from every_hour, layers) left join hourly using (hour_start, hashtag)
)
select *,
    sum(occurrences) over (partition by hour_start order by layer) - occurrences
        - sum(occurrences) over (partition by hour_start) / 2 as band_low,
    band_low + occurrences as band_high
from grid
"""

KEYWORD_HASHTAGS = f"""
with mentioning as (
    select *, count(*) over (partition by keyword) as total from {sql.keyword_mentions(sql.STORED_POSTS)}
)
select keyword, hashtag, count(*) as n_posts, count(*) / total as post_share,
    row_number() over (partition by keyword order by count(*) desc, hashtag)::int as tag_rank
from (select keyword, total, unnest(list_distinct({sql.tags("content")})) as hashtag from mentioning)
group by keyword, hashtag, total qualify tag_rank <= 20
"""

HASHTAG_PAIRS = f"""
with carried as (
    select *, count(*) over (partition by hashtag) as total
    from (select distinct post_id, posted_at, hashtag from ({EXTRACT_HASHTAGS}))
)
select a.hashtag as tag_a, b.hashtag as tag_b, count(*) as posts_both, a.total as posts_a, b.total as posts_b,
    count(*) / (a.total + b.total - count(*)) as strength
from carried as a join carried as b using (post_id, posted_at)
where a.hashtag < b.hashtag group by a.hashtag, b.hashtag, a.total, b.total having count(*) >= 2
"""

HASHTAG_COMMUNITIES = f"""
with recursive strong as (
    select tag_a, tag_b from ({HASHTAG_PAIRS}) where 10 * posts_both >= posts_a + posts_b - posts_both
),
links as (select tag_a, tag_b from strong union all select tag_b, tag_a from strong),
reach(hashtag, other) as (
    select tag_a, tag_a from links
    union select hashtag, tag_b from reach join links on other = tag_a
)
select hashtag, min(other) as community, count(*) as community_size from reach group by hashtag
"""
