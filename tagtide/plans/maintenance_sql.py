"""DuckDB reference queries for :mod:`tagtide.plans.maintenance`."""

from tagtide.plans import common_sql as sql
from tagtide.plans.trends_sql import HASHTAG_COUNTS

UPSERT_POSTS = f"select post_id, posted_at, user_name, content, write_id, written_at from {sql.STORED_POSTS}"

COMPACT_HASHTAGS = f"""
select hashtag, window_end, counts, write_id, written_at + interval 86400 second as expires_at
from {sql.live(sql.STORED_HASHTAGS)}
"""

RETENTION_REPORT = f"""
with logs as (
    select 'posts' as table_name, post_id as item, posted_at as moment, write_id, written_at from posts
    union all select 'activity_writes', post_id, posted_at, write_id, written_at from activity_writes
    union all select 'hashtag_writes', hashtag, window_end, write_id, written_at from hashtag_writes
    union all select 'sentiment_writes', '', window_end, write_id, written_at from sentiment_writes
),
fates as (
    select table_name, {sql.to_utc("written_at")}::date as write_day,
        case
            when row_number() over (partition by table_name, write_id) > 1 then 'repeat'
            when write_id < max(write_id) over (partition by table_name, item, moment) then 'superseded'
            when table_name != 'posts' and {sql.to_utc("written_at")} <= {sql.EXPIRY_CUTOFF} then 'expired'
            else 'live'
        end as fate
    from logs
)
select table_name, write_day, count(*) as logged, count(*) filter (fate = 'repeat') as repeats,
    count(*) filter (fate = 'superseded') as superseded, count(*) filter (fate = 'expired') as expired,
    count(*) filter (fate = 'live') as live
from fates group by table_name, write_day
"""

BACKFILL_POSTS_FROM_ARCHIVE = f"""
select post_id, posted_at, coalesce(replayed.user_name, kept.user_name) as user_name,
    coalesce(replayed.content, kept.content) as content,
    case
        when write_id is null then 'inserted'
        when msg_id is null or (replayed.user_name = kept.user_name and replayed.content = kept.content)
            then 'unchanged'
        else 'updated'
    end as merge_action
from {sql.STORED_POSTS} as kept
full join {sql.latest_per_key("post_id, posted_at", sql.VALID_EVENTS, "msg_id")} as replayed using (post_id, posted_at)
"""

HASHTAG_DRIFT = f"""
with compared as (
    select (window_end - interval 1 microsecond)::date as window_day,
        case
            when write_id is null then 'missing'
            when recount.counts is null then 'surplus'
            when kept.counts = recount.counts then 'agreeing'
            else 'differing'
        end as outcome,
        abs(coalesce(kept.counts, 0) - coalesce(recount.counts, 0)) as miscount
    from {sql.STORED_HASHTAGS} as kept full join ({HASHTAG_COUNTS}) as recount using (hashtag, window_end)
)
select window_day, count(*) filter (outcome = 'agreeing') as agreeing,
    count(*) filter (outcome = 'differing') as differing, count(*) filter (outcome = 'missing') as missing,
    count(*) filter (outcome = 'surplus') as surplus, sum(miscount)::bigint as miscounted_uses
from compared group by window_day
"""

REPAIR_HASHTAG_DAY = f"""
select hashtag, window_end, counts, false as recounted from {sql.STORED_HASHTAGS}
where window_end <= timestamp '2025-03-11' or window_end > timestamp '2025-03-12'
union all
select hashtag, {sql.minute_end("posted_at")} as window_end, count(*), true
from (select posted_at, unnest({sql.tags("content")}) as hashtag from {sql.STORED_POSTS})
where posted_at::date = date '2025-03-11' group by hashtag, window_end
"""

HASHTAG_ROLLUPS = f"""
with minutes as (select *, window_end - interval 1 minute as minute_start from {sql.STORED_HASHTAGS}),
periods as (
    select 'hour' as grain, date_trunc('hour', minute_start) as period_start, hashtag, counts from minutes
    union all select 'day', date_trunc('day', minute_start), hashtag, counts from minutes
)
select grain, period_start, hashtag, coalesce(sum(counts), 0)::bigint as occurrences, count(*) as n_windows,
    occurrences / nullif(sum(occurrences) over (partition by grain, period_start), 0) as tag_share
from periods group by grain, period_start, hashtag
"""
