"""DuckDB SQL equivalents of the queries in :mod:`tagtide.plans.people`."""

from tagtide.plans import common_sql as sql

USER_HISTORY = f"""
select user_name, row_number() over newest_first as recency, post_id, posted_at,
    (epoch_us(posted_at) - lead(epoch_us(posted_at)) over newest_first) // 1000000 as pause_seconds
from {sql.STORED_POSTS} where user_name is not null
window newest_first as (partition by user_name order by posted_at desc, post_id)
"""

MOST_ACTIVE_USERS = f"""
select posted_at::date as post_day, user_name, count(*) as n_posts,
    count(*) / sum(count(*)) over (partition by post_day) as post_share,
    count(distinct hour(posted_at))::int as active_hours,
    row_number() over (partition by post_day order by count(*) desc, user_name)::int as user_rank
from {sql.STORED_ACTIVITY} group by post_day, user_name qualify user_rank <= 20
"""

AUTHOR_INFLUENCE = f"""
with recursive edges as (
    select {sql.integer_at("user.id")} as reposter, {sql.integer_at("retweeted_status.user.id")} as author,
        count(*) as weight, count(*) / sum(count(*)) over (partition by reposter) as part
    from {sql.EVENTS} where reposter != author group by reposter, author
),
authors as (
    select user_id, sum(weight)::bigint as reposts_received, count(*) over () as n
    from (select reposter as user_id, 0 as weight from edges union all select author, weight from edges)
    group by user_id
),
steps(step, user_id, influence) as (
    select 0, user_id, 1 / n from authors
    union all
    select step + 1, authors.user_id, 0.15 / n + 0.85 * (coalesce(passed, 0) + stranded / n)
    from authors
    join (
        select step, sum(if(user_id in (select reposter from edges), 0, influence)) as stranded
        from steps group by step
    ) on step < 20
    left join (
        select author, sum(influence * part) as passed from steps join edges on user_id = reposter group by author
    ) on author = authors.user_id
)
select user_id, reposts_received, influence from steps join authors using (user_id) where step = 20
"""

REPLY_THREADS = f"""
with recursive archived as (
    select post_id, {sql.string_at("in_reply_to_status_id_str")} as parent_id from {sql.EVENTS}
),
threads(post_id, root_id, reply_depth) as (
    select post_id, post_id, 0 from archived
    where parent_id is null or parent_id not in (select post_id from archived)
    union all
    select archived.post_id, root_id, reply_depth + 1 from threads join archived on parent_id = threads.post_id
)
select post_id, root_id, reply_depth, thread_size
from archived
left join (select *, count(*) over (partition by root_id) as thread_size from threads) using (post_id)
"""
