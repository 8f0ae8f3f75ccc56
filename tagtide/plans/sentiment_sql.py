"""DuckDB SQL equivalents of the queries in :mod:`tagtide.plans.sentiment`."""

from tagtide.plans import common_sql as sql

_SCORED = sql.scored(sql.STORED_POSTS)

_SENTIMENT_AGGREGATES = """
    count(*) as n_posts, count(*) filter (score in (0, 1)) as n_negative,
    count(*) filter (score in (3, 4)) as n_positive, avg(score) as mean_score
"""

_HOURLY_CLASS_COUNTS = f"""(
    select date_trunc('hour', posted_at) as hour_start, {sql.CLASS_COUNTS}
    from (select posted_at, least(score, 3) as score from {_SCORED} where score is not null)
    group by hour_start
)"""

SCORE_SENTENCES = f"""
select *, {sql.weight_sum("sentence")} as weight_sum, {sql.score("sentence")} as score
from (
    select post_id, posted_at, generate_subscripts(pieces, 1)::int as sentence_no, unnest(pieces) as sentence
    from (select *, {sql.split_sentences("content")} as pieces from {sql.STORED_POSTS})
)
"""

POST_SENTIMENT = f"select post_id, posted_at, sentence, score from {_SCORED}"

SENTIMENT_COUNTS_FILLED = f"""
with placed as (select {sql.minute_end("posted_at")} as window_end, post_id, score from {_SCORED}),
minutes as (
    select unnest(generate_series(min(window_end), max(window_end), interval 1 minute)) as window_end
    from placed
)
select window_end, {sql.CLASS_COUNTS}, count(post_id) as n_posts
from minutes left join placed using (window_end) group by window_end
"""

SENTIMENT_STACK_HOURLY = f"""
select * exclude (signed_count) from {sql.diverging_bands(_HOURLY_CLASS_COUNTS, "hour_start")}
"""

KEYWORD_SENTIMENT_HOURLY = f"""
select keyword, date_trunc('hour', posted_at) as hour_start, {_SENTIMENT_AGGREGATES} from {sql.keyword_mentions(_SCORED)} group by all
"""

HASHTAG_SENTIMENT = f"""
select hashtag, posted_at::date as post_day, {_SENTIMENT_AGGREGATES}
from (select *, unnest(list_distinct({sql.tags("content")})) as hashtag from {_SCORED}) group by all
"""

USER_SENTIMENT = f"""
select user_name, count(*) as n_posts, avg(score) as mean_score,
    count(*) filter (score = 0) / count(*) as hostile_share,
    first(score order by posted_at desc, post_id desc) as latest_score
from {_SCORED} where score is not null and user_name is not null group by user_name
"""

LANGUAGE_SENTIMENT_REACH = f"""
with reaching as (
    select doc ->> '$.user.lang' as lang, score, {sql.truncated_integer_at("user.followers_count")} as followers
    from {sql.scored(sql.latest_per_key("post_id", sql.VALID_EVENTS, "msg_id"))} where score is not null
)
select lang, score, count(*) as n_posts,
    coalesce(sum(followers) filter (followers between 0 and 2147483647), 0)::bigint as reach,
    reach / nullif(sum(reach) over (partition by lang), 0) as reach_share
from reaching group by lang, score
"""

GEO_SENTIMENT_GRID = f"""
select floor(lon)::int as cell_lon, floor(lat)::int as cell_lat, count(*) as n_posts, avg(score) as mean_score
from {sql.scored(sql.with_coordinates(sql.EVENTS))} where score is not null group by all
"""
