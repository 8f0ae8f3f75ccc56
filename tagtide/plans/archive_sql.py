"""DuckDB reference queries for :mod:`tagtide.plans.archive`."""

from tagtide.plans import common_sql as sql

_JSON_OBJECTS = f"(select * from {sql.MESSAGES} where doc is not null)"
_TEXT_FIELDS = (
    "('text', 'user.description', 'retweeted_status.text', 'entities.hashtags.text')"
)
_IN_AREA = """
    lat between south and north
    and case when west > east then lon >= west or lon <= east else lon between west and east end
"""

ARCHIVE_TYPED_VIEW = rf"""
with stamped as (select *, {sql.string_at('"@timestamp"')} as stamp from {_JSON_OBJECTS})
select msg_id,
    case when regexp_matches(stamp, 'T.*[Z+-]') then {sql.to_utc("try_cast(stamp as timestamptz)")}
        else try_cast(stamp as timestamp) end as collected_at,
    content as post_text, {sql.string_at("user.description")} as user_description,
    {sql.string_at("retweeted_status.text")} as reposted_text, lon, lat,
    {sql.ENTITY_HASHTAGS} as entity_hashtags
from stamped left join (select msg_id, lon, lat from {sql.with_coordinates(_JSON_OBJECTS)}) using (msg_id)
"""

ARCHIVE_TEXT_SEARCH = f"""
with objects as {_JSON_OBJECTS},
texts as (
    select msg_id, 'text' as field_path, content as field_text from objects
    union all select msg_id, 'user.description', {sql.string_at("user.description")} from objects
    union all select msg_id, 'retweeted_status.text', {sql.string_at("retweeted_status.text")} from objects
    union all select msg_id, 'entities.hashtags.text', array_to_string({sql.ENTITY_HASHTAGS}, ' ') from objects
)
select search_id, msg_id, len(list_intersect(wanted, present))::int as words_matched
from (select *, list_distinct({sql.words("search_text")}) as wanted from saved_searches)
join (select *, {sql.words("field_text")} as present from texts) using (field_path)
where words_matched > 0 and (not match_all or words_matched = len(wanted))
"""

ARCHIVE_FIELD_MATCH = f"""
with searches as (
    select *, '$."' || replace(field_path, '.', '"."') || '"' as json_path
    from saved_searches where field_path not in {_TEXT_FIELDS}
)
select search_id, msg_id, post_id
from searches join {_JSON_OBJECTS} on json_type(doc, json_path) = 'VARCHAR' and (doc ->> json_path) = search_text
"""

ARCHIVE_WITHIN_AREAS = f"""
select area_id, msg_id, lon, lat from {sql.with_coordinates(_JSON_OBJECTS)} join map_areas on {_IN_AREA}
"""

AREA_TOP_HASHTAGS = f"""
select area_id, area_name, hashtag, count(*) as n_posts,
    row_number() over (partition by area_id order by count(*) desc, hashtag)::int as tag_rank
from (select lon, lat, unnest({sql.PLATFORM_TAGS}) as hashtag from {sql.with_coordinates(sql.EVENTS)})
join map_areas on {_IN_AREA}
group by area_id, area_name, hashtag qualify tag_rank <= 5
"""

ARCHIVE_FIELD_CATALOG = rf"""
with leaves as (
    select msg_id, regexp_replace(node.fullkey[3:], '"([^"]*)"|\[\d+\]', '\1', 'g') as field_path,
        case node.type when 'VARCHAR' then 'string' when 'BOOLEAN' then 'boolean' else 'number' end as json_type
    from {_JSON_OBJECTS}, json_tree(doc) as node
    where node.type not in ('OBJECT', 'ARRAY', 'NULL')
)
select field_path, json_type, count(distinct msg_id) as messages,
    case
        when field_path = '@timestamp' then 'date'
        when field_path = 'coordinates.coordinates' then 'geo_point'
        when field_path in {_TEXT_FIELDS} then 'text'
        when json_type = 'string' then 'keyword'
        else json_type
    end as mapped_as,
    count(*) over (partition by field_path) > 1 as type_conflict
from leaves group by field_path, json_type
"""

ARCHIVE_FACETS = f"""
with faceted as (
    select doc,
        unnest(['lang', 'source', 'place.name', 'user.lang', 'user.location', 'user.screen_name']) as field_path
    from {sql.EVENTS}
)
select field_path, doc ->> ('$.' || field_path) as field_value, count(*) as n_posts,
    count(*) / sum(count(*)) over (partition by field_path) as post_share,
    row_number() over (partition by field_path order by count(*) desc, field_value)::int as value_rank
from faceted where json_type(doc, '$.' || field_path) = 'VARCHAR'
group by field_path, field_value qualify value_rank <= 10
"""

ENTITY_HASHTAG_COUNTS = f"""
select hashtag, count(*) as n_posts
from (select unnest({sql.PLATFORM_TAGS}) as hashtag from {sql.EVENTS}) group by hashtag
"""

HASHTAG_SOURCE_AGREEMENT = f"""
with sources as (
    select {sql.tags("content")} as cut, ['#' || plain for plain in {sql.PLATFORM_TAGS}] as listed
    from {sql.EVENTS} where content is not null
)
select hashtag,
    count(*) filter (list_contains(cut, hashtag) and list_contains(listed, hashtag)) as in_both,
    count(*) filter (not list_contains(listed, hashtag)) as text_only,
    count(*) filter (not list_contains(cut, hashtag)) as platform_only
from (select *, unnest(list_distinct(cut || listed)) as hashtag from sources) group by hashtag
"""

MOST_REPOSTED = f"""
with archived as (select *, {sql.string_at("retweeted_status.id_str")} as original_id from {sql.EVENTS})
select original_id, count(*) as reposts, count(distinct {sql.string_at("user.screen_name")}) as reposters,
    first({sql.string_at("retweeted_status.text")} order by msg_id desc) as original_text,
    original_id in (select post_id from archived) as original_seen,
    row_number() over (order by count(*) desc, original_id)::int as repost_rank
from archived where original_id is not null group by original_id qualify repost_rank <= 100
"""
