"""Operator tests on small datasets, with thresholds lowered to exercise the code paths for large data."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, lead, row_number, sort_array, spark_partition_id

from tagtide.models.lexicon import LexiconScorer
from tagtide.operators import (
    charts,
    cooccurrence,
    events,
    exports,
    geo,
    sentiment,
    series,
)
from tagtide.operators.grouping import rank_with_lead, rank_within_groups
from tagtide.operators.wordlists import INLINE_LIMIT, Keywords
from tagtide.sources.schemas import (
    HASHTAGS,
    LEXICON,
    MAP_AREAS,
    STOP_WORDS,
    TRACK_KEYWORDS,
)
from tests.odd_rows import TEXTS
from tests.support import (
    MISSING,
    account,
    assert_same_rows,
    utc_time,
    make_event,
    create_df,
    messages,
    rows,
)

parametrize_inline_limit = pytest.mark.parametrize(
    "inline_limit", [INLINE_LIMIT, 1], ids=["inlined", "joined"]
)


def test_rejection_reason_is_first_failed_validation_rule(spark):
    cases = {
        make_event(): None,
        make_event(
            text="", extra=[1], user=account(id=2**32 + 1, followers_count=42.5)
        ): None,
        make_event()[:-1]: "malformed_json",
        f"[{make_event()}]": "malformed_json",
        make_event(id_str=1001): "malformed_post",
        make_event(text=MISSING, created_at="yesterday"): "malformed_post",
        make_event(created_at="yesterday", user=MISSING): "malformed_date",
        make_event(user=account(lang=None)): "malformed_user",
        make_event(user=account(followers_count="42")): "malformed_user",
        make_event(user=[account()]): "malformed_user",
    }
    assert (
        dict(rows(events.validate(messages(spark, cases)).select("payload", "reason")))
        == cases
    )


def test_encode_decode_round_trip(spark):
    texts = [text for text in TEXTS if text is not None] + ['"\\\x00 ']
    posts_df = events.accepted(
        events.validate(messages(spark, [make_event(text=text) for text in texts]))
    )

    decoded_df = events.decode_posts(events.encode_posts(posts_df))

    expected = [("1001", utc_time("18:19:24"), "Example One", text) for text in texts]
    assert (
        rows(decoded_df.select("post_id", "posted_at", "user_name", "content"))
        == expected
    )


def test_out_of_range_date_is_flagged_as_malformed(spark):
    decoded_df = events.decode_posts(
        messages(spark, [f'{{"id": "1", "date": {2**62}}}'])
    )

    assert rows(decoded_df.select("reason")) == [("malformed_date",)]


@parametrize_inline_limit
def test_posts_are_scored_by_longest_sentence(spark, inline_limit):
    lexicon_df = create_df(
        spark, LEXICON, [("awful", -2), ("bad", -1), ("good", 1), ("superb", 2)]
    )
    cases = {
        "Superb! The rest of the day was bad.": 1,
        "So good. Too bad.": 3,
        "#GOOD good, good": 4,
        "awful awful": 0,
        "goodness": 2,
        "?!": 2,
        " ": None,
        None: None,
    }
    posts_df = create_df(spark, "content string", [(content,) for content in cases] * 2)

    scored_df = sentiment.score_posts(posts_df, LexiconScorer(lexicon_df, inline_limit))

    assert_same_rows(
        rows(scored_df.select("content", "score")), list(cases.items()) * 2
    )


@parametrize_inline_limit
def test_keywords_match_whole_words_case_insensitively(spark, inline_limit):
    keywords = Keywords(
        create_df(spark, TRACK_KEYWORDS, [("Key",), ("KEY",), ("été",)]), inline_limit
    )
    posts_df = create_df(
        spark, "content string", [("#Key key",), ("keyish",), ("ÉTÉ's key",), (None,)]
    )

    matched_df = keywords.track(posts_df).select("content", sort_array("keywords"))

    assert_same_rows(
        rows(matched_df), [("#Key key", ("key",)), ("ÉTÉ's key", ("key", "été"))]
    )


@pytest.mark.parametrize(
    ("top_class", "expected"),
    [("drop", (1, 2, 1, 1)), ("fold", (1, 2, 1, 2)), ("keep", (1, 2, 1, 1, 1))],
)
def test_top_class_is_dropped_merged_or_kept(spark, top_class, expected):
    scored_df = create_df(
        spark, "score int", [(score,) for score in (0, 1, 1, 2, 3, 4, None)]
    )

    assert rows(scored_df.agg(*sentiment.class_counts(top_class))) == [expected]


def test_skewed_group_is_ranked_across_partitions(spark, many_slices):
    rng = random.Random(1)
    records = [
        (rng.choice("abhhhhhhz"), index, rng.choice([None, index]))
        for index in range(400)
    ]
    df = create_df(spark, "team string, place int, note int", records)
    reference_window = Window.partitionBy("team").orderBy(desc("place"))

    ranked_df = rank_within_groups(
        df, "team", [desc("place")], "rank", look_ahead=["note"]
    )

    assert_same_rows(
        rows(ranked_df),
        rows(
            df.select(
                "*",
                row_number().over(reference_window),
                lead("note").over(reference_window),
            )
        ),
    )
    assert (
        len(
            {
                partition_id
                for team, partition_id in rows(
                    ranked_df.select("team", spark_partition_id())
                )
                if team == "h"
            }
        )
        > 1
    )


@pytest.mark.parametrize(
    "rows_per_task", [100, 400], ids=["one group sliced", "none sliced"]
)
def test_rank_with_lead_matches_window_functions_regardless_of_group_splitting(
    spark, many_slices, rows_per_task
):
    rng = random.Random(1)
    records = [
        (rng.choice("abhhhhhhz"), index, rng.choice([None, index]))
        for index in range(400)
    ]
    df = create_df(spark, "team string, place int, note int", records)
    reference_window = Window.partitionBy("team").orderBy(desc("place"))

    ranked_df = rank_with_lead(
        df, "team", [desc("place")], "rank", ["note"], rows_per_task
    )

    assert_same_rows(
        rows(ranked_df),
        rows(
            df.select(
                "*",
                row_number().over(reference_window),
                lead("note").over(reference_window),
            )
        ),
    )


def test_tag_pair_counts_are_exact_for_posts_with_many_tags(spark):
    rng = random.Random(2)
    posts = [
        [f"#{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 20))]
        for _ in range(40)
    ]
    posts += posts[:3]
    tag_counts = Counter(tag for post in posts for tag in set(post))
    pair_counts = Counter(
        pair for post in posts for pair in combinations(sorted(set(post)), 2)
    )

    pairs_df = cooccurrence.tag_pairs(
        create_df(spark, "hashtags array<string>", zip(posts)), block_size=4
    )

    expected = [
        (a, b, n, tag_counts[a], tag_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert_same_rows(rows(pairs_df.drop("strength")), expected)


def test_grid_join_matches_brute_force_bounding_box_search(spark):
    rng = random.Random(3)
    boxes = []
    for area_id in range(150):
        west, south, size = (
            rng.uniform(-180, 180),
            rng.uniform(-90, 90),
            10 ** rng.uniform(-2, 2.5),
        )
        boxes.append(
            (
                area_id,
                None,
                west,
                south,
                (west + size + 180) % 360 - 180,
                min(south + size, 90),
            )
        )
    corners = [
        corner
        for _, _, west, south, east, north in boxes
        for corner in ((west, south), (east, north))
    ]
    points = [
        (point_id, *corner)
        for point_id, corner in enumerate(corners + [(180.0, 0.0), (-180.0, 90.0)])
    ]

    joined_df = geo.join_areas(
        create_df(spark, "id int, lon double, lat double", points),
        create_df(spark, MAP_AREAS, boxes),
    )

    expected = [
        (area_id, point_id)
        for area_id, _, west, south, east, north in boxes
        for point_id, lon, lat in points
        if south <= lat <= north
        and (lon >= west or lon <= east if west > east else west <= lon <= east)
    ]
    assert_same_rows(rows(joined_df.select("area_id", "id")), expected)


def test_gap_filling_emits_each_minute_once_across_blocks(spark):
    start = utc_time("00:00:00")
    counts_df = create_df(
        spark,
        "window_end timestamp, n bigint",
        [(start, 1), (start.replace(year=2026), 2)],
    )

    summary_df = series.fill_missing_windows(counts_df).selectExpr(
        "count(*)", "count(distinct window_end)", "sum(n)"
    )

    assert rows(summary_df) == [(365 * 1440 + 1, 365 * 1440 + 1, 3)]


def test_histogram_at_hour_boundary_has_24_full_bins(spark):
    timestamps = [
        utc_time("11:59:59"),
        utc_time("12:00:00"),
        utc_time("11:00:00", day=11),
        utc_time("12:00:00", day=11),
        utc_time("12:00:01", day=11),
    ]

    histogram_df = charts.activity_histogram(
        create_df(spark, "posted_at timestamp", zip(timestamps)),
        utc_time("12:00:00", day=11),
    )

    bins = sorted(rows(histogram_df))
    assert [n_posts for _, _, n_posts, _ in bins] == [1, *[0] * 22, 2]
    assert bins[-1] == (
        utc_time("11:00:00", day=11),
        utc_time("12:00:00", day=11),
        2,
        2,
    )


@pytest.mark.parametrize(
    ("weight", "expected"),
    [
        ("windows", [("#a", 2, 100, 1), ("#b", 1, 55, 2)]),
        ("occurrences", [("#b", 8, 100, 1), ("#a", 2, 32.5, 2)]),
    ],
)
def test_tag_cloud_weights_terms_by_window_or_occurrence_count(spark, weight, expected):
    records = [
        ("#a", utc_time("00:01:00"), 1),
        ("#a-the", utc_time("00:02:00"), 1),
        ("#b", utc_time("00:01:00"), 8),
    ]
    stop_words_df = create_df(spark, STOP_WORDS, [("the",)])

    assert_same_rows(
        rows(
            charts.tag_cloud(
                create_df(spark, HASHTAGS.schema, records), stop_words_df, weight=weight
            )
        ),
        expected,
    )


def test_hashtag_text_supports_pagination(spark):
    hashtags_df = create_df(
        spark,
        HASHTAGS.schema,
        [(tag, utc_time("00:01:00"), None) for tag in ("#c", "#a", "#b")],
    )

    pages_df = exports.hashtag_text(hashtags_df, page_size=2).select(
        "page_no", "hashtags"
    )

    assert_same_rows(rows(pages_df), [(1, "#a #b"), (2, "#c")])
