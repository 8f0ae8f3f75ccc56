"""Check that physical plans retain the optimizations needed at scale."""

import re

import pytest

from tagtide.operators import hashtags
from tagtide.plans.catalog import QUERIES
from tagtide.sources.dataset import open_dataset
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, odd_dir):
    def get_final_plan(name: str) -> str:
        result_df = QUERIES[name](spark, odd_dir)
        result_df.toArrow()
        # Subqueries also print their initial AQE plans, so strip every such section.
        return re.sub(
            r"(?m)^(.*)\+- == Initial Plan ==\n(?:\1   .*\n)+",
            "",
            get_physical_plan(result_df),
        )

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "ingest_quality_hourly",
        "archive_within_areas",
        "archive_text_search",
        "archive_field_match",
    ],
)
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


@pytest.mark.parametrize(
    "name", ["archive_facets", "most_active_users", "term_weights_by_occurrence"]
)
def test_reused_input_is_shuffled_once(plan_of, name):
    assert (
        len(re.findall(r"partial_max_by.*\n|partial_max\(write_id.*\n", plan_of(name)))
        == 1
    )


@pytest.mark.parametrize(
    "name", ["hashtag_history", "keyword_hashtags", "area_top_hashtags"]
)
def test_top_n_queries_apply_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_user_history_without_skew_is_shuffled_once(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "repartitionByRange", None)

    history_df = QUERIES["user_history"](spark, odd_dir)

    assert get_physical_plan(history_df).count("Exchange hashpartitioning") == 1


def test_top_per_window_applies_limit_before_shuffle(spark, odd_dir):
    top_hashtags_df = hashtags.top_per_window(
        open_dataset(spark, odd_dir).read("hashtag_writes"), 5
    )

    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(top_hashtags_df))


@pytest.mark.parametrize(
    "name", ["trending_hashtags", "sentiment_counts_filled", "sentiment_stack_hourly"]
)
def test_branches_reuse_checkpoint_without_rescanning_table(plan_of, name):
    assert "FileScan" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "column"), [("hashtag_counts", "user_name"), ("feed_gaps", "content")]
)
def test_unused_columns_are_pruned(plan_of, name, column):
    assert column not in plan_of(name)
