"""End-to-end CLI tests, from a raw feed to charts."""

import json

import pytest

from tagtide.cli import build_parser, execute
from tagtide.sources.folders import read_table
from tagtide.sources.schemas import HASHTAGS, POSTS, SENTIMENTS
from tagtide.sources.store import Store
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def tagtide(spark):
    return lambda command: execute(spark, build_parser().parse_args(command.split()))


@pytest.fixture(scope="module")
def root(tagtide, odd_dir, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("chain")
    tagtide(
        f"chain --source {odd_dir}/raw_events.parquet --keywords {odd_dir}/track_keywords.parquet"
        f" --scorer lexicon:{odd_dir}/lexicon.parquet --root {root_dir} --checkpoint {root_dir}/checkpoint --once"
    )
    return root_dir


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("account --root {root}", "tag_occurrences"),
        ("timeline --store {root}/store", "hostile"),
        ("timeline --store {root}/store --fill", "hostile"),
        (
            "check-hashtags --store {root}/store --messages {root}/post_messages",
            "miscounted_uses",
        ),
        (
            "export hashtags --store {root}/store --output {root}/pages --page-size 2",
            "",
        ),
        ("tag-cloud --store {root}/store", "#rail"),
        ("histogram --store {root}/store --as-of 2025-03-13T12:30", "peak"),
        ("retention --store {root}/store", "sentiments"),
        ("query entity_hashtag_counts --data {root}", "n_posts"),
        ("read activity --store {root}/store", "user_name"),
        ("compact hashtags --store {root}/store", "day=2025-03-10"),
    ],
)
def test_commands_run_on_chain_output(tagtide, root, capsys, line, shown):
    tagtide(line.format(root=root))

    assert shown in capsys.readouterr().out


def test_backfill_skips_already_processed_posts(spark, tagtide, root, tmp_path):
    posts_table = Store(spark, f"{root}/store").table(POSTS)
    count_before = posts_table.log().writes.count()

    tagtide(
        f"backfill --archive {root}/archive --store {root}/store --quarantine {tmp_path}"
    )

    assert posts_table.log().writes.count() == count_before > 0


def test_monitor_and_query_produce_same_hashtag_counts(spark, tagtide, root, tmp_path):
    tagtide(
        f"monitor hashtags --source {root}/post_messages --store {tmp_path}/store --checkpoint {tmp_path}/c --once"
    )
    tagtide(f"query stream_hashtag_counts --data {root} --save {tmp_path}/saved")

    monitor_rows = rows(Store(spark, f"{tmp_path}/store").table(HASHTAGS).read())
    assert monitor_rows
    assert_same_rows(
        rows(read_table(spark, f"{tmp_path}/saved", HASHTAGS.schema)), monitor_rows
    )


def test_digest_scores_english_with_default_scorer(spark, tagtide, tmp_path):
    (tmp_path / "lines").mkdir()
    # Synthetic posts for testing.
    texts = ["An awful ride", "Bad seats", "A train", "Nice view"]
    posts = [{"id": text, "date": 0, "content": text} for text in texts]
    (tmp_path / "lines" / "posts").write_text("\n".join(map(json.dumps, posts)))

    tagtide(
        f"digest --source lines:{tmp_path}/lines --store {tmp_path}/store --checkpoint {tmp_path}/c --once"
    )

    assert rows(
        Store(spark, f"{tmp_path}/store").table(SENTIMENTS).read().drop("window_end")
    ) == [(1, 1, 1, 1)]


def test_rejects_unknown_scorer_type(tagtide, tmp_path):
    with pytest.raises(ValueError, match="lexicon:<table>"):
        tagtide(f"score --store {tmp_path} --scorer magic --output {tmp_path}/scored")
