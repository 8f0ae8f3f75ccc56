"""Tests for sentiment scoring with a user-supplied ONNX model."""

from pathlib import Path

import pytest

from tagtide.models import pretrained
from tagtide.models.lexicon import LexiconScorer
from tagtide.operators.sentiment import score_posts
from tagtide.plans.catalog import QUERIES
from tagtide.sources.dataset import open_dataset
from tagtide.sources.folders import AppendFolder
from tagtide.sources.schemas import LEXICON, POSTS
from tagtide.sources.store import Store
from tagtide.streaming.counts import ARRIVAL_SENTIMENTS, count_arrival_sentiments
from tagtide.streaming.run import Run
from tests.support import assert_same_rows, utc_time, create_df, rows

# This synthetic test model embeds each of these words as its weight and predicts the class nearest
# their sum. The padding token also has a weight, so an incorrect attention mask affects the result.
TOY_MODEL_PATH = Path(__file__).with_name("toy_model")
WEIGHTS = {
    "awful": -2,
    "hate": -2,
    "bad": -1,
    "sad": -1,
    "good": 1,
    "happy": 1,
    "great": 2,
    "love": 2,
}


def score_sentences(spark, scorer, sentences):
    return [
        score
        for _, score in rows(
            scorer.score(create_df(spark, "sentence string", zip(sentences)))
        )
    ]


def test_query_scores_all_posts_with_given_model(spark, odd_dir):
    scored_df = QUERIES["pretrained_post_sentiment"](
        spark, odd_dir, model=str(TOY_MODEL_PATH)
    )

    reference_scorer = LexiconScorer(create_df(spark, LEXICON, WEIGHTS.items()))
    expected_df = score_posts(
        open_dataset(spark, odd_dir).log(POSTS).standing(), reference_scorer
    )
    assert_same_rows(rows(scored_df), rows(expected_df.select(*scored_df.columns)))


def test_loads_model_from_folder(spark):
    scorer = pretrained.load_onnx_scorer(spark, str(TOY_MODEL_PATH))

    assert score_sentences(spark, scorer, ["GOOD good good", "bad", "?!", None]) == [
        4,
        1,
        2,
        None,
    ]


def test_tokens_beyond_max_tokens_contribute_to_score(spark):
    artifacts = [
        (TOY_MODEL_PATH / name).read_bytes()
        for name in ("model.onnx", "tokenizer.json")
    ]

    assert score_sentences(
        spark,
        pretrained.onnx_scorer(spark, *artifacts, max_tokens=4),
        ["a b c d bad bad bad bad"],
    ) == [0]


def test_model_scores_streaming_input(spark, tmp_path):
    posts = AppendFolder(
        spark, str(tmp_path / "posts"), "written_at timestamp, content string"
    )
    posts.append(
        create_df(
            spark,
            posts.schema,
            [(utc_time("00:00:01"), text) for text in ("Ok. So bad.", "good", None)],
        ),
        "all",
    )
    store = Store(spark, str(tmp_path / "store"))
    run = Run(str(tmp_path / "checkpoint"), interval=None)

    count_arrival_sentiments(
        posts.stream(),
        store,
        pretrained.load_onnx_scorer(spark, str(TOY_MODEL_PATH)),
        run,
    )

    assert rows(store.table(ARRIVAL_SENTIMENTS).read()) == [
        (utc_time("00:01:00"), 2, 0, 1, 0, 1, 0)
    ]


def test_rejects_model_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(pretrained, "MAX_BROADCAST_BYTES", 10)

    with pytest.raises(ValueError, match="too large"):
        pretrained.load_onnx_scorer(spark, str(TOY_MODEL_PATH))
