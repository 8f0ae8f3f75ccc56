"""Tests for trained and pretrained sentiment scorers and for topic modelling."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtide.jobs import training
from tagtide.models import classifier
from tagtide.models.classifier import TrainedScorer
from tagtide.models.labels import filter_invalid_examples, filter_valid_examples
from tagtide.models.lexicon import LexiconScorer
from tagtide.models.pretrained import PretrainedScorer
from tagtide.models.topics import hourly_topics
from tagtide.operators import sentiment
from tagtide.operators.wordlists import Keywords
from tagtide.plans.catalog import QUERIES
from tagtide.plans.sentiment_sql import KEYWORD_SENTIMENT_HOURLY
from tagtide.sources.dataset import open_dataset
from tagtide.sources.folders import VersionedOutput, read_table
from tagtide.sources.schemas import (
    LABELLED_SENTENCES,
    LEXICON,
    STOP_WORDS,
    TRACK_KEYWORDS,
)
from tagtide.sources.store import Store
from tagtide.streaming import counts
from tagtide.streaming.run import Run
from tests.support import assert_same_rows, utc_time, create_df, rows, fetch_sql_rows


@pytest.fixture(scope="module")
def data(spark, medium_dir):
    return open_dataset(spark, medium_dir)


@pytest.fixture(scope="module")
def commonest_share(data) -> float:
    label_counts = Counter(
        rows(filter_valid_examples(data.read("labelled_sentences")).select("label"))
    )
    return max(label_counts.values()) / label_counts.total()


@pytest.fixture(scope="module")
def trained(data, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("scorer"))
    return model_path, rows(
        training.train_scorer(data.read("labelled_sentences"), model_path)
    )


def score_sentences(spark, scorer, sentences: list) -> list:
    return [
        score
        for _, score in rows(
            scorer.score(create_df(spark, "sentence string", zip(sentences)))
        )
    ]


def test_holdout_accuracy_exceeds_majority_baseline_and_is_saved(
    spark, data, trained, commonest_share
):
    model_path, predictions = trained
    accuracy = np.mean([label == predicted for _, label, predicted in predictions])
    version_uri = VersionedOutput(spark, model_path).current().uri

    holdout_df = filter_valid_examples(data.read("labelled_sentences")).filter(
        "label_id % 5 = 0"
    )
    assert_same_rows(
        [row[:2] for row in predictions], rows(holdout_df.select("label_id", "label"))
    )
    assert accuracy > commonest_share + 0.3
    assert spark.read.json(f"{version_uri}/accuracy").first().accuracy == pytest.approx(
        accuracy
    )


def test_saved_scorer_ignores_case_and_handles_unknown_words(spark, trained):
    scorer = training.load_scorer(spark, trained[0])

    (
        uppercase_score,
        lowercase_score,
        unknown_word_score,
        punctuation_score,
        null_score,
    ) = score_sentences(spark, scorer, ["SO BAD", "so bad", "qqq", "?!", None])

    assert (
        uppercase_score == lowercase_score == 1
        and unknown_word_score == punctuation_score == 2
        and null_score is None
    )


def test_saved_scorer_mostly_agrees_with_lexicon_polarity(
    spark, data, trained, tmp_path
):
    scored_df = training.score_stored_posts(
        data, training.load_scorer(spark, trained[0]), str(tmp_path)
    )

    weighted_df = LexiconScorer(data.read("lexicon")).weigh(
        scored_df.withColumnRenamed("score", "learned")
    )
    agreement_df = weighted_df.filter("weight_sum != 0").selectExpr(
        "avg(int(sign(learned - 2) = sign(weight_sum)))"
    )
    assert agreement_df.first()[0] > 0.6
    assert scored_df.filter("isnull(sentence) != isnull(score)").isEmpty()


def test_saved_scorer_streaming_counts_match_batch_counts(
    spark, data, trained, tmp_path
):
    scorer = training.load_scorer(spark, trained[0])
    store = Store(spark, str(tmp_path / "store"))

    counts.count_arrival_sentiments(
        data.stream("posts"), store, scorer, Run(str(tmp_path / "checkpoint"), None)
    )

    scored_df = sentiment.score_posts(data.read("posts"), scorer).filter(
        "sentence is not null"
    )
    expected_df = sentiment.count_per_window(scored_df, "written_at", top_class="keep")
    assert_same_rows(
        rows(store.table(counts.ARRIVAL_SENTIMENTS).read()),
        rows(expected_df.select("window_end", "n_posts", *sentiment.CLASSES)),
    )


def test_tuning_selects_most_accurate_hyperparameters(
    spark, data, commonest_share, tmp_path
):
    labelled_df = data.read("labelled_sentences")
    fold_sizes = dict(
        rows(filter_valid_examples(labelled_df).groupBy(col("label_id") % 3).count())
    )
    n_rows = sum(fold_sizes.values())

    trials = training.tune_scorer(labelled_df, str(tmp_path)).collect()

    assert_same_rows(
        [trial[:4] for trial in trials],
        [
            (setting, fold, n_rows - size, size)
            for setting in (1, 2, 3)
            for fold, size in fold_sizes.items()
        ],
    )
    correct_by_setting = Counter()
    for trial in trials:
        correct_by_setting[trial.setting] += trial.n_correct
    ((best_setting, best_n_correct),) = correct_by_setting.most_common(1)
    assert {trial.setting for trial in trials if trial.chosen} == {best_setting}
    assert best_n_correct / n_rows > commonest_share + 0.3
    assert score_sentences(
        spark, training.load_scorer(spark, str(tmp_path)), ["bad"]
    ) == [1]


def test_training_queries_exceed_majority_baseline(spark, medium_dir, commonest_share):
    predictions_df = QUERIES["train_sentiment_scorer"](spark, medium_dir)
    trials_df = QUERIES["tune_sentiment_scorer"](spark, medium_dir)

    assert (
        predictions_df.selectExpr("avg(int(label = predicted))").first()[0]
        > commonest_share + 0.3
    )
    assert (
        trials_df.filter("chosen")
        .selectExpr("sum(n_correct) / sum(test_rows)")
        .first()[0]
        > commonest_share + 0.3
    )


def test_scoring_queries_produce_plausible_class_distribution(spark, medium_dir):
    batch_counts_df = QUERIES["model_post_sentiment"](spark, medium_dir).agg(
        *sentiment.class_counts("keep")
    )
    stream_counts_df = QUERIES["stream_model_sentiment_counts"](spark, medium_dir).agg(
        *map(F.sum, sentiment.CLASSES)
    )

    for class_counts in (batch_counts_df.first(), stream_counts_df.first()):
        assert all(
            0.01 <= n_posts / sum(class_counts) <= 0.6 for n_posts in class_counts
        )


def test_rare_word_gets_a_feature_when_vocabulary_exceeds_bucket_count(
    spark, monkeypatch
):
    monkeypatch.setattr(classifier, "N_BUCKETS", 4)
    terms_df = classifier.with_terms(
        create_df(spark, "sentence string", [("a b c d e f g h",)] * 3 + [("rarity",)])
    )

    features = (
        classifier.fit_vocabulary(terms_df)
        .transform(terms_df)
        .filter("sentence = 'rarity'")
        .first()
        .features
    )

    assert features.size <= 4 and features.numNonzeros() == 1


def test_learns_negation_from_small_dataset_with_missing_classes(spark):
    examples = {"good": 3, "not so good": 1, "bad": 1, "not bad": 3}

    scorer = TrainedScorer.fit(
        create_df(spark, "sentence string, label int", list(examples.items()) * 3)
    )

    assert score_sentences(spark, scorer, list(examples)) == list(examples.values())


def test_invalid_examples_get_rejection_reasons_and_fail_training(spark, tmp_path):
    labelled_df = create_df(
        spark,
        LABELLED_SENTENCES,
        [(1, "a", None), (2, "a", 5), (3, " \n", 2), (4, None, 2)],
    )

    assert [reason for *_, reason in rows(filter_invalid_examples(labelled_df))] == [
        "no_valid_label"
    ] * 2 + ["blank_sentence"] * 2
    with pytest.raises(ValueError, match="no usable"):
        training.fit_scorer(labelled_df, str(tmp_path))


def test_learned_lexicon_scores_sentences(spark, data, tmp_path):
    training.learn_lexicon(
        data.read("labelled_sentences"), data.read("lexicon"), str(tmp_path)
    )

    scorer = LexiconScorer(read_table(spark, str(tmp_path / "lexicon"), LEXICON))

    assert score_sentences(spark, scorer, ["bad", "the", "good"]) == [1, 2, 3]


def test_custom_pretrained_model_scores_longest_sentence(spark):
    scorer = PretrainedScorer(
        lambda: np.vectorize(lambda sentence: sentence.count("!")), batch_size=2
    )
    posts_df = create_df(
        spark,
        "content string",
        [("No! The longest one!!! Yes!!",), ("calm",), (" ",), (None,)],
    )

    assert rows(sentiment.score_posts(posts_df, scorer).select("score")) == [
        (3,),
        (0,),
        (None,),
        (None,),
    ]


def test_topic_counts_sum_to_hourly_keyword_counts(spark, odd_dir, odd_db):
    topics_df = QUERIES["post_topics"](spark, odd_dir)

    expected = fetch_sql_rows(
        odd_db, f"select keyword, hour_start, n_posts from ({KEYWORD_SENTIMENT_HOURLY})"
    )
    assert_same_rows(
        rows(topics_df.groupBy("keyword", "hour_start").sum("n_posts")), expected
    )


def test_recovers_synthetic_topics_and_counts_every_matching_post(spark):
    rng = random.Random(1)
    words_by_hour = {
        utc_time("01:00:00"): "fare price ticket refund".split(),
        utc_time("02:00:00"): "storm flood snow wind".split(),
    }
    records = [
        (hour, f"the rail {' '.join(rng.sample(words, 3))}")
        for hour, words in [*words_by_hour.items()] * 150
    ]
    records += [
        (utc_time("03:00:00"), "#rail"),
        (utc_time("03:00:00"), "storm elsewhere"),
        (utc_time("03:00:00"), None),
    ]
    keywords = Keywords(create_df(spark, TRACK_KEYWORDS, [("Rail",)]))
    stop_words_df = create_df(spark, STOP_WORDS, [("the",)])

    posts_df = create_df(spark, "posted_at timestamp, content string", records)
    topics_df = hourly_topics(posts_df, keywords, stop_words_df, n_topics=2, n_terms=4)

    actual_topics = defaultdict(list)
    for hour, terms, n_posts, n_untagged in rows(
        topics_df.select("hour_start", "top_terms", "n_posts", "n_untagged")
    ):
        actual_topics[hour].append((set(terms.split()), n_posts, n_untagged))
    expected_topics = {
        hour: [(set(words), 150, 150)] for hour, words in words_by_hour.items()
    }
    assert actual_topics == {**expected_topics, utc_time("03:00:00"): [(set(), 1, 0)]}


def test_rare_word_posts_get_a_topic_when_vocabulary_exceeds_bucket_count(spark):
    records = [(utc_time("01:00:00"), f"rail word{n // 3}") for n in range(300)]
    posts_df = create_df(spark, "posted_at timestamp, content string", records)
    keywords = Keywords(create_df(spark, TRACK_KEYWORDS, [("rail",)]))
    stop_words_df = create_df(spark, STOP_WORDS, [])

    topics_df = hourly_topics(
        posts_df, keywords, stop_words_df, n_topics=2, n_buckets=8
    )

    assert rows(topics_df.filter("topic > 0").agg(F.sum("n_posts"))) == [(300,)]
