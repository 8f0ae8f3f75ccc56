"""Queries for model evaluation, training and inference."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs import training
from tagtide.models.classifier import TrainedScorer
from tagtide.models.labels import confusion_matrix
from tagtide.models.pretrained import load_onnx_scorer
from tagtide.models.topics import hourly_topics
from tagtide.plans.common import (
    load_lexicon_scorer,
    create_temp_store,
    create_available_now_run,
    load_tracked_keywords,
)
from tagtide.session import new_scratch_path
from tagtide.sources.dataset import Dataset, open_dataset
from tagtide.sources.schemas import POSTS
from tagtide.streaming.counts import ARRIVAL_SENTIMENTS, count_arrival_sentiments


def lexicon_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the lexicon scorer against human labels."""
    dataset = open_dataset(spark, data_dir)
    return confusion_matrix(
        dataset.read_texts("labelled_sentences"), load_lexicon_scorer(dataset)
    )


def learn_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word weights from labelled sentences and return them with the current lexicon weights."""
    dataset = open_dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "lexicon")
    return training.learn_lexicon(
        dataset.read_texts("labelled_sentences"), dataset.read("lexicon"), output_path
    )


def train_sentiment_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment scorer and return its predictions on the 20% holdout set."""
    labelled_sentences = open_dataset(spark, data_dir).read_texts("labelled_sentences")
    return training.train_scorer(labelled_sentences, new_scratch_path(spark, "scorer"))


def tune_sentiment_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three hyperparameter settings for the scorer using three-fold cross-validation."""
    labelled_sentences = open_dataset(spark, data_dir).read_texts("labelled_sentences")
    return training.tune_scorer(labelled_sentences, new_scratch_path(spark, "scorer"))


def model_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the longest sentence of each stored post with a trained scorer."""
    dataset = open_dataset(spark, data_dir)
    return training.score_stored_posts(
        dataset, _load_saved_scorer(dataset), new_scratch_path(spark, "scored-posts")
    )


def pretrained_post_sentiment(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Classify the longest sentence of each stored post with a user-supplied ONNX model.

    ``model`` is a directory containing ``model.onnx`` and ``tokenizer.json``. It defaults to ``<data_dir>/model``.
    """
    scorer = load_onnx_scorer(spark, model or f"{data_dir}/model")
    return training.score_stored_posts(
        open_dataset(spark, data_dir), scorer, new_scratch_path(spark, "scored-posts")
    )


def stream_model_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a saved scorer to the post stream and count all five sentiment classes per arrival minute."""
    dataset = open_dataset(spark, data_dir)
    store = create_temp_store(spark)
    count_arrival_sentiments(
        dataset.stream("posts"),
        store,
        _load_saved_scorer(dataset),
        create_available_now_run(spark),
    )
    return store.table(ARRIVAL_SENTIMENTS).read()


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics associated with each tracked keyword and their hourly volume."""
    dataset = open_dataset(spark, data_dir)
    return hourly_topics(
        dataset.log(POSTS).standing(),
        load_tracked_keywords(dataset),
        dataset.read("stop_words"),
    )


def _load_saved_scorer(data: Dataset) -> TrainedScorer:
    model_path = new_scratch_path(data.spark, "scorer")
    training.fit_scorer(data.read_texts("labelled_sentences"), model_path)
    return training.load_scorer(data.spark, model_path)
