"""Jobs for training, tuning and applying sentiment scorers.

Each trained scorer is published as a new version under ``output``, so a running stream keeps the version
it loaded and a failed run leaves the last successful version in place.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from tagtide.models.classifier import (
    RegularizationParams,
    TrainedScorer,
    fit_vocabulary,
    with_terms,
)
from tagtide.models.labels import filter_invalid_examples, filter_valid_examples
from tagtide.models.lexicon import learn_weights
from tagtide.operators.sentiment import Scorer, score_posts
from tagtide.session import cached, cache_and_fan_out, run_concurrently
from tagtide.sources.folders import VersionedOutput, publish_table
from tagtide.sources.schemas import POSTS
from tagtide.sources.store import LogProvider

DEFAULT_PARAM_GRID = (
    RegularizationParams(0.1, l1_share=0.0),
    RegularizationParams(0.02, l1_share=0.5),
    RegularizationParams(0.005, l1_share=0.7),
)


def load_scorer(spark: SparkSession, location: str) -> TrainedScorer:
    """Load the latest scorer published to ``location`` by a training job."""
    return TrainedScorer.load(f"{VersionedOutput(spark, location).current().uri}/model")


def fit_scorer(labelled_df: DataFrame, output: str) -> None:
    """Fit a scorer on all valid examples and publish it."""
    with VersionedOutput(labelled_df.sparkSession, output).publishing() as version:
        TrainedScorer.fit(filter_valid_examples(labelled_df)).save(
            f"{version.uri}/model"
        )


def train_scorer(
    labelled_df: DataFrame, output: str, hold_out_every: int = 5
) -> DataFrame:
    """Train and publish a scorer, and return the saved model's predictions on a holdout set.

    The invalid rows (``unusable``), the ``predictions`` and their ``accuracy`` are written alongside the model.
    """
    spark = labelled_df.sparkSession
    examples = filter_valid_examples(labelled_df)
    is_holdout = pmod("label_id", lit(hold_out_every)) == 0
    with VersionedOutput(spark, output).publishing() as version:
        filter_invalid_examples(labelled_df).write.parquet(f"{version.uri}/unusable")
        TrainedScorer.fit(examples.filter(~is_holdout)).save(f"{version.uri}/model")
        scored_df = TrainedScorer.load(f"{version.uri}/model").score(
            examples.filter(is_holdout)
        )
        scored_df.selectExpr("label_id", "label", "score as predicted").write.parquet(
            f"{version.uri}/predictions"
        )
        predictions = spark.read.parquet(f"{version.uri}/predictions")
        accuracy = predictions.selectExpr(
            "count(*) as held_out", "avg(int(label = predicted)) as accuracy"
        )
        accuracy.write.json(f"{version.uri}/accuracy")
    return predictions


def tune_scorer(
    labelled_df: DataFrame,
    output: str,
    settings: Sequence[RegularizationParams] = DEFAULT_PARAM_GRID,
    n_folds: int = 3,
) -> DataFrame:
    """Cross-validate ``settings``, refit the best on all valid examples, publish it and return the trials.

    Settings are numbered from 1, and ties go to the lowest number. The ``trials`` are written alongside
    the model, each with its hyperparameter values.
    """
    spark = labelled_df.sparkSession
    examples = filter_valid_examples(labelled_df)
    fold = pmod("label_id", lit(n_folds)).alias("fold")
    with cached(with_terms(examples).select("label", "_buckets", fold)) as terms:
        n_rows = terms.count()
        results_by_fold = run_concurrently(
            spark,
            *[
                partial(_evaluate_fold, terms, fold_id, settings)
                for fold_id in range(n_folds)
            ],
        )
    results = [result for fold_results in results_by_fold for result in fold_results]
    correct_counts = Counter()
    for result in results:
        correct_counts[result["setting"]] += result["n_correct"]
    best_setting_id = max(sorted(correct_counts), key=correct_counts.get)

    trials = spark.createDataFrame(pa.Table.from_pylist(results)).withColumns(
        {
            "train_rows": n_rows - col("test_rows"),
            "chosen": col("setting") == best_setting_id,
        }
    )
    with VersionedOutput(spark, output).publishing() as version:
        trials.coalesce(1).write.json(f"{version.uri}/trials")
        TrainedScorer.fit(examples, settings[best_setting_id - 1]).save(
            f"{version.uri}/model"
        )
    return trials.selectExpr(
        "int(setting)", "int(fold)", "train_rows", "test_rows", "n_correct", "chosen"
    )


def learn_lexicon(labelled_df: DataFrame, lexicon: DataFrame, output: str) -> DataFrame:
    """Publish a ``lexicon`` learned from labels, and return its ``comparison`` with the current one."""
    comparison = publish_table(
        learn_weights(labelled_df, lexicon), f"{output}/comparison"
    )
    learned_lexicon = comparison.filter("learned_weight != 0").selectExpr(
        "word", "learned_weight as weight"
    )
    publish_table(learned_lexicon, f"{output}/lexicon")
    return comparison


def score_stored_posts(store: LogProvider, scorer: Scorer, output: str) -> DataFrame:
    """Publish the longest sentence of each stored post with its sentiment class."""
    scored_df = score_posts(store.log(POSTS).standing(), scorer)
    return publish_table(scored_df.select(*POSTS.key, "sentence", "score"), output)


def _evaluate_fold(
    terms: DataFrame, fold: int, settings: Sequence[RegularizationParams]
) -> list[dict]:
    """Fit each setting on the other folds with a shared vocabulary, and count its correct predictions on ``fold``."""
    is_test = col("fold") == fold
    features = fit_vocabulary(terms.filter(~is_test)).transform(terms).drop("_buckets")

    def run_trial(setting_id: int, params: RegularizationParams) -> dict:
        predictions = (
            params.estimator()
            .fit(features.filter(~is_test))
            .transform(features.filter(is_test))
        )
        counts = predictions.selectExpr(
            "count(*) as test_rows", "count_if(prediction = label) as n_correct"
        )
        return {
            "setting": setting_id,
            "fold": fold,
            **counts.first().asDict(),
            **asdict(params),
        }

    trial_fns = [
        partial(run_trial, setting_id, params)
        for setting_id, params in enumerate(settings, start=1)
    ]
    return cache_and_fan_out(features, *trial_fns)
