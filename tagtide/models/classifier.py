"""A sentiment scorer trained with MLlib logistic regression on bag-of-words features."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    isnotnull,
    least,
    lit,
    transform,
    when,
)

from tagtide.functions.text import hash_terms, words
from tagtide.session import cached

# Words up to NEGATION_REACH positions after a negation become separate features, so "not good" differs from "good".
NEGATIONS = ("not", "never", "hardly", "cannot")
NEGATION_REACH = 4

# Feature hashing bounds the model size without dropping any terms.
N_BUCKETS = 2**20


@dataclass(frozen=True)
class RegularizationParams:
    """Elastic net hyperparameters: regularization strength, L1 ratio and maximum iterations."""

    penalty: float = 0.005
    l1_share: float = 0.7
    iterations: int = 15

    def estimator(self) -> LogisticRegression:
        return LogisticRegression(
            family="multinomial",
            regParam=self.penalty,
            elasticNetParam=self.l1_share,
            maxIter=self.iterations,
        )


class TrainedScorer:
    """Scores batch and streaming DataFrames in the JVM. Sentences with no known words get the most likely class."""

    def __init__(self, model: PipelineModel):
        self.model = model

    @classmethod
    def fit(
        cls, examples: DataFrame, setting: RegularizationParams = RegularizationParams()
    ) -> "TrainedScorer":
        """Train a classifier that predicts ``label`` from ``sentence``."""
        with cached(with_terms(examples).select("label", "_buckets")) as terms:
            vectorizer = fit_vocabulary(terms)
            classifier = setting.estimator().fit(vectorizer.transform(terms))
        # Disable these output columns to skip computing class probabilities at inference time.
        return cls(
            PipelineModel(
                [vectorizer, classifier.setRawPredictionCol("").setProbabilityCol("")]
            )
        )

    @classmethod
    def load(cls, path: str) -> "TrainedScorer":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.model.save(path)

    def score(self, df: DataFrame) -> DataFrame:
        score = when(isnotnull("sentence"), col("prediction").cast("int"))
        return self.model.transform(with_terms(df)).select(
            *df.columns, score.alias("score")
        )


def with_terms(df: DataFrame) -> DataFrame:
    """Add ``_buckets``, the hash bucket of each lowercased word in ``sentence``. Negated words hash separately."""
    negations = lit(list(NEGATIONS))

    def mark_negation(word: Column, index: Column) -> Column:
        window_size = least(index, lit(NEGATION_REACH))
        is_negated = arrays_overlap(
            F.slice("_words", index - window_size + 1, window_size), negations
        )
        return when(is_negated, concat(lit("not "), word)).otherwise(word)

    tokenized = df.withColumn("_words", coalesce(words("sentence"), array()))
    terms = when(
        arrays_overlap("_words", negations), transform("_words", mark_negation)
    ).otherwise(col("_words"))
    return tokenized.select(*df.columns, hash_terms(terms, N_BUCKETS).alias("_buckets"))


def fit_vocabulary(terms: DataFrame) -> CountVectorizerModel:
    """Fit a vocabulary of the observed buckets from :func:`with_terms`, so that training skips empty buckets."""
    if terms.isEmpty():
        raise ValueError("There are no usable labelled sentences to learn from")
    return CountVectorizer(
        inputCol="_buckets", outputCol="features", vocabSize=N_BUCKETS
    ).fit(terms)
