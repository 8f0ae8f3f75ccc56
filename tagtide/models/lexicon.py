"""The default lexicon-based sentiment scorer, and learning word weights from labelled examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from tagtide.functions.columns import once
from tagtide.functions.text import words
from tagtide.models.labels import filter_valid_examples
from tagtide.operators.wordlists import INLINE_LIMIT, WordList

NEUTRAL = 2

# Common English sentiment words keyed by weight, used when no other lexicon is provided.
ENGLISH_SENTIMENT_WORDS = {
    -2: """abysmal appalling atrocious awful despise disaster disgrace disgraceful disgusting dreadful furious hate
        hated hateful horrible horrific nightmare outrageous pathetic terrible vile worst worthless""",
    -1: """afraid angry annoyed annoying bad boring broken confusing disappointed disappointing dislike fail failed
        failure frustrated frustrating hurt mess nasty painful poor problem rude sad scared sick stupid ugly unfair
        unhappy upset useless waste worried worse wrong""",
    1: """better calm cheerful comfortable cool enjoy enjoyed fair fine friendly fun glad good grateful happy helpful
        hopeful improved interesting liked nice pleasant pleased proud recommend reliable safe success thank thanks
        useful welcome win""",
    2: """adore amazing awesome beautiful best brilliant delighted delightful excellent fabulous fantastic great
        incredible love loved lovely outstanding perfect superb thrilled wonderful""",
}


class LexiconScorer:
    """Scores a sentence by summing its word weights, clamped to within two classes of neutral.

    Words missing from the lexicon have zero weight, and negation is not handled.
    """

    def __init__(self, lexicon: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._weights = WordList(
            lexicon.selectExpr("word", "bigint(weight) as value"), inline_limit
        )

    def weigh(self, df: DataFrame) -> DataFrame:
        """Add the ``weight_sum`` of the ``sentence`` column and the ``score`` derived from it."""
        total = aggregate(
            "_weights", lit(0).cast("bigint"), lambda acc, weight: acc + weight
        )
        score = f"if(weight_sum is null, null, int(least(greatest(weight_sum, -2), 2)) + {NEUTRAL})"
        weighted = self._weights.attach(df, "sentence", "_weights")
        return weighted.select(*df.columns, once(weight_sum=total)).withColumn(
            "score", expr(score)
        )

    def score(self, df: DataFrame) -> DataFrame:
        return self.weigh(df).drop("weight_sum")


def default_lexicon(spark: SparkSession) -> DataFrame:
    """Return :data:`ENGLISH_SENTIMENT_WORDS` as a DataFrame with ``word`` and ``weight`` columns."""
    words_by_weight = map_from_arrays(
        lit(list(ENGLISH_SENTIMENT_WORDS)), lit(list(ENGLISH_SENTIMENT_WORDS.values()))
    )
    return spark.tvf.explode(words_by_weight).select(
        explode(words("value")).alias("word"), col("key").alias("weight")
    )


def learn_weights(
    examples: DataFrame, lexicon: DataFrame, min_sentences: int = 10
) -> DataFrame:
    """Learn each frequent word's weight from the mean label of its sentences, and join its ``lexicon`` weight."""
    return (
        filter_valid_examples(examples)
        .select(explode(array_distinct(words("sentence"))).alias("word"), "label")
        .groupBy("word")
        .agg(count("*").alias("n_sentences"), avg("label").alias("mean_label"))
        .filter(col("n_sentences") >= min_sentences)
        .withColumn("learned_weight", F.round(col("mean_label") - NEUTRAL).cast("int"))
        .join(lexicon.selectExpr("word", "weight as current_weight"), "word", "left")
    )
