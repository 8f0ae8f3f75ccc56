"""Human-labelled sentences for training and evaluating scorers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tagtide.functions.text import trim_whitespace
from tagtide.operators.sentiment import CLASSES, Scorer


def filter_valid_examples(examples: DataFrame) -> DataFrame:
    """Return the rows with a non-blank sentence and a valid class label."""
    return examples.filter(_rejection_reason().isNull())


def filter_invalid_examples(examples: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the rejection ``reason``."""
    return examples.withColumn("reason", _rejection_reason()).filter(
        "reason is not null"
    )


def confusion_matrix(examples: DataFrame, scorer: Scorer) -> DataFrame:
    """Count examples by label and predicted class. The shares on the diagonal are recall and precision."""
    n_classes = len(CLASSES)
    cells = examples.sparkSession.range(
        n_classes * n_classes, numPartitions=1
    ).selectExpr(
        f"int(id div {n_classes}) as label", f"int(id % {n_classes}) as predicted"
    )
    counts = (
        scorer.score(filter_valid_examples(examples))
        .groupBy("label", "score")
        .count()
        .toDF("label", "predicted", "n")
    )
    shares = {
        f"{axis}_share": try_divide("n", F.sum("n").over(Window.partitionBy(axis)))
        for axis in ("label", "predicted")
    }
    return (
        cells.join(counts, ["label", "predicted"], "left")
        .fillna({"n": 0})
        .withColumns(shares)
    )


def _rejection_reason() -> Column:
    has_label = col("label").between(0, len(CLASSES) - 1).eqNullSafe(True)
    has_sentence = (trim_whitespace("sentence") != "").eqNullSafe(True)
    return when(~has_label, "no_valid_label").when(~has_sentence, "blank_sentence")
