"""Corpus preparation pipeline: quality filtering, deduplication, decontamination, source mixing and tokenisation.

Each stage consumes the previous stage's output, and all but the last preserve the document schema. Each operator
defines its own handling of nulls, empty and long texts, ties, duplicate rows, empty tables and extra columns; the
stage docstrings below describe the resulting behaviour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tagtide.llm import decontamination, mixing, near_duplicates, quality
from tagtide.llm.queries import SOURCE_WEIGHTS, table, tokenised
from tagtide.llm.relations import write_and_reload


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents using a classifier trained on ``labels``, plus any with null text or no words."""
    classifier = quality.fit_classifier(docs, table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, classifier, col("source"), col("lang"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping one row with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in ``benchmark`` 13-grams. Documents with no words are kept."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight.

    A document appears at most three times. Documents with no words are dropped.
    """
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS).texts()
    # Recompute n_chars, since a text can be truncated at a block boundary.
    return mixed.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in mixed.dtypes
            if name == "n_chars"
        }
    )


def tokenise(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards; return each row's position and checksum as read back."""
    return tokenised(docs, folder)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("token_shards", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared folder.

    Token shards are written to ``output``, which must be a new folder, or to the shared folder by default.
    """
    docs = table(spark, sf_dir, "documents")
    *document_stages, (_, final_stage) = STAGES
    for _, stage in document_stages:
        docs = write_and_reload(stage(spark, docs, sf_dir))
    return write_and_reload(final_stage(spark, docs, sf_dir, output))
