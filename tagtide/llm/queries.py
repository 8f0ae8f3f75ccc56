"""Queries that run each operator on a directory of ``<table>.parquet`` files and return a compact report."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tagtide.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    repeats,
    secrets,
    warc,
)
from tagtide.llm.token_shards import write_token_shards
from tagtide.session import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
EOS_TOKEN_ID = 0


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is neither low quality nor toxic, using source as host and language as path."""
    documents = table(spark, data_dir, "documents")
    classifier = quality.fit_classifier(documents, table(spark, data_dir, "labels"))
    return quality.score_quality(documents, classifier, col("source"), col("lang"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents that share 85% of their three-word shingles."""
    similarity = near_duplicates.SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.near_duplicates(
        table(spark, data_dir, "documents"), similarity
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, and report each one's location and checksum as read from the files."""
    return tokenised(table(spark, data_dir, "documents"))


def tokenised(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token shards, by default to the shared scratch directory, and list the documents read back from them."""
    output_dir = output_dir or new_scratch_path(documents.sparkSession, "tokens")
    return write_token_shards(
        documents, output_dir, vocabulary_file("byte_bpe_50k.json"), EOS_TOKEN_ID
    ).documents(with_ids=False)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-likelihood under a model trained on about 6/7 of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(table(spark, data_dir, "documents"), held_out)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the known-pattern matches."""
    findings = secrets.find_secrets(
        table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken")
    )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return findings.select(
        "doc_id",
        *[count_spans(pattern.kind) for pattern in secrets.KNOWN_PATTERNS],
        sha2(
            format_spans(
                F.filter("spans", lambda span: span.kind != secrets.RANDOM_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(secrets.RANDOM_KIND),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    return mixing.mix_sources(
        table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).report()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 35 or more words, and report each document's removed word count and a digest of the rest."""
    deduplicated = repeats.remove_repeats(
        table(spark, data_dir, "documents"), window=35
    )
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items they match."""
    contamination = decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC archives, and report each page's record as read from the files."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_archives(table(spark, data_dir, "pages"), output_dir)
    pages = warc.read_archives(spark, output_dir, payloads=False)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
