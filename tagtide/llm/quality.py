"""Document quality scoring from text features and host- and path-level priors.

A classifier fitted on labelled documents predicts the probability that each text is good. These probabilities are
summed by host and by path within a host. Empirical Bayes shrinks each host's rate towards the corpus rate and each
path's rate towards its host's. Shrinkage is stronger for sites with fewer documents and when the variance between
sites is low. The path's leave-one-out rate then replaces the corpus rate as the document's prior.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.llm.arrays import (
    run_start_mask,
    combine_hashes,
    from_lists,
    parent_indices,
    segment_sums,
    to_lists,
)
from tagtide.llm.relations import document_key, join_groups, select_texts, exclude_keys
from tagtide.llm.tasks import Batches, Columns, map_partitions, map_texts
from tagtide.llm.words import ALPHANUMERIC, Words, concat_text_bytes
from tagtide.session import materialize, materialize_with_metrics

# Maps each label column to the value that marks a document as bad.
DEFECTS = {"quality": 0, "toxic": 1}

_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,",
    string.punctuation.translate({46: "", 44: ""}),
    "\n",
]
_CLASS_OF_BYTE = bytes(
    next((1 + i for i, chars in enumerate(_BYTE_CLASSES) if chr(b) in chars), 0)
    for b in range(256)
)
_BUCKET_BITS = 26
# Cue word thresholds: precision in predicting a defect, and log-likelihood ratio against the base rate.
_CUE_PRECISION, _CUE_STRENGTH = 0.8, 10.0
_RIDGE, _NEWTON_STEPS = 1.0, 25
_SUREST = 1e-6
_FIRMEST_PRIOR = 1e6


@dataclass(frozen=True)
class DefectDetector:
    """A logistic regression model for one defect, using text statistics and the number of words in ``cues``."""

    cues: np.ndarray
    weights: np.ndarray

    def chances(
        self, text_stats: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(
            _build_feature_matrix(self.cues, text_stats, buckets, offsets)
            @ self.weights
        )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, int] = DEFECTS,
    max_labelled: int = 20_000,
) -> list[DefectDetector]:
    """Fit a detector for each of the ``defects`` on a pseudorandom sample of at most ``max_labelled`` ids.

    Null labels and null ids are ignored. Each id is labelled by majority vote, with ties counting as no defect, and
    only one text is used per id. A defect is skipped unless the sample has both positive and negative examples.
    """
    votes = [
        (avg((col(name) == bad_value).cast("int")) > 0.5)
        for name, bad_value in defects.items()
    ]
    doc_labels, n_labelled = materialize_with_metrics(
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(array(*votes).alias("flags"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi"),
        count("*"),
    )
    # Prefilter to about twice the sample size, so the sort and limit run on few rows.
    id_hash = xxhash64("doc_id")
    sample = (
        doc_labels.filter(pmod(id_hash, lit(n_labelled + 1)) < 2 * max_labelled)
        .orderBy(id_hash)
        .limit(max_labelled)
    )
    labelled = select_texts(documents).join(broadcast(sample), "doc_id")
    schema = (
        "doc_id long, flags array<boolean>, shape array<double>, buckets array<int>"
    )
    examples = materialize(
        map_texts(labelled, _featurize_labelled_batch, schema)
        .filter("size(buckets) > 0")
        .groupBy("doc_id")
        .agg(F.max(struct("shape", "buckets", "flags")).alias("example"))
        .select("doc_id", "example.*")
    )
    detectors = [
        _fit_detector(examples.withColumn("bad", col("flags")[i]))
        for i in range(len(defects))
    ]
    return [detector for detector in detectors if detector]


def score_quality(
    documents: DataFrame, classifier: list[DefectDetector], host: Column, path: Column
) -> DataFrame:
    """Return each document's ``doc_id``, its probability of being good as ``quality``, and a ``kept`` flag.

    ``text_quality`` is the classifier's probability, and ``host_quality`` and ``path_quality`` are the smoothed
    leave-one-out rates for the document's host and path. A document is kept if its quality is at least 0.5.

    A text that is null or has no words gets quality 0 and does not affect site rates. Other texts are scored in
    full, and are kept if the classifier has no detectors. A null host or path forms its own group. Rows with null
    ids and duplicate rows are counted and returned like any other. Other columns are ignored.
    """
    scored = _with_quality_scores(documents, classifier, host, path)
    return scored.select(
        "key.doc_id", "text_quality", "host_quality", "path_quality", "quality", "kept"
    )


def drop_low_quality(
    documents: DataFrame, classifier: list[DefectDetector], host: Column, path: Column
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with all their columns."""
    rejected = _with_quality_scores(documents, classifier, host, path).filter(
        "not kept"
    )
    key = struct(document_key(), _site_hashes(host, path)[1])
    return exclude_keys(
        documents, key, rejected.select(struct("key", "path").alias("key"))
    )


def parse_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host, without ``www.``, and its top-level directory. Both are null for an invalid URL."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _fit_detector(examples: DataFrame) -> DefectDetector | None:
    examples = examples.filter("bad is not null")
    base_rate = examples.agg(avg(col("bad").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return None
    cues = _select_cue_words(examples, base_rate)
    featurized = map_partitions(
        examples,
        partial(_example_features, cues),
        "doc_id long, bad boolean, x array<double>",
    )
    sample = featurized.toArrow().sort_by("doc_id")
    features = from_lists(sample["x"])[0].reshape(sample.num_rows, -1)
    labels = sample["bad"].to_numpy()

    # Penalising each weight by its feature's variance is equivalent to ridge regression on standardised features.
    penalty = np.diag(_RIDGE * features.var(axis=0) + 1e-2)
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ weights
        )
    return DefectDetector(cues, weights)


def _select_cue_words(examples: DataFrame, base_rate: float) -> np.ndarray:
    """Return the hash buckets of the words that predict a defect.

    A word that only co-occurs with stronger cues is redundant, such as the other words of a heavily duplicated bad
    document. Only the strongest candidate in each bad document is therefore selected.
    """
    occurrences = examples.select("doc_id", "bad", explode("buckets").alias("bucket"))
    precision = avg(col("bad").cast("int"))
    divergence = precision * log(precision / base_rate) + zeroifnull(
        (1 - precision) * log((1 - precision) / (1 - base_rate))
    )
    candidates = materialize(
        occurrences.groupBy("bucket")
        .agg(precision.alias("share"), (count("*") * divergence).alias("strength"))
        .filter(
            (col("share") > max(base_rate, _CUE_PRECISION))
            & (col("strength") >= _CUE_STRENGTH)
        )
    )
    strongest_bucket = F.max(struct("strength", "bucket"))["bucket"].alias("bucket")
    top_cues = (
        occurrences.filter("bad")
        .join(candidates, "bucket")
        .groupBy("doc_id")
        .agg(strongest_bucket)
    )
    return np.unique(top_cues.select("bucket").toArrow()["bucket"].to_numpy())


def _site_hashes(host: Column, path: Column) -> tuple[Column, Column]:
    host_hash = xxhash64(host.cast("string"), host.isNull())
    return host_hash.alias("host"), xxhash64(
        host_hash, path.cast("string"), path.isNull()
    ).alias("path")


def _with_quality_scores(
    documents: DataFrame, classifier: list[DefectDetector], host: Column, path: Column
) -> DataFrame:
    texts = select_texts(documents, document_key(), *_site_hashes(host, path))
    schema = "key struct<doc_id: long, text_hash: long>, host long, path long, text_quality double"
    text_scores = materialize(
        map_texts(texts, partial(_score_text_batch, classifier), schema)
    )
    non_empty = text_scores.filter("text_quality > 0")

    totals = non_empty.groupBy("host", "path").agg(
        count("*").alias("path_n"), F.sum("text_quality").alias("path_good")
    )
    paths, corpus_rate = materialize_with_metrics(
        totals, F.sum("path_good") / F.sum("path_n")
    )
    corpus_rate = lit(corpus_rate or 0.5)
    hosts, host_prior_strength = _estimate_prior_strength(
        paths.groupBy("host").agg(
            count("*").alias("n_paths"),
            F.sum("path_n").alias("host_n"),
            F.sum("path_good").alias("host_good"),
        ),
        "host",
        corpus_rate,
    )
    paths, path_prior_strength = _estimate_prior_strength(
        join_groups(paths, hosts, "host", "n_paths", ["path"]).drop("host"),
        "path",
        (col("host_good") + host_prior_strength * corpus_rate)
        / (col("host_n") + host_prior_strength),
    )

    def leave_one_out_rate(level: str, prior_strength: float, prior: Column) -> Column:
        smoothed_good = (
            col(f"{level}_good") - col("text_quality") + prior_strength * prior
        )
        return smoothed_good / (col(f"{level}_n") - 1 + prior_strength)

    def odds(probability: Column) -> Column:
        return probability / greatest(1 - probability, lit(_SUREST))

    return (
        join_groups(non_empty, paths, "path", "path_n", ["key"])
        .withColumn(
            "host_quality", leave_one_out_rate("host", host_prior_strength, corpus_rate)
        )
        .withColumn(
            "path_quality",
            leave_one_out_rate("path", path_prior_strength, col("host_quality")),
        )
        .withColumn(
            "quality",
            1
            - 1
            / (
                1
                + odds(col("text_quality"))
                * odds(col("path_quality"))
                / odds(corpus_rate)
            ),
        )
        .unionByName(
            text_scores.filter("text_quality = 0").withColumn("quality", lit(0.0)),
            allowMissingColumns=True,
        )
        .withColumn("kept", col("quality") >= 0.5)
    )


def _estimate_prior_strength(
    sites: DataFrame, level: str, prior: Column
) -> tuple[DataFrame, float]:
    """Materialize ``sites`` and estimate the pseudo-count of their beta prior by the method of moments.

    The estimate is derived from the intraclass correlation between documents from the same site.
    """
    n = col(f"{level}_n")
    n_good = col(f"{level}_good")
    sum_squares = n_good * (1 - prior) ** 2 + (n - n_good) * prior**2
    sites, covariance_sum, variance_sum = materialize_with_metrics(
        sites,
        F.sum(when(n > 1, ((n_good - n * prior) ** 2 - sum_squares) / n)),
        F.sum((n - 1) * prior * (1 - prior)),
    )
    correlation = (covariance_sum or 0) / variance_sum if variance_sum else 0
    return sites, 1 / min(max(correlation, 1 / _FIRMEST_PRIOR), 0.5) - 1


def _extract_text_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of statistics per text, the hash buckets of its distinct words, and the bucket offsets."""
    data, byte_offsets = concat_text_bytes(texts)
    classes = np.frombuffer(data.translate(_CLASS_OF_BYTE), np.uint8)
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    doc_indices = parent_indices(words.bounds)
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)

    def distinct_buckets(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(
            doc_indices << _BUCKET_BITS | (values >> 64 - _BUCKET_BITS).view(np.int64)
        )
        keys = keys.compress(run_start_mask(keys))
        return keys & 2**_BUCKET_BITS - 1, np.searchsorted(
            keys >> _BUCKET_BITS, np.arange(len(words.bounds))
        )

    previous_hashes = np.roll(hashes, 1) * ~run_start_mask(doc_indices)
    buckets, bucket_offsets = distinct_buckets(hashes)
    byte_counts = [
        segment_sums(classes == 1 + i, byte_offsets, np.int32)
        for i in range(len(_BYTE_CLASSES))
    ]
    word_counts = [
        segment_sums(lengths <= 3, words.bounds),
        segment_sums(lengths > 20, words.bounds),
        segment_sums(hashes == previous_hashes, words.bounds),
        words.counts - np.diff(bucket_offsets),
        words.counts
        - np.diff(distinct_buckets(combine_hashes(previous_hashes, hashes))[1]),
    ]
    ratios = np.vstack(
        [
            np.divide(byte_counts, np.maximum(np.diff(byte_offsets), 1)),
            np.divide(word_counts, n_words),
        ]
    )
    log_sizes = np.log1p([n_words, segment_sums(lengths, words.bounds) / n_words])
    return np.vstack([ratios, log_sizes]).T, buckets, bucket_offsets


def _build_feature_matrix(
    cues: np.ndarray, text_stats: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    n_cues = segment_sums(np.isin(buckets, cues), offsets)
    return np.column_stack(
        [np.ones(len(text_stats)), text_stats, n_cues > 0, np.log1p(n_cues)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _featurize_labelled_batch(batch: pa.RecordBatch) -> Columns:
    text_stats, buckets, offsets = _extract_text_features(batch["text"])
    return (
        batch["doc_id"],
        batch["flags"],
        text_stats.tolist(),
        to_lists(buckets, offsets),
    )


def _example_features(cues: np.ndarray, batches: Batches):
    for batch in batches:
        text_stats = from_lists(batch["shape"])[0].reshape(batch.num_rows, -1)
        yield batch["doc_id"], batch["bad"], _build_feature_matrix(
            cues, text_stats, *from_lists(batch["buckets"])
        ).tolist()


def _score_text_batch(
    classifier: list[DefectDetector], batch: pa.RecordBatch
) -> Columns:
    text_stats, buckets, offsets = _extract_text_features(batch["text"])
    p_good = np.ones(batch.num_rows)
    for detector in classifier:
        p_good *= 1 - detector.chances(text_stats, buckets, offsets)
    return (
        batch["key"],
        batch["host"],
        batch["path"],
        np.clip(p_good, _SUREST, 1 - _SUREST) * (np.diff(offsets) > 0),
    )
