"""Score full documents with a recurrent language model trained on the same corpus.

The most frequent words each get a dedicated network unit. All other words are hashed by suffix into shared units
and split the unit's probability in proportion to their counts. This keeps the network size fixed, while the
vocabulary covers the full corpus and stays in a DataFrame. Each shared unit reserves mass for unseen words.

Training runs for one epoch, split into rounds. In each round, parallel tasks start from the same weights and
train on their own partition of the documents, then Spark averages the resulting weights.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.llm.arrays import slices_by_size, mix64, segment_sums, to_lists
from tagtide.llm.gru import END, Network
from tagtide.llm.relations import write_and_reload, select_texts
from tagtide.llm.tasks import Batches, Columns, map_partitions, map_texts
from tagtide.llm.words import Words, split_bytes, concat_text_bytes
from tagtide.session import shuffle_partitions, repartition_if_small

# Broadcast the counts for this many of the most frequent short words (at most 12 MB). The rest use a join.
BROADCAST_WORDS, _BROADCAST_WORD_BYTES = 2**18, 32

# Words are never empty, so this is a safe end-of-sequence (EOS) sentinel in the word counts.
_EOS_WORD = b""
_UNIT_DTYPE = np.dtype("<u2")
_SUFFIX_BYTES = 3
_BATCH_BYTES = 7 * 2**20
_HELD_OUT_ROUND = -1
_ENCODED_SCHEMA = """doc_id long, draw long, round int, n_tokens long, n_known long, log_counts double,
    log_smoothed_counts double, units binary, other_words array<binary>"""


def score_documents(
    documents: DataFrame,
    held_out: Column,
    network: Network = Network(),
    n_rounds: int = 3,
    tokens_per_trainer: int = 2**20,
    learning_rate: float = 0.02,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an EOS token appended. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training tokens)
    and two log10 probabilities: ``base_score`` from add-one smoothed unigram counts and ``score`` from the model.
    Each round uses one trainer per ``tokens_per_trainer`` tokens, capped at the session's shuffle partition count.

    Null or empty text contains only EOS. The hidden state carries across the full text, regardless of length. Rows
    with null ids and duplicate rows are each counted and returned. With no training data, every token is unknown,
    the base score is 0 and all units are equally likely. Empty input gives empty output. Other columns are ignored.
    """
    texts = select_texts(documents, coalesce(held_out, lit(False)).alias("held_out"))
    word_counts = map_texts(
        texts.filter("not held_out").select("text"),
        _word_counts,
        "word binary, n long",
        _BATCH_BYTES,
    )
    vocabulary = write_and_reload(
        word_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    n_train, n_distinct, n_singletons = vocabulary.selectExpr(
        "coalesce(sum(n), 0)", "count(*)", "count_if(n = 1)"
    ).first()

    sc = documents.sparkSession.sparkContext
    top_words = sc.broadcast(
        _most_frequent_words(vocabulary, max(broadcast_words, network.n_units))
    )
    with_rounds = texts.withColumn("draw", xxhash64("doc_id", "text")).withColumn(
        "round",
        when(col("held_out"), _HELD_OUT_ROUND)
        .otherwise(pmod("draw", lit(n_rounds)))
        .cast("int"),
    )
    encoded = map_texts(
        with_rounds, partial(_encode, top_words, network), _ENCODED_SCHEMA, _BATCH_BYTES
    )
    encoded = write_and_reload(
        encoded.withColumn("row_id", monotonically_increasing_id()), "round"
    )

    # Good-Turing estimate: unseen words have about the same total probability as words seen once.
    unseen_mass = 1 + n_singletons / (network.n_units - _n_dedicated_units(network))
    unit_counts = _unit_counts(encoded, network, n_rounds)
    masses = unit_counts.sum(axis=0).astype(np.float64)
    masses[
        (np.arange(network.n_units) >= _n_dedicated_units(network)) | (masses == 0)
    ] += unseen_mass

    weights = network.initial(masses)
    for round_id, n_tokens in enumerate(unit_counts.sum(axis=1).tolist()):
        if n_tokens:
            n_trainers = min(
                math.ceil(n_tokens / tokens_per_trainer), shuffle_partitions(encoded)
            )
            train_fn = partial(
                _train,
                network,
                weights,
                math.ceil(n_tokens / n_trainers),
                learning_rate / (1 + round_id),
            )
            weights = _train_and_average(
                train_fn, encoded.filter(col("round") == round_id), n_trainers
            )

    scored = map_partitions(
        repartition_if_small(encoded.drop("draw", "other_words")),
        partial(_score, network, weights, np.log10(masses)),
        "row_id long, doc_id long, round int, n_tokens long, n_known long, log_smoothed_counts double, score double",
    )
    joined = scored.join(
        _non_broadcast_word_sums(encoded, vocabulary), "row_id", "left"
    )
    n_known = col("n_known") + zeroifnull("more.n_known")
    log_smoothed_counts = col("log_smoothed_counts") + zeroifnull(
        "more.log_smoothed_counts"
    )
    log_unseen_counts = (col("n_tokens") - n_known) * math.log10(unseen_mass)
    return joined.select(
        "doc_id",
        (col("round") == _HELD_OUT_ROUND).alias("held_out"),
        "n_tokens",
        n_known.alias("n_known"),
        lit(n_train).cast("long").alias("train_tokens"),
        (
            log_smoothed_counts - col("n_tokens") * math.log10(n_train + n_distinct + 1)
        ).alias("base_score"),
        (col("score") + zeroifnull("more.log_counts") + log_unseen_counts).alias(
            "score"
        ),
    )


def _n_dedicated_units(network: Network) -> int:
    return network.n_units // 2


def _most_frequent_words(vocabulary: DataFrame, n_words: int) -> pa.Table:
    """Return EOS first, so it maps to its reserved unit, then up to ``n_words`` of the most frequent short words.

    The count cutoff is computed first because a plain top-k query would collect ``n_words`` rows from every task.
    """
    short_words = vocabulary.filter(length("word") <= _BROADCAST_WORD_BYTES)
    histogram = (
        short_words.groupBy("n").count().orderBy(desc("n")).limit(n_words + 1).toArrow()
    )
    cutoff = (
        histogram["n"]
        .to_numpy()[np.cumsum(histogram["count"]) > n_words]
        .max(initial=0)
    )
    top_words = (
        short_words.withColumn("is_end", col("word") == _EOS_WORD)
        .filter(f"is_end or n > {cutoff}")
        .toArrow()
    )
    return top_words.sort_by(
        [("is_end", "descending"), ("n", "descending"), ("word", "ascending")]
    )


def _unit_counts(encoded: DataFrame, network: Network, n_rounds: int) -> np.ndarray:
    """Count the occurrences of each unit in each training round."""
    training = encoded.filter(col("round") != _HELD_OUT_ROUND).select("round", "units")
    partial_counts = map_partitions(
        training, partial(_count_units, network), "round int, unit int, n long"
    )
    counts = np.zeros((n_rounds, network.n_units), np.int64)
    for round_id, unit, n in partial_counts.groupBy("round", "unit").sum("n").collect():
        counts[round_id, unit] = n
    return counts


def _train_and_average(
    train_fn: Callable, documents: DataFrame, n_trainers: int
) -> np.ndarray:
    """Train on random partitions of the documents, each in random order, and average the resulting weights."""
    trainer_id = pmod(xxhash64("draw"), lit(n_trainers)).cast("int")
    shuffled = (
        documents.select("draw", "units")
        .repartitionById(n_trainers, trainer_id)
        .sortWithinPartitions("draw")
    )
    means = (
        map_partitions(shuffled, train_fn, "place int, weight float")
        .groupBy("place")
        .agg(avg("weight").alias("mean"))
    )
    return means.toArrow().sort_by("place")["mean"].to_numpy().astype(np.float32)


def _non_broadcast_word_sums(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Aggregate count statistics per document for in-vocabulary words that were not broadcast."""
    matched = encoded.select("row_id", explode("other_words").alias("word")).join(
        vocabulary, "word"
    )
    return matched.groupBy("row_id").agg(
        expr(
            "struct(count(*) n_known, sum(log10(n)) log_counts, sum(log10(n + 1)) log_smoothed_counts) as more"
        )
    )


def _word_counts(batch: pa.RecordBatch) -> Columns:
    words, counts = pc.value_counts(
        Words.of(batch["text"], lower=True).strings()
    ).flatten()
    return pa.concat_arrays([words, pa.array([_EOS_WORD], words.type)]), np.append(
        counts, batch.num_rows
    )


def _encode(commonest: Broadcast, network: Network, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"], lower=True)
    counts = np.append(commonest.value["n"], 0)
    strings = words.strings()
    word_ids = (
        pc.index_in(strings, commonest.value["word"].cast(strings.type))
        .fill_null(-1)
        .to_numpy()
    )

    suffixes = np.zeros(len(word_ids), np.uint32)
    for offset in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8
            | np.frombuffer(words.data, np.uint8)[
                np.maximum(words.ends - offset, words.starts)
            ]
        )
    n_dedicated = _n_dedicated_units(network)
    shared_units = (
        n_dedicated + mix64(suffixes) % (network.n_units - n_dedicated)
    ).astype(_UNIT_DTYPE)
    units = np.insert(
        np.where(
            (word_ids >= 0) & (word_ids < n_dedicated),
            word_ids.astype(_UNIT_DTYPE),
            shared_units,
        ),
        words.bounds[1:],
        END,
    )

    def sum_with_eos(word_values: np.ndarray) -> np.ndarray:
        return (
            segment_sums(word_values[word_ids], words.bounds, word_values.dtype)
            + word_values[END]
        )

    non_broadcast_idx = np.flatnonzero(word_ids < 0)
    return (
        *batch.select(["doc_id", "draw", "round"]).columns,
        words.counts + 1,
        sum_with_eos(np.sign(counts)),
        sum_with_eos(np.log10(np.maximum(counts, 1))),
        sum_with_eos(np.log10(counts + 1)),
        split_bytes(
            units.tobytes(),
            (words.bounds + np.arange(len(words.bounds))) * _UNIT_DTYPE.itemsize,
        ),
        to_lists(
            strings.take(non_broadcast_idx),
            np.searchsorted(non_broadcast_idx, words.bounds),
        ),
    )


def _unpack_units(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = concat_text_bytes(column)
    return np.frombuffer(data, _UNIT_DTYPE), offsets // _UNIT_DTYPE.itemsize


def _count_units(network: Network, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for round_id in batch["round"].unique().to_pylist():
            units, _ = _unpack_units(
                batch["units"].filter(pc.equal(batch["round"], round_id))
            )
            yield [round_id] * network.n_units, np.arange(network.n_units), np.bincount(
                units, minlength=network.n_units
            )


def _train(
    network: Network, weights: np.ndarray, n_tokens: int, rate: float, batches: Batches
) -> Iterator[Columns]:
    corpus = (_unpack_units(batch["units"])[0] for batch in batches)
    yield np.arange(len(weights)), network.trained(weights, corpus, n_tokens, rate)


def _score(
    network: Network, weights: np.ndarray, log_masses: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    """Compute each document's log10 likelihood, using P(word) = P(unit) * word count / unit mass."""
    for batch in batches:
        for rows in slices_by_size(batch["n_tokens"].to_numpy(), _BATCH_BYTES):
            chunk = batch[rows]
            units, offsets = _unpack_units(chunk["units"])
            within_unit_log_probs = chunk["log_counts"].to_numpy() - segment_sums(
                log_masses[units], offsets, np.float64
            )
            passthrough = chunk.select(
                [
                    "row_id",
                    "doc_id",
                    "round",
                    "n_tokens",
                    "n_known",
                    "log_smoothed_counts",
                ]
            )
            yield *passthrough.columns, network.log10_likelihoods(
                weights, units, offsets
            ) + within_unit_log_probs
