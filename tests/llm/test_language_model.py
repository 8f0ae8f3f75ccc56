"""Test the GRU language model: token counts, gradients, hidden state carry-over and held-out likelihood."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tagtide.llm import gru, queries
from tagtide.llm.language_model import score_documents
from tests.llm.corpus import (
    SCHEMA,
    Document,
    create_documents_df,
    ascii_lower,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, rows

SMALL_NETWORK = gru.Network(n_hidden=3, n_classes=3)
EXACT_MATCH_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "round(base_score, 4)",
]


def unigram_scores(documents, is_held_out):
    tokenized_docs = [
        (row[0], [*split_words(ascii_lower(row[1])), None]) for row in documents
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            round(score, 4),
        )
        for doc_id, tokens in tokenized_docs
        for score in [
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            )
        ]
    ]


def random_weights():
    return np.random.default_rng(0).normal(
        0, 0.7, len(SMALL_NETWORK.initial(np.ones(SMALL_NETWORK.n_units)))
    )


def test_gradient_matches_finite_differences():
    weights = random_weights()
    units = np.array([4, 8, 8, 0, 1, 5, 3, 7, 0])
    bounds = np.array([0, 4, 9])

    gradient, _ = SMALL_NETWORK.gradient(
        weights, np.zeros((1, 3)), np.roll(units, 1)[:, None], units[:, None]
    )

    def loss_bits(perturbed_weights):
        return -SMALL_NETWORK.log10_likelihoods(
            perturbed_weights, units, bounds
        ).sum() / math.log10(2)

    numerical = [
        (loss_bits(weights + step) - loss_bits(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical, abs=1e-6)


def test_batch_gradient_equals_sum_of_sequence_gradients():
    network = gru.Network(n_hidden=4, n_classes=3)
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.7, len(network.initial(np.ones(network.n_units))))
    units = rng.integers(0, network.n_units, (6, 300))

    def compute_gradient(sequences):
        return network.gradient(
            weights, np.zeros((sequences.shape[1], 4)), sequences[:-1], sequences[1:]
        )[0]

    assert compute_gradient(units) == pytest.approx(
        sum(compute_gradient(sequence[:, None]) for sequence in units.T)
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("n_values", [11, 5001])
def test_gate_and_candidate_activations_match_tanh_including_saturation(n_values):
    preactivations = np.linspace(-6, 6, n_values, dtype=np.float32) ** 3
    gates = preactivations.copy()
    candidates = preactivations.copy()

    gru._activate_in_place(gates, signed=False)
    gru._activate_in_place(candidates, signed=True)

    assert candidates == pytest.approx(np.tanh(preactivations), abs=1e-6)
    assert gates == pytest.approx((np.tanh(preactivations) + 1) / 2, abs=1e-6)


def test_next_unit_probabilities_sum_to_one():
    units = np.array(
        [unit for pair in product(range(9), repeat=2) for unit in (*pair, gru.END)]
    )
    bounds = np.unique(
        [3 * np.arange(82), np.minimum(3 * np.arange(82) + 2, len(units))]
    )

    assert (
        10 ** SMALL_NETWORK.log10_likelihoods(random_weights(), units, bounds)[0::2]
    ).sum() == pytest.approx(1)


def test_score_is_independent_of_window_size_and_other_documents(monkeypatch):
    texts = [
        np.append(np.random.default_rng(n).integers(1, 9, n), gru.END)
        for n in (0, 70, 5, 200)
    ]
    individual_scores = [
        SMALL_NETWORK.log10_likelihoods(
            random_weights(), text, np.array([0, len(text)])
        )[0]
        for text in texts
    ]
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 7)

    batched_scores = SMALL_NETWORK.log10_likelihoods(
        random_weights(), np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )

    assert batched_scores == pytest.approx(individual_scores)


def test_edge_case_counts_are_exact_with_vocabulary_join(spark):
    scores = score_documents(
        create_documents_df(spark, edge_case_documents()),
        col("doc_id") % 3 == 1,
        broadcast_words=0,
    )

    expected = unigram_scores(
        edge_case_documents(), lambda doc_id: (doc_id or 0) > 0 and doc_id % 3 == 1
    )
    result = rows(scores.selectExpr(*EXACT_MATCH_COLUMNS, "score"))
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(-math.inf < row[-1] < 0 for row in result)


def test_corpus_counts_are_exact_and_model_beats_unigram_baseline(
    spark, medium_dir, medium_rows
):
    result = rows(
        queries.language_model_scores(spark, medium_dir).selectExpr(
            *EXACT_MATCH_COLUMNS, "score"
        )
    )

    documents = medium_rows("documents", "doc_id", "text")
    assert_same_rows(
        [row[:-1] for row in result],
        unigram_scores(documents, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2),
    )
    for held_out in (False, True):
        base_score, model_score = np.sum(
            [row[-2:] for row in result if row[1] == held_out], axis=0
        )
        assert model_score > 0.95 * base_score


def test_averaged_model_learns_word_order(spark):
    # In these synthetic texts, each generated word is followed by its own fixed successor.
    pairs = [
        [
            (word, f"after{word}")
            for word in generate_text(seed, 40, n_different=12).split()
        ]
        for seed in range(600)
    ]
    documents = [
        Document(n, " ".join(map(" ".join, text))) for n, text in enumerate(pairs)
    ]
    documents.append(
        Document(-1, " ".join(f"{second} {first}" for first, second in pairs[0]))
    )

    scores = score_documents(
        create_documents_df(spark, documents),
        col("doc_id") <= 0,
        tokens_per_trainer=6000,
    )

    held_out = scores.filter("held_out").orderBy("doc_id").select("base_score", "score")
    (swapped_base_score, swapped_score), (base_score, original_score) = rows(held_out)
    assert swapped_base_score == pytest.approx(base_score)
    assert original_score > 0.6 * base_score and swapped_score < base_score


def test_all_tokens_are_unknown_without_training_data(spark):
    scores = score_documents(
        create_documents_df(spark, [Document(1, "a b")]), lit(True), SMALL_NETWORK
    )

    assert rows(scores) == [(1, True, 3, 0, 0, 0.0, pytest.approx(-3 * math.log10(9)))]


def test_empty_input_returns_no_rows(spark, dataset):
    assert (
        rows(queries.language_model_scores(spark, dataset(documents=(SCHEMA, []))))
        == []
    )
