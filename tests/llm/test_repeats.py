"""Test repeated-passage detection against a brute-force count of every sliding window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tagtide.llm import queries
from tagtide.llm.arrays import mix64
from tagtide.llm.recompression import find_anchors
from tagtide.llm.repeats import remove_repeats
from tests.llm.corpus import (
    SCHEMA,
    Document,
    create_documents_df,
    apply_random_edits,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, rows


def expected_retained_words(documents, window):
    tokenized_docs = [tuple(split_words(row.text)) for row in documents]
    counts = Counter(
        words[i : i + window]
        for words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    for row, words in zip(documents, tokenized_docs):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if counts[words[i : i + window]] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield row.doc_id, len(words), len(removed), " ".join(
            w for i, w in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize("window", [1, 2, 7, 16, 35, 50])
@pytest.mark.parametrize("n_different", [1, 2, 5, 1000])
def test_identical_windows_have_same_anchors_regardless_of_context(window, n_different):
    rng = random.Random(window * n_different)
    passages = [
        rng.choices(range(n_different), k=rng.randrange(1, 2 * window + 2))
        for _ in range(12)
    ]
    words = [
        word
        for passage in rng.choices(passages, k=150)
        for word in passage[rng.randrange(3) :]
    ]

    anchor_starts, anchor_ends = find_anchors(mix64(np.array(words)), window)

    windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    offsets = [(anchor_starts[i] - i, anchor_ends[i] - i) for i in range(len(windows))]
    assert len(set(zip(windows, offsets))) == len(set(windows))
    assert all(0 <= start < end <= window for start, end in offsets)


def test_anchors_are_sparse():
    anchor_starts, _ = find_anchors(mix64(np.arange(20_000)), 35)

    assert len(set(anchor_starts.tolist())) < 2_000


def test_repeats_match_brute_force_on_edge_case_and_sample_documents(
    spark, dataset, medium_rows
):
    sample_docs = [
        Document(1000 + doc_id, text)
        for doc_id, text in medium_rows("documents", "doc_id", "text")
    ]
    overlapping_docs = [
        Document(
            500 + n,
            f"{generate_text(n, 9)} {generate_text(77, 34 + n % 2)} x{n} {generate_text(78, 34)}",
        )
        for n in range(150)
    ]
    documents = edge_case_documents() + overlapping_docs + sample_docs

    result_df = queries.repeated_passages(spark, dataset(documents=(SCHEMA, documents)))

    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in expected_retained_words(documents, 35)
    ]
    assert_same_rows(rows(result_df), expected)


def test_repeats_match_brute_force_with_small_vocabulary(spark):
    documents = [
        Document(
            n, apply_random_edits(generate_text(n % 30, 150, n_different=4), n, n % 3)
        )
        for n in range(50)
    ]

    actual = rows(
        remove_repeats(create_documents_df(spark, documents), 12).drop("removed")
    )

    assert_same_rows(
        [(*row[:3], " ".join(split_words(row[3]))) for row in actual],
        expected_retained_words(documents, 12),
    )


def test_preserves_whitespace_in_retained_text(spark):
    documents = [
        Document(1, " Keep\tthis\na b  c\nand  that a b c"),
        Document(2, "a b\nc"),
    ]

    result_df = remove_repeats(create_documents_df(spark, documents), 3).selectExpr(
        "text", "removed.start", "removed.end"
    )

    assert_same_rows(
        rows(result_df),
        [(" Keep\tthis\nand  that ", (2, 7), (5, 10)), ("", (0,), (3,))],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeats(create_documents_df(spark, []))) == []
