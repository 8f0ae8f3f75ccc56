"""Test benchmark matching against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import decontamination, queries
from tagtide.llm.suffix_array import SEPARATOR_ID, SuffixArray
from tests.llm.corpus import (
    SCHEMA,
    Document,
    create_documents_df,
    ascii_lower,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, create_df, rows

BENCHMARK_SCHEMA = "item_id long, text string"
# Synthetic benchmark items.
EDGE_CASE_ITEMS = [
    (900, generate_text(1, 60).upper().replace(" ", ", ")),
    (90, generate_text(1, 20)),
    (91, "one; two"),
    (91, "la " * 30),
    (92, "la " * 30),
    (93, generate_text(6, 12) + " unmatched"),
    (94, None),
    (95, " ?! "),
    (None, generate_text(7, 13)),
]


def split(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(documents, items):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for pos in range(max(1, len(split(text)) - 12) if split(text) else 0):
            ids_by_ngram[split(text)[pos : pos + 13]].add(
                "null" if item_id is None else str(item_id)
            )
    ngram_sizes = {len(ngram) for ngram in ids_by_ngram}
    for row in documents:
        words = split(row.text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for pos in range(len(words) - size + 1):
                if words[pos : pos + size] in ids_by_ngram:
                    matched_positions.update(range(pos, pos + size))
                    matched_ids |= ids_by_ngram[words[pos : pos + size]]
        yield row.doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_ids)
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


@settings(deadline=None)
@given(st.lists(st.integers(SEPARATOR_ID, 2), max_size=60))
def test_suffixes_are_sorted_up_to_separator(ids):
    ids = [*ids, SEPARATOR_ID]

    order = SuffixArray(np.array(ids)).order.tolist()

    suffixes = [ids[pos : ids.index(SEPARATOR_ID, pos)] for pos in order]
    assert sorted(order) == [
        pos for pos, word in enumerate(ids) if word != SEPARATOR_ID
    ] and suffixes == sorted(suffixes)


def test_contamination_matches_brute_force(spark, dataset, medium_rows):
    regular_docs = [
        Document(1000 + doc_id, text)
        for doc_id, text in medium_rows("documents", "doc_id", "text")
    ]
    threshold_docs = [Document(n, "one two" + " z" * n) for n in (38, 39)]
    documents = edge_case_documents() + threshold_docs + regular_docs
    items = EDGE_CASE_ITEMS + medium_rows("benchmark", "item_id", "text")

    result = queries.benchmark_contamination(
        spark,
        dataset(documents=(SCHEMA, documents), benchmark=(BENCHMARK_SCHEMA, items)),
    )

    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_matched, ids, contaminated in brute_force(
            documents, items
        )
    ]
    assert_same_rows(rows(result.drop("longest_match")), expected)


def test_multi_block_detection_and_filtering_match_brute_force(spark):
    documents = create_documents_df(spark, edge_case_documents())
    benchmark = create_df(spark, BENCHMARK_SCHEMA, EDGE_CASE_ITEMS)

    result = decontamination.find_contamination(documents, benchmark, block_bytes=100)
    clean_df = decontamination.drop_contaminated(documents, benchmark)

    expected = list(brute_force(edge_case_documents(), EDGE_CASE_ITEMS))
    assert_same_rows(rows(result.drop("spans", "longest_match")), expected)
    assert clean_df.columns == documents.columns
    expected_clean = [
        row[:2]
        for row, (*_, contaminated) in zip(edge_case_documents(), expected)
        if not contaminated
    ]
    assert_same_rows(rows(clean_df["doc_id", "text"]), expected_clean)


def test_longest_matches_returns_first_occurrence_per_suffix(spark):
    texts = [random.Random(n).choices("abc", k=30) for n in range(12)]
    item = [*random.Random(99).choices("abc", k=25), "unknown", "a"]
    documents = create_documents_df(
        spark, [Document(n, " ".join(text)) for n, text in enumerate(texts)]
    )

    result = decontamination.longest_matches(
        documents, create_df(spark, BENCHMARK_SCHEMA, [(5, " ".join(item))])
    )

    expected = {}
    for start in range(len(item)):
        for length in range(1, len(item) - start + 1):
            matches = [
                (n, pos)
                for n in range(12)
                for pos in range(30)
                if texts[n][pos:][:length] == item[start:][:length]
            ]
            if matches:
                expected[start] = ("5", start, length, *min(matches))
    assert_same_rows(rows(result), expected.values())


def test_empty_tables(spark):
    documents = create_documents_df(spark, [Document(1, "one two")])
    benchmark = create_df(spark, BENCHMARK_SCHEMA, EDGE_CASE_ITEMS)

    assert rows(decontamination.find_contamination(documents, benchmark.limit(0))) == [
        (1, 2, 0, (), (), 0, False)
    ]
    assert rows(decontamination.find_contamination(documents.limit(0), benchmark)) == []
