"""Test near-duplicate groups against a brute-force all-pairs comparison."""

import math
from itertools import combinations

from tagtide.llm import linking, near_duplicates, queries
from tests.llm.corpus import (
    SCHEMA,
    Document,
    create_documents_df,
    apply_random_edits,
    ascii_lower,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, create_df, rows


def brute_force(documents, shingle_size, threshold_pct):
    shingle_sets = []
    for document in documents:
        words = split_words(ascii_lower(document[1]))
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(1, len(words) - shingle_size + 1))
                if words
            }
        )
    groups = [{idx} for idx in range(len(shingle_sets))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            if 100 * len(left & right) >= threshold_pct * len(left | right):
                for idx in (merged := groups[i] | groups[j]):
                    groups[idx] = merged
    result = []
    for document, shingles, group in zip(documents, shingle_sets, groups):
        canonical_id = min(
            (documents[idx][0] for idx in group),
            key=lambda doc_id: math.inf if doc_id is None else doc_id,
        )
        result.append(
            (document[0], len(shingles), canonical_id, document[0] == canonical_id)
        )
    return result


def test_groups_match_brute_force_on_edge_case_and_sample_documents(
    spark, dataset, medium_rows
):
    sample_docs = [
        Document(1000 + doc_id, text)
        for doc_id, text in medium_rows("documents", "doc_id", "text")[:400]
    ]
    # A Jaccard similarity of 17/20 is exactly at the threshold, while 17/21 is below it.
    boundary_docs = [
        Document(50 + n, " ".join(f"{prefix}{k}" for k in range(n)))
        for prefix, n in zip("aabb", (19, 22, 19, 23))
    ]
    documents = edge_case_documents() + boundary_docs + sample_docs

    result_df = queries.near_duplicate_groups(
        spark, dataset(documents=(SCHEMA, documents))
    )

    assert_same_rows(rows(result_df), brute_force(documents, 3, 85))


def test_groups_larger_than_block_size_stay_connected(spark):
    original = generate_text(1, 120)
    edit_chain = [generate_text(2, 120)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    texts = [
        *edit_chain,
        *[apply_random_edits(original, seed, 1 + seed % 4) for seed in range(150)],
        *[generate_text(3, 40)] * 100,
    ]
    documents = [Document(7 * i % 283, text) for i, text in enumerate(texts)]

    result_df = near_duplicates.near_duplicates(
        create_documents_df(spark, documents), block_members=12
    )

    expected = brute_force(documents, 5, 80)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 150
    assert_same_rows(rows(result_df), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = create_documents_df(spark, edge_case_documents())

    deduplicated_df = near_duplicates.drop_near_duplicates(documents_df)

    expected = {
        row[:2]
        for row, reference in zip(
            edge_case_documents(), brute_force(edge_case_documents(), 5, 80)
        )
        if reference[3]
    }
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(rows(deduplicated_df.select("doc_id", "text")), expected)


def test_connected_components_are_unchanged_when_edges_exceed_task_limit(
    spark, monkeypatch
):
    edges_df = create_df(
        spark, "node long, neighbour long", [(n, n + 3) for n in range(12)]
    )

    for limit in (100, 5):
        monkeypatch.setattr(linking, "EDGES_PER_TASK", limit)
        actual = rows(linking.components(edges_df))
        assert (
            len(actual) == 15
            and len({(node % 3, component) for node, component in actual}) == 3
        )
        assert len({component for _, component in actual}) == 3


def test_min_collisions_is_derived_from_miss_rate():
    assert near_duplicates.SimilarityConfig(percent=100).min_collisions == 64
    assert (
        near_duplicates.SimilarityConfig(
            percent=50, n_coordinates=10, miss_rate=0.011
        ).min_collisions
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicates.near_duplicates(create_documents_df(spark, []))) == []
