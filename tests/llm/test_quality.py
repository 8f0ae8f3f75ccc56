"""Test quality classifier accuracy on held-out labels and site-level score shrinkage."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tagtide.llm import quality, queries
from tests.llm.corpus import (
    SCHEMA,
    Document,
    create_documents_df,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, create_df, rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def classifier(spark, data_root):
    documents_df, labels_df = (
        queries.table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    return quality.fit_classifier(documents_df, labels_df.filter("doc_id % 4 != 0"))


def test_accuracy_and_recall_on_held_out_labels(spark, data_root, classifier):
    documents_df, labels_df = (
        queries.table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    holdout_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "quality = 1 and toxic = 0 as good"
    )

    scored_df = quality.score_quality(
        documents_df, classifier, col("source"), col("lang")
    ).join(holdout_df, "doc_id")

    y_true, y_pred = np.array(rows(scored_df.select("good", "kept"))).T
    # About 5% of both the quality and toxicity labels are flipped, which caps accuracy at roughly 90%.
    assert (y_true == y_pred).mean() > 0.88
    assert y_pred[y_true].mean() > 0.98


def test_training_set_is_capped_at_max_labelled(spark, medium_dir, monkeypatch):
    documents_df, labels_df = (
        queries.table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    monkeypatch.setattr(quality, "_fit_detector", lambda examples: examples.count())

    assert quality.fit_classifier(
        documents_df, labels_df, {"quality": 0}, max_labelled=60
    ) == [60]


def test_scoring_and_filtering_agree_on_edge_cases(spark, classifier):
    documents_df = create_documents_df(spark, edge_case_documents())
    site_cols = (col("source"), col("lang"))

    scored_rows = rows(
        quality.score_quality(documents_df, classifier, *site_cols).select(
            "doc_id", "quality", "kept"
        )
    )
    filtered_df = quality.drop_low_quality(documents_df, classifier, *site_cols)

    assert_same_rows(
        [row[:1] for row in scored_rows], [row[:1] for row in edge_case_documents()]
    )
    assert_same_rows(
        [row[:1] for row in scored_rows if row[1] == 0], [(1,), (2,), (3,), (None,)]
    )
    assert all(
        0 <= score <= 1 and is_kept == (score >= 0.5)
        for _, score, is_kept in scored_rows
    )
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(
        rows(filtered_df.select("doc_id")), [row[:1] for row in scored_rows if row[2]]
    )


def test_ambiguous_text_shrinks_to_site_prior_and_sparse_site_to_corpus_prior(spark):
    # The texts and sites are synthetic. The detector uses only the uppercase ratio feature.
    weights = np.zeros(15)
    weights[:2] = -6.0, 12.0
    texts = {"good": "calm", "bad": "LOUD", "doubtful": "HAlf"}
    sites = [
        ("https://www.fine.example/news/1", ["good"] * 40),
        ("https://fine.example/forum/1", ["bad"] * 15),
        ("https://fine.example/new/1", []),
        ("https://spam.example/news/1", ["bad"] * 40),
        ("https://other.example/news/1", ["good"] * 15),
        ("https://tiny.example/1", []),
    ]
    pages = [(url, label) for url, labels in sites for label in [*labels, "doubtful"]]
    documents_df = create_documents_df(
        spark,
        [Document(n, texts[label], label, url) for n, (url, label) in enumerate(pages)],
    )
    detectors = [quality.DefectDetector(np.zeros(0, int), weights)]
    site_cols = quality.parse_site(col("source"))

    scores = dict(
        rows(
            quality.score_quality(documents_df, detectors, *site_cols).select(
                "doc_id", "quality"
            )
        )
    )
    filtered_rows = rows(
        quality.drop_low_quality(documents_df, detectors, *site_cols).select("doc_id")
    )

    news, forum, new, spam, _, tiny = [
        scores[n] for n, (_, label) in enumerate(pages) if label == "doubtful"
    ]
    assert news > 0.9 and spam < 0.1 and forum < 0.3
    assert 0.6 < new < news and tiny == pytest.approx(0.5)
    assert_same_rows(
        filtered_rows, [(n,) for n, score in scores.items() if score >= 0.5]
    )


def test_keeps_all_non_empty_texts_without_usable_labels(spark):
    documents_df = create_documents_df(
        spark,
        [
            Document(1, generate_text(1, 9)),
            Document(2, generate_text(2, 9)),
            Document(3, None),
        ],
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, None, None), (None, 0, 1), (2, 0, 0), (2, 1, 0), (3, 0, 1), (4, 0, 1)],
    )

    classifier = quality.fit_classifier(documents_df, labels_df)

    scored_df = quality.score_quality(
        documents_df, classifier, col("source"), col("lang")
    )
    assert_same_rows(
        rows(scored_df.select("doc_id", "kept")), [(1, True), (2, True), (3, False)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", LABELS_SCHEMA)):
        create_df(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")

    assert rows(queries.document_quality(spark, str(tmp_path))) == []
