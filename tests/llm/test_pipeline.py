"""Test the pipeline stages in sequence on injected documents, edge cases and empty input."""

from collections import Counter

import corpus_pipeline
from tagtide.llm.relations import write_and_reload
from tagtide.llm.token_shards import TokenShards
from tests.llm.corpus import (
    SCHEMA,
    Document,
    create_documents_df,
    apply_random_edits,
    edge_case_documents,
    split_words,
)
from tests.support import assert_same_rows, create_df, rows


def test_stages_drop_injected_defects_and_keep_clean_documents(
    spark, medium_dir, medium_rows
):
    corpus = [Document(*row) for row in medium_rows("documents", *Document._fields)]
    good_ids = {
        doc_id
        for doc_id, *label in medium_rows("labels", "doc_id", "quality", "toxic")
        if label == [1, 0]
    }
    clean_texts = [
        row.text
        for row in corpus
        if row.doc_id in good_ids and not set(row.text) & set("|!#")
    ]
    unseen_texts = [
        " ".join(split_words(text)[::-1][:300])
        for text in clean_texts
        if len(set(split_words(text))) > 300
    ]
    benchmark_text = max(
        (text for (text,) in medium_rows("benchmark", "text")), key=len
    )
    # These documents, including the all-caps text and the insults, are synthetic test data.
    injected = {
        5001: unseen_texts[0],
        5002: unseen_texts[1].upper().replace(" ", "!! "),
        5003: f"{unseen_texts[2]} idiot moron loser trash",
        5004: unseen_texts[0],
        5005: apply_random_edits(unseen_texts[0], 1, 2),
        5006: f"{unseen_texts[3]} {benchmark_text}",
    }
    edge_cases = [
        row._replace(doc_id=row.doc_id and row.doc_id + 10_000)
        for row in edge_case_documents()
    ]
    stage_dfs = [
        create_documents_df(
            spark,
            [
                *corpus,
                *edge_cases,
                *[Document(*pair, source="src1") for pair in injected.items()],
            ],
        )
    ]

    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(write_and_reload(stage(spark, stage_dfs[-1], medium_dir)))

    *document_dfs, tokens_df = stage_dfs
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)
    _, filtered, deduplicated, decontaminated, mixed = [
        rows(df["doc_id", "text"]) for df in document_dfs
    ]
    remaining_ids = [
        sorted(dict(stage_rows).keys() & injected.keys())
        for stage_rows in (filtered, deduplicated, decontaminated)
    ]
    assert remaining_ids == [[5001, 5004, 5005, 5006], [5001, 5006], [5001]]
    assert len(good_ids & dict(filtered).keys()) > 0.95 * len(good_ids)
    assert (
        abs(
            sum(len(split_words(text)) for _, text in mixed)
            - sum(len(split_words(text)) for _, text in decontaminated)
        )
        < 20
    )
    assert max(Counter(row for row in mixed).values()) == 3
    assert_same_rows(rows(tokens_df.select("doc_id")), [row[:1] for row in mixed])


def test_empty_tables_produce_no_shards(spark, tmp_path):
    schemas = {
        "documents": SCHEMA,
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        create_df(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")

    assert (
        rows(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens"))) == []
    )
    assert rows(TokenShards(spark, str(tmp_path / "tokens")).documents()) == []
