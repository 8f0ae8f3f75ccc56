"""Test that source mixing meets per-source targets and produces consistent reports, texts and blocks."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count, explode, expr, lit, spark_partition_id

from tagtide.llm import queries
from tagtide.llm.mixing import mix_sources, permute_index
from tests.llm.corpus import (
    Document,
    create_documents_df,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, rows


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source: 3 * size
            for source, size in sizes.items()
            if weights[source] * scale > 3 * size
        }
        if over_cap.keys() <= capped.keys():
            return {
                source: capped.get(source, weights[source] * scale) for source in sizes
            }
        capped |= over_cap


def check_report(report, documents):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in documents:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[source])
        for doc_id, text, source in documents
    ]
    assert_same_rows([row[:3] for row in report], expected)
    for _, size, _, target, n_sampled, source in report:
        assert target == pytest.approx(targets[source]) and 0 <= n_sampled <= 3 * size
        sampled_words[source] += n_sampled
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_mix_meets_source_targets(spark, medium_dir, medium_rows):
    check_report(
        rows(queries.source_mix(spark, medium_dir)),
        medium_rows("documents", "doc_id", "text", "source"),
    )


def test_edge_case_mix_is_deterministic_and_consistent_across_outputs(spark):
    documents = [*edge_case_documents(), Document(50, None, source="empty")]
    mix = mix_sources(
        create_documents_df(spark, documents),
        (5, 2, 1),
        block_words=64,
        shard_blocks=50,
    )
    reordered_mix = mix_sources(
        create_documents_df(spark, documents[::-1]).coalesce(1),
        (5, 2, 1),
        block_words=64,
        shard_blocks=50,
    )

    report = rows(mix.report())
    texts = mix.texts()
    blocks = mix.blocks().toArrow().to_pylist()

    check_report(report, [(row.doc_id, row.text, row.source) for row in documents])
    assert_same_rows(rows(reordered_mix.report()), report)
    assert texts.columns == mix.documents.columns
    word_counts = Counter(
        (doc_id, word)
        for doc_id, text in rows(texts["doc_id", "text"])
        for word in split_words(text)
    )
    words_by_block = [
        [
            (part["doc_id"], word)
            for part in row["parts"]
            for word in split_words(part["text"])
        ]
        for row in blocks
    ]
    assert word_counts == Counter(pair for block in words_by_block for pair in block)
    assert_same_rows(
        [doc_id for doc_id, _ in word_counts.elements()],
        [row[0] for row in report for _ in range(row[4])],
    )
    assert (
        max(map(len, words_by_block)) == np.median(list(map(len, words_by_block))) == 64
    )
    assert len({(row["shard"], row["slot"]) for row in blocks}) == len(blocks)


def test_heavily_duplicated_row_is_spread_across_partitions(spark, many_slices):
    documents = [Document(n, generate_text(n, 20)) for n in range(1, 200)] + [
        Document(0, generate_text(0, 20))
    ] * 3000
    mix = mix_sources(
        create_documents_df(spark, documents), (1,), budget=2, block_words=64
    )

    texts = rows(mix.texts().select("doc_id", "text", spark_partition_id()))

    assert_same_rows(
        [row[:2] for row in texts], [(row.doc_id, row.text) for row in documents] * 2
    )
    assert (
        max(
            Counter(
                partition_id for doc_id, _, partition_id in texts if doc_id == 0
            ).values()
        )
        < 2000
    )
    assert sum(
        len(split_words(text))
        for (text,) in rows(mix.blocks().select(explode("parts.text")))
    ) == sum(len(split_words(text)) for _, text, _ in texts)


def test_per_shard_source_counts_have_multinomial_spread(spark):
    documents = [
        Document(n, generate_text(n, 100), source="abc"[n % 3]) for n in range(300)
    ]

    mix = mix_sources(
        create_documents_df(spark, documents),
        {"a": 3, "b": 1},
        block_words=2,
        shard_blocks=100,
    )

    counts = np.array(
        rows(
            mix.pieces.groupBy("shard").agg(
                expr("count_if(key.source = 'a')"), count("*")
            )
        )
    )
    assert counts[:, 1:].sum(axis=0).tolist() == [11_250, 15_000]
    assert np.median(np.abs(counts[:, 1] - 75)) in (2, 3, 4)


def test_permute_index_is_a_permutation_for_any_size(spark):
    indices = (
        spark.tvf.explode(lit([1, 2, 3, 100, 257]))
        .toDF("n")
        .selectExpr("n", "explode(sequence(0, n - 1)) as i")
    )

    permuted = rows(
        indices.select("n", "i", permute_index(col("i"), col("n"), lit("key")))
    )

    assert_same_rows(
        [(n, new_index) for n, _, new_index in permuted],
        [(n, i) for n, i, _ in permuted],
    )
    assert sum(i == new_index for _, i, new_index in permuted) < 15


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(create_documents_df(spark, []), (1,))

    assert rows(mix.report()) == rows(mix.texts()) == []
