"""Test that token shards exactly match full-text tokenization and support token lookups."""

import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagtide.llm import files, queries
from tagtide.llm.encoding import Encoder
from tagtide.llm.token_shards import write_token_shards
from tagtide.llm.wavelet import WaveletMatrix
from tests.llm.corpus import SCHEMA, Document, create_documents_df, edge_case_documents
from tests.support import assert_same_rows, rows

EDGE_CASE_FRAGMENTS = [
    *"aZé9.,' \n\t\r\x0b\x1c\x85  　😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "...",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_ways(request):
    tokenizer = Tokenizer.from_file(queries.vocabulary_file(request.param))
    return tokenizer, Encoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.vocabulary_file("byte_bpe_50k.json"))
    return lambda text, end_id: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(both_ways, texts):
    tokenizer, encoder = both_ways

    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))

    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize(
    ("length", "n_different"),
    [(1, 1), (511, 1), (512, 2), (513, 5), (9000, 256), (9000, 70_000)],
)
def test_wavelet_matrix_queries_match_source_sequence(length, n_different):
    tokens = np.random.default_rng(length).integers(3, 3 + n_different, length)

    matrix = WaveletMatrix.of(tokens)

    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in (0, tokens[0], tokens[-1]):
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        assert (
            matrix.count(token, length // 3, length - 1)
            == (tokens[length // 3 : -1] == token).sum()
        )


def test_edge_case_documents_round_trip_in_order_and_are_searchable(
    spark, tmp_path, ids_of, many_slices
):
    output_dir = str(tmp_path / "token shards")
    tokenizer_path = queries.vocabulary_file("byte_bpe_50k.json")

    shards = write_token_shards(
        create_documents_df(spark, edge_case_documents()),
        output_dir,
        tokenizer_path,
        end_id=70_000,
        shard_tokens=900,
    )

    (tmp_path / "token shards" / "tokens-of-a-lost-attempt.wavelet").write_bytes(
        b"cut off"
    )
    doc_ids, starts, lengths, _, token_ids = zip(
        *sorted(rows(shards.documents()), key=lambda row: row[1])
    )
    assert_same_rows(
        zip(doc_ids, token_ids),
        [(row.doc_id, ids_of(row.text, 70_000)) for row in edge_case_documents()],
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: math.inf if doc_id is None else doc_id
    )
    assert list(starts) == list(accumulate(lengths, initial=0))[:-1]
    corpus = [token for doc_tokens in token_ids for token in doc_tokens]
    positions = [0, 1, 1000, len(corpus) - 1]
    assert_same_rows(
        rows(shards.tokens_at([*positions, len(corpus)])),
        [(position, corpus[position]) for position in positions],
    )
    assert_same_rows(rows(shards.counts([266, 5])), [(266, corpus.count(266)), (5, 0)])
    expected_ends = [
        (start + length - 1, doc_id, length - 1)
        for doc_id, start, length in zip(doc_ids, starts, lengths)
    ]
    assert_same_rows(rows(shards.occurrences(70_000)), expected_ends)
    with pytest.raises(FileExistsError):
        write_token_shards(
            create_documents_df(spark, []), output_dir, tokenizer_path, end_id=0
        )


def test_heavily_duplicated_rows_are_written_by_multiple_tasks(
    spark, tmp_path, ids_of, many_slices
):
    output_dir = str(tmp_path / "tokens")
    token_ids = ids_of("once more", 0)
    duplicates_df = create_documents_df(spark, [Document(None, "once more")] * 900)

    shards = write_token_shards(
        duplicates_df,
        output_dir,
        queries.vocabulary_file("byte_bpe_50k.json"),
        end_id=0,
    )

    assert_same_rows(
        rows(shards.documents().select("start", "ids")),
        [(n * len(token_ids), token_ids) for n in range(900)],
    )
    assert (
        max(
            n
            for (n,) in rows(
                files.read_manifest(spark, output_dir).select("n_documents")
            )
        )
        < 450
    )


def test_corpus_offsets_and_checksums_match_reference(
    spark, medium_dir, medium_rows, ids_of
):
    expected, start = [], 0
    for doc_id, text in sorted(medium_rows("documents", "doc_id", "text")):
        token_ids = np.array(ids_of(text, 0), "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)

    assert_same_rows(rows(queries.token_shards(spark, medium_dir)), expected)


def test_empty_input_produces_no_shards(spark, dataset):
    assert rows(queries.token_shards(spark, dataset(documents=(SCHEMA, [])))) == []
