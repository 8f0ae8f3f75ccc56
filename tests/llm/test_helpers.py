"""Test word splitting, salted joins and running totals."""

import re
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from tagtide.llm import relations
from tagtide.llm.words import ALPHANUMERIC, Words
from tests.llm.corpus import (
    create_documents_df,
    ascii_lower,
    edge_case_documents,
    split_words,
)
from tests.support import assert_same_rows, create_df, rows


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB9é😀 \n\x00\x1c _-", max_size=40), max_size=5))
def test_words_match_regex_and_hash_without_collisions(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    whitespace_words = Words.of(column)
    alnum_words = Words.of(column, ALPHANUMERIC, lower=True)
    expected = [word.encode() for text in texts for word in split_words(text)]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

    assert whitespace_words.strings().to_pylist() == expected
    assert whitespace_words.counts.tolist() == [
        len(split_words(text)) for text in texts
    ]
    assert (
        len(set(whitespace_words.hashes()))
        == len(set(zip(whitespace_words.hashes(), expected)))
        == len(set(expected))
    )
    assert alnum_words.strings().to_pylist() == [
        w.encode() for t in texts for w in re.findall(pattern, ascii_lower(t))
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark, many_slices):
    members = spark.range(6000).selectExpr("id", "if(id < 5000, 0, id) as key")
    groups = members.groupBy("key").count().filter("key < 5500").hint("merge")

    joined = relations.join_groups(members, groups, "key", "count", ["id"], "left")

    assert_same_rows(
        rows(joined.select("count")), [(5000,)] * 5000 + [(1,)] * 500 + [(None,)] * 500
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        partitioned_rows = rows(joined.select("key", "count", spark_partition_id()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        len({partition_id for key, _, partition_id in partitioned_rows if key == 0})
        >= 6
    )


def test_group_offsets_accumulate_across_partitions(spark, many_slices):
    records = [
        (group, pos, pos % 5)
        for group, n in ((None, 300), ("a", 3), ("b", 400))
        for pos in range(n)
    ]
    df = create_df(spark, "grp string, place int, amount int", records[::-1])

    result = relations.with_offsets(df, ["grp"], ["place"], col("amount"), "before")

    expected_offsets = list(accumulate((pos % 5 for pos in range(400)), initial=0))
    assert_same_rows(
        rows(result), [(*record, expected_offsets[record[1]]) for record in records]
    )


def test_exclude_keys_filters_rows_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    documents = create_documents_df(spark, edge_case_documents())
    excluded_keys = documents.filter("doc_id is null or doc_id > 15").select(
        relations.document_key()
    )
    monkeypatch.setattr(relations, "MAX_BROADCAST_BYTES", 0)

    result = relations.exclude_keys(documents, relations.document_key(), excluded_keys)

    assert_same_rows(rows(result), rows(documents.filter("doc_id <= 15")))
