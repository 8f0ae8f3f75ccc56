"""Benchmark contamination detection in training documents, using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is binary-searched in every shard, which finds all exact matches with their lengths and positions.
To avoid shuffling the documents, the benchmark is broadcast in blocks of bounded size, with one pass per block.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    element_at,
    expr,
    flatten,
    greatest,
    isnull,
    lit,
    min_by,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from tagtide.llm.arrays import (
    merge_spans,
    parent_indices,
    concat_ranges,
    to_span_lists,
    to_lists,
)
from tagtide.llm.relations import document_key, select_texts, with_offsets, exclude_keys
from tagtide.llm.suffix_array import SEPARATOR_ID, SuffixArray
from tagtide.llm.tasks import Batches, Columns, map_partitions, split_text_batches
from tagtide.llm.words import ALPHANUMERIC, Words
from tagtide.session import materialize, materialize_with_metrics

BLOCK_BYTES = 8 * 2**20
SHARD_BYTES = 4 * 2**20

_HITS_SCHEMA = """key struct<doc_id: long, text_hash: long>, n_words long, longest_match long,
    spans array<struct<start: int, end: int>>, item_ids array<string>"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_pct: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    A word is a hit if it is part of an exact match of ``window`` consecutive words of an item, or of an entire
    shorter item. The result has ``doc_id``, ``n_words``, ``n_hit``, the matched word ``spans``, the sorted
    ``item_ids`` as strings, the ``longest_match`` among the hits in words, and ``contaminated``, which is true
    if there is at least one hit and at least ``threshold_pct`` percent of the words are hits.

    Null and empty texts have no words in either input. Items that share an id count as one, and a null id becomes
    the string ``null``. An empty benchmark produces no hits. Each row of ``documents``, including duplicates, is
    searched in full and produces one output row. Other columns are ignored.
    """
    report = _build_contamination_report(
        documents, benchmark, window, threshold_pct, block_bytes
    )
    return report.select(
        "key.doc_id",
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        "longest_match",
        "contaminated",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_pct: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``documents`` flagged by :func:`find_contamination`, preserving all columns."""
    report = _build_contamination_report(
        documents, benchmark, window, threshold_pct, block_bytes
    )
    return exclude_keys(documents, document_key(), report.filter("contaminated"))


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match in any document starting at each word of each benchmark item.

    The result has ``item_id``, ``item_word``, ``length``, and the match position as ``doc_id`` and ``doc_word``.
    Ties go to the earliest position, with null ids last. Words that occur in no document produce no row.
    """
    schema = "item_id string, item_word long, length long, doc_id long, doc_word long"
    matches = reduce(
        DataFrame.union,
        _map_benchmark_blocks(
            documents, benchmark, block_bytes, _find_longest_shard_matches, schema
        ),
    )
    best_match = min_by(
        struct("length", "doc_id", "doc_word"),
        struct(-col("length"), isnull("doc_id"), "doc_id", "doc_word"),
    )
    return (
        matches.groupBy("item_id", "item_word")
        .agg(best_match.alias("best"))
        .select("item_id", "item_word", "best.*")
    )


def _build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    threshold_pct: int,
    block_bytes: int,
) -> DataFrame:
    hits, *other_hits = _map_benchmark_blocks(
        documents,
        benchmark,
        block_bytes,
        partial(_find_shard_hits, window),
        _HITS_SCHEMA,
    )
    if other_hits:
        merged_hits = (
            reduce(DataFrame.union, [hits, *other_hits])
            .filter("longest_match > 0")
            .groupBy("key")
            .agg(
                F.max("longest_match").alias("longest_match"),
                _merge_overlapping_spans(flatten(collect_set("spans"))).alias("spans"),
                flatten(collect_set("item_ids")).alias("item_ids"),
            )
        )
        merged_columns = [
            coalesce(f"together.{name}", name).alias(name)
            for name in merged_hits.columns[1:]
        ]
        nested_hits = merged_hits.select("key", struct("*").alias("together"))
        hits = hits.join(nested_hits, "key", "left").select(
            "key", "n_words", *merged_columns
        )
    return hits.withColumns(
        {
            "n_hit": aggregate(
                "spans",
                lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
            "item_ids": sort_array(array_distinct("item_ids")),
        }
    ).withColumn(
        "contaminated",
        (col("n_hit") > 0) & (100 * col("n_hit") >= threshold_pct * col("n_words")),
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    def merge_or_append(acc: Column, span: Column) -> Column:
        last = element_at(acc, -1)
        merged_span = last.withField("end", greatest(last.end, span.end))
        updated_spans = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        return when(span.start < last.end, updated_spans).otherwise(
            array_append(acc, span)
        )

    sorted_spans = sort_array(spans).cast("array<struct<start: int, end: int>>")
    return aggregate(sorted_spans, F.slice(sorted_spans, 1, 1), merge_or_append)


def _map_benchmark_blocks(
    documents: DataFrame,
    benchmark: DataFrame,
    block_bytes: int,
    work: Callable,
    schema: str,
):
    """Apply ``work`` to every shard for each benchmark block, and return one DataFrame per block.

    Items are bucketed by start offset into ranges of ``block_bytes``, which bounds the broadcast size.
    """
    texts = select_texts(documents, document_key())
    item_size = octet_length("item_id") + octet_length("text")
    items = benchmark.selectExpr(
        "coalesce(string(item_id), 'null') as item_id", "string(text) as text"
    )
    items, n_bytes = materialize_with_metrics(
        items.filter("text != ''"), F.sum(item_size)
    )
    blocks = [items]
    if (n_bytes or 0) > block_bytes:
        items_with_offsets = with_offsets(
            items, [], ["item_id", "text"], item_size, "offset"
        )
        items, block_ids = materialize_with_metrics(
            items_with_offsets.withColumn("block", expr(f"offset div {block_bytes}")),
            collect_set("block"),
        )
        blocks = [items.filter(col("block") == block_id) for block_id in block_ids]

    results = []
    for block in blocks:
        broadcast_block = documents.sparkSession.sparkContext.broadcast(block.toArrow())
        results.append(
            materialize(
                map_partitions(
                    texts, partial(_search_shards, broadcast_block, work), schema
                )
            )
        )
        broadcast_block.destroy()
    return results


class _WordSequence:
    """Texts concatenated into one sequence of word ids, with a separator after each text."""

    def __init__(self, words: Words, ids: np.ndarray):
        self.counts = words.counts
        self.ids = np.insert(ids, words.bounds[1:], SEPARATOR_ID)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.owners = parent_indices(self.bounds)

    def word_numbers(self, positions: np.ndarray) -> np.ndarray:
        return positions - self.bounds[self.owners[positions]]


def _search_shards(block: Broadcast, work: Callable, batches: Batches):
    item_words = Words.of(block.value["text"], ALPHANUMERIC, lower=True)
    encoded = item_words.strings().dictionary_encode()
    items = _WordSequence(item_words, encoded.indices.to_numpy())
    item_ids = block.value["item_id"].combine_chunks()
    for batch in split_text_batches(batches, SHARD_BYTES):
        batch = batch.sort_by("doc_id")
        words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
        # Out-of-vocabulary words map to the separator: like a document boundary, they end any match.
        shard = _WordSequence(
            words,
            pc.index_in(words.strings(), encoded.dictionary)
            .fill_null(SEPARATOR_ID)
            .to_numpy(),
        )
        yield work(item_ids, items, batch, shard)


def _find_shard_hits(
    window: int,
    item_ids: pa.Array,
    items: _WordSequence,
    batch: pa.RecordBatch,
    shard: _WordSequence,
):
    suffix_array = SuffixArray(shard.ids)
    min_lengths = np.minimum(items.counts, window)[items.owners]
    match_lengths = np.zeros(len(shard.ids), np.int64)
    doc_item_pairs = [np.zeros(0, np.int64)]
    for length, starts, low, high in suffix_array.search(items.ids):
        # Ranges for a given match length are identical or disjoint, so deduplicating them visits each suffix once.
        is_hit = length >= min_lengths[starts]
        range_starts, unique_indices = np.unique(low[is_hit], return_index=True)
        match_lengths[
            suffix_array.order[
                concat_ranges(range_starts, high[is_hit][unique_indices] - range_starts)
            ]
        ] = length

        new_hits = np.flatnonzero(length == min_lengths[starts])
        new_hits = new_hits[
            np.unique(
                items.owners[starts[new_hits]] << 32 | low[new_hits], return_index=True
            )[1]
        ]
        doc_indices = shard.owners[
            suffix_array.order[concat_ranges(low[new_hits], (high - low)[new_hits])]
        ]
        doc_item_pairs.append(
            np.unique(
                doc_indices << 32
                | np.repeat(items.owners[starts[new_hits]], (high - low)[new_hits])
            )
        )

    hit_starts = np.flatnonzero(match_lengths)
    doc_item_pairs = np.unique(np.concatenate(doc_item_pairs))
    return (
        batch["key"],
        shard.counts,
        np.maximum.reduceat(match_lengths, shard.bounds[:-1]),
        to_span_lists(
            *merge_spans(hit_starts, hit_starts + match_lengths[hit_starts]),
            shard.bounds,
        ),
        to_lists(
            item_ids.take(doc_item_pairs & 0xFFFFFFFF),
            np.searchsorted(doc_item_pairs >> 32, np.arange(batch.num_rows + 1)),
        ),
    )


def _find_longest_shard_matches(
    item_ids: pa.Array,
    items: _WordSequence,
    batch: pa.RecordBatch,
    shard: _WordSequence,
) -> Columns:
    suffix_array = SuffixArray(shard.ids)
    match_lengths = np.zeros(len(items.ids), np.int64)
    ranges = np.zeros((len(items.ids), 2), np.int64)
    for length, starts, low, high in suffix_array.search(items.ids):
        match_lengths[starts], ranges[starts] = length, np.column_stack([low, high])
    starts = np.flatnonzero(match_lengths)
    unique_ranges, inverse = np.unique(ranges[starts], axis=0, return_inverse=True)
    positions = np.minimum.reduceat(
        np.append(suffix_array.order, 0), unique_ranges.ravel()
    )[0::2][inverse]
    return (
        item_ids.take(items.owners[starts]),
        items.word_numbers(starts),
        match_lengths[starts],
        batch["doc_id"].take(shard.owners[positions]),
        shard.word_numbers(positions),
    )
