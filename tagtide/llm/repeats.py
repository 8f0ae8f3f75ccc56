"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Recompression assigns each window of words an anchor: a high-level symbol, with its context, shared by every
occurrence of that window. Adjacent windows with the same anchor form a segment, about one per dozen words.
Three aggregation stages then narrow the search, each on fewer rows:

1. A segment with a unique anchor has no repeated windows. The remaining segments are candidates.
2. If a whole candidate segment occurs more than once, all of its windows are repeated.
3. For anchors that are still ambiguous, the distinct segments are compared window by window.

Words are compared by 64-bit hashes, and passages by 128 bits: their anchor and their fingerprint.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, count, first, struct

from tagtide.llm.arrays import (
    RollingHash,
    run_start_mask,
    from_lists,
    merge_spans,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_span_lists,
    to_lists,
)
from tagtide.llm.recompression import find_anchors
from tagtide.llm.relations import (
    document_key,
    join_groups,
    write_and_reload,
    select_texts,
)
from tagtide.llm.tasks import Columns, map_texts
from tagtide.llm.words import Words, split_bytes

_OCCURRENCE_SCHEMA = (
    "doc_id long, text_hash long, anchor long, fingerprint long, start int"
)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, text string"
# Recompression makes many passes, which are faster on arrays that fit in the CPU cache.
_PARSE_BATCH_SIZE = 2**19


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that also occurs elsewhere.

    Words are split on ASCII whitespace. Repeats within a document count, all occurrences are removed, and repeats
    are detected on the original input. The result has ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word
    spans, and the ``text`` without those words and their trailing whitespace.

    Null text is treated as empty, and text shorter than a window is unchanged. Each input row produces one output
    row regardless of id; duplicate rows count as repeats. Empty input gives empty output. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = select_texts(documents, document_key()).drop("doc_id")
    segments = write_and_reload(
        map_texts(
            texts,
            partial(_fingerprint_segments, window),
            f"{_OCCURRENCE_SCHEMA}, n_windows int",
            _PARSE_BATCH_SIZE,
        )
    )
    shared_anchors = write_and_reload(
        segments.groupBy("anchor").agg(count("*").alias("n")).filter("n > 1")
    )
    candidates = write_and_reload(
        join_groups(segments, shared_anchors, "anchor", "n", ["doc_id", "start"]).drop(
            "n"
        )
    )

    windows = map_texts(
        texts.join(_find_ambiguous_segments(candidates), "key"),
        partial(_fingerprint_windows, window),
        f"{_OCCURRENCE_SCHEMA}, n long",
    )
    # A unique window is the only row in its group, so first() gives its location.
    unique_windows = (
        windows.groupBy("anchor", "fingerprint")
        .agg(
            F.sum("n").alias("n"),
            *[first(name).alias(name) for name in ("doc_id", "text_hash", "start")],
        )
        .filter("n = 1")
        .groupBy(_key_column())
        .agg(collect_list("start").alias("cleared"))
    )
    candidates_by_doc = candidates.groupBy(_key_column()).agg(
        collect_set(struct("start", "n_windows")).alias("stretches")
    )
    annotated = texts.join(candidates_by_doc, "key", "left").join(
        unique_windows, "key", "left"
    )
    return map_texts(annotated, partial(_remove_spans, window), _RESULT_SCHEMA)


def _key_column():
    return struct("doc_id", "text_hash").alias("key")


def _find_ambiguous_segments(candidates: DataFrame) -> DataFrame:
    """For anchors with a unique segment, return one occurrence of each distinct segment, grouped by document."""
    variants = write_and_reload(
        candidates.groupBy("anchor", "fingerprint").agg(
            count("*").alias("n"),
            *[
                first(name).alias(name)
                for name in ("doc_id", "text_hash", "start", "n_windows")
            ],
        )
    )
    anchor_stats = variants.groupBy("anchor").agg(
        count("*").alias("n_variants"), F.min("n").alias("fewest")
    )
    ambiguous = join_groups(
        variants,
        write_and_reload(anchor_stats.filter("fewest = 1")),
        "anchor",
        "n_variants",
        ["fingerprint"],
    )
    return ambiguous.groupBy(_key_column()).agg(
        collect_list(struct("start", "n_windows", "anchor", "n")).alias("stretches")
    )


def _fingerprint_segments(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    hashes = words.hashes()
    rolling_hash = RollingHash(hashes)
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    low, high = (bound[starts] for bound in find_anchors(hashes, window))
    first_windows = np.flatnonzero(run_start_mask(low, high))
    anchors = rolling_hash.of(low[first_windows], high[first_windows])
    doc_indices = np.searchsorted(words.bounds, starts[first_windows], "right") - 1
    # In periodic text the same anchor repeats consecutively. Two segments are enough to show that it is shared.
    is_new_anchor = run_start_mask(anchors, doc_indices)
    anchors, doc_indices, first_windows = (
        column[is_new_anchor | np.roll(is_new_anchor, 1)]
        for column in (anchors, doc_indices, first_windows)
    )
    starts, n_windows = starts[first_windows], np.diff(
        first_windows, append=len(starts)
    )
    return (
        *batch["key"].take(doc_indices).flatten(),
        anchors.view(np.int64),
        rolling_hash.of(starts, starts + n_windows + window - 1).view(np.int64),
        starts - words.bounds[doc_indices],
        n_windows,
    )


def _expand_segment_windows(
    words: Words, segment_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position, segment index and document index of every window in the given segments."""
    segments = segment_lists.flatten()
    doc_indices = segment_lists.value_parent_indices().to_numpy()
    n_windows = segments.field("n_windows").to_numpy()
    segment_indices = np.repeat(np.arange(len(segments)), n_windows)
    return (
        concat_ranges(
            words.bounds[doc_indices] + segments.field("start").to_numpy(), n_windows
        ),
        segment_indices,
        doc_indices[segment_indices],
    )


def _fingerprint_windows(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    segments = batch["stretches"].flatten()
    starts, segment_indices, doc_indices = _expand_segment_windows(
        words, batch["stretches"]
    )
    fingerprints = RollingHash(words.hashes()).of(starts, starts + window)
    offsets = run_offsets(fingerprints, segment_indices)
    starts, segment_indices, doc_indices, fingerprints = (
        column[offsets[:-1]]
        for column in (starts, segment_indices, doc_indices, fingerprints)
    )
    return (
        *batch["key"].take(doc_indices).flatten(),
        segments.field("anchor").take(segment_indices),
        fingerprints.view(np.int64),
        starts - words.bounds[doc_indices],
        segments.field("n").to_numpy()[segment_indices] * np.diff(offsets),
    )


def _remove_spans(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    unique_starts, unique_offsets = from_lists(batch["cleared"])
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[_expand_segment_windows(words, batch["stretches"])[0]] = True
    is_repeated[words.bounds[parent_indices(unique_offsets)] + unique_starts] = False
    starts, ends = merge_spans(
        np.flatnonzero(is_repeated), np.flatnonzero(is_repeated) + window
    )

    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.origins[doc_indices + 1]
    )
    split_points = np.sort(
        np.concatenate(
            [words.origins[:-1] + 1, words.origins[1:], words.starts[starts], byte_ends]
        )
    )
    retained_parts = split_bytes(words.data, split_points).take(
        np.arange(0, len(split_points), 2)
    )
    parts_by_doc = to_lists(
        retained_parts,
        np.searchsorted(starts, words.bounds) + np.arange(len(words.bounds)),
    )
    return (
        batch["key"].field("doc_id"),
        words.counts,
        np.bincount(doc_indices, ends - starts, batch.num_rows).astype(np.int64),
        to_span_lists(starts, ends, words.bounds),
        pc.binary_join(parts_by_doc, pa.scalar(b"", retained_parts.type)).view(
            pa.large_string()
        ),
    )
