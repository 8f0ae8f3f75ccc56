"""Cluster near-duplicate documents using an inverted index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document under every (coordinate, value) of its signature and count the postings.
3. Apply prefix filtering: two signatures with enough collisions must collide on one of the rarest few values of
   each. Only that prefix stays indexed, which removes most common values, such as those from boilerplate.
4. Count full-signature collisions within each posting list, skipping pairs that are already connected.
   Pairs that meet the match threshold link documents into candidate clusters.
5. Verify those pairs within each cluster against their full shingle sets, which are built only for candidates.

Steps 4 and 5 run in bounded tiles and emit spanning forests instead of all pairs; see :mod:`tagtide.llm.linking`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    isnull,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from tagtide.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    run_start_mask,
    from_lists,
    parent_indices,
    slices_by_size,
    concat_ranges,
    mix64,
    segment_sums,
    to_lists,
)
from tagtide.llm.linking import BLOCK_MEMBERS, cluster_group_members
from tagtide.llm.relations import (
    document_key,
    join_documents,
    join_groups,
    deduplicate_by_key,
    select_texts,
    exclude_keys,
)
from tagtide.llm.tasks import Columns, map_texts
from tagtide.llm.words import Words, split_bytes, concat_text_bytes
from tagtide.session import materialize, materialize_with_metrics

_SKETCH_SCHEMA = """key struct<doc_id: long, text_hash: long>, n_shingles long, digest binary,
    signature array<long>, low_bytes binary"""
_SHINGLE_SET_SCHEMA = (
    "group long, node long, centrality long, low_bytes binary, shingles array<long>"
)
_TYPICAL_SHINGLE_COUNT = 1024
_HASHED_AT_ONCE = 2**14
_PAIRS_AT_ONCE = 2**14
_CELLS_AT_ONCE = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Words are split on ASCII whitespace, with A-Z lowercased. Each shingle has ``shingle_words`` words; a shorter
    text is a single shingle. There are no false positives. The false negative rate is at most ``miss_rate`` for
    pairs exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    n_coordinates: int = 64
    miss_rate: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """Minimum number of signature collisions for a candidate pair, derived from the binomial distribution."""
        n, p = self.n_coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(tail <= self.miss_rate for tail in cdf))


def near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true when it equals
    ``doc_id``. Null or blank text has no shingles and matches nothing. Long texts are never truncated. Null ids
    sort last, so ``component_id`` is null only if every id in the component is null. Rows that share an id are
    each evaluated on their own text, and duplicate rows get the same result. Other columns are ignored.
    """
    return _with_canonical_keys(documents, similarity, block_members).select(
        "key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Keep exactly one row, with all columns, per :func:`near_duplicates` component, even if rows are duplicated."""
    labelled = _with_canonical_keys(documents, similarity, block_members).filter(
        "n_shingles > 0"
    )
    key_counts = labelled.groupBy("key").agg(
        count("*").alias("n"), expr("any(key = keeper) as kept")
    )
    duplicate_keys, n_kept_duplicates = materialize_with_metrics(
        key_counts.filter("n > 1 or not kept"), count_if("kept")
    )
    unique_rows = exclude_keys(documents, document_key(), duplicate_keys)
    if not n_kept_duplicates:
        return unique_rows
    keyed_rows = documents.select(struct("*").alias("row"), document_key())
    kept_duplicates = join_documents(
        keyed_rows, duplicate_keys.filter("kept").select("key"), "left_semi"
    )
    return unique_rows.union(deduplicate_by_key(kept_duplicates).select("row.*"))


def _with_canonical_keys(
    documents: DataFrame, similarity: SimilarityConfig, block_members: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the canonical key of its component (``keeper``)."""
    texts = select_texts(documents, document_key()).drop("doc_id")
    sketches = materialize(
        map_texts(texts, partial(_sketch, similarity), _SKETCH_SCHEMA)
    )
    min_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    distinct_sketches = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            count("*").alias("n_copies"),
            min_key.alias("key"),
            *[first(name).alias(name) for name in ("signature", "low_bytes")],
        )
        .withColumn("node", monotonically_increasing_id())
    )

    prefixes = _build_prefixes(distinct_sketches, similarity.min_collisions)
    postings = prefixes.selectExpr(
        "explode(prefix) as group", "node", "centrality", "1 as room", "low_bytes"
    )
    candidate_clusters = cluster_group_members(
        postings, partial(_find_candidate_pairs, similarity), block_members
    )

    candidates = prefixes.join(candidate_clusters, "node").selectExpr(
        "key", "component as group", "node", "centrality"
    )
    shingle_sets = map_texts(
        join_documents(texts, candidates, "inner"),
        partial(_build_full_shingle_sets, similarity),
        _SHINGLE_SET_SCHEMA,
    )
    shingle_sets = materialize(
        shingle_sets.withColumn("room", ceil(size("shingles") / _TYPICAL_SHINGLE_COUNT))
    )
    verified_clusters = cluster_group_members(
        shingle_sets, partial(_find_verified_pairs, similarity), block_members
    )

    duplicates = materialize(
        distinct_sketches.select("digest", "node", "key", "n_copies")
        .join(verified_clusters, "node", "left")
        .filter("n_copies > 1 or component is not null")
        .withColumn("component", coalesce("component", "node"))
    )
    canonical_keys = materialize(
        duplicates.groupBy("component").agg(
            count("*").alias("n"), min_key.alias("keeper")
        )
    )
    duplicates = join_groups(
        duplicates, canonical_keys, "component", "n", ["node"]
    ).select("digest", "n_copies", "keeper")
    rows = sketches.select("key", "n_shingles", "digest")
    return (
        join_groups(
            rows.filter("n_shingles > 0"),
            materialize(duplicates),
            "digest",
            "n_copies",
            ["key"],
            "left",
        )
        .unionByName(rows.filter("n_shingles = 0"), allowMissingColumns=True)
        .select("key", "n_shingles", coalesce("keeper", "key").alias("keeper"))
    )


def _build_prefixes(distinct_sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Return documents with at least ``min_collisions`` shared signature values, with a ``prefix`` of the rarest."""
    postings = distinct_sketches.select("node", explode("signature").alias("value"))
    shared_values = materialize(
        postings.groupBy("value").agg(count("*").alias("n")).filter("n > 1")
    )
    rarest_first = sort_array(collect_list(struct("n", "value")))["value"]
    prefixes = (
        join_groups(postings, shared_values, "value", "n", ["node"])
        .groupBy("node")
        .agg(rarest_first.alias("prefix"), F.sum("n").alias("centrality"))
        .filter(size("prefix") >= min_collisions)
        .withColumn("prefix", F.slice("prefix", 1, size("prefix") - min_collisions + 1))
    )
    return materialize(
        prefixes.join(distinct_sketches.select("node", "key", "low_bytes"), "node")
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with offsets."""
    words = Words.of(texts, lower=True)
    widths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - widths + 1
    starts = concat_ranges(words.bounds[:-1], counts)
    offsets = lengths_to_offsets(counts)
    shingles = RollingHash(words.hashes()).of(
        starts, starts + np.repeat(widths, counts)
    )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    unique_idx = np.flatnonzero(run_start_mask(shingles, parent_indices(offsets)))
    return shingles[unique_idx], np.searchsorted(unique_idx, offsets)


def _minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Return one signature row per set. Each minimum is hashed with its coordinate into one (coordinate, value) key."""
    multipliers = mix64(np.arange(n_coordinates)) | 1
    minima = np.zeros((n_coordinates, len(offsets) - 1), np.uint64)
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    for chunk in slices_by_size(np.diff(offsets)[non_empty_idx], _HASHED_AT_ONCE):
        rows = non_empty_idx[chunk]
        values, starts = (
            shingles[offsets[rows[0]] : offsets[rows[-1] + 1]],
            offsets[rows] - offsets[rows[0]],
        )
        minima[:, rows] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
    return np.ascontiguousarray(mix64(minima.T + multipliers))


def _rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    return split_bytes(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def _sketch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = _shingle_sets(batch["text"], similarity.shingle_words)
    signatures = _minhash_signatures(shingles, offsets, similarity.n_coordinates)
    digests = np.column_stack(
        [
            segment_sums(hashes, offsets, np.uint64)
            for hashes in (shingles, mix64(shingles))
        ]
    )
    return (
        batch["key"],
        np.diff(offsets),
        _rows_as_bytes(digests),
        to_lists(
            signatures.view(np.int64).ravel(),
            np.arange(len(offsets)) * similarity.n_coordinates,
        ),
        _rows_as_bytes(signatures.astype(np.uint8)),
    )


def _build_full_shingle_sets(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Columns:
    shingles, offsets = _shingle_sets(batch["text"], similarity.shingle_words)
    low_bytes = _rows_as_bytes(
        _minhash_signatures(shingles, offsets, similarity.n_coordinates).astype(
            np.uint8
        )
    )
    return (
        batch["group"],
        batch["node"],
        batch["centrality"],
        low_bytes,
        to_lists(shingles.view(np.int64), offsets),
    )


def _find_candidate_pairs(
    similarity: SimilarityConfig, left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the pairs in each tile that are not yet connected and meet the match threshold.

    Only the low byte of each value is compared, so collisions may be overcounted but never undercounted.
    """
    sides = [left.flatten(), right.flatten()]
    labels = [side.field("label").to_numpy() for side in sides]
    signatures = [
        np.frombuffer(concat_text_bytes(side.field("low_bytes"))[0], np.uint8).reshape(
            -1, similarity.n_coordinates
        )
        for side in sides
    ]
    tile_ids = left.value_parent_indices().to_numpy()
    right_offsets = lengths_to_offsets(right.value_lengths().to_numpy())
    starts = np.arange(len(tile_ids)) + 1 if left is right else right_offsets[tile_ids]
    pair_counts = right_offsets[tile_ids + 1] - starts
    for rows in slices_by_size(pair_counts, _PAIRS_AT_ONCE):
        left_idx = np.repeat(np.arange(rows.start, rows.stop), pair_counts[rows])
        right_idx = concat_ranges(starts[rows], pair_counts[rows])
        unconnected = np.flatnonzero(labels[0][left_idx] != labels[1][right_idx])
        left_idx = left_idx[unconnected]
        right_idx = right_idx[unconnected]
        collisions = signatures[0].take(left_idx, axis=0) == signatures[1].take(
            right_idx, axis=0
        )
        is_candidate = (
            collisions.view(np.uint8).sum(axis=1, dtype=np.uint16)
            >= similarity.min_collisions
        )
        yield left_idx[is_candidate], right_idx[is_candidate]


def _find_verified_pairs(
    similarity: SimilarityConfig, left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the candidate pairs whose full shingle sets meet the Jaccard similarity threshold."""
    tile_offsets = [
        lengths_to_offsets(side.value_lengths().to_numpy()) for side in (left, right)
    ]
    for tile_id in range(len(left)):
        left_block = left.slice(tile_id, 1)
        right_block = left_block if left is right else right.slice(tile_id, 1)
        left_idx, right_idx = map(
            np.concatenate,
            zip(*_find_candidate_pairs(similarity, left_block, right_block)),
        )
        if len(left_idx):
            shingle_sets = [
                from_lists(side.flatten().field("shingles"))
                for side in (left_block, right_block)
            ]
            n_intersection = _intersection_sizes(*shingle_sets[0], *shingle_sets[1])[
                left_idx, right_idx
            ]
            n_union = (
                np.diff(shingle_sets[0][1])[left_idx]
                + np.diff(shingle_sets[1][1])[right_idx]
                - n_intersection
            )
            is_similar = 100 * n_intersection >= similarity.percent * n_union
            yield tile_offsets[0][tile_id] + left_idx[is_similar], tile_offsets[1][
                tile_id
            ] + right_idx[is_similar]


def _intersection_sizes(
    left_shingles: np.ndarray,
    left_offsets: np.ndarray,
    right_shingles: np.ndarray,
    right_offsets: np.ndarray,
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right sets, multiplying incidence matrices in chunks."""
    n_left = len(left_offsets) - 1
    n_right = len(right_offsets) - 1
    shingles = np.concatenate([left_shingles, right_shingles])
    order = np.argsort(shingles, kind="stable")
    rows = np.concatenate(
        [parent_indices(left_offsets), n_left + parent_indices(right_offsets)]
    )[order]
    is_run_start = run_start_mask(shingles[order])
    # The sort is stable, so a shingle is on both sides if its run starts in a left set and ends in a right set.
    in_both = (
        (rows[is_run_start] < n_left) & (rows[np.roll(is_run_start, -1)] >= n_left)
    )[np.cumsum(is_run_start) - 1]
    rows = rows[in_both]
    columns = np.cumsum(is_run_start[in_both]) - 1

    counts = np.zeros((n_left, n_right), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_width = _CELLS_AT_ONCE // (n_left + n_right)
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (n_left + n_right, min(chunk_width, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        counts += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    return counts
