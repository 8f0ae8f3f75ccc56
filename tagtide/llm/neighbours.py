"""Exact k-nearest-neighbour search by cosine similarity, using a block matrix join on quantised vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is processed by one task, which
quantises the vectors to int8 and multiplies them tile by tile. The quantisation error is bounded, so most pairs
can be pruned with no false negatives. The rest are rescored in double precision and merged using top-k heaps.
"""

import heapq
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tagtide.llm.arrays import from_lists, parent_indices, run_offsets
from tagtide.llm.tasks import Columns, map_cogroups
from tagtide.operators.grouping import top_n_per_group

_QUERY_TILE, _CANDIDATE_TILE = 256, 4096
_QUANTIZATION_LEVELS = 127
# Allows for rounding error in the bounds themselves, which are computed in single precision.
_ROUNDING_TOLERANCE = 1e-5


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_values: int = 2**22
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each block holds about
    ``block_values`` vector components. Ties go to the smaller ``vec_id``, and a query never matches its own id.

    Rows are skipped if the id or vector is null, or the vector is empty, zero or has a null or non-finite
    component. Vectors of different dimensions are not compared. Duplicate ids are merged, keeping the highest
    score. A query with fewer than ``k`` candidates returns all of them, and one with none produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _select_valid_vectors(queries)
    candidates = _select_valid_vectors(candidates)
    n_query_blocks = _n_blocks(queries, block_values)
    min_candidate_blocks = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
    )
    n_candidate_blocks = max(_n_blocks(candidates, block_values), min_candidate_blocks)

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        other_block_ids = explode(
            sequence(lit(0).cast("long"), lit(n_other_blocks - 1))
        )
        block_id = pmod(xxhash64("vec_id", "embedding"), lit(n_blocks))
        with_block_id = df.withColumns(
            {block_col: block_id, "length": size("embedding")}
        )
        return with_block_id.withColumn(other_block_col, other_block_ids).groupBy(
            "length", "query_block", "candidate_block"
        )

    matches = map_cogroups(
        partial(_search_block, k),
        "query_id long, vec_id long, score double",
        group_by_block_pair(
            queries.distinct(),
            "query_block",
            n_query_blocks,
            "candidate_block",
            n_candidate_blocks,
        ),
        group_by_block_pair(
            candidates.distinct(),
            "candidate_block",
            n_candidate_blocks,
            "query_block",
            n_query_blocks,
        ),
    )
    best_scores = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_n_per_group(
        best_scores, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    use_double = dict(df.dtypes)["embedding"] != "array<float>"
    embedding = col("embedding").cast("array<double>" if use_double else "array<float>")
    return df.select(
        col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")
    ).filter("vec_id is not null and size(embedding) > 0")


def _n_blocks(vectors: DataFrame, block_values: int) -> int:
    (n_values,) = vectors.agg(F.sum(size("embedding"))).first()
    return math.ceil((n_values or 1) / block_values)


@dataclass(frozen=True)
class Block:
    """Vectors and their int8 quantisation. Each normalised vector is within ``errors`` of ``steps * codes``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Block":
        max_abs = np.abs(vectors).max(axis=1, initial=0)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        # Scaling by a power of two leaves the cosine exactly unchanged and keeps the squares from overflowing.
        max_abs, exponents = np.frexp(max_abs[is_valid].astype(np.float64))
        vectors = np.ldexp(vectors[is_valid].astype(np.float64), -exponents[:, None])
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        steps = max_abs / _QUANTIZATION_LEVELS
        codes = np.rint(vectors / steps[:, None]).astype(np.int8)
        errors = np.linalg.norm(vectors - codes * steps[:, None], axis=1)
        return cls(
            ids[is_valid],
            vectors,
            norms,
            codes,
            np.float32(steps / norms),
            np.float32(errors / norms),
        )

    def __getitem__(self, rows: slice | np.ndarray) -> "Block":
        return Block(*[column[rows] for column in vars(self).values()])

    def bounds(self, other: "Block") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pair's cosine similarity, using the Cauchy-Schwarz inequality."""
        # BLAS multiplies the codes exactly as long as every sum fits in the mantissa.
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * _QUANTIZATION_LEVELS**2 < 2**24
            else np.float64
        )
        estimate = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        estimate *= self.steps[:, None]
        estimate *= other.steps
        error = (1 + self.errors[:, None]) * other.errors + (
            self.errors[:, None] + _ROUNDING_TOLERANCE
        )
        return estimate - error, estimate + error

    def cosines(self, row: int, other: "Block", other_rows: np.ndarray) -> np.ndarray:
        """Compute cosine similarities, summing row by row so equal vectors score the same at any position."""
        return (other.vectors[other_rows] * self.vectors[row]).sum(axis=1) / (
            other.norms[other_rows] * self.norms[row]
        )


def _search_block(k: int, query_rows: pa.Table, candidate_rows: pa.Table) -> Columns:
    if not (query_rows.num_rows and candidate_rows.num_rows):
        return [], [], []
    queries = _build_block(query_rows)
    candidates = _limit_duplicate_vectors(_build_block(candidate_rows), k + 1)
    # Keeping this many top rows guarantees k distinct ids other than the query's own.
    shortlist_size = k + 1 + len(candidates.ids) - len(np.unique(candidates.ids))
    heaps = {query_id: [] for query_id in queries.ids.tolist()}
    for query_start in range(0, len(queries.ids), _QUERY_TILE):
        for candidate_start in range(0, len(candidates.ids), _CANDIDATE_TILE):
            tile = (
                queries[query_start : query_start + _QUERY_TILE],
                candidates[candidate_start : candidate_start + _CANDIDATE_TILE],
            )
            _search_tile(*tile, heaps, k, shortlist_size)
    matches = [
        (query_id, -negated_id, score)
        for query_id, heap in heaps.items()
        for score, negated_id in heap
    ]
    return list(zip(*matches)) or ([], [], [])


def _search_tile(
    queries: Block,
    candidates: Block,
    heaps: dict[int, list],
    k: int,
    shortlist_size: int,
) -> None:
    lower, upper = queries.bounds(candidates)
    thresholds = np.full(len(queries.ids), -np.inf)
    if len(candidates.ids) >= shortlist_size:
        thresholds = np.partition(lower, -shortlist_size, axis=1)[:, -shortlist_size]
    for row, query_id in enumerate(queries.ids.tolist()):
        heap = heaps[query_id]
        shortlist = np.flatnonzero(
            upper[row]
            >= (max(thresholds[row], heap[0][0]) if len(heap) == k else thresholds[row])
        )
        shortlist = shortlist[candidates.ids[shortlist] != query_id]
        scores = queries.cosines(row, candidates, shortlist)
        ids = candidates.ids[shortlist]
        for index in np.lexsort([ids, -scores])[:shortlist_size]:
            _push_top_k(heap, (float(scores[index]), -int(ids[index])), k)


def _push_top_k(heap: list, entry: tuple[float, int], k: int) -> None:
    """Push ``entry`` onto a min-heap of the top ``k`` entries, keeping only the highest score per id."""
    duplicate_index = next(
        (i for i, existing in enumerate(heap) if existing[1] == entry[1]), None
    )
    if duplicate_index is not None:
        heap[duplicate_index] = max(heap[duplicate_index], entry)
        heapq.heapify(heap)
    elif len(heap) < k:
        heapq.heappush(heap, entry)
    else:
        heapq.heappushpop(heap, entry)


def _build_block(rows: pa.Table) -> Block:
    values, _ = from_lists(rows["embedding"])
    return Block.of(rows["vec_id"].to_numpy(), values.reshape(rows.num_rows, -1))


def _limit_duplicate_vectors(block: Block, n: int) -> Block:
    """Keep the ``n`` smallest ids in each group of identical vectors, since ties are broken by id."""
    as_bytes = block.vectors.view(
        f"V{block.vectors.shape[1] * block.vectors.itemsize}"
    ).ravel()
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    order = np.lexsort([block.ids, group_ids])
    offsets = run_offsets(group_ids[order])
    return block[
        np.sort(order[np.arange(len(order)) - offsets[parent_indices(offsets)] < n])
    ]
