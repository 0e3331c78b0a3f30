"""Exact top-k inner products by columnar branch and bound (de Vries et al., SIGMOD 2002).

Queries and candidates are partitioned into blocks, and each pair of blocks (a tile) is one bounded
unit of work. Within a tile, vectors are stored by dimension. Inner products are accumulated a few
dimensions at a time, and a candidate is pruned once the upper bound given by the residual norms of
both vectors rules it out of the top k.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DIMENSIONS_PER_STEP = 8
_PAIRS_PER_BATCH = 1 << 18
_COMPACTION_THRESHOLD = 0.1
_ROUNDING_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


class Vertical(NamedTuple):
    """Vectors in columnar layout: ``values[d]`` holds dimension d of every vector.

    ``mass[s]`` is an upper bound on each vector's residual norm after step s.
    """

    ids: np.ndarray
    values: np.ndarray
    mass: np.ndarray

    def part(self, start: int, end: int) -> "Vertical":
        return Vertical(*(array[..., start:end] for array in self))


def quantize(vector_col: str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    doubles = F.col(vector_col).cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    queries_per_block: int = 8192,
    candidates_per_block: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches its own id. Ranks
    start at 1 and ties go to the smaller id. If there are fewer than ``k`` candidates, all are
    returned. Rows with a null id, vector or component are dropped, and duplicate ids keep the
    greatest vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    query_blocks = max(1, ceil(queries.count() / queries_per_block))
    candidate_blocks = max(1, ceil(candidates.count() / candidates_per_block))
    query_tiles = _assign_tiles(
        queries, ("query_block", query_blocks), ("candidate_block", candidate_blocks)
    )
    candidate_tiles = _assign_tiles(
        candidates, ("candidate_block", candidate_blocks), ("query_block", query_blocks)
    )
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def prune_pairs(
    queries: Vertical, candidates: Vertical, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query index, candidate index and score for pairs that may reach their threshold."""
    steps = enumerate(range(0, len(queries.values), _DIMENSIONS_PER_STEP))
    scores = 0
    # While most pairs are still active, a dense matrix product is cheaper than indexing them.
    for step, start_dim in steps:
        dims = slice(start_dim, start_dim + _DIMENSIONS_PER_STEP)
        scores = scores + queries.values[dims].T @ candidates.values[dims]
        active = (
            scores + np.outer(queries.mass[step], candidates.mass[step])
            >= thresholds[:, None]
        )
        if active.mean() <= _COMPACTION_THRESHOLD:
            break
    (query_idx, cand_idx), scores = np.nonzero(active), scores[active]
    for step, start_dim in steps:
        dims = slice(start_dim, start_dim + _DIMENSIONS_PER_STEP)
        scores += (
            queries.values[dims, query_idx] * candidates.values[dims, cand_idx]
        ).sum(axis=0)
        active = (
            scores + queries.mass[step, query_idx] * candidates.mass[step, cand_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[active]
        cand_idx = cand_idx[active]
        scores = scores[active]
    return query_idx, cand_idx, scores


def to_vertical_layout(*tables: pa.Table) -> list[Vertical]:
    """Convert vector tables to a common columnar layout, in the fastest dtype that stays exact."""
    vector_arrays = [table["vector"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in vector_arrays]
    steps = max(1, *(ceil(length.max() / _DIMENSIONS_PER_STEP) for length in lengths))
    layouts, product_bound = [], 1.0
    for table, vectors, length in zip(tables, vector_arrays, lengths):
        values = np.zeros((steps * _DIMENSIONS_PER_STEP, len(vectors)), np.int64)
        values.T[np.arange(len(values)) < length[:, None]] = (
            vectors.flatten().to_numpy()
        )
        squares = (
            np.square(values, dtype=float).reshape(steps, -1, len(vectors)).sum(axis=1)
        )
        suffix_norms = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])
        residual_norms = np.vstack([suffix_norms[1:], np.zeros(len(vectors))])
        residual_norms += np.sqrt(_ROUNDING_TOLERANCE) * suffix_norms[0]
        product_bound *= max(suffix_norms[0].max(), 1)
        layouts.append(Vertical(table["vec_id"].to_numpy(), values, residual_norms))
    dtype = (
        float
        if product_bound < 2**52
        else np.int64 if product_bound < 2**62 else object
    )
    return [layout._replace(values=layout.values.astype(dtype)) for layout in layouts]


def _assign_tiles(
    vectors: DataFrame, own_axis: tuple[str, int], other_axis: tuple[str, int]
):
    """Group valid vectors by tile, hashing on ``own_axis`` and replicating along ``other_axis``."""
    valid_vectors = (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    return (
        valid_vectors.withColumn(own_axis[0], F.pmod(F.hash("vec_id"), own_axis[1]))
        .withColumn(
            other_axis[0], F.explode(F.sequence(F.lit(0), F.lit(other_axis[1] - 1)))
        )
        .groupBy("query_block", "candidate_block")
    )


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    top_k = np.zeros((3, 0), np.int64)
    if not query_rows.num_rows or not candidate_rows.num_rows:
        return pa.table(list(top_k), column_names)
    queries, candidates = to_vertical_layout(query_rows, candidate_rows)
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(candidates.ids):
        # Start with small batches while thresholds are low; they raise them for later batches.
        end = start + min(start + k + 1, max(1, _PAIRS_PER_BATCH // len(thresholds)))
        batch = candidates.part(start, end)
        query_idx, cand_idx, scores = prune_pairs(queries, batch, thresholds)
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        matches = np.array([query_idx, batch.ids[cand_idx], scores])[
            :, queries.ids[query_idx] != batch.ids[cand_idx]
        ]
        top_k = np.hstack([top_k, matches])
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k, start = top_k[:, ranks < k], end
    return pa.table([queries.ids[top_k[0]], top_k[1], top_k[2]], column_names)
