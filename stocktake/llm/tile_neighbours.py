"""Nearest neighbours by a block matrix join of quantised vectors.

Queries and rows are cut into blocks. For each pair of blocks, a product of 8-bit
matrices gives all distances with a known error: what rounding took from either
vector. Pairs whose least possible distance is beyond the k-th largest possible
one are out; the rest are measured on the original doubles, and a heap keeps each
query's nearest. The bounds hold for every pair, so nothing near is lost.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.vectors import packed_vectors, part, shares, solve_tiles

QUERY_ROWS = 16_384
STEP = 512


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as 8-bit integers, the scale of each and the length of its error."""
    scales = np.abs(vectors).max(axis=1) / 127
    scales[scales == 0] = 1
    small = np.rint(vectors / scales[:, None]).astype(np.int8)
    return small, scales, np.linalg.norm(vectors - small * scales[:, None], axis=1)


def _solve(k: int):
    def solve(query_ids, queries, ids, rows):
        # Sums of 8-bit products are whole numbers that floats hold exactly: singles up to 1,040 dimensions.
        exact = np.float32 if rows.shape[1] <= 1040 else np.float64
        (small_q, scale_q, error_q), (small_x, scale_x, error_x) = quantise(queries), quantise(rows)
        small_q, small_x = small_q.astype(exact), small_x.astype(exact)
        square_q, square_x = (((s.astype(np.float64) ** 2).sum(axis=1) * c ** 2) for s, c in ((small_q, scale_q), (small_x, scale_x)))
        found = []
        for start in range(0, len(queries), STEP):
            at = slice(start, start + STEP)
            products = (small_q[at] @ small_x.T).astype(np.float64) * scale_q[at, None] * scale_x
            distances = np.sqrt(np.maximum(square_q[at, None] + square_x - 2 * products, 0))
            slack = (error_q[at, None] + error_x) + 1e-6 * np.sqrt(square_q[at, None] + square_x)
            for n, query in enumerate(query_ids[at]):
                other = np.flatnonzero(ids != query)
                low, high = distances[n, other] - slack[n, other], distances[n, other] + slack[n, other]
                if len(other) > k:
                    other = other[low <= np.partition(high, k - 1)[k - 1]]
                exactly = np.sqrt(((rows[other] - queries[start + n]) ** 2).sum(axis=1))
                nearest = heapq.nsmallest(k, zip(exactly.tolist(), ids[other].tolist(), strict=True))
                found += [(query, row, distance) for distance, row in nearest]
        return found
    return solve


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest rows by
    Euclidean distance in doubles, or all rows if there are fewer; ties go to the
    smaller id.

    ``is_query`` is a condition on the column ``id``; candidates are all rows but
    the query's own. Vectors that are null, zero, of an unusual length, or hold
    null or non-finite components take no part. Of rows that share an id, one
    counts. Other columns are ignored.
    """
    rows = packed_vectors(table, id_col, vector_col, zero=False)
    queries = rows.filter(is_query)
    blocks, tiles = shares(queries.count(), QUERY_ROWS), shares(rows.count())
    asked = queries.select(part(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), "id", "vector")
    offered = rows.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), part(tiles).alias("tile"), "id", "vector")
    return solve_tiles(asked, offered, ["block", "tile"], k, False, _solve(k), "double")
