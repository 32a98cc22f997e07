"""Exact top-k by inner product: a Voronoi join of queries and rows.

Pivots split queries and rows into cells. Summaries of the cells (how many rows
lie how far from their pivot) bound from below the k-th best score of every query
in a cell, and from above the score of any row with any of those queries. A row
goes only to the cells of queries it can matter to, where the search is solved
exactly on integer vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.shared import stored
from stocktake.llm.vectors import matrix_of, packed_vectors, part, shares, solve_tiles

PIVOTS, PIVOT_SAMPLE, SHELLS = 16, 4096, 32
QUERY_ROWS = 4096


def _pivots(rows: DataFrame, count: int) -> np.ndarray:
    """Centres of a bounded sample of vectors, after a few rounds of k-means."""
    sample = rows.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE).select("vector").toArrow()
    vectors = matrix_of(sample.column("vector"))
    centres = vectors[:count].copy()
    for _ in range(8 if len(vectors) else 0):
        nearest = _distances(vectors, centres).argmin(axis=1)
        centres = np.array([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    return centres


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * vectors @ centres.T
    return np.sqrt(np.maximum(squares, 0))


def least_radii(centres: np.ndarray, reach: dict[int, float], shells: list[tuple[int, float, int]], k: int) -> list[tuple[int, int, float]]:
    """(cell, group, radius): how far from its pivot a row of a cell must lie to
    matter to a group of queries.

    ``reach`` has each group's largest distance from its pivot; ``shells`` has
    (cell, largest distance, rows). For a query q = p + u and a row x = c + v, q.x
    differs from p.c by |u||c| + (|p| + |u|)|v| at most.
    """
    norms, needs = np.linalg.norm(centres, axis=1), []
    for group, far in reach.items():
        steep = norms[group] + far
        middle = centres[group] @ centres.T
        sure = sorted(((middle[c] - far * norms[c] - steep * r, n) for c, r, n in shells), reverse=True)
        threshold, rows = -np.inf, 0
        for score, n in sure:
            rows += n
            if rows > k:  # one of them may be the query itself
                threshold = score
                break
        for cell in sorted({c for c, *_ in shells}):
            gap = threshold - middle[cell] - far * norms[cell] - 1e-6 * (1 + abs(threshold))
            needs.append((cell, group, float(gap / steep) if steep > 0 else (0.0 if gap <= 0 else np.inf)))
    return needs


def _solve(k: int):
    def solve(query_ids, queries, ids, rows):
        found = []
        for start in range(0, len(queries), 512):
            scores = queries[start:start + 512] @ rows.T
            for query, line in zip(query_ids[start:start + 512], scores, strict=True):
                line[ids == query] = -np.inf
                least = np.partition(line, -k)[-k] if len(line) > k else -np.inf
                near = np.flatnonzero((line >= least) & (line > -np.inf))
                near = near[np.lexsort((ids[near], -line[near]))[:k]]
                found += [(query, ids[x], int(line[x])) for x in near]
        return found
    return solve


def top_inner_products(table: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                       scale: int = 256, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` rows with the largest
    inner product, or all rows if there are fewer; ties go to the smaller id.

    Components x become floor(scale * x). ``is_query`` is a condition on the
    column ``id``; candidates are all rows but the query's own. Scores are exact
    while they stay below 2^53. Vectors that are null, of an unusual length, or
    hold null or non-finite components take no part. Of rows that share an id,
    one counts. Other columns are ignored.
    """
    spark = table.sparkSession
    rows = packed_vectors(table, id_col, vector_col, change=lambda m: np.floor(scale * m))
    centres = _pivots(rows, pivots)
    if not len(centres):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                far = _distances(matrix_of(batch.column("vector")), centres)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far.argmin(axis=1), pa.int32()), pa.array(far.min(axis=1))],
                                                 names=["id", "vector", "cell", "radius"])

    placed = stored(rows.mapInArrow(assign, "id long, vector binary, cell int, radius double"), "cells")
    groups = {r["cell"]: r for r in placed.filter(is_query).groupBy("cell").agg(F.max("radius").alias("far"), F.count(F.lit(1)).alias("n")).collect()}
    widest = placed.agg(F.max("radius")).first()[0] or 1.0
    shells = placed.groupBy("cell", F.floor(F.col("radius") / widest * SHELLS)).agg(F.max("radius"), F.count(F.lit(1))).collect()
    needs = least_radii(centres, {c: r["far"] for c, r in groups.items()}, [(c, r, n) for c, _, r, n in shells], k)

    blocks = {c: shares(r["n"], QUERY_ROWS) for c, r in groups.items()}
    wanted = spark.createDataFrame([(c, g, b, need) for c, g, need in needs for b in range(blocks[g])], "cell int, grp int, block int, need double")
    tiles = shares(placed.count())
    sent = placed.join(F.broadcast(wanted), "cell").filter("radius >= need").select("grp", "block", part(tiles).alias("tile"), "id", "vector")
    sizes = spark.createDataFrame(list(blocks.items()), "cell int, blocks int")
    asked = (placed.filter(is_query).join(F.broadcast(sizes), "cell")
             .select(F.col("cell").alias("grp"), part(F.col("blocks")).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), "id", "vector"))
    return solve_tiles(asked, sent, ["grp", "block", "tile"], k, True, _solve(k), "long")
