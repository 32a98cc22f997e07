"""Vector tables as packed rows, and joins of their tiles."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.shared import stored

TILE_ROWS = 8192


def packed_vectors(table: DataFrame, id_col: str, vector_col: str, zero: bool = True,
                   change: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """(id, vector) with vectors as little-endian doubles, stored.

    Rows take part if the id is not null and the vector has the table's usual
    length and only finite components, not all zero unless ``zero``. Of rows that
    share an id, one counts. ``change`` is applied to the matrix of vectors.
    """
    size = F.size(vector_col)
    usual = table.filter(size > 0).groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    width = usual["size"] if usual else 1

    def pack(batches):
        for batch in batches:
            matrix = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            fine = np.isfinite(matrix).all(axis=1) & (zero | matrix.any(axis=1))
            matrix = np.ascontiguousarray(change(matrix[fine]) if change else matrix[fine])
            rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * width), len(matrix), [None, pa.py_buffer(matrix.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(fine)), rows.cast(pa.binary())], names=["id", "vector"])

    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter("id is not null").filter(F.size("vector") == width)
    return stored(rows.mapInArrow(pack, "id long, vector binary").groupBy("id").agg(F.min("vector").alias("vector")), "vectors")


def matrix_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = column.to_pylist()
    return np.frombuffer(b"".join(vectors), dtype="<f8").reshape(len(vectors), len(vectors[0]) // 8 if vectors else 0)


def part(parts: int | Column) -> Column:
    """One of ``parts`` equal shares of the rows, by a hash of the id."""
    return F.pmod(F.xxhash64("id"), parts if isinstance(parts, Column) else F.lit(parts)).cast("int")


def shares(rows: int, size: int = TILE_ROWS) -> int:
    return max(1, -(-rows // size))


def solve_tiles(queries: DataFrame, rows: DataFrame, keys: list[str], k: int, descending: bool,
                solve: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple]], score: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the best ``k`` over all tiles.

    Both sides have id and vector; ``solve`` gets those of one tile, which
    ``keys`` name, and returns (query, row, score) with each query's best ``k``.
    """
    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = solve(left.column("id").to_numpy(), matrix_of(left.column("vector")), right.column("id").to_numpy(), matrix_of(right.column("vector")))
        columns = zip(*found, strict=True) if found else ((), (), ())
        kinds = (pa.int64(), pa.int64(), pa.int64() if score == "long" else pa.float64())
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"])

    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # both sides may stem from one table
    best = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(tile, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if descending else F.asc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
