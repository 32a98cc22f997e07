"""Intermediate tables in the folder that driver and executors share, and batches
of a size that suits Python."""

from __future__ import annotations

import ctypes
import sys
import types
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from stocktake.session import fresh_dir

PART_ROWS = 500
_KEPT = "_kept_by_stocktake_worker"


def stored(df: DataFrame, name: str, compression: str = "snappy", group_rows: int | None = None) -> DataFrame:
    """``df`` written once to a new folder under ``spark.checkpoint.dir``.

    It cuts lineage, survives lost executors, and gives the planner the
    table's true size, so joins with it are chosen by size in bytes. Tasks hold a
    whole row group in memory; ``group_rows`` limits it for rows of several megabytes.
    """
    path = fresh_dir(df.sparkSession, name)
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut into a few hundred rows, so few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(start, PART_ROWS)


def private_name(name: str) -> str:
    """A column name that cannot clash with those of a caller's table."""
    return f"_{name}_{uuid.uuid4().hex[:8]}"


def kept_in_worker(key: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when a Python worker last asked for ``key``.

    Spark gives a worker many tasks in turn. Functions reach it by value, so their
    own globals do not outlive a task; this one value does, until another key asks.
    """
    kept = vars(sys.modules.setdefault(_KEPT, types.ModuleType(_KEPT)))
    if kept.get("key") != key:
        kept.pop("value", None)
        kept["value"] = make()
        kept["key"] = key
    return kept["value"]


def returning_memory(task: Callable) -> Callable:
    """``task`` for ``mapInArrow``, after which its worker hands freed memory back.

    Workers wait for later tasks beside those of other stages; what they hold on to
    would be missing there.
    """
    def run(batches):
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
                trim(0)

    return run
