"""Packing documents into as few training sequences as possible.

How well pieces fit together depends on their lengths alone, and a sequence of
fixed capacity has few different ones. So the corpus is reduced to a count for
each length; the packing is planned on those counts, and every piece then looks
up its place in the plan. The plan's work and size follow the capacity, not the
corpus.

The plan has two steps:

1. Dominance reduction (Martello and Toth). From the longest piece down, a small
   set that holds the piece is fixed for good where no other set with that piece
   can lead to fewer sequences: the piece alone, with one that fills the sequence
   or is the longest to fit, or with two, where their rule allows.
2. What remains is packed best-fit, longest first: into the sequence with the
   least room that is still enough.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.shared import stored
from stocktake.llm.word_ids import id_bytes, shared_encoder, with_end

CAPACITY = 2048
BROADCAST_ROWS = 1_000_000


@dataclass
class Plan:
    """Runs of equally long pieces and their places.

    A run has (length, first, count, sequence, offset, each): of the pieces of one
    length, those numbered from ``first`` on go to the sequences from ``sequence``
    on, ``each`` to every one, side by side from ``offset`` on.
    """
    runs: list[tuple[int, int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of each piece, told by length and number."""
        length, first, _, sequence, offset, each = np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 6).T
        run = np.searchsorted(length << 44 | first, lengths << 44 | numbers, side="right") - 1
        later, within = np.divmod(numbers - first[run], each[run])
        return sequence[run] + later, offset[run] + within * lengths


def _dominating(counts: np.ndarray, longest: int) -> list[int] | None:
    """A set with a piece of length ``longest`` that dominates all others with it."""
    counts = counts.copy()
    counts[longest] -= 1
    room = len(counts) - 1 - longest
    present = np.flatnonzero(counts)
    least = np.repeat(present[:3], np.minimum(counts[present[:3]], 3))[:3]
    if not len(least) or least[0] > room:
        return [longest]
    second = int(present[present <= room][-1])
    if second == room or len(least) < 2 or least[:2].sum() > room:
        return [longest, second]
    if len(least) == 3 and least.sum() <= room:
        return None
    counts[second] -= 1
    third = np.flatnonzero(counts[:room - second + 1])
    if not len(third):
        return None
    counts[second] += 1
    above = np.flatnonzero(counts[third[-1] + 1:])[:2] + third[-1] + 1
    pair = np.repeat(above, np.minimum(counts[above], 2))[:2]
    return [longest, second, int(third[-1])] if len(pair) < 2 or pair.sum() > room else None


def plan_packing(counts: np.ndarray) -> Plan:
    """The plan for ``counts[n]`` pieces of each length n up to the capacity."""
    capacity, left, used, plan = len(counts) - 1, counts.astype(np.int64), np.zeros(len(counts), np.int64), Plan()

    def place(length: int, count: int, sequence: int, offset: int, each: int = 1) -> None:
        plan.runs.append((length, int(used[length]), count, sequence, offset, each))
        used[length] += count
        left[length] -= count

    for longest in range(capacity, 0, -1):
        while left[longest] and (chosen := _dominating(left, longest)):
            times = min(int(left[n]) // chosen.count(n) for n in chosen)
            for k, length in enumerate(chosen):
                place(length, times, plan.sequences, sum(chosen[:k]))
            plan.sequences += times

    # Stretches (first sequence, how many) of open sequences, by the room they have.
    open_at: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    has = np.zeros(capacity + 1, dtype=bool)
    for length in range(capacity, 0, -1):
        while count := int(left[length]):
            room = length + int(has[length:].argmax())
            fits = (room if has[room] else capacity) // length
            times, each = (count // fits, fits) if count >= fits else (1, count)
            if has[room]:
                first, size = open_at[room].pop()
                times = min(times, size)
                if times < size:
                    open_at[room].append((first + times, size - times))
                has[room] = bool(open_at[room])
            else:
                room, first = capacity, plan.sequences
                plan.sequences += times
            place(length, times * each, first, capacity - room, each)
            open_at[room - each * length].append((first, times))
            has[room - each * length] = room > each * length
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids, sequence_id, offset) per piece.

    Every whole text is encoded and ended with ``end_id``. Only documents of more
    than ``capacity`` ids are cut, into pieces of that length and a last one.
    ``start`` counts the document's ids before the piece; ``ids`` are little-endian
    unsigned 32-bit integers; ``offset`` is the piece's place in its sequence, whose
    pieces leave no gap. A null text counts as empty: its document is the end id
    alone. Repeated rows and null ids are packed like others; other columns are
    ignored.
    """
    spark = docs.sparkSession
    encoder_of = shared_encoder(spark, Path(tokenizer_file).read_text(encoding="utf-8"))

    def cut(batches):
        encoder, task, met = encoder_of(), TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            at = 0
            for ids, sizes in encoder.encode(batch.column(0)):
                ids, sizes = with_end(ids, sizes, end_id)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lengths = np.minimum(sizes[owner] - piece * capacity, capacity)
                # Number pieces of equal length on, in the order in which they come.
                order = np.argsort(lengths, kind="stable")
                ranked = lengths[order]
                number = np.empty(len(order), dtype=np.int64)
                number[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + met[ranked]
                met += np.bincount(lengths, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(at, len(sizes)).take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                     pa.array(lengths), id_bytes(ids, lengths), pa.array(np.full(len(owner), task, np.int32)), pa.array(number)],
                    names=["id", "piece", "start", "length", "ids", "task", "number"])
                at += len(sizes)

    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    kind = rows.schema["id"].dataType.simpleString()
    pieces = stored(rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary, task int, number long"), "pieces", "zstd")

    met = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in met.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = spark.sparkContext.broadcast(plan_packing(counts))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = met.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if met.count() <= BROADCAST_ROWS:
        before = F.broadcast(before)

    def place(batches):
        for batch in batches:
            sequence, offset = plan.value.places(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = pieces.join(before, ["task", "length"]).select("id", "piece", "start", "length", "ids", (F.col("number") + F.col("before")).alias("number"))
    placed = numbered.mapInArrow(place, f"id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids, lengths) per sequence: its pieces' ids one after another,
    and the length of each piece, to keep attention inside documents."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids", "length")))
    return placed.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"),
        F.transform("pieces", lambda p: p["length"]).alias("lengths"))
