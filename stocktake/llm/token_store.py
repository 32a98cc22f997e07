"""Token ids in directly addressable codes.

Ids are split into chunks of 8 bits. Level 0 holds every id's lowest chunk, and
a bitmap marks the ids that go on; their next chunks stand in level 1, and so
on. A rank directory counts the marks before each 512 bits, so the place of an
id's next chunk is one lookup and one short count: any token can be read alone,
without decoding those before it.

A store is a table of blocks in ascending document order. Blocks hold whole
documents, and each row has its place in the file, so a file's blocks can be
found by position from their statistics.
"""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.word_ids import shared_encoder, with_end

BLOCK_TOKENS = 1 << 20
RANK_BITS = 512
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_BLOCK = pa.schema([("file", pa.int32()), ("file_start", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL))])
_BLOCK_SQL = ("file int, file_start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
              "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The chunk levels of unsigned 32-bit ids."""
    levels = []
    while True:
        higher = ids >> 8
        more = higher > 0
        marks = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-max(1, len(more)) // RANK_BITS) * RANK_BITS, dtype=np.uint8)
        padded[:len(more)] = more
        ranks = np.concatenate([[0], np.cumsum(padded.reshape(-1, RANK_BITS).sum(axis=1, dtype=np.int64))[:-1]])
        levels.append({"chunks": (ids & 255).astype(np.uint8).tobytes(), "more": marks.tobytes(),
                       "ranks": ranks.astype("<u4").tobytes()})
        if not more.any():
            return levels
        ids = higher[more]


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, dtype=np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], dtype=np.uint8).astype(np.uint32)
        if len(ids):
            more = np.unpackbits(np.frombuffer(level["more"], dtype=np.uint8), count=len(chunks), bitorder="little").view(bool)
            chunks[more] |= ids << 8
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One id of a block, found through the rank directories alone."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << 8 * depth
        if not level["more"][place >> 3] >> (place & 7) & 1:
            break
        group = place // RANK_BITS
        before = int.from_bytes(level["more"][group * RANK_BITS // 8:place // 8 + 1], "little")
        before &= (1 << (place - group * RANK_BITS)) - 1
        place = int.from_bytes(level["ranks"][4 * group:4 * group + 4], "little") + before.bit_count()
    return value


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text, end it with ``end_id`` and write the store to the
    new folder ``path``, in ascending order of the documents' integer ids.

    A null text counts as empty: its document holds the end id alone. Rows whose
    id is null come first, repeated rows are stored as often as they occur, and
    other columns are ignored. A block ends with the document that fills it.
    """
    encoder_of = shared_encoder(docs.sparkSession, Path(tokenizer_file).read_text(encoding="utf-8"))

    def write(batches):
        encoder, file, start = encoder_of(), TaskContext.get().partitionId(), 0
        doc_ids, lengths, parts, size = [], [], [], 0

        def block():
            row = {"file": file, "file_start": start, "n_tokens": size, "doc_ids": doc_ids, "lengths": lengths,
                   "levels": pack(np.concatenate(parts))}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

        for batch in batches:
            at = 0
            for ids, sizes in encoder.encode(batch.column(1)):
                ids, sizes = with_end(ids, sizes, end_id)
                ends, first = np.cumsum(sizes), 0
                while first < len(sizes):
                    before = ends[first - 1] if first else 0
                    last = min(int(np.searchsorted(ends, before + block_tokens - size)) + 1, len(sizes))
                    doc_ids += batch.column(0).slice(at + first, last - first).to_pylist()
                    lengths += sizes[first:last].tolist()
                    parts.append(ids[before:ends[last - 1]])
                    size += len(parts[-1])
                    if size >= block_tokens:
                        yield block()
                        start, size, doc_ids, lengths, parts = start + size, 0, [], [], []
                    first = last
                at += len(sizes)
        if parts:
            yield block()

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    ordered.mapInArrow(write, _BLOCK_SQL).write.parquet(path)


def _file_starts(spark: SparkSession, path: str) -> dict[int, int]:
    """The number of tokens before each file; there is one row for each file."""
    sizes = spark.read.schema(_BLOCK_SQL).parquet(path).groupBy("file").agg(F.sum("n_tokens").alias("n")).collect()
    starts, total = {}, 0
    for file, n in sorted(map(tuple, sizes)):
        starts[file], total = total, total + n
    return starts


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per stored document, from the files:
    its first token's position in the store, its length with the end id, and the
    checksum of its ids as little-endian unsigned 32-bit integers."""
    starts = spark.sparkContext.broadcast(_file_starts(spark, path))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = memoryview(unpack(row["levels"]).astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"])
                firsts = ends - row["lengths"]
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(firsts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(firsts + starts.value[row["file"]] + row["file_start"], pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(_BLOCK_SQL).parquet(path).select("file", "file_start", "doc_ids", "lengths", "levels")
    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """The token at a position of the store, read from the one block that has it."""
    starts = _file_starts(spark, path)
    file = max((f for f, start in starts.items() if start <= position), default=None)
    place = position - starts.get(file, 0)
    row = (spark.read.schema(_BLOCK_SQL).parquet(path)
           .filter((F.col("file") == file) & (F.col("file_start") <= place) & (F.col("file_start") + F.col("n_tokens") > place))
           .select("file_start", "levels").first())
    if position < 0 or row is None:
        raise IndexError(f"the store has no token {position}")
    return token_at([level.asDict() for level in row["levels"]], place - row["file_start"])
