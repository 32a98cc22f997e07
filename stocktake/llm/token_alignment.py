"""Aligning the tokens of two tokenizers over the same texts.

Two tokens are linked where their bytes overlap, and a text is cut into groups
where tokens of both end together. The corpus then says how often two ids are
linked, which tells the best counterpart of an id.

1. Neither tokenizer merges across a single space between other characters, so
   a text falls into stretches there, and equal stretches have equal tokens.
   Each different stretch of a few megabytes of text is encoded once.
2. Their tokens are aligned in lockstep: one vector of pointer pairs walks all
   of them at once. In each step every pair emits a link and moves the pointer
   whose token ends first, or both, which is a cut; pairs at their end drop out.
   Tokens are dealt to the pairs in equal parts, so a long text holds up nobody.
3. A document is put together from its stretches. The links of each id pair are
   summed over the corpus in Spark, and every unit of texts gets back the counts
   of the pairs that it holds.
"""

from __future__ import annotations

import hashlib
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.shared import kept_in_worker, stored
from stocktake.llm.word_ids import laid_out, text_slices, visible_bytes

UNIT_BYTES = 1 << 22
UNITS_TOGETHER = 2
WALKED_TOKENS = 16
SPACE = "▁"
# How the byte-level tokenizer splits a text before it merges.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts with a space at an end or beside other white space need a closer look.
_UNEVEN = r"(^| )([\s\pZ\x0b\x1c-\x1f\x{85}]|$)"
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Side:
    """One tokenizer: encodes text that begins with a space, and knows the bytes of
    each of its ids."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def encode(self, texts: list[str]) -> np.ndarray:
        raise NotImplementedError

    def tokens(self, even: list[str], odd: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, their ends) in the bytes of all texts one after another, each with a
        space before it. ``even`` texts can be encoded together."""
        joined = [" ".join(even[k:k + 5000]) for k in range(0, len(even), 5000)]
        ids = self.encode([*joined, *odd])
        return ids, np.cumsum(self.lengths[ids])

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of ids one after another."""
        return self.bytes[laid_out(self.starts[ids], self.lengths[ids])]


class ByteSide(Side):
    """A byte-level BPE tokenizer in the JSON format of ``tokenizers``."""

    def __init__(self, definition: str):
        byte, vocabulary = visible_bytes(), json.loads(definition)["model"]["vocab"]
        ranks = {bytes(byte[c] for c in token): number for token, number in vocabulary.items() if all(c in byte for c in token)}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            tokens[number] = token
        super().__init__(tokens)
        # Special tokens are not among the merged ones, so their strings are plain text.
        merged = {t: n for t, n in ranks.items() if not t.startswith(b"<|") or not t.endswith(b"|>")}
        self.model = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=merged, special_tokens={})

    def encode(self, texts: list[str]) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint32), *(self.model.encode_to_numpy(" " + text) for text in texts)]).astype(np.int64)


class PieceSide(Side):
    """A ``sentencepiece`` model that puts a space before every text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        super().__init__([bytes([int(p[3:5], 16)]) if self.model.is_byte(k) else p.replace(SPACE, " ").encode() for k, p in enumerate(pieces)])

    def encode(self, texts: list[str]) -> np.ndarray:
        return np.array([k for ids in self.model.encode(texts, num_threads=1) for k in ids], dtype=np.int64)


def walk(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links (a, b) between the tokens of two lists, given where they end, and
    whether both end there; in the order of the text.

    Every ``WALKED_TOKENS`` tokens of the first list have a pair of pointers.
    """
    last = np.arange(len(ends_a))[WALKED_TOKENS - 1::WALKED_TOKENS]
    last = np.unique(np.append(last, len(ends_a) - 1)) if len(ends_a) else last
    a = np.concatenate([[0], last[:-1] + 1])[:len(last)]
    b = np.searchsorted(ends_b, np.concatenate([[0], ends_a[last[:-1]]])[:len(last)], side="right")
    walker, steps = np.arange(len(last)), []
    while len(walker):
        end_a, end_b = ends_a[a], ends_b[b]
        steps.append((walker, a, b, end_a == end_b))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        on = a <= last[walker]
        walker, a, b = walker[on], a[on], b[on]
    if not steps:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    walker, a, b, cut = map(np.concatenate, zip(*steps, strict=True))
    order = np.argsort(walker, kind="stable")
    return a[order], b[order], cut[order]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over runs of the given sizes; 0 for empty ones."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class Aligner:
    def __init__(self, definition: str, model: bytes):
        self.a, self.b = ByteSide(definition), PieceSide(model)
        self.numbers = pa.array(map(str, range(max(len(self.a.lengths), len(self.b.lengths)))), pa.string())

    def _stretches(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The different stretches, the number of each in turn, and how many a text has."""
        split = pc.split_pattern(texts, " ")
        uneven = np.flatnonzero(pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)).tolist()
        sizes = pc.list_value_length(split).to_numpy().astype(np.int64)
        words = split.flatten()
        if uneven:
            parts, at, done = [], np.cumsum(sizes) - sizes, 0
            for k in uneven:
                closer = _CUT.split(texts[k].as_py())
                parts += [words.slice(done, at[k] - done), pa.array(closer, pa.string())]
                done, sizes[k] = at[k] + sizes[k], len(closer)
            words = pa.concat_arrays([*parts, words.slice(done)])
        coded = words.dictionary_encode()
        return coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), sizes

    def _spelled_groups(self, ids_a, ids_b, stretch_a, stretch_b, group_a, group_b, n: int) -> pa.Array:
        """The groups of each stretch as text: ids of a, a bar, ids of b, a semicolon."""
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        ids, stretch = np.concatenate([ids_a, ids_b])[order], np.concatenate([stretch_a, stretch_b])[order]
        place = np.concatenate([2 * group_a, 2 * group_b + 1])[order]
        ends = np.append(place[1:] != place[:-1], True)
        sign = np.where(~ends, 0, np.where(place % 2 == 0, 1, 2))
        sign[np.flatnonzero(np.append(stretch[1:] != stretch[:-1], True))] = 3
        spelled = pc.binary_join_element_wise(self.numbers.take(pa.array(ids)), pa.array([",", "|", ";", ""]).take(pa.array(sign)), "")
        bounds = np.concatenate([[0], np.cumsum(np.bincount(stretch, minlength=n))]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(bounds, spelled), "")

    def _faithful(self, texts: list[str]) -> list[bool]:
        """Whether the tokens of both sides spell each text."""
        return [all(side.spelled(side.encode([text])).tobytes() == f" {text}".encode() for side in (self.a, self.b)) for text in texts]

    def align(self, texts: pa.Array, checked: bool = False) -> dict[str, np.ndarray | list]:
        """Per text the counts and the digest of its groups. For later: the different
        id pairs and how many links each has here, the pair of every link of every
        stretch, and the stretches of every text."""
        whole = pc.fill_null(pc.and_(pc.greater(pc.binary_length(texts), 0), pc.invert(pc.match_substring(texts, SPACE))), False)
        texts = pc.if_else(whole, texts, "-")  # a stand-in, which counts for nothing
        whole = whole.to_numpy(zero_copy_only=False)
        stretches, numbers, sizes = self._stretches(texts)
        odd = np.array([s[0].isspace() or s[-1] == " " for s in stretches], dtype=bool)
        order = np.argsort(odd, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        numbers, n = place[numbers], len(order)
        ordered = [stretches[k] for k in order.tolist()]
        even, rest = ordered[:n - odd.sum()], ordered[n - odd.sum():]

        raw = "".join([f" {s}" for s in ordered]).encode()
        ends = np.cumsum([len(s.encode()) + 1 for s in ordered])
        (ids_a, ends_a), (ids_b, ends_b) = self.a.tokens(even, rest), self.b.tokens(even, rest)
        if any(side.spelled(ids).tobytes() != raw for side, ids in ((self.a, ids_a), (self.b, ids_b))):
            if checked:
                raise ValueError("a tokenizer merges across the single spaces of these texts")
            return self.align(pc.if_else(pa.array(self._faithful(texts.to_pylist())), pc.if_else(pa.array(whole), texts, None), None), checked=True)

        a, b, cut = walk(ends_a, ends_b)
        stretch_a, stretch_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        group = np.cumsum(cut) - cut
        group_a, group_b = np.empty(len(ids_a), np.int64), np.empty(len(ids_b), np.int64)
        group_a[a], group_b[b] = group, group
        spelled = self._spelled_groups(ids_a, ids_b, stretch_a, stretch_b, group_a, group_b, n)
        firsts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(firsts, spelled.take(pa.array(numbers))), ";")
        data, at = memoryview(joined.buffers()[2]), np.frombuffer(joined.buffers()[1], np.int32)[:len(joined) + 1].tolist()

        links = np.bincount(stretch_a[a], minlength=n)
        counts = (np.bincount(stretch_a, minlength=n), np.bincount(stretch_b, minlength=n), np.bincount(stretch_a[a[cut]], minlength=n), links)
        kept = numbers[np.repeat(whole, sizes)]
        pairs, link_pairs = np.unique(ids_a[a] * len(self.b.lengths) + ids_b[b], return_inverse=True)
        met = np.repeat(np.bincount(kept, minlength=n), links)
        return {name: _sums(c[numbers], sizes) * whole for name, c in zip(COUNTS, counts, strict=True)} | {
            "digest": [hashlib.sha256(data[x:y]).hexdigest() if w else "" for x, y, w in zip(at, at[1:], whole.tolist(), strict=False)],
            "pairs": pairs, "met": np.bincount(link_pairs, met, minlength=len(pairs)).astype(np.int64),
            "links": links.astype(np.int32), "link_pairs": link_pairs.astype(np.int32), "stretches": kept.astype(np.int32), "sizes": sizes * whole}


_LISTS = ("sizes", *COUNTS, "pairs", "met")
_PACKED = ("links", "link_pairs", "stretches")


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) per row.

    Side a is a byte-level BPE tokenizer in JSON form, side b a ``sentencepiece``
    model; both read each whole text with a space before it, and the strings of
    special tokens as plain text. A text that is null or empty, or that the tokens of
    a side don't spell, has no tokens. ``count_sum`` adds up, over a text's links, how
    many links of the corpus join the same two ids; ``n_best`` counts those links whose
    number is the highest of their id of b. ``groups_sha256`` is the digest of the
    groups, such as ``a1,a2|b1;a3|b2,b3``, or empty without tokens. Repeated rows and
    null ids are kept, and other columns are ignored.
    """
    spark = docs.sparkSession
    files = Path(byte_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    key = hashlib.sha256(files[0].encode() + files[1]).hexdigest()
    shared, width = spark.sparkContext.broadcast(files), sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    kind = rows.schema["id"].dataType.simpleString()

    def unit_rows(batches):
        aligner, unit = kept_in_worker(key, lambda: Aligner(*shared.value)), TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(0), UNIT_BYTES):
                found = aligner.align(texts)
                ids = batch.column(1).slice(at, len(texts))
                at, unit = at + len(texts), unit + 1
                columns = [pa.array([unit]), pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([found["digest"]], pa.list_(pa.string())),
                           *(pa.ListArray.from_arrays([0, len(found[c])], pa.array(found[c], pa.int64())) for c in _LISTS),
                           *(pa.array([found[c].tobytes()], pa.binary()) for c in _PACKED)]
                yield pa.RecordBatch.from_arrays(columns, names=["unit", "ids", "digest", *_LISTS, *_PACKED])

    schema = f"unit long, ids array<{kind}>, digest array<string>, " + ", ".join([f"{c} array<long>" for c in _LISTS] + [f"{c} binary" for c in _PACKED])
    units = stored(rows.mapInArrow(unit_rows, schema), "aligned-units", "zstd", group_rows=UNITS_TOGETHER)

    each = units.select(F.inline(F.arrays_zip("pairs", "met")))
    counted = stored(each.groupBy("pairs").agg(F.sum("met").alias("n")).filter("n > 0"), "linked-ids")
    highest = counted.groupBy((F.col("pairs") % width).alias("b")).agg(F.max("n").alias("highest"))
    graded = counted.join(highest, F.col("pairs") % width == F.col("b")).select("pairs", "n", (F.col("n") == F.col("highest")).alias("best"))
    wanted = units.select(F.col("unit").alias("to"), F.explode("pairs").alias("pairs")).join(graded, "pairs").select("to", "pairs", "n", "best")

    def total(unit: pa.Table, counts: pa.Table) -> pa.Table:
        row = unit.slice(0, 1).to_pydict()
        links, link_pairs, stretches = (np.frombuffer(row[c][0], np.int32) for c in _PACKED)
        pairs, sizes = np.array(row["pairs"][0], np.int64), np.array(row["sizes"][0], np.int64)
        place = np.searchsorted(pairs, counts.column("pairs").to_numpy())
        out = {"id": unit.column("ids").combine_chunks().flatten(), **{c: row[c][0] for c in COUNTS}}
        for name, column in (("n_best", "best"), ("count_sum", "n")):
            values = np.zeros(len(pairs), dtype=np.int64)
            values[place] = counts.column(column).to_numpy()
            out[name] = _sums(_sums(values[link_pairs], links)[stretches], sizes)
        return pa.table({name: pa.array(c, pa.int64()) if name != "id" else c for name, c in out.items()} | {"groups_sha256": pa.array(row["digest"][0], pa.string())})

    columns = ", ".join(f"{c} long" for c in (*COUNTS, "n_best", "count_sum"))
    return (units.groupBy("unit").cogroup(wanted.groupBy("to")).applyInArrow(total, f"id {kind}, {columns}, groups_sha256 string")
            .withColumnRenamed("id", id_col))
