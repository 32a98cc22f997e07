"""The best documents for each item of a query table, by shared terms.

A term's weight falls with the number of documents that hold it, and its
occurrences count for less and less, the sooner the longer the document is. All
scores are whole numbers, so equal scores are equal.

1. One pass over the documents keeps, for each, its length and how often it holds
   the items' terms. Their statistics over the corpus follow from that table.
2. Items and documents each form a hierarchy, whose nodes hold the greatest value
   of every term below them. The product of two nodes bounds all scores between
   their members. Where it is below the weakest k-th score of the items found so
   far, the whole block of pairs is left out; the result stays exact.
3. Every task returns its best documents for each item, and Spark ranks those.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.shared import stored
from stocktake.llm.word_ids import text_slices

ITEMS_AT_ONCE = 20_000
NODE_ITEMS, LEAF_ITEMS = 64, 8
NODE_DOCS, LEAF_DOCS, PART_DOCS = 256, 16, 1024
BUCKETS = 256
# Up to so many terms of an item, its scores are exact in floating point.
EXACT_TERMS = 100_000
_NO_ID = np.iinfo(np.int64).max


def _term_bytes() -> bytes:
    """Letters A to Z become small; other ASCII characters than letters and digits
    become spaces. Bytes of all other characters stay."""
    return bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


_TERM_BYTES = _term_bytes()


def terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of all texts one after another, with an empty one for each gap too
    many, and how many entries each text has. Null has one empty term."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(_TERM_BYTES))
    split = pc.split_pattern(pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, plain], offset=texts.offset), " ")
    return split.flatten().dictionary_encode(), pc.list_value_length(split).to_numpy().astype(np.int64)


def _counted(texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, and (text, term, count) of those in ``known``."""
    coded, sizes = terms(texts)
    words = coded.dictionary
    place = coded.indices.to_numpy()
    full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)[place]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    term = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy().astype(np.int64)[place]
    held = term >= 0
    pairs, counts = np.unique(owner[held] * max(len(known), 1) + term[held], return_counts=True)
    text, term = np.divmod(pairs, max(len(known), 1))
    return np.bincount(owner[full], minlength=len(sizes)), text, term, counts


def _packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(4 * sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values.astype("<i4"))])


def _profiles(docs: DataFrame, known: pa.Array, id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts) of each document that has any term."""
    shared = docs.sparkSession.sparkContext.broadcast(known.to_pylist())

    def profile(batches):
        known = pa.array(shared.value, pa.string())
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                n, text, term, counts = _counted(texts, known)
                sizes = np.bincount(text, minlength=len(texts))
                rows = pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(n), _packed(term, sizes), _packed(counts, sizes)],
                                                  names=["id", "n", "terms", "counts"])
                yield rows.filter(pa.array(n > 0))
                at += len(texts)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(profile, "id long, n long, terms binary, counts binary"), "term-profiles", "zstd")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The packed numbers of all rows, and how many each row has."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype="<i4").astype(np.int64), np.array([len(v) // 4 for v in values], dtype=np.int64)


def _statistics(profiles: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """The number of documents, of all their terms, and of documents with each term."""
    def count(batches):
        seen, docs, length = np.zeros(n_terms, dtype=np.int64), 0, 0
        for batch in batches:
            seen += np.bincount(_flat(batch.column(1))[0], minlength=n_terms)
            docs, length = docs + batch.num_rows, length + int(batch.column(0).to_numpy().sum())
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *held.tolist()]), pa.array([docs, length, *seen[held].tolist()])], names=["term", "n"])

    found = dict(map(tuple, profiles.select("n", "terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(t, 0) for t in range(n_terms)], dtype=np.int64)


class ItemNode:
    """Up to ``NODE_ITEMS`` items in leaves of a few, over the terms that they hold."""

    def __init__(self, items: np.ndarray, rows: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        self.items = items
        self.terms = np.unique(np.concatenate([t for t, _ in rows]))
        self.column = np.full(n_terms, -1, dtype=np.int64)
        self.column[self.terms] = np.arange(len(self.terms))
        kind = np.float64 if max(c.sum() for _, c in rows) <= EXACT_TERMS else np.int64
        self.counts = np.zeros((len(rows), len(self.terms)), dtype=kind)
        for k, (term, count) in enumerate(rows):
            self.counts[k, self.column[term]] = count
        self.leaves = [slice(k, k + LEAF_ITEMS) for k in range(0, len(rows), LEAF_ITEMS)]
        self.leaf_most = np.stack([self.counts[leaf].max(axis=0) for leaf in self.leaves])
        self.most = self.leaf_most.max(axis=0)


class Best:
    """The k best documents of each item so far, best first."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.ones(n_items, dtype=np.int64)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n_items

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[item]
        if good.any():
            scores, ids = (np.concatenate(x) for x in zip(self.found[item], (scores[good], ids[good]), strict=True))
            order = np.lexsort((ids, -scores))[:self.k]
            self.found[item] = scores[order], ids[order]
            if len(order) == self.k:
                self.least[item] = scores[order[-1]]


def _greatest(values: np.ndarray, size: int) -> np.ndarray:
    return np.maximum.reduceat(values, np.arange(0, len(values), size), axis=0)


def search_part(nodes: list[ItemNode], best: Best, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, gain: np.ndarray) -> None:
    """Add to ``best`` from documents ``ids``, of which ``doc`` gains ``gain`` by ``term``."""
    for node in nodes:
        column = node.column[term]
        held = column >= 0
        values = np.zeros((len(ids), len(node.terms)), dtype=node.counts.dtype)
        values[doc[held], column[held]] = gain[held]
        leaf_most = _greatest(values, LEAF_DOCS)
        # From the roots down: whole nodes, then leaves against leaves, then pairs.
        open_nodes = _greatest(leaf_most, NODE_DOCS // LEAF_DOCS) @ node.most >= best.least[node.items].min()
        near = np.flatnonzero(np.repeat(open_nodes, NODE_DOCS // LEAF_DOCS)[:len(leaf_most)])
        if not len(near):
            continue
        bounds = leaf_most[near] @ node.leaf_most.T
        for k, leaf in enumerate(node.leaves):
            members = node.items[leaf]
            kept = near[bounds[:, k] >= best.least[members].min()]
            rows = (kept[:, None] * LEAF_DOCS + np.arange(LEAF_DOCS)).ravel()
            rows = rows[rows < len(ids)]
            if len(rows):
                scores = (values[rows] @ node.counts[leaf].T).astype(np.int64)
                for column_of, item in enumerate(members.tolist()):
                    best.add(item, scores[:, column_of], ids[rows])


def _search(items: DataFrame, docs: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    """(item, doc_id, score): each task's best documents for the numbered ``items``."""
    rows = items.select("item", "text").orderBy("item").toArrow()
    coded, sizes = terms(rows.column("text").combine_chunks().cast(pa.string()))
    known = coded.dictionary.filter(pc.greater(pc.binary_length(coded.dictionary), 0))
    _, text, term, counts = _counted(rows.column("text").combine_chunks().cast(pa.string()), known)
    profiles = _profiles(docs, known, id_col, text_col)
    n_docs, length, spread = _statistics(profiles, len(known))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in spread.tolist()], dtype=np.int64)

    # Items with the same frequent terms, such as those of one language, stand together.
    common = np.argsort(np.argsort(-spread, kind="stable"), kind="stable")
    bounds = np.searchsorted(text, np.arange(len(sizes) + 1))
    own = {i: (term[a:b], counts[a:b]) for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist(), strict=False)) if b > a}
    order = sorted(own, key=lambda i: sorted(common[own[i][0]].tolist())[:8])
    groups = [order[a:a + NODE_ITEMS] for a in range(0, len(order), NODE_ITEMS)]
    shared = docs.sparkSession.sparkContext.broadcast(([(g, [own[i] for i in g]) for g in groups], weight, len(sizes), rows.column("item").to_pylist()))

    def search(batches):
        groups, weight, n_items, names = shared.value
        nodes, best = [ItemNode(np.array(g), own, len(weight)) for g, own in groups], Best(n_items, k)
        for batch in batches:
            for start in range(0, batch.num_rows, PART_DOCS):
                part = batch.slice(start, PART_DOCS)
                (term, sizes), (count, _) = _flat(part.column("terms")), _flat(part.column("counts"))
                doc = np.repeat(np.arange(part.num_rows), sizes)
                m = 75 + 25 * part.column("n").to_numpy() * n_docs // length
                gain = weight[term] * (1_000_000_000 * count // (1000 * count + 12 * m[doc]))
                # Documents with much to gain stand together, so that the others drop out in blocks.
                order = np.argsort(-np.bincount(doc, gain, minlength=part.num_rows), kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                ids = pc.fill_null(part.column("id"), _NO_ID).to_numpy()[order]
                search_part(nodes, best, ids, place[doc], term, gain)
        found = [(names[i], d, s) for i, (scores, ids) in enumerate(best.found) for s, d in zip(scores.tolist(), ids.tolist(), strict=True)]
        item, doc_id, score = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(doc_id, pa.int64()), pa.array(score, pa.int64())], names=["item", "doc_id", "score"])

    return profiles.mapInArrow(search, "item long, doc_id long, score long")


def best_documents(items: DataFrame, docs: DataFrame, k: int = 20, item_col: str = "item_id", item_text: str = "text",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item, or all
    with a score above 0 if those are fewer; equal scores by ascending id.

    Terms are runs of letters, digits and non-ASCII characters, A to Z as small
    letters. An item's repeated terms count as often as they occur. Null texts have no
    terms: such items have no rows, such documents aren't found. Items that repeat an
    id are ranked each for itself. Document ids are integers; rows without one come
    last among equals. Other columns are ignored.
    """
    numbered = stored(items.select(F.col(item_col).alias("name"), F.col(item_text).alias("text"), F.monotonically_increasing_id().alias("item")), "search-items")
    blocks = max(1, -(-numbered.count() // ITEMS_AT_ONCE))
    found = [_search(numbered.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b), docs, k, id_col, text_col) for b in range(blocks)]
    ranked = reduce(DataFrame.unionByName, found).withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)))
    for group in (["item", "bucket"], ["item"]):
        best = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.join(numbered, "item").select(F.col("name").alias(item_col), "rank", F.nullif("doc_id", F.lit(int(_NO_ID))).alias(id_col), "score")
