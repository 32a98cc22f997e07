"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact links.

1. Every whole text becomes its set of hashed word shingles, a fingerprint of
   that set and a MinHash signature. Texts with equal sets form a class, which
   one document stands for, so copies never meet in pairs.
2. Signature bands put similar classes into common buckets. Each member is
   compared with the smallest of its bucket, which links a bucket of any size
   by as many pairs as it has members.
3. Pairs are verified in batches of signature places: after each batch a pair
   goes when the posterior probability of reaching the similarity, given the
   places that agree, is below ``miss``. Survivors are confirmed on the full
   shingle sets.
4. Where the members around a leader still form several components, they are
   compared in blocks, between those components only.

A pair of exactly the similarity 0.8 shares no bucket with a probability of
5e-8 at the default bands.
"""

from __future__ import annotations

import hashlib
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.components import components
from stocktake.llm.shared import returning_memory, stored
from stocktake.llm.shingles import WordHasher, shingle_sets

BANDS, BAND_ROWS = 32, 4
PLACES = BANDS * BAND_ROWS
BATCH = 32
BLOCK_ROWS = 1024


def _sign(width: int):
    factors = np.random.default_rng(11).integers(1, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(shingles: np.ndarray) -> np.ndarray:
        least = np.full(PLACES, np.iinfo(np.uint64).max, dtype=np.uint64)
        for k in range(0, len(shingles), 2048):
            np.minimum(least, np.multiply.outer(factors, shingles[k:k + 2048]).min(axis=1), out=least)
        return (least >> np.uint64(32)).astype("<u4")

    @returning_memory
    def sign(batches):
        hasher = WordHasher()
        for batch in batches:
            sizes, prints, signs = [], [], []
            for shingles in shingle_sets(batch.column(1), width, hasher):
                sizes.append(len(shingles))
                prints.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signs.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(signs, pa.binary())], names=["id", "n_shingles", "print", "sign"])
    return sign


def fewest_matches(similarity: float, miss: float) -> list[int]:
    """For each number of compared places, the fewest matches with which a pair
    still reaches ``similarity`` with posterior probability ``miss`` or more.

    With a uniform prior that posterior is the chance of at most m successes
    in n + 1 trials of probability ``similarity``.
    """
    least = []
    for n in range(BATCH, PLACES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def _promising(left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Numbers of the rows whose signatures pass every batch of places."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), dtype=np.int32)
    for k, fewest in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        keep = matches >= fewest
        alive, matches = alive[keep], matches[keep]
    return alive


def _signs(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").reshape(-1, PLACES)


def _likely(pairs: DataFrame, signed: DataFrame, least: list[int]) -> DataFrame:
    """The pairs (a, b) that survive the sequential comparison of signatures."""
    @returning_memory
    def prune(batches):
        for batch in batches:
            if batch.num_rows:
                alive = _promising(_signs(batch.column("sign_a")), _signs(batch.column("sign_b")), least)
                yield batch.select(["a", "b"]).take(pa.array(alive))

    sides = (pairs.join(signed.select(F.col("id").alias("b"), F.col("sign").alias("sign_b")), "b")
             .join(signed.select(F.col("id").alias("a"), F.col("sign").alias("sign_a")), "a"))
    return sides.select("a", "b", "sign_a", "sign_b").mapInArrow(prune, pairs.select("a", "b").schema)


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    @returning_memory
    def confirm(batches):
        hasher = WordHasher()
        for batch in batches:
            both = zip(shingle_sets(batch.column("text_a"), width, hasher),
                       shingle_sets(batch.column("text_b"), width, hasher), strict=True)
            linked = []
            for left, right in both:
                linked.append(_similar(left, right, percent))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = stored(pairs, "candidate-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = stored(texts.join(stored(wanted, "candidate-ids"), "id", "left_semi"), "candidate-texts")
    sides = (pairs.join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
             .join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))
    return stored(sides.select("a", "b", "text_a", "text_b").mapInArrow(confirm, pairs.schema).distinct(), "similar-pairs")


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= percent * (len(left) + len(right) - common)


def _across(members: DataFrame, least: list[int], width: int, percent: int) -> DataFrame:
    """Links between the unlinked components around each leader, as few as join them.

    ``members`` has leader, size, id, component, sign and text. A large group is
    cut into blocks, and each pair of blocks is a task's group of its own. Pairs
    that signatures leave over are confirmed on the full sets at once; after a
    link both components count as one, so their other pairs need no test.
    """
    def compare(table: pa.Table) -> pa.Table:
        ids, component, blocks = (table.column(c).to_numpy().copy() for c in ("id", "component", "block"))
        leader, low, high = (table.column(c)[0].as_py() for c in ("leader", "low", "high"))
        signs, sets, found = _signs(table.column("sign")), [], []
        right = np.flatnonzero((blocks == high) & (ids != leader))
        for x in np.flatnonzero((blocks == low) & (ids != leader)):
            other = right[component[right] != component[x]]
            if low == high:
                other = other[ids[other] > ids[x]]
            if not len(other):
                continue
            for y in other[_promising(np.broadcast_to(signs[x], (len(other), PLACES)), signs[other], least)]:
                sets = sets or list(shingle_sets(table.column("text").combine_chunks(), width, WordHasher()))
                if component[x] != component[y] and _similar(sets[x], sets[y], percent):
                    component[component == component[y]] = component[x]
                    found.append((ids[x], ids[y]))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    gridded = (members.withColumn("blocks", blocks)
               .withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return gridded.groupBy("leader", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    similarity: float = 0.8, miss: float = 1e-6) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id, kept.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``similarity`` (taken in whole percent).
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the document that has it. A text without words, or null, has no shingles
    and is linked with nothing. Ids are integers; a row whose id is null joins
    the component of an equal text, or has none and is kept. Rows that repeat
    an id are judged by their own texts. Other columns are ignored.
    """
    percent, least = round(100 * similarity), fewest_matches(similarity, miss)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_sign(width), "id long, n_shingles long, print binary, sign binary"), "signatures")

    classes = stored(signed.filter("print is not null and id is not null").groupBy("print")
                     .agg(F.min(F.struct("id", "sign")).alias("first"))
                     .select("print", "first.id", "first.sign"), "shingle-classes")
    keys = F.array(*[F.xxhash64(F.substring("sign", 4 * BAND_ROWS * k + 1, 4 * BAND_ROWS), F.lit(k)) for k in range(BANDS)])
    places = classes.select("id", F.explode(keys).alias("key"))
    shared = places.groupBy("key").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    crowded = stored(places.join(shared, "key"), "shared-buckets")

    stars = crowded.filter("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(_likely(stars, classes, least), texts, width, percent)
    linked = components(links)

    around = (crowded.select("leader", "id").distinct().join(linked, F.col("id") == F.col("node"), "left")
              .select("leader", "id", F.coalesce("component", "id").alias("component")))
    split = (around.groupBy("leader").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("x"), F.max("component").alias("y"))
             .filter("size > 2 and x <> y").select("leader", "size"))
    open_members = stored(around.join(split, "leader"), "open-groups")
    needed = stored(open_members.select("id").distinct(), "open-ids")
    details = stored(classes.select("id", "sign").join(texts.join(needed, "id", "left_semi").dropDuplicates(["id"]), "id"), "open-texts")
    more = _across(open_members.join(details, "id"), least, width, percent)
    linked = components(more.unionByName(linked.select(F.col("component").alias("a"), F.col("node").alias("b"))))

    known = (classes.select("print", F.col("id").alias("node")).join(linked, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component_id")))
    return (signed.select("id", "n_shingles", "print").join(known, "print", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.col("component_id").isNull())))
