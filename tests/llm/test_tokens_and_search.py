"""Packing, token alignment and ranked search against plain versions of the same rules.

All texts here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocktake.llm import ranked_search, sequence_packing, token_alignment
from stocktake.llm.shared import stored
from stocktake.llm.word_ids import visible_bytes

ODD_TEXTS = [None, "", " ", "one", " \n\t two  three ", "▁", "a ▁b", "x" * 30_000, "<|endoftext|></s> <0x41>", "don't  stop\r\nnow ", "日本語 😀 ok", "\x00 \x85 é",
             "the cat sat on the mat " * 900, "The cat.", "the CAT!"]


def table(spark, texts):
    return spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, start string").repartition(3)


def fewest_bins(items, capacity):
    best = [len(items)]

    def go(rest, rooms):
        if len(rooms) >= best[0]:
            return
        if not rest:
            best[0] = len(rooms)
            return
        for k in {room: k for k, room in enumerate(rooms) if room >= rest[0]}.values():
            go(rest[1:], [*rooms[:k], rooms[k] - rest[0], *rooms[k + 1:]])
        go(rest[1:], [*rooms, capacity - rest[0]])

    go(sorted(items, reverse=True), [])
    return best[0]


def test_dominance_reduction_keeps_the_fewest_sequences():
    rand = random.Random(5)
    over = 0
    for _ in range(300):
        capacity = rand.randrange(3, 21)
        items = [rand.randrange(1, capacity + 1) for _ in range(rand.randrange(1, 10))]
        left, fixed = np.bincount(items, minlength=capacity + 1), 0
        over += sequence_packing.plan_packing(left).sequences - fewest_bins(items, capacity)
        for longest in range(capacity, 0, -1):
            while left[longest] and (chosen := sequence_packing._dominating(left, longest)):
                assert sum(chosen) <= capacity
                np.subtract.at(left, chosen, 1)
                fixed += 1
        assert fixed + fewest_bins(np.repeat(np.arange(capacity + 1), left).tolist(), capacity) == fewest_bins(items, capacity)
    assert over <= 3


def test_packed_sequences_hold_every_token_once(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD_TEXTS, *["the cat"] * 40, *[f"{'word ' * k}end" for k in range(60)]]
    placed = sequence_packing.pack_documents(table(spark, texts), file, capacity=64).cache()
    ids_of = {k: [*Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    pieces, sequences = {}, {}
    for r in placed.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and ids == ids_of[r.doc_id][r.start:r.start + 64] and r.start == 64 * r.piece
        pieces[r.doc_id, r.piece] = len(ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, ids))
    assert pieces == {(d, k): min(64, len(ids) - 64 * k) for d, ids in ids_of.items() for k in range(-(-len(ids) // 64))}
    whole = {}
    for name, parts in sequences.items():
        whole[name] = [i for at, ids in sorted(parts) for i in ids]
        assert [at for at, _ in sorted(parts)] == np.cumsum([0, *[len(ids) for _, ids in sorted(parts)]])[:-1].tolist() and len(whole[name]) <= 64
    assert {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequence_packing.packed_sequences(placed).collect()} == whole
    assert len(sequences) <= -(-sum(map(len, ids_of.values())) // 64) + 2
    assert sequence_packing.pack_documents(table(spark, texts).limit(0), file).count() == 0


def aligned(text, a, b):
    """(tokens of a, tokens of b, groups, links) by the definition."""
    shown, whole = visible_bytes(), f" {text}".encode()
    ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    spelled = ([bytes(shown[c] for c in a.id_to_token(i)) for i in ids_a],
               [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b])
    if any(b"".join(s) != whole for s in spelled):
        return [], [], "", []
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
    starts = [[0, *e[:-1]] for e in ends]
    links = [(x, y) for x, s, e in zip(ids_a, starts[0], ends[0], strict=True) for y, t, f in zip(ids_b, starts[1], ends[1], strict=True) if s < f and t < e]
    groups, before = [], 0
    for cut in sorted({*ends[0]} & {*ends[1]}):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, end, strict=True) if before < e <= cut) for ids, end in zip((ids_a, ids_b), ends, strict=True)))
        before = cut
    return ids_a, ids_b, ";".join(groups), links


def test_alignment_equals_its_definition(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    rand = random.Random(2)
    bits = ["a", "b", "the", "É", "'s", "<|endoftext|>", "</s>", " ", "  ", "\n", " \n", "日", "😀", "12", "!", "\x00", "\x1c", "\x85", "　", " foo", " bar", "\r\n"]
    texts = [t for t in ODD_TEXTS if len(t or "") < 500] + ["".join(rand.choices(bits, k=rand.randrange(14))) for _ in range(400)]
    expected = [aligned(t, a, b) for t in texts]
    met = Counter(link for *_, links in expected for link in links)
    highest = {}
    for (_, y), n in met.items():
        highest[y] = max(n, highest.get(y, 0))
    rows = token_alignment.align_tokens(table(spark, texts), *files).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids_a, ids_b, groups, links = expected[r.doc_id]
        assert tuple(r)[1:] == (len(ids_a), len(ids_b), groups.count("|"), len(links), sum(met[x] == highest[x[1]] for x in links), sum(met[x] for x in links),
                                hashlib.sha256(groups.encode()).hexdigest() if groups else ""), texts[r.doc_id]
    assert token_alignment.align_tokens(table(spark, texts).limit(0), *files).count() == 0


def test_tasks_hold_few_units_of_aligned_texts(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(token_alignment, "UNIT_BYTES", 1)
    monkeypatch.setattr(token_alignment, "stored", lambda *a, **b: kept.append(stored(*a, **b)) or kept[-1])
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    token_alignment.align_tokens(table(spark, ["one two", "three"] * 10).coalesce(1), *files)
    found = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in kept[0].inputFiles()]
    assert sum(m.num_rows for m in found) == 20
    assert all(m.row_group(k).num_rows <= 2 for m in found for k in range(m.num_row_groups))


def test_long_lists_are_walked_like_short_ones():
    rand = np.random.default_rng(4)
    ends = [np.append(np.sort(rand.choice(np.arange(1, 5000), 900, replace=False)), 5000) for _ in range(2)]
    a, b, cut = token_alignment.walk(*ends)
    every = np.union1d(*ends)
    assert a.tolist() == np.searchsorted(ends[0], every).tolist() and b.tolist() == np.searchsorted(ends[1], every).tolist()
    assert every[cut].tolist() == np.intersect1d(*ends).tolist()


def ranked(items, docs, k):
    """The best documents of each item by the definition."""
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = {d: Counter(split(text)) for d, text in docs}
    counts = {d: c for d, c in counts.items() if c}
    n_docs, length = len(counts), sum(sum(c.values()) for c in counts.values())
    spread, out = Counter(t for c in counts.values() for t in c), []
    for item, text in items:
        scores = []
        for d, c in counts.items():
            m = 75 + 25 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text))
            scores += [(-score, d)] * (score > 0)
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("k", [1, 20])
def test_search_finds_what_a_full_comparison_finds(spark, k, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 50)
    rand = random.Random(8)
    words = [f"{x}{y}" for x in ("ka", "Lo", "mé", "7", "日") for y in range(60)]
    docs = ODD_TEXTS + [rand.choice([" ", ", ", "-", "\n"]).join(rand.choices(words, [1 / (1 + i) for i in range(len(words))], k=rand.randrange(60))) for _ in range(900)]
    docs += docs[20:60]
    items = [(i, " ".join(rand.choices(words, k=rand.randrange(1, 12)))) for i in range(90)] + [(90, None), (91, ""), (92, "the the cat"), (93, "unheard")]
    found = ranked_search.best_documents(spark.createDataFrame(items, "item_id long, text string"), table(spark, docs), k)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(items, enumerate(docs), k))
    assert ranked_search.best_documents(spark.createDataFrame(items, "item_id long, text string"), table(spark, docs).limit(0)).count() == 0


def test_rows_without_an_id_come_last_among_equals(spark):
    docs = spark.createDataFrame([(None, "cat"), (7, "cat"), (3, "cat"), (3, "cat"), (1, "dog")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "cat"), (1, "cat")], "item_id long, text string")
    assert [r.doc_id for r in ranked_search.best_documents(items, docs).orderBy("rank").collect()] == [3] * 4 + [7] * 2 + [None] * 2
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json")]
    assert Counter(r.doc_id for r in token_alignment.align_tokens(docs, *files[:2]).collect()) == Counter(r.doc_id for r in docs.collect())
    placed = sequence_packing.pack_documents(docs, files[2]).select("doc_id", F.crc32("ids").alias("sum"), "sequence_id").collect()
    cat = Tokenizer.from_file(files[2]).encode("cat", add_special_tokens=False).ids
    assert len(placed) == 5 and len({r.sequence_id for r in placed}) == 1
    assert {r.sum for r in placed if r.doc_id in (None, 3, 7)} == {zlib.crc32(np.array([*cat, 0], "<u4").tobytes())}
