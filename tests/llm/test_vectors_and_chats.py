"""Vector searches against brute force, chats by a round trip.

All vectors, roles and texts here are made up for the tests.
"""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktake.llm import chat_turns, tile_neighbours, vectors, voronoi_topk
from stocktake.llm.queries import formatted_chats

SCHEMA = "vec_id long, embedding array<float>"


def vector_rows():
    random = np.random.default_rng(7)
    centres = random.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] * (1 + i % 3) + random.normal(size=8) * 0.2).astype("f4").tolist()) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(30)]  # ties
    odd = [(900, None), (950, [None] * 8), (1000, [float("nan")] * 8), (1050, [float("inf")] + [0.0] * 7), (1100, [1.0]), (1150, [0.0] * 8)]
    return rows, odd


@pytest.mark.parametrize("tile_rows", [64, 8192])
def test_inner_products_equal_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(voronoi_topk, "shares", lambda n, size=tile_rows: vectors.shares(n, size))
    rows, odd = vector_rows()
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumn("cell", F.lit("clash"))
    found = voronoi_topk.top_inner_products(table, F.col("id") % 50 == 0, 5).collect()
    taken = [*rows, odd[-1]]
    whole = np.floor(256 * np.array([v for _, v in taken], dtype="f4").astype("f8")).astype(int)
    ids = np.array([i for i, _ in taken])
    expected = []
    for query in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[query]
        order = [x for x in np.lexsort((ids, -scores)) if x != query][:5]
        expected += [(ids[query], rank + 1, ids[x], scores[x]) for rank, x in enumerate(order)]
    assert sorted(map(tuple, found)) == sorted(expected)


@pytest.mark.parametrize("tile_rows", [64, 8192])
def test_neighbours_equal_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(tile_neighbours, "shares", lambda n, size=tile_rows: vectors.shares(n, size))
    rows, odd = vector_rows()
    found = tile_neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, SCHEMA), F.col("id") % 100 == 0, 10).collect()
    matrix, ids = np.array([v for _, v in rows], dtype="f4").astype("f8"), np.array([i for i, _ in rows])
    expected = {}
    for query in np.flatnonzero(ids % 100 == 0):
        distances = np.sqrt(((matrix - matrix[query]) ** 2).sum(axis=1))
        order = [x for x in np.lexsort((ids, distances)) if x != query][:10]
        expected.update({(ids[query], rank + 1): (ids[x], distances[x]) for rank, x in enumerate(order)})
    assert {(r.query_id, r["rank"]): r.vec_id for r in found} == {k: v[0] for k, v in expected.items()}
    assert all(r.score == pytest.approx(expected[r.query_id, r["rank"]][1], abs=1e-12) for r in found)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5])], SCHEMA)
    everything = F.lit(True)
    assert [tuple(r) for r in voronoi_topk.top_inner_products(few, everything, 5).orderBy("query_id").collect()] == [(0, 1, 1, 32768), (1, 1, 0, 32768)]
    assert tile_neighbours.nearest_neighbours(few, everything, 5).count() == 2
    assert voronoi_topk.top_inner_products(few.limit(0), everything).count() == 0
    assert tile_neighbours.nearest_neighbours(few.limit(0), everything).count() == 0


def test_layouts_become_the_same_turns(spark):
    lines = ['{"id": 1, "messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "ho"}], "score": 3}',
             '{"id": 2, "conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "ho"}]}',
             '{"id": 3, "instruction": "hi", "output": "ho"}', '{"id": 4, "prompt": "hi", "response": "ho", "layout": "clash"}',
             '{"id": 5, "question": "hi", "answer": "ho"}', '{"id": 6, "instruction": "a", "input": "b", "output": "c"}', '{"id": 7, "title": "none"}']
    records = spark.read.json(spark.sparkContext.parallelize(lines))
    rows = {r.id: r for r in chat_turns.canonical_turns(records, "id").collect()}
    assert all([tuple(t) for t in rows[i].turns] == [("user", "hi"), ("assistant", "ho")] for i in range(1, 6))
    assert rows[6].turns[0].text == "a\n\nb" and rows[7].turns is None
    assert len({rows[i].layout for i in range(1, 8)}) == 7


def test_layouts_may_differ_within_one_table(spark):
    # Chats made up for the test.
    lines = ['{"id": 1, "messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "ho"}]}',
             '{"id": 2, "messages": [{"role": "user", "text": "hi"}, {"role": "assistant", "text": "ho"}]}',
             '{"id": 3, "messages": [{"role": "user", "text": "hi"}, {"from": "gpt", "content": "ho"}]}',
             '{"id": 4, "messages": [{"role": "user"}]}', '{"id": 5, "messages": []}',
             '{"id": 6, "prompt": "hi", "response": "ho", "input": "it", "system": "be kind"}',
             '{"id": 7, "messages": [{"role": "user", "text": "hi"}], "input": "it", "system": "be kind"}',
             '{"id": 8, "question": "hi", "answer": "ho", "input": ""}', '{"id": 9, "prompt": "hi"}']
    records = spark.read.json(spark.sparkContext.parallelize(lines))
    turns = {r.id: r.turns and [tuple(t) for t in r.turns] for r in chat_turns.canonical_turns(records, "id").collect()}
    plain, system = [("user", "hi"), ("assistant", "ho")], ("system", "be kind")
    assert [turns[i] for i in (1, 2, 3, 8)] == [plain] * 4
    assert turns[4] == [("user", "")] and turns[5] == [] and turns[9] is None
    assert turns[6] == [system, ("user", "hi\n\nit"), ("assistant", "ho")]
    assert turns[7] == [system, ("user", "it"), ("user", "hi")]


def test_formatted_chats_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<s>user\nx</s>", "\\", "\\</s>\\\\", "<", "", None, "line\nline", "é😀 $1", "<\\/s>", "long " * 20_000]
    rows = [(k, turn, role, text) for k, text in enumerate(texts) for turn, role in ((1, "assistant"), (0, "us\ner"), (2, None))]
    rows += [(99, None, "assistant", "b"), (99, None, "assistant", "b"), (99, 3, "assistant", "a")]
    found = {r.conv_id: r for r in formatted_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for k, text in enumerate(texts):
        text = text or ""
        assert found[k].turns_sha256 == digest("".join(f"{role}\n{text}\n" for role in ("us\ner", "assistant", "")))
        assert (found[k].n_turns, found[k].loss_chars, found[k].loss_sha256) == (3, len(text), digest(text))
    assert found[99].n_turns == 3 and found[99].loss_sha256 == digest("bba")
    assert formatted_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
