"""Text operators against plain versions of the same rules.

All texts, names and numbers here are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stocktake.llm import (
    language_id, line_frequency, near_duplicates, private_terms, source_mix, token_store, word_ids, word_transducer,
)
from stocktake.llm.components import components
from stocktake.llm.word_ids import quiet_tokenizer

ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "ONE Two", "a" * 30_000, "wörd Σίσυφος ﬁ e\u0301 \u00a0x\u2003y", "<|endoftext|>the</w>",
             "the cat sat on the mat " * 3000, "\x00\x1c\x1d zero", "日本語 テキスト", "😀 ok", "don't  stop\r\nnow"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark, texts, **more):
    rows = [(i, text, *(values[i] for values in more.values())) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {name} string" for name in more))


def expected_ids(file, text):
    return Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids


def test_encoding_and_decoding_equal_the_library(spark, tokenizer_file):
    docs = table(spark, ODD_TEXTS).withColumn("ids", F.lit("clash")).withColumn("id", F.lit(0))
    rows = word_transducer.decode_ids(word_transducer.encode_texts(docs, tokenizer_file, lexicon_words=5), tokenizer_file).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = expected_ids(tokenizer_file, ODD_TEXTS[row.doc_id])
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert word_transducer.encode_texts(docs.limit(0), tokenizer_file).count() == 0


def test_transducer_numbers_its_words_and_shares_suffixes(tmp_path):
    words = sorted(["nation", "station", "stations", "a", "ration", "é😀"])
    sizes = np.arange(1, len(words) + 1)
    compiled = word_transducer.Transducer.compile(words, np.repeat(np.arange(len(words)), sizes), sizes)
    (tmp_path / "lexicon").write_bytes(compiled.to_bytes())
    mapped = word_transducer.Transducer.mapped(str(tmp_path / "lexicon"))
    asked = [*words, "", "stat", "nations", "x" * 500]
    numbers = mapped.numbers(asked)
    assert numbers.tolist() == [*range(len(words)), -1, -1, -1, -1]
    ids, found = mapped.ids_of(numbers[:len(words)][::-1])
    assert found.tolist() == sizes[::-1].tolist() and ids.tolist() == np.repeat(np.arange(len(words))[::-1], sizes[::-1]).tolist()
    assert len(compiled.parts["finals"]) - 1 < len(set("".join(words))) + 8
    assert word_transducer.Transducer.compile([], np.zeros(0), np.zeros(0, int)).numbers(["a"]).tolist() == [-1]


def test_words_have_the_library_s_ids_whatever_is_remembered(tokenizer_file):
    random_words = random.Random(3)
    signs = ["a", "B", "É", "é", "'s", "'S", "<|endoftext|>", "<|", " ", "  ", "\n", "\t", "Σ", "ς", "日", "1", "²", "½", "ß", "!", "\x00", "\x1c", "İ", "the", "</w>", "ÿ", "\x7f"]
    texts = ["".join(random_words.choices(signs, k=random_words.randrange(20))) for _ in range(3000)] + ODD_TEXTS
    definition = open(tokenizer_file, encoding="utf-8").read()
    encoder, tokenizer = word_ids.TextEncoder(definition, memo_words=50), quiet_tokenizer(definition)
    found = []
    for start in range(0, len(texts), 100):
        for ids, sizes in encoder.encode(pa.array(texts[start:start + 100], pa.string())):
            found += [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_store_gives_back_every_id(spark, scratch, tokenizer_file):
    texts = ODD_TEXTS + ["the cat"] * 20
    docs = table(spark, texts).repartition(3).withColumn("start", F.lit("clash"))
    token_store.write_tokens(docs, scratch, tokenizer_file, block_tokens=50)
    whole, at = [], {}
    for doc_id, text in enumerate(texts):
        at[doc_id] = len(whole)
        whole += [*expected_ids(tokenizer_file, text), 2]
    rows = token_store.read_documents(spark, scratch).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = whole[at[row.doc_id]:at.get(row.doc_id + 1, len(whole))]
        assert (row.start, row.n_tokens) == (at[row.doc_id], len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    for position in (0, 1, len(whole) // 2, len(whole) - 1):
        assert token_store.read_token(spark, scratch, position) == whole[position]
    with pytest.raises(IndexError):
        token_store.read_token(spark, scratch, len(whole))


def test_directly_addressable_codes_of_any_size():
    ids = np.random.default_rng(1).choice([0, 1, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], 3000).astype("<u4")
    levels = token_store.pack(ids)
    assert token_store.unpack(levels).tolist() == ids.tolist()
    assert [token_store.token_at(levels, i) for i in range(0, 3000, 7)] == ids[::7].tolist()
    assert token_store.unpack(token_store.pack(ids[:0])).tolist() == []


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def linked_groups(sets, percent=80):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, width):
    random.seed(3)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = random.choices(words, k=random.choice([4, 30, 120]))
        for _ in range(random.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(random.choice([0, 1, 2, 5, 9])):
                copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
    chain = [f"c{i}" for i in range(130)]
    texts += [" ".join(chain[i:i + 100]) for i in range(0, 30, 5)]
    docs = table(spark, texts).withColumn("component_id", F.lit("clash")).withColumn("sign", F.lit(1))
    sets = [shingles(text, width) for text in texts]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width=width).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == linked_groups(sets)
    assert all(r.kept == (r.component_id == r.doc_id) for r in found.values())


def test_near_duplicates_of_odd_rows(spark):
    schema = "doc_id long, text string"
    rows = near_duplicates.near_duplicates(spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, None)], schema), width=2)
    assert sorted(map(str, rows.select("doc_id", "component_id", "kept").toPandas().astype(str).values.tolist())) == sorted(map(str, [
        ["nan", "7.0", "False"], ["7.0", "7.0", "True"], ["7.0", "7.0", "True"], ["nan", "nan", "True"]]))
    assert near_duplicates.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_blocks_of_a_bucket_find_what_one_block_finds(spark, monkeypatch):
    random.seed(5)
    base = [f"b{i}" for i in range(100)]
    texts = []
    for _ in range(60):
        copy = list(base)
        for place in random.sample(range(100), 7):
            copy[place] = f"x{random.random()}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts), width=2).collect()}
    assert [found[i] for i in range(60)] == linked_groups([shingles(t, 2) for t in texts])


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(50, i) for i in range(60, 90)] + [(3, 3), (5, 4), (4, 5), (4, 5)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 20 for i in range(21, 41)}, **{i: 50 for i in range(60, 90)}, 5: 4}


def test_private_data_by_form():
    text = ("x a.b+c@mail.example.com, _y@z.org_q@w.net a@b 1.2.3.4.5.6.7.8 300.1.1.1 x 4111 1111 1111 1111, 4111111111111112, "
            "+1 (555) 010-9999 +12 é 😀+49 30 1234567 @@ a@@b.c " + "9" * 6000 + "." * 50)
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    def fits(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": lambda: True, "ip": lambda: all(len(p) < 4 and int(p) < 256 for p in found.split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()

    expected = [(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if fits(kind, m[0])]
    assert private_terms.base_spans(text) == expected
    assert {kind for kind, *_ in expected} == set(patterns)


def test_words_that_reveal_an_entity_are_found(spark):
    random.seed(1)
    common = ["alpha", "beta", "gamma", "delta", "omega", "sigma"]
    texts = [" ".join(random.choices(common, k=12)) for _ in range(200)]
    texts += [f"{random.choice(common)} {i} Zorblatt +1 555 010 9999 {random.choice(common)} beta" for i in range(6)]
    texts += [None, "", "Zorblatt alpha"]
    rows = private_terms.find_private_spans(table(spark, texts).withColumn("spans", F.lit(0)).withColumn("row", F.lit(0))).collect()
    assert len(rows) == len(texts)
    words = {texts[r.doc_id][s.start:s.end] for r in rows for s in r.spans if s.kind in ("generalise", "remove")}
    assert words == {"Zorblatt"}
    assert {r.doc_id for r in rows if r.spans} == {*range(200, 206), 208}
    assert private_terms.sanitise("I am Zorblatt at +1 555 010 9999.", [("phone", 17, 32), ("generalise", 5, 13)]) == "I am [name] at [phone]."
    assert private_terms.find_private_spans(table(spark, [])).count() == 0


def told_words(spark, texts):
    rows = private_terms.find_private_spans(table(spark, texts)).collect()
    return {texts[r.doc_id][s.start:s.end] for r in rows for s in r.spans if s.kind in ("generalise", "remove")}


def test_copies_do_not_change_what_a_word_reveals(spark):
    texts = [f"alpha beta filler{i}" for i in range(900)]
    owner = [f"seen{i} Zorblatt +1 555 010 9999" for i in range(3)]
    assert told_words(spark, texts + owner + owner[:1] * 300) == {"Zorblatt"}
    # One number stands in 90 texts with ever other words, and three times near a word of 8 texts.
    texts += [f"own{i} +1 555 010 7777" for i in range(87)] + [f"odd{i} plain +1 555 010 7777" for i in range(3)] + [f"plain x{i}" for i in range(5)]
    assert told_words(spark, texts) == set()


def test_sanitised_documents_keep_all_but_private_data(spark):
    # Names, numbers and addresses made up for the test.
    texts = [f"alpha beta filler{i}" for i in range(900)] + [f"seen{i} Zorblatt, +1 555 010 9999" for i in range(4)]
    texts += ["ask a.b@example.org now", "", None, "ask a.b@example.org now"]
    docs = table(spark, texts).withColumn("doc_id", F.expr("nullif(doc_id % 2, 1)")).withColumn("spans", F.lit("own"))
    rows = private_terms.sanitise_documents(docs).collect()
    assert rows and rows[0].asDict().keys() == set(docs.columns) and {r.spans for r in rows} == {"own"}
    left = [*texts[:900], *(f"seen{i} , [phone]" for i in range(4)), "ask [email] now", "", None, "ask [email] now"]
    assert Counter(r.text for r in rows) == Counter(left)
    assert private_terms.sanitise_documents(docs.limit(0)).count() == 0


def test_a_name_in_long_contact_lists_is_found(spark):
    numbers = [f"+1 555 {i:03} 9999" for i in range(200)]
    lists = [" ".join(f"Zorblatt {n} v{i}" for n in numbers) for i in range(3)]
    assert told_words(spark, [f"alpha beta filler{i}" for i in range(900)] + lists) == {"Zorblatt"}


def test_a_name_far_from_the_number_is_found(spark):
    texts = [f"alpha beta filler{i}" for i in range(900)]
    texts += [f"Zorblatt {'alpha beta ' * 40}\n\nseen{i} +1 555 010 9999" for i in range(4)]
    assert told_words(spark, texts) == {"Zorblatt"}


def test_words_that_no_span_touches():
    spans = [("card", 4, 9), ("phone", 3, 20), ("ip", 30, 32)]
    assert [m[0] for m in private_terms.free_words("ab +12 34 cd ef gh12 ij klm nopq rs", spans)] == ["ab", "ij", "klm", "rs"]


def test_language_model_on_unseen_texts(spark):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ach"], "cc": ["ção", "nha", "que"]}
    random.seed(2)
    rows = [(i, "".join(random.choice(syllables[lang]) + random.choice(["", " "]) for _ in range(random.choice([5, 60]))), lang)
            for i, lang in enumerate(random.choices(list(syllables), k=400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    model = language_id.train_language_model(docs.filter("doc_id % 3 <> 1").unionByName(docs.limit(2).withColumn("lang", F.lit(None))))
    told = language_id.predict_language(docs.filter("doc_id % 3 = 1"), model).collect()
    assert sum(r.lang == r.lang_pred for r in told) >= 0.97 * len(told)
    assert all(0 <= r.score <= 1 for r in told)
    assert (model.weights == 0).mean() > 0.5
    odd = language_id.predict_language(table(spark, [None, "", "123 ...", "ka" * 50_000]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "aa"]
    assert language_id.train_language_model(docs.limit(0)) is None
    assert language_id.predict_language(docs, None, keep_text=True).filter("lang_pred = 'und' and text is not null").count() == 400


def test_language_model_learns_from_a_fixed_number_of_different_texts(spark, monkeypatch):
    asked = []
    sample = language_id.language_sample
    monkeypatch.setattr(language_id, "language_sample", lambda rows, each: asked.append(sample(rows, each)) or asked[-1])
    texts = [chr(97 + i % 26) * (1 + i // 26) for i in range(100)] * 3
    language_id.train_language_model(table(spark, texts, lang=["aa" if len(t) < 3 else "bb" for t in texts]), sample_docs=20)
    seen = asked[0].collect()
    assert sorted(r.lang for r in seen) == ["aa"] * 10 + ["bb"] * 10
    assert len({r.text for r in seen}) == 20


def test_site_lines_are_dropped_on_their_site_only(spark):
    pages = [(i, f"Menu\n own {i}\n\nFooter {i % 2}", "a.example") for i in range(20)] + [(i, f"Menu \nb {i}", "b.example") for i in range(20, 24)]
    pages += [(30, None, None), (31, "", None), (32, "Menu", "a.example")]
    df = spark.createDataFrame(pages, "page_id long, text string, host string").withColumn("keys", F.lit(1)).withColumn("n", F.lit(1))
    rows = {r.page_id: r for r in line_frequency.drop_site_lines(df, "host", max_ratio=0.6, dropped="gone").collect()}
    assert rows[3].text == " own 3\n\nFooter 1" and rows[3].gone == 1
    assert rows[21].text == "b 21" and rows[30].text is None and rows[31].text == ""
    assert rows[32].text == "" and rows[32].gone == 1
    assert len(rows) == len(pages)
    whole = line_frequency.drop_site_lines(df, "host", max_ratio=0.6, dropped="gone", keep_whole=True).filter("page_id = 32").first()
    assert whole.text == "Menu" and whole.gone == 0


def test_lines_of_small_sites(spark):
    texts = {"two": ["Menu\na", "Menu\nb"], "four": ["Menu\na\nx", "Menu\nb\nx", "Menu\nc", "d"], "one": ["Menu\na"], "copied": ["Menu\na"] * 3}
    pages = spark.createDataFrame([(host, k, text) for host, found in texts.items() for k, text in enumerate(found)], "host string, k int, text string")
    left = {(r.host, r.k): r.text for r in line_frequency.drop_site_lines(pages, "host").collect()}
    assert [left["two", k] for k in range(2)] == ["a", "b"]
    assert [left["four", k] for k in range(4)] == ["a\nx", "b\nx", "c", "d"]
    assert left["one", 0] == "Menu\na" and {left["copied", k] for k in range(3)} == {"Menu\na"}


def test_page_markup_becomes_lines(spark):
    html = "<html><head><title>t</title></head><body><p>One <b>two</b></p><script>x</p></script><ul><li>a</li><li>b</li></ul></body></html>"
    row = spark.createDataFrame([("HTTPS://me@WWW.Example.com:80/x", html), (None, None)], "url string, html string").select(
        line_frequency.url_host(F.col("url")).alias("host"), line_frequency.html_lines(F.col("html")).alias("text")).collect()
    assert row[0].host == "example.com" and row[0].text.split() == ["One", "two", "a", "b"]
    assert "One two" in row[0].text and row[1].text is None


def test_mix_meets_its_targets(spark):
    random.seed(4)
    sources = ["b", "a", None, "", "c", "hot"]
    rows = [(i, " ".join("w" * random.choice([1, 3]) for _ in range(random.choice([0, 3, 40, 900]))), source)
            for i, source in enumerate(random.choices(sources, [1, 1, 1, 1, 1, 9], k=400))]
    docs = spark.createDataFrame(rows + [(None, None, "a"), (1, "x y", "b"), (1, "x y", "b")], "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs.withColumn("size", F.lit("clash"))).toPandas()
    assert len(mixed) == 403 and (mixed.taken <= 3 * mixed["size"]).all()

    sizes = {}
    for _, text, source in rows + [(0, "x y x y", "b"), (0, "", "a")]:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, open_, total = {}, set(order), sum(sizes.values())
    while open_:
        level = (total - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        target.update({s: 3 * sizes[s] if full else level * weight[s] for s in full or open_})
        open_ -= full or open_
    by_size = mixed.groupby("source_size").agg({"target": "first", "taken": "sum"})
    for source, size in sizes.items():
        assert by_size.target[size] == pytest.approx(target[source])
        assert abs(by_size.taken[size] - target[source]) <= 8
    again = source_mix.mix_sources(docs.repartition(3)).toPandas()
    assert sorted(again.taken) == sorted(mixed.taken)
    assert source_mix.mix_sources(docs.limit(0)).count() == 0



def test_mix_follows_its_schedule(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SLOTS", 64)
    random.seed(9)
    docs = spark.createDataFrame([(i, "w " * random.choice([0, 1, 7, 60]), random.choice("aaaaab") if i else "tiny") for i in range(150)] + [(200, "w", "tiny")],
                                 "doc_id long, text string, source string")
    mixed = {r.doc_id: r for r in source_mix.mix_sources(docs).collect()}
    order = docs.withColumn("h", F.xxhash64("doc_id", "text")).orderBy("source", F.pmod("h", F.lit(source_mix.SHUFFLE_BUCKETS)), "h").collect()
    read = {s: [r.doc_id for r in order if r.source == s for _ in r.text.split()] for s in ("a", "b", "tiny")}
    target = {r.source: mixed[r.doc_id].target for r in order}
    share, slots = np.cumsum([target[s] for s in read]) / sum(target.values()), {s: [] for s in read}
    for slot in range(64):
        slots[[*read][int(np.searchsorted(share, slot * source_mix.GOLDEN % 1, side="right"))]].append(slot)
    taken, first = dict.fromkeys(mixed, 0), {}
    for (source, words), low in zip(read.items(), [0, *share], strict=False):
        turns = slots[source] or [int(low * 64)]
        left, blocks = round(target[source]), max(1, min(len(words), round(len(turns) * len(words) / target[source])))
        take = 0
        while left:
            begin, end = (take % blocks + k for k in (0, 1))
            part = words[begin * len(words) // blocks:end * len(words) // blocks][:left]
            for doc in part:
                taken[doc] += 1
                first[doc] = min(first.get(doc, 64), turns[min(take, len(turns) - 1)])
            left, take = left - len(part), take + 1
    assert {d: (r.taken, r.first_slot) for d, r in mixed.items()} == {d: (n, first.get(d)) for d, n in taken.items()}


def test_small_sources_of_a_large_corpus_meet_their_targets(spark):
    docs = spark.range(120).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 3, "small").when(F.col("id") < 6, "some").otherwise("big").alias("source"),
        F.expr("repeat('w ', CASE WHEN id < 3 THEN 2 WHEN id < 6 THEN 57 ELSE 50000 END)").alias("text"))
    mixed = source_mix.mix_sources(docs).groupBy("source_size").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert {r.source_size for r in mixed} == {6, 171, 5_700_000}
    assert all(abs(r.taken - r.target) <= 0.5 for r in mixed)


def test_one_of_each_text_stays_whatever_the_ids(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (7, "g h i j k l"), (7, "m n o p q r"), (8, "m n o p q r")]
    left = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text for r in left) == ["a b c d e f", "g h i j k l", "m n o p q r"]


def clashing(df):
    """``df`` with columns that a careless stage might use itself."""
    for name in ("_id", "_copy", "_copies", "_times", "_language", "_confidence", "row", "size", "taken"):
        df = df.withColumn(name, F.lit(name))
    return df


@pytest.mark.parametrize("doc_id", ["id", "cast(null as long)", "id % 3"])
def test_mixed_documents_follow_the_weights_whatever_the_ids(spark, doc_id):
    docs = clashing(spark.range(400).select(F.expr(doc_id).alias("doc_id"), F.concat(F.lit("w x y t"), "id").alias("text"), F.expr("if(id < 200, 'a', 'b')").alias("source")))
    mixed = corpus_pipeline.weighted_mix(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    count = dict(map(tuple, mixed.groupBy("source").count().collect()))
    assert abs(count["a"] - 286) <= 2 and abs(count["b"] - 114) <= 2


def test_documents_of_a_known_language_without_their_site_s_lines(spark):
    texts = [f"ka lo ka mi lo ka {i}\nAll rights" if i % 2 else f"strung ach ung str {i}\nAll rights" for i in range(60)]
    docs = clashing(table(spark, [*texts, "12 34", None, ""], lang=[["bb", "aa"][i % 2] for i in range(60)] + [None] * 3, source=["site"] * 63))
    told = corpus_pipeline.known_language(spark, docs, "")
    assert told.columns == docs.columns and sorted(r.text for r in told.collect()) == sorted(texts)
    assert corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").count() == 60
    cleaned = corpus_pipeline.without_boilerplate(spark, told, "")
    assert cleaned.columns == docs.columns and sorted(r.text for r in cleaned.collect()) == sorted(t.split("\n")[0] for t in texts)


def test_pipeline_ends_in_token_ids(spark, scratch, tokenizer_file):
    texts = [f"ka lo ka mi lo ka {i} ka{i} mi{i} lo{i}" for i in range(30)]
    table(spark, texts, lang=["aa"] * 30, source=["site"] * 30).write.parquet(f"{scratch}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in rows) == list(range(30))
    assert all(np.frombuffer(r.ids, "<u4").tolist() == expected_ids(tokenizer_file, texts[r.doc_id]) and r.n_tokens == len(r.ids) // 4 for r in rows)
