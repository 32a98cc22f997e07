"""Personal data in texts, and the words that give its owners away.

Mail addresses, IP addresses, card numbers and phone numbers are found by their
form. Removing them is not enough when a rare word always comes with the same
number, so the corpus decides which words reveal such an entity: the
pointwise mutual information of word and entity, as a share of the entity's own
information, says how much of the entity a reader learns from the word. Words
above one share are generalised to their kind, words above a higher one removed.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.shared import private_name, small_batches, stored

KINDS = ("email", "ip", "card", "phone", "generalise", "remove")
MIN_PASSAGES = 3
GENERALISE_ABOVE, REMOVE_ABOVE = 0.8, 0.95
FILTER_BITS = 1 << 24
COUNTED_SHARE = 16

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W_]{2,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of ``local@domain.tld``, looked up from each @ so that
    long words without one cost nothing."""
    start, at = 0, text.find("@")
    while at >= 0:
        head = text[start:at]
        local = len(head) - len(head.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        start = domain.end() if domain else at + 1
        at = text.find("@", start)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data by form, in code points."""
    spans = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def free_words(text: str, spans: list[tuple[str, int, int]]) -> Iterator[re.Match]:
    """The words of a text that no span touches, in order."""
    ahead, reach = sorted(((a, b) for _, a, b in spans), reverse=True), 0
    for word in _WORD.finditer(text):
        while ahead and ahead[-1][0] < word.end():
            reach = max(reach, ahead.pop()[1])
        if reach <= word.start():
            yield word


def entities(text: str, spans: list[tuple[str, int, int]]) -> set[str]:
    """What the spans name, however it is written."""
    def plain(kind: str, found: str) -> str:
        return found.lower() if kind == "email" else "".join(c for c in found if c.isdigit() or c == "." and kind == "ip")

    return {f"{kind}:{plain(kind, text[a:b])}" for kind, a, b in spans}


def _place(word: str) -> int:
    return zlib.crc32(word.encode()) % FILTER_BITS


def _counted_texts(texts: DataFrame) -> DataFrame:
    """(key, entities, words): once each, the different texts that hold an
    entity, and one in ``COUNTED_SHARE`` of the others."""
    def emit(batches):
        for batch in small_batches(batches):
            found = []
            for text, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                spans = base_spans(text) if text else []
                if text and (spans or key % COUNTED_SHARE == 0):
                    found.append((key, list(entities(text, spans)), list({m[0].lower() for m in free_words(text, spans)})))
            columns = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), names, names), strict=True)],
                                             names=["key", "entities", "words"])

    names = pa.list_(pa.string())
    return texts.select("text", "key").mapInArrow(emit, "key long, entities array<string>, words array<string>").dropDuplicates(["key"])


def _shared_texts(counted: DataFrame, total: int, least: int) -> DataFrame:
    """(n_entity, word, n_both): in how many texts a word and an entity occur
    together, from ``least`` on. Entities in exactly the same texts, such as those
    of a contact list, have the same numbers and are counted as one."""
    holders = counted.select("key", F.explode("entities").alias("entity"))
    alike = (holders.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"), F.bit_xor("key").alias("a"), F.bit_xor(F.xxhash64("key")).alias("b"))
             .filter((F.col("n_entity") >= least) & (F.col("n_entity") < total)))
    groups = stored(holders.join(alike, "entity").groupBy("key").agg(F.collect_set(F.struct("n_entity", "a", "b")).alias("groups")), "entity-groups")
    pairs = counted.join(groups, "key").select("words", F.explode("groups").alias("group")).select("group", F.explode("words").alias("word"))
    return (pairs.groupBy("group", "word").agg(F.count(F.lit(1)).alias("n_both")).filter(F.col("n_both") >= least)
            .select("group.n_entity", "word", "n_both").distinct())


def _marked(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Every text's base spans and the places of ``words`` in it.

    The words reach the tasks as a bitmap of fixed size. It lets a few others
    through, which the join on the word itself removes later.
    """
    def places(batches):
        for batch in batches:
            hashes = sorted({_place(word) for word in batch.column(0).to_pylist()})
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64())], names=["place"])

    bits = np.zeros(FILTER_BITS, dtype=bool)
    taken = words.select("word").mapInArrow(places, "place long")
    packed = taken.groupBy(F.expr("place div 32").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 32 as int))")).alias("mask"))
    for at, mask in packed.toLocalIterator():
        bits[32 * at:32 * at + 32] |= (mask >> np.arange(32)) & 1 == 1
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def mark(batches):
        wanted, known, hits = np.unpackbits(shared.value).view(bool), set(), set()
        for batch in small_batches(batches):
            spans, marks = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                base = base_spans(text)
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in base])
                here = set(map(str.lower, _WORD.findall(text)))
                new = here - known
                if new:
                    if len(known) > 500_000:
                        known = set()
                    known |= here
                    hits.update(word for word in new if wanted[_place(word)])
                marks.append([{"word": m[0].lower(), "start": m.start(), "end": m.end()} for m in free_words(text, base)
                              if m[0].lower() in hits] if not hits.isdisjoint(here) else [])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(spans, span), pa.array(marks, hit)],
                                             names=["id", "key", "base", "marks"])

    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    hit = pa.list_(pa.struct([("word", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(mark, f"id {kind}, key long, base array<struct<kind: string, start: long, end: long>>, "
                                  "marks array<struct<word: string, start: long, end: long>>")


def find_private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_passages: int = MIN_PASSAGES,
                       generalise: float = GENERALISE_ABOVE, remove: float = REMOVE_ABOVE) -> DataFrame:
    """(id, spans) per row: kind, start and end in code points, by kind in the
    order of ``KINDS``, then by start.

    A word counts for an entity it shares at least ``min_passages`` different texts
    with, wherever in them the two stand. Of an entity in n_e of N texts and a word
    in n_w, n_both together, the word discloses the share
    log(N * n_both / (n_e * n_w)) / log(N / n_e). All four count different texts: a
    copy says nothing new. A null or empty text has no spans. Repeated rows and null
    ids are kept, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    counted = stored(_counted_texts(texts), "counted-texts")
    total = texts.select("key").distinct().count()
    share = "ln({n} * n_both / (n_entity * {w})) / ln({n} / n_entity)"
    # A word is in no fewer texts than in those counted so far, so common words drop out before the texts are read again.
    seen = counted.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_seen"))
    likely = stored(_shared_texts(counted, total, min_passages).join(seen, "word")
                    .filter(F.expr(share.format(n=f"{total}D", w="n_seen")) >= generalise), "likely-words")

    marked = stored(_marked(texts, likely.select("word").distinct()).withColumn("row", F.monotonically_increasing_id()), "marked-texts")
    places = marked.select("row", "key", F.explode("marks").alias("mark")).select("row", "key", "mark.*")
    spread = places.groupBy("word").agg(F.count_distinct("key").alias("n_word"))
    telling = (likely.join(spread, "word").withColumn("share", F.expr(share.format(n=f"{total}D", w="n_word")))
               .groupBy("word").agg(F.max("share").alias("share")).filter(F.col("share") >= generalise))
    added = (places.join(telling, "word")
             .select("row", F.struct(F.when(F.col("share") >= remove, "remove").otherwise("generalise").alias("kind"), "start", "end").alias("span"))
             .groupBy("row").agg(F.collect_list("span").alias("added")))
    spans = F.concat("base", F.coalesce("added", F.expr("array()").cast("array<struct<kind: string, start: long, end: long>>")))
    order = F.array(*map(F.lit, KINDS))
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return (marked.join(added, "row", "left")
            .select(F.col("id").alias(id_col), F.transform(ranked, lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")))


def sanitise(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with base spans and generalised words replaced by their kind and
    telling words removed. Where spans overlap, the one that starts first counts."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start < at:
            continue
        word = text[start:end]
        if kind == "generalise":
            kind = "number" if word.isdigit() else "name" if word[:1].isupper() else "word"
        out += [text[at:start], "" if kind == "remove" else f"[{kind}]"]
        at = end
    return "".join([*out, text[at:]])


def sanitise_documents(docs: DataFrame, text_col: str = "text", **limits: float) -> DataFrame:
    """``docs`` with every text sanitised by the spans that :func:`find_private_spans`
    finds in it; ``limits`` are that function's.

    Rows are told apart by a number of their own, so ids may be missing or repeated.
    Null texts stay null, and all other columns stay as they are.
    """
    row, text = private_name("row"), private_name("text")

    def clean(batches):
        for batch in small_batches(batches):
            texts = [sanitise(text, [(s["kind"], s["start"], s["end"]) for s in spans])
                     for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[row, text])

    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = find_private_spans(numbered, row, text_col, **limits).filter(F.size("spans") > 0)
    cleaned = (numbered.select(row, text_col).join(found, row).select(row, text_col, "spans")
               .mapInArrow(clean, f"{row} long, {text} string"))
    return (numbered.join(cleaned, row, "left").withColumn(text_col, F.coalesce(text, text_col))
            .select(*docs.columns))
