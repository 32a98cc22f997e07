"""BPE encoding with a transducer of frequent words, and decoding.

The corpus's frequent words are compiled into a minimal acyclic automaton:
words share prefixes and suffixes, and the arcs on a word's path add up to its
number, under which its token ids are stored. The file is shipped to every
executor once and memory-mapped, so its workers share the pages. Words outside
it are merged by the tokenizer itself, so ids never depend on the lexicon.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktake.llm.shared import returning_memory, small_batches
from stocktake.llm.word_ids import MEMO_WORD_CHARS, TextEncoder, WordMerger, id_bytes, laid_out, quiet_tokenizer, text_slices, text_words
from stocktake.session import fresh_dir

LEXICON_WORDS = 50_000
COUNTERS = 50_000
MEMO_WORDS = 200_000
DECODED_BYTES = 1 << 21
_PARTS = ("arc_keys", "arc_targets", "arc_skips", "finals", "starts", "ids")


def frequent_words(texts: DataFrame, text_col: str, words: int = LEXICON_WORDS) -> list[str]:
    """The corpus's most frequent words, sorted, counted over every whole text.

    Each task keeps ``COUNTERS`` counts at most. When it has twice as many, it
    takes the count of the first one beyond from all (the Misra-Gries summary),
    so no word that makes up more than 1 in ``COUNTERS`` of a task is lost.
    """
    @returning_memory
    def count(batches):
        counts: Counter[str] = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                counts.update(text_words(text or ""))
                if len(counts) > 2 * COUNTERS:
                    least = sorted(counts.values(), reverse=True)[COUNTERS]
                    counts = Counter({w: n - least for w, n in counts.items() if n > least})
        top = [(w, n) for w, n in counts.most_common(2 * words) if 0 < len(w) <= MEMO_WORD_CHARS]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
                                         names=["word", "n"])

    counted = texts.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return sorted(r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(words).select("word").collect())


class Transducer:
    """A minimal acyclic automaton that numbers its words, and their ids."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts

    @classmethod
    def compile(cls, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> Transducer:
        """The automaton of different words in ascending order, whose token ids stand
        one after another in ``ids``."""
        finals, arcs, sizes, seen = [], [], [], {}

        def freeze(node) -> int:
            """The number of the state equal to ``node``; equal suffixes meet here."""
            key = (node[0], tuple(node[1]))
            if key not in seen:
                seen[key] = len(finals)
                finals.append(node[0])
                arcs.append(node[1])
                sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
            return seen[key]

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                node = path.pop()
                path[-1][1].append((last[len(path) - 1], freeze(node)))

        path, last = [[False, []]], ""
        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
            close(same)
            path.extend([False, []] for _ in word[same:])
            path[-1][0] = True
            last = word
        close(0)
        root = freeze(path[0])

        keys, targets, skips = [], [], []
        for state, (final, out) in enumerate(zip(finals, arcs, strict=True)):
            before = int(final)
            for letter, target in out:
                keys.append(state << 21 | ord(letter))
                targets.append(target)
                skips.append(before)
                before += sizes[target]
        return cls({"arc_keys": np.array(keys, np.int64), "arc_targets": np.array(targets, np.int64),
                    "arc_skips": np.array(skips, np.int64), "finals": np.array([*finals, root], np.int64),
                    "starts": np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64), "ids": ids.astype(np.int64)})

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.parts[p]) for p in _PARTS], dtype="<i8")
        return sizes.tobytes() + b"".join(self.parts[p].astype("<i8").tobytes() for p in _PARTS)

    @classmethod
    def mapped(cls, path: str) -> Transducer:
        """The transducer of a file, memory-mapped."""
        whole = np.memmap(path, dtype="<i8", mode="r")
        ends = len(_PARTS) + np.cumsum(whole[:len(_PARTS)])
        return cls(dict(zip(_PARTS, np.split(whole[:ends[-1]], [len(_PARTS), *ends[:-1]])[1:], strict=True)))

    def numbers(self, words: list[str]) -> np.ndarray:
        """Each word's number, or -1; all words walk the automaton together."""
        keys, finals = self.parts["arc_keys"], self.parts["finals"]
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        first = np.cumsum(lengths) - lengths
        number = np.zeros(len(words), dtype=np.int64)
        state = np.full(len(words), finals[-1])
        walking = np.flatnonzero((lengths > 0) & (lengths <= MEMO_WORD_CHARS)) if len(keys) else np.zeros(0, np.int64)
        accepted = np.zeros(len(words), dtype=bool)
        for place in range(MEMO_WORD_CHARS):
            if not len(walking):
                break
            wanted = state[walking] << 21 | letters[first[walking] + place]
            arc = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            there = keys[arc] == wanted
            walking, arc = walking[there], arc[there]
            number[walking] += self.parts["arc_skips"][arc]
            state[walking] = self.parts["arc_targets"][arc]
            done = lengths[walking] == place + 1
            accepted[walking[done]] = finals[state[walking[done]]] == 1
            walking = walking[~done]
        return np.where(accepted, number, -1)

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of numbered words one after another, and how many each has."""
        starts = self.parts["starts"]
        sizes = starts[numbers + 1] - starts[numbers]
        return self.parts["ids"][laid_out(starts[numbers], sizes)].astype(np.uint32), sizes


def ship_lexicon(spark: SparkSession, transducer: Transducer) -> str:
    """Write the transducer to the shared folder and have Spark copy it to every
    executor, those that join later included. Returns its name there."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{fresh_dir(spark, 'lexicon')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(transducer.to_bytes()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(id, ids) per row: the token ids of each whole text, without added special
    tokens, as little-endian unsigned 32-bit integers. A null text counts as
    empty and has no ids; repeated rows and null ids are encoded like others,
    and other columns are ignored."""
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    words = frequent_words(docs, text_col, lexicon_words)
    lexicon = Transducer.compile(words, *WordMerger(definition).merge(words))
    name, shared = ship_lexicon(spark, lexicon), spark.sparkContext.broadcast(definition)

    @returning_memory
    def encode(batches):
        encoder = TextEncoder(shared.value, Transducer.mapped(SparkFiles.get(name)), MEMO_WORDS)
        for batch in batches:
            at = 0
            for ids, sizes in encoder.encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(sizes)), id_bytes(ids, sizes)], names=["id", "ids"])
                at += len(sizes)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids binary").withColumnRenamed("id", id_col)


def _token_texts(definition: str) -> pa.Array | None:
    """Every id's text, if the tokenizer decodes by putting blanks between them."""
    if json.loads(definition).get("decoder") is not None:
        return None
    tokenizer = quiet_tokenizer(definition)
    return pa.array(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size(with_added_tokens=True))), pa.string())


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ids stand for; null ids count as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    columns = [c for c in encoded.columns if c != name]

    @returning_memory
    def decode(batches):
        tokens = _token_texts(shared.value)
        tokenizer = quiet_tokenizer(shared.value) if tokens is None else None
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(ids_col), DECODED_BYTES):
                values = [np.frombuffer(ids or b"", dtype="<u4") for ids in part.to_pylist()]
                if tokenizer:
                    texts = pa.array([tokenizer.decode(ids.tolist(), skip_special_tokens=False) for ids in values], pa.string())
                else:
                    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
                    texts = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(pa.array(np.concatenate(values)))), " ")
                rest = (batch.column(c).slice(at, len(part)) for c in columns)
                yield pa.RecordBatch.from_arrays([*rest, texts], names=[*columns, name])
                at += len(part)

    kept = encoded.select(*columns)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.StringType())])
    return kept.mapInArrow(decode, schema)
