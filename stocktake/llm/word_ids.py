"""Token ids of whole texts, encoding each distinct word once.

The tokenizer this serves (word-end BPE over lower-cased words) never merges
across white space, so a text's ids are those of its blank-separated words in
order. A slice of texts is split and numbered by Arrow, its new words are merged
together, and NumPy lays the ids of all words out again.

Most words consist of Latin letters, digits and signs. Their merges are done by
``tiktoken``, from the ranks in the tokenizer's own definition; all other words
pass through the whole ``tokenizers`` pipeline. Both give the same ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stocktake.llm.shared import kept_in_worker

SLICE_BYTES = 1 << 21
MEMO_WORDS = 400_000
MEMO_WORD_CHARS = 40
LONGEST_PLAIN = 1000


def text_words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def quiet_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, on one thread: Spark runs the tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """A string column in runs of about ``most_bytes``, or of one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield texts.slice(start, end - start)
        start = end


def visible_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level BPE vocabulary stands for: itself
    where it is visible, else the hidden bytes in turn from code point 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


# Words of Latin letters, digits and signs: lower-casing and splitting them is plain.
_PLAIN = re.compile(r"[!-~\xa1-\xff]+")
_PIECES = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|[0-9\xb2\xb3\xb9\xbc-\xbe]|"
                     r"[^a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff0-9\xb2\xb3\xb9\xbc-\xbe\n]+")
_END = "</w>"


class WordMerger:
    """Merges words to their token ids."""

    def __init__(self, definition: str):
        self.tokenizer = quiet_tokenizer(definition)
        byte, ranks = visible_bytes(), {}
        for token, number in json.loads(definition)["model"]["vocab"].items():
            # Words are lower-cased, so a capital is free to mark a word's end.
            core, mark = (token[:-len(_END)], b"A") if token.endswith(_END) and token != _END else (token, b"")
            ranks[bytes(byte[c] for c in core) + mark] = number
        self.plain = tiktoken.Encoding("words", pat_str="[^A]+A", mergeable_ranks=ranks, special_tokens={})
        self.gap = ranks[b"\nA"]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has."""
        others = [k for k, word in enumerate(words) if "<|" in word or len(word) > LONGEST_PLAIN or not _PLAIN.fullmatch(word)]
        joined = words
        if others:
            joined = words.copy()
            for k in others:
                joined[k] = ""
        pieces = _PIECES.findall("\n".join([*joined, ""]).lower())
        ids = self.plain.encode_to_numpy("A".join([*pieces, ""]))
        gaps = np.flatnonzero(ids == self.gap)
        sizes = np.diff(gaps, prepend=-1) - 1
        ids = np.delete(ids, gaps)
        if others:
            found = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast([words[k] for k in others], add_special_tokens=False)]
            places = np.repeat((np.cumsum(sizes) - sizes)[others], [len(f) for f in found])
            ids = np.insert(ids, places, np.concatenate(found))
            sizes[others] = [len(f) for f in found]
        return ids.astype(np.uint32), sizes


class Lexicon(Protocol):
    """Words whose ids are known beforehand."""

    def numbers(self, words: list[str]) -> np.ndarray: ...

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]: ...


def laid_out(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the runs that begin at ``starts``, one run after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class TextEncoder:
    """Encodes texts, remembering the ids of up to ``memo_words`` words."""

    def __init__(self, definition: str, lexicon: Lexicon | None = None, memo_words: int = MEMO_WORDS):
        self.merger, self.lexicon, self.memo_words = WordMerger(definition), lexicon, memo_words
        self._forget()

    def _forget(self) -> None:
        self.memo: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Keep the ids of new words; returns the words' numbers."""
        numbers = np.arange(len(self.sizes), len(self.sizes) + len(words))
        parts, rest = [], words
        if self.lexicon:
            known = self.lexicon.numbers(words)
            parts.append(self.lexicon.ids_of(known[known >= 0]))
            missing = np.flatnonzero(known < 0)
            rest = [words[k] for k in missing.tolist()]
            numbers[np.concatenate([np.flatnonzero(known >= 0), missing])] = numbers.copy()
        parts.append(self.merger.merge(rest))
        self.memo.update(zip(words, numbers.tolist(), strict=True))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in parts)])
        self.sizes = np.concatenate([self.sizes, *(sizes for _, sizes in parts)])
        return numbers

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), "\n")[0].as_py().split("\n")
        if len(self.memo) > self.memo_words:
            self._forget()
        numbers = np.array(list(map(self.memo.get, words, repeat(-1))))
        unknown = np.flatnonzero(numbers < 0)
        new = [words[k] for k in unknown.tolist()]
        if new:
            numbers[unknown] = self._learn(new)
        numbers = numbers[coded.indices.to_numpy()]
        sizes = self.sizes[numbers]
        ids = self.ids[laid_out((np.cumsum(self.sizes) - self.sizes)[numbers], sizes)]
        for word in new:
            if len(word) > MEMO_WORD_CHARS:
                del self.memo[word]
        firsts = np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)
        return ids, np.add.reduceat(sizes, np.concatenate([[0], firsts[:-1]]))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Slice by slice, the ids of its texts one after another and how many each
        text has; null counts as empty."""
        for part in text_slices(texts):
            yield self._slice(part)


def with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text."""
    return np.insert(ids, np.cumsum(sizes), np.uint32(end_id)), sizes + 1


def id_bytes(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian unsigned 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum(4 * sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])


def shared_encoder(spark: SparkSession, definition: str) -> Callable[[], TextEncoder]:
    """A function that gives each task its worker's encoder for a tokenizer, with the
    words that earlier tasks have met."""
    shared, key = spark.sparkContext.broadcast(definition), hashlib.sha256(definition.encode()).hexdigest()
    return lambda: kept_in_worker(key, lambda: TextEncoder(shared.value))
