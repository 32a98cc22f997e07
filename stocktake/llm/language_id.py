"""Language identification: sparse multinomial logistic regression on TF-IDF
character n-grams.

Texts are lower-cased, anything but letters counts as one gap, and runs of one
to three characters are hashed into 32,768 features. Document frequencies come
from every labelled text. The weights are learnt by follow-the-regularised-
leader with elastic-net penalties on a bounded, documented sample with equal
shares for each language; a temperature fitted on a fifth of that sample turns
scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.shared import returning_memory, small_batches

FEATURES = 1 << 15
SAMPLE_DOCS = 3000
SAMPLE_BUCKETS = 256
UNKNOWN = "und"
_SLICE_CHARS = 1 << 17


class Grams:
    """Hashed character n-gram counts."""

    def __init__(self):
        self.letter = np.array([chr(c).isalpha() for c in range(0x110000)])

    def _slice(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        codes = np.frombuffer("".join(f"\0{t}\0" for t in texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        chars = np.where(self.letter[codes], codes, 0).astype(np.uint64)
        ends = np.cumsum([len(t) + 2 for t in texts])
        kept = chars > 0
        kept[1:] |= chars[:-1] > 0
        kept[ends - 1], kept[0] = True, True
        kept[ends[:-1]] = True
        ends = np.cumsum(kept)[ends - 1]
        chars = chars[kept]
        hashed, rolled = [], np.zeros(len(chars), dtype=np.uint64)
        for size in (1, 2, 3):
            n = max(0, len(chars) - size + 1)
            rolled = rolled[:n] * np.uint64(0x9E3779B97F4A7C15) + chars[size - 1:] + np.uint64(size)
            hashed.append(((rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49)).astype(np.int64))
        start = 0
        for end in ends.tolist():
            if chars[start:end].any():
                counts = np.bincount(np.concatenate([h[start:end - k] for k, h in enumerate(hashed)]), minlength=FEATURES)
                places = np.flatnonzero(counts)
                yield places, counts[places]
            else:
                yield np.zeros(0, np.int64), np.zeros(0, np.int64)
            start = end

    def counts(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's features and their counts; none without letters."""
        part, size = [], 0
        for text in texts:
            part.append((text or "").lower())
            size += len(part[-1])
            if size >= _SLICE_CHARS:
                yield from self._slice(part)
                part, size = [], 0
        if part:
            yield from self._slice(part)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[places]
        return values / max(np.sqrt(values @ values), 1e-12)

    def probabilities(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.vector(places, counts) @ self.weights[places] / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def follow_leader(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 4,
                  step: float = 1.0, lasso: float = 0.02, ridge: float = 0.01) -> None:
    """Fit the weights, one text at a time, with the proximal update: a weight
    stays zero until its summed gradient exceeds ``lasso``."""
    pull = np.zeros_like(model.weights)
    power = np.zeros_like(model.weights)
    random = np.random.default_rng(5)

    def current(places):
        z, n = pull[places], power[places]
        return np.where(np.abs(z) <= lasso, 0.0, (np.sign(z) * lasso - z) / ((1 + np.sqrt(n)) / step + ridge))

    for _ in range(passes):
        for k in random.permutation(len(rows)):
            places, counts, label = rows[k]
            values, weights = model.vector(places, counts), current(places)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            before = power[places]
            power[places] = before + gradient ** 2
            pull[places] += gradient - (np.sqrt(power[places]) - np.sqrt(before)) / step * weights
    model.weights = current(np.arange(len(pull)))


def calibrate(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """Choose the temperature with the best log-likelihood on unseen texts."""
    scores = np.array([model.vector(p, c) @ model.weights[p] for p, c, _ in rows])
    labels = np.array([label for *_, label in rows])
    trial = np.geomspace(0.005, 20, 161)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in trial]
    model.temperature = float(trial[int(np.argmin(loss))])


def language_sample(rows: DataFrame, each: int) -> DataFrame:
    """(text, lang): the ``each`` different texts of every language with the lowest hashes."""
    # The lowest hashes of a language are among the lowest of its buckets, so no task sorts a whole language.
    keyed = rows.withColumn("key", F.xxhash64("text"))
    lowest = keyed.select("lang", "key").distinct()
    for group in (["lang", F.pmod("key", F.lit(SAMPLE_BUCKETS))], ["lang"]):
        lowest = lowest.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy("key"))).filter(F.col("rank") <= each).drop("rank")
    last = lowest.groupBy("lang").agg(F.max("key").alias("last"))
    return keyed.join(F.broadcast(last), "lang").filter("key <= last").dropDuplicates(["lang", "key"]).select("text", "lang")


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Learn from the rows that have a text and a language; None if none has.

    Document frequencies cover all of them. The weights see at most ``sample_docs``
    different texts (one of each language at least), in equal shares by language:
    those with the lowest hashes. Copies of a text count as one there.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()

    @returning_memory
    def frequencies(batches):
        grams, total, texts = Grams(), np.zeros(FEATURES, dtype=np.int64), 0
        for batch in small_batches(batches):
            for places, _ in grams.counts(batch.column(0).to_pylist()):
                total[places] += 1
                texts += 1
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([*places.tolist(), -1]), pa.array([*total[places].tolist(), texts])],
                                         names=["place", "n"])

    seen = dict(map(tuple, rows.select("text").mapInArrow(frequencies, "place long, n long")
                    .groupBy("place").agg(F.sum("n")).collect()))
    by_language = dict(map(tuple, rows.groupBy("lang").count().collect()))
    if not by_language:
        return None
    languages = sorted(by_language)
    idf = np.full(FEATURES, np.log(1 + seen[-1]))
    places = np.array([p for p in seen if p >= 0], dtype=np.int64)
    idf[places] = np.log((1 + seen[-1]) / (1 + np.array([seen[p] for p in places.tolist()]))) + 1
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))

    @returning_memory
    def features(batches):
        grams = Grams()
        for batch in small_batches(batches):
            found = list(grams.counts(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array([p.astype(np.int16) for p, _ in found], pa.list_(pa.int16())),
                                              pa.array([c.astype(np.int32) for _, c in found], pa.list_(pa.int32())), batch.column(1)],
                                             names=["places", "counts", "lang"])

    @returning_memory
    def fit(batches):
        examples = []
        for batch in batches:
            bounds = batch.column(0).offsets.to_numpy()
            places, counts = (batch.column(c).values.to_numpy() for c in (0, 1))
            examples += [(places[a:b], counts[a:b], number[lang]) for a, b, lang in zip(bounds, bounds[1:], batch.column(2).to_pylist(), strict=False) if b > a]
        examples.sort(key=lambda x: (x[2], len(x[0]), x[0].tobytes()))
        unseen, learnt = examples[::5], [x for k, x in enumerate(examples) if k % 5]
        follow_leader(model, learnt or unseen)
        if unseen:
            calibrate(model, unseen)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.temperature])], names=["weights", "temperature"])

    # The sample is bounded, so one task can learn from it, and the driver gets the weights alone.
    number = {lang: k for k, lang in enumerate(languages)}
    sample = language_sample(rows, max(1, sample_docs // len(languages)))
    taken = sample.mapInArrow(features, "places array<short>, counts array<int>, lang string")
    learnt = taken.repartition(1).mapInArrow(fit, "weights binary, temperature double").first()
    if learnt:
        model.weights, model.temperature = np.frombuffer(learnt["weights"]).reshape(model.weights.shape), learnt["temperature"]
    return model


def predict_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                     label: str = "lang_pred", score: str = "score", keep_text: bool = False) -> DataFrame:
    """``docs``, without the text unless ``keep_text``, with its most likely
    language and that language's probability. A null text, or one without letters, is ``und`` with
    score 0, as is every text if there is no model. Ties go to the language that
    sorts first; columns of the two names are replaced."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vars(model) if model else None)
    columns = [c for c in docs.columns if c not in (text_col, label, score)]

    @returning_memory
    def predict(batches):
        model, grams = LanguageModel(**shared.value) if shared.value else None, Grams()
        for batch in small_batches(batches):
            labels, scores = [], []
            for places, counts in grams.counts(batch.column(batch.num_columns - 1).to_pylist()):
                chances = model.probabilities(places, counts) if model and len(places) else None
                labels.append(UNKNOWN if chances is None else model.languages[int(chances.argmax())])
                scores.append(0.0 if chances is None else float(chances.max()))
            kept = batch.columns if keep_text else batch.columns[:-1]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(labels, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*names, label, score])

    rows = docs.select(*columns, F.col(text_col))
    names = rows.columns if keep_text else columns
    schema = rows.select(*names).withColumns({label: F.lit(""), score: F.lit(0.0)}).schema
    return rows.mapInArrow(predict, schema)
