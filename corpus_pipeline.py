"""From raw documents to token ids for training, stage by stage.

Each stage takes the documents that the one before it wrote and returns its own.
All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.language_id import UNKNOWN, predict_language, train_language_model
from stocktake.llm.line_frequency import drop_site_lines
from stocktake.llm.near_duplicates import near_duplicates
from stocktake.llm.queries import word_tokenizer
from stocktake.llm.shared import private_name, stored
from stocktake.llm.source_mix import mix_sources
from stocktake.llm.word_transducer import encode_texts
from stocktake.session import fresh_dir
from stocktake.sources.tables import table_path

LEAST_CONFIDENCE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language the model can tell; those without letters, or
    with no likely language, go. Without any language labels to learn from, all
    documents with letters stay."""
    model = train_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    language, confidence = private_name("language"), private_name("confidence")
    told = predict_language(docs, model, label=language, score=confidence, keep_text=True)
    return told.filter((F.col(language) != UNKNOWN) & (F.col(confidence) >= LEAST_CONFIDENCE)).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that their source repeats. One that has no
    others stays whole: of its copies, the next stage keeps one."""
    cleaned = drop_site_lines(docs, "source", keep_whole=True).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles. Rows
    are told apart by a number of their own, so ids may be missing or repeated."""
    row = private_name("row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    surplus = stored(near_duplicates(numbered, row).filter("not kept").select(row), "surplus-documents")
    return numbered.join(surplus, row, "left_anti").select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the source mix takes them. One of which it takes a part
    is in or out by a hash; one without words is out. Each row counts for itself, so ids
    may be missing or repeated."""
    row, copies = private_name("row"), private_name("copies")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    times = F.col("taken") / F.col("size")
    chance = F.pmod(F.xxhash64(row), F.lit(1 << 20)) / (1 << 20)
    taken = mix_sources(numbered, row).filter("taken > 0").select(row, (F.floor(times) + F.when(chance < times % 1, 1).otherwise(0)).cast("int").alias(copies))
    mixed = numbered.join(taken.filter(F.col(copies) > 0), row)
    return mixed.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers."""
    return encode_texts(docs, word_tokenizer()).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", one_of_each),
    ("source mix", weighted_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written and read again."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
