"""Ready-to-run text, chat and vector jobs over a folder of tables.

Each takes a session and the folder that holds ``documents.parquet``,
``embeddings.parquet``, ``pages.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.chat_turns import canonical_turns, format_turns, gather_turns, read_turns
from stocktake.llm.language_id import predict_language, train_language_model
from stocktake.llm.line_frequency import drop_site_lines, html_lines, url_host
from stocktake.llm.near_duplicates import near_duplicates
from stocktake.llm.private_terms import find_private_spans, sanitise_documents
from stocktake.llm.ranked_search import best_documents
from stocktake.llm.sequence_packing import pack_documents
from stocktake.llm.shared import stored
from stocktake.llm.source_mix import mix_sources
from stocktake.llm.tile_neighbours import nearest_neighbours
from stocktake.llm.token_alignment import align_tokens
from stocktake.llm.token_store import read_documents, write_tokens
from stocktake.llm.voronoi_topk import top_inner_products
from stocktake.llm.word_transducer import decode_ids, encode_texts
from stocktake.session import fresh_dir
from stocktake.sources.tables import table_path


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans as text, and a
    digest of those found by form."""
    found = find_private_spans(_table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def sanitised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with personal data and the words that reveal its owners
    generalised or removed."""
    return sanitise_documents(_table(spark, root, "documents"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document in a new token store, read back: each one's
    start, length and checksum."""
    path = fresh_dir(spark, "token-store")
    write_tokens(_table(spark, root, "documents"), path, word_tokenizer())
    return read_documents(spark, path)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that learns from two thirds."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_language_model(docs.filter(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 rows with the largest integer inner product for every 50th vector."""
    return top_inner_products(_table(spark, root, "embeddings"), F.col("id") % 50 == 0, 5)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The text of every web page without the lines its host repeats."""
    pages = _table(spark, root, "pages").select("page_id", url_host(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text"))
    # The texts are needed to count lines and to drop them; markup is parsed once.
    return drop_site_lines(stored(pages, "page-texts"), "host", dropped="n_dropped")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as training text, read back:
    digests of the turns and of what the loss mask covers."""
    records = gather_turns(turns, "conv_id", "turn", "role", "text")
    read = read_turns(format_turns(canonical_turns(records, "conv_id")).select("conv_id", "formatted", "loss_mask"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources at weights 5, 2, 1 takes from every
    document."""
    return mix_sources(_table(spark, root, "documents"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80% of their pairs of neighbouring words."""
    return near_duplicates(_table(spark, root, "documents"), width=2)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every 100th vector."""
    return nearest_neighbours(_table(spark, root, "embeddings"), F.col("id") % 100 == 0, 10)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    tokenizer = word_tokenizer()
    decoded = decode_ids(encode_texts(_table(spark, root, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 ids."""
    placed = pack_documents(_table(spark, root, "documents"), word_tokenizer())
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in every
    document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return best_documents(_table(spark, root, "benchmark"), _table(spark, root, "documents"))
