"""Chat records of many layouts as canonical turns, and their training text.

A record's layout is told by a fingerprint: the hash of those of its field paths
that carry chat and that the record fills (``messages.role``, ``instruction`` and so
on). The fingerprint selects a declarative mapping to turns of role and text. Other
fields do not matter, and one table may hold records of several layouts.

The training text marks each turn as ``<s>role``, a line feed, the text, ``</s>``.
Markers inside a text are broken up by a backslash after their first character,
and backslashes are doubled, so every text can be read back unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktake.llm.shared import private_name

TURNS = "array<struct<role: string, text: string>>"
# Fields that hold a list of turns, and the names that a turn's role and text go by.
LISTS = ("messages", "conversations")
ROLE_NAMES = ("role", "from")
TEXT_NAMES = ("content", "text", "value")
# Fields that hold a request and its answer.
PAIRS = (("instruction", "output"), ("prompt", "completion"), ("prompt", "response"), ("question", "answer"))
# Fields that may stand beside any of these: instructions to the model, and material for the request.
BESIDE = ("input", "system")


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _first(turn: Column, names: list[str]) -> Column:
    """The first of the named fields that a turn fills; speakers under ``from`` get their usual role."""
    def value(name: str) -> Column:
        said = turn[name].cast("string")
        if name != "from":
            return said
        lower = F.lower(said)
        return F.when(lower == "human", "user").when(lower.isin("gpt", "bot"), "assistant").otherwise(said)

    return F.coalesce(*map(value, names), F.lit(None).cast("string"))


def _list_names(schema: T.StructType) -> dict[str, list[str]]:
    """For each list of turns in a schema, the names of its roles and texts."""
    found = {}
    for field in schema.fields:
        inner = field.dataType.elementType if isinstance(field.dataType, T.ArrayType) else None
        if field.name in LISTS and isinstance(inner, T.StructType):
            found[field.name] = [name for name in ROLE_NAMES + TEXT_NAMES if name in inner.names]
    return found


def _mappings(schema: T.StructType) -> Iterator[tuple[tuple[str, ...], list[str], Column]]:
    """(paths, optional paths, turns) of each layout that a schema can hold."""
    beside = [name for name in BESIDE if name in schema.names]
    system = F.when(F.col("system").isNotNull(), F.array(_turn(F.lit("system"), F.col("system")))) if "system" in beside else F.lit(None)
    material = F.nullif(F.col("input").cast("string"), F.lit("")) if "input" in beside else F.lit(None).cast("string")
    ahead = F.coalesce(system.cast(TURNS), F.array().cast(TURNS))
    for field, names in _list_names(schema).items():
        roles, texts = ([name for name in names if name in known] for known in (ROLE_NAMES, TEXT_NAMES))
        turns = F.transform(field, lambda t: _turn(_first(t, roles), _first(t, texts)))
        given = F.when(material.isNotNull(), F.array(_turn(F.lit("user"), material))).otherwise(F.array().cast(TURNS))
        yield (field,), [*beside, *(f"{field}.{name}" for name in names)], F.concat(ahead, given, turns)
    for request, answer in PAIRS:
        if {request, answer} <= set(schema.names):
            asked = F.concat_ws("\n\n", F.col(request).cast("string"), material)
            yield (request, answer), beside, F.concat(ahead, F.array(_turn(F.lit("user"), asked), _turn(F.lit("assistant"), F.col(answer))))


def gather_turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One record (conversation, messages) from one row per turn, in turn order;
    rows of the same turn are put in order of role and text, nulls first."""
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), F.col(role).cast("string").alias("role"),
                                                 F.col(text).cast("string").alias("text"))))
    gathered = rows.groupBy(conversation).agg(turns.alias("turns"))
    return gathered.select(conversation, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("messages"))


def canonical_turns(records: DataFrame, *keep: str) -> DataFrame:
    """(keep..., layout, turns) per record.

    ``layout`` is the fingerprint of the chat fields that the record fills, those
    within its list of turns included, and ``turns`` a list of role and text, or null
    if no mapping has that fingerprint. Where a turn fills several fields for its text,
    the first of ``TEXT_NAMES`` counts. A ``system`` field becomes the first turn. An
    ``input`` field is added to the request, or is a turn of its own before a list of
    turns. Null roles and texts become empty. Repeated records stay.
    """
    schema = records.schema
    lists = _list_names(schema)
    filled = {name: F.col(name).isNotNull() for name in {*BESIDE, *lists, *(n for pair in PAIRS for n in pair)} & set(schema.names)}
    for field, names in lists.items():
        filled |= {f"{field}.{name}": F.exists(field, lambda t: t[name].isNotNull()) for name in names}
    layout = F.sha2(F.concat_ws("\n", *[F.when(filled[path], F.lit(path)) for path in sorted(filled)]), 256)
    told, turns = private_name("layout"), F.lit(None).cast(TURNS)
    for paths, optional, mapping in _mappings(schema):
        prints = [fingerprint(paths + more) for n in range(len(optional) + 1) for more in combinations(optional, n)]
        turns = F.when(F.col(told).isin(prints), mapping.cast(TURNS)).otherwise(turns)
    return records.withColumn(told, layout).select(*keep, F.col(told).alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"<(?=/?s>)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(records: DataFrame, turns: str = "turns") -> DataFrame:
    """``records`` with ``formatted``, the training text, and ``loss_mask``.

    The mask has an entry for each turn: the offset, within the turn's markup, of
    the stretch to train on, and its length, both in code points. That is the
    text of an assistant's turn; others have length 0. Null turns give nulls.
    """
    def header(turn):
        return F.concat(F.lit("<s>"), F.replace(escape(turn["role"]), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))

    marked = F.transform(turns, lambda t: F.concat(header(t), escape(t["text"]), F.lit("</s>")))
    mask = F.transform(turns, lambda t: F.struct(
        F.length(header(t)).alias("offset"),
        F.when(t["role"] == "assistant", F.length(escape(t["text"]))).otherwise(0).alias("length")))
    return records.withColumn("formatted", F.array_join(marked, "")).withColumn("loss_mask", mask)


def read_turns(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` and ``loss_text`` read back from the training
    text and its mask."""
    pieces = F.split("formatted", "</s>", -1)
    marked = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    head = r"(?s)^<s>((?:[^\\\n]|\\.)*+)\n.*$"

    def turn(piece):
        role = F.regexp_extract(piece, head, 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substr(piece, F.length(role) + 5)).alias("text"))

    trained = F.zip_with(marked, F.col("loss_mask"), lambda piece, m: unescape(F.substr(piece, m["offset"] + 1, m["length"])))
    return formatted.withColumn("turns", F.transform(marked, turn)).withColumn("loss_text", F.array_join(trained, ""))
