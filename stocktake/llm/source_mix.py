"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots. The golden ratio gives each slot a point between 0 and 1,
and the point falls into one source's share of the targets, so that any stretch of
the mix holds all sources in about their shares. Each source is shuffled and cut into
blocks of equal size, as many as its slots need, and its slots take them in turn, over
again when they run out. The last one ends where the source's target is met, so the
words taken are exact however small a source is beside the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.shared import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHUFFLE_BUCKETS = 4096
SLOTS = 1 << 14
MOST_BLOCKS = 1 << 16
GOLDEN = (5 ** 0.5 - 1) / 2


def word_count(text: Column) -> Column:
    """Runs of anything but space and the characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _running(df: DataFrame, group: list[str], bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows before, by bucket and then
    ``order``. Buckets are summed first, so no task gets a whole group."""
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*group, bucket).agg(F.sum(value).alias("_sum"))
    sums = sums.select(*group, bucket, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    return own.join(sums, [*group, bucket]).withColumn(name, F.col(name) + F.col("_before")).drop("_before")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    The sources, sorted by code point with null last, weigh ``weights`` in turn
    and share the sum of all sizes. A source gets at most ``max_repeats`` times
    its size; the rest is shared again by weight. Sources fill up in the order of
    limit / weight, so the level at which the shares add up is found in one pass
    over the table of sources, which has one row for each.
    """
    everything = Window.orderBy("_full", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_rank") % len(weights) + 1).cast("int"))
    full = ranked.withColumn("_weight", weight).withColumn("_limit", max_repeats * F.col("source_size").cast("double"))
    whole = Window.partitionBy()
    full = (full.withColumn("_full", F.col("_limit") / F.col("_weight"))
            .withColumn("_total", F.sum("source_size").over(whole).cast("double"))
            .withColumn("_taken", F.coalesce(F.sum("_limit").over(everything), F.lit(0.0)))
            .withColumn("_left", F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(everything), F.lit(0.0))))
    level = (F.col("_total") - F.col("_taken")) / F.col("_left")
    first = F.min(F.when(level <= F.col("_full"), F.struct("_full", "_rank", level.alias("level")))).over(whole)
    leveled = full.withColumn("_level", F.coalesce(first["level"], F.col("_full")))
    return leveled.select("source", "source_size", F.least("_limit", F.col("_level") * F.col("_weight")).alias("target"))


def slot_schedule(targets: DataFrame) -> DataFrame:
    """(known, slot, turn): the source of each slot, and how many of its slots came before.

    ``targets`` has known, source_size and target. Points meet shares in the cells of an
    even grid, so no point is compared with every source. A source whose share no
    point hits gets the slot at its place.
    """
    before = Window.orderBy("known").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.sum("target").over(Window.partitionBy())
    shares = targets.filter("target > 0").select("known", (F.coalesce(F.sum("target").over(before), F.lit(0.0)) / whole).alias("low"),
                                                 (F.sum("target").over(Window.orderBy("known")) / whole).alias("high"))
    cells = shares.withColumn("cell", F.explode(F.expr(f"sequence(cast(floor(low * {SLOTS}) as int), cast(floor(high * {SLOTS}) as int))")))
    points = targets.sparkSession.range(SLOTS).select(F.col("id").alias("slot"), (F.col("id") * F.lit(GOLDEN) % 1).alias("point"))
    hit = points.withColumn("cell", F.floor(F.col("point") * SLOTS).cast("int")).join(cells, "cell").filter("point >= low and point < high").select("known", "slot")
    missed = shares.join(hit, "known", "left_anti").select("known", F.floor(F.col("low") * SLOTS).alias("slot"))
    return hit.unionByName(missed).withColumn("turn", F.row_number().over(Window.partitionBy("known").orderBy("slot")) - 1)


def scheduled_blocks(targets: DataFrame) -> DataFrame:
    """(known, blocks, block, begins, ends, times, cut, first_slot) per block that is taken.

    A block holds the words from ``begins`` to before ``ends`` of its shuffled source. It
    is taken whole ``times`` times, and once more up to before ``cut``, if that is set.
    """
    slots = stored(slot_schedule(targets), "mix-slots")
    sized = (targets.join(slots.groupBy("known").agg(F.count(F.lit(1)).alias("slots")), "known").withColumn("words", F.expr("cast(round(target) as bigint)"))
             .filter("words > 0")
             .withColumn("blocks", F.expr(f"greatest(1, least(source_size, {MOST_BLOCKS}, cast(round(slots * source_size / target) as bigint)))"))
             .withColumn("takes", F.expr("words div source_size * blocks + if(words % source_size > 0, (words % source_size * blocks - 1) div source_size + 1, 0)")))
    takes = (sized.withColumn("take", F.explode(F.expr("sequence(0, takes - 1)"))).withColumn("turn", F.expr("cast(least(take, slots - 1) as int)"))
             .join(slots, ["known", "turn"]).withColumn("block", F.expr("take % blocks"))
             .withColumns({"begins": F.expr("block * source_size div blocks"), "ends": F.expr("(block + 1) * source_size div blocks"),
                           "left": F.expr("words - take div blocks * source_size")}))
    return takes.groupBy("known", "blocks", "block", "begins", "ends").agg(
        F.count_if(F.col("left") >= F.col("ends")).alias("times"), F.max(F.when(F.col("left") < F.col("ends"), F.col("left"))).alias("cut"),
        F.min("slot").alias("first_slot"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per row of ``docs``: id, size, source_size, target, taken, first_slot.

    ``size`` counts the words of the whole text (null: 0) and ``taken`` those
    that the mix takes from it, repeats included, never over ``max_repeats``
    times the size. They add up to each source's target, rounded; a source's last block
    may end inside a document. ``first_slot`` is the slot in which the document first
    appears, null if it never does. Null sources form one source; null ids and repeated
    rows are documents of their own. The order within a source follows a hash of id and
    text, so reruns agree.
    """
    known = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("shuffle"))
    sized = stored(rows.withColumn("row", F.monotonically_increasing_id())
                   .withColumn("bucket", F.pmod("shuffle", F.lit(SHUFFLE_BUCKETS))).withColumn("known", known), "sized-documents")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats).withColumn("known", known), "source-targets")
    blocks = stored(scheduled_blocks(targets), "mix-blocks")

    numbers = targets.select("known", "source_size", "target").join(blocks.groupBy("known").agg(F.first("blocks").alias("blocks")), "known", "left")
    placed = _running(sized, ["known"], "bucket", ["shuffle", "id", "row"], "size", "start").join(numbers, "known")
    of_word = "(({} + 1) * blocks - 1) div greatest(source_size, 1)"
    met = F.when((F.col("size") > 0) & F.col("blocks").isNotNull(), F.expr(f"sequence({of_word.format('start')}, {of_word.format('(start + size - 1)')})"))
    spread = placed.withColumn("block", F.explode_outer(met)).join(blocks.drop("blocks"), ["known", "block"], "left")
    shared = "greatest(0, least(start + size, {}) - greatest(start, begins))"
    words = F.expr(f"times * {shared.format('ends')} + if(cut is null, 0, {shared.format('cut')})")
    slot = F.when(words > 0, F.col("first_slot"))
    mixed = spread.withColumns({"words": words, "slot": slot}).groupBy("row", "id", "size", "source_size", "target").agg(
        F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("taken"), F.min("slot").alias("first_slot"))
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", "first_slot")
