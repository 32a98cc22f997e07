"""Fact rows shared by the reports: parsed, matched count records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stocktake.functions.dates import compact_to_date
from stocktake.functions.names import name_key
from stocktake.operators.joins import TASK_ROWS, busy_keys, spread_join, task_parts


def dated_counts(counts: DataFrame) -> DataFrame:
    """Count records with a valid yyyyMMdd date, the date parsed.

    Re-sent copies are kept as separate rows.
    """
    return (counts.withColumn("inventory_date", compact_to_date("inventory_date"))
            .filter(F.col("inventory_date").isNotNull()))


# Records that one task drops copies from.
TASK_RECORDS = TASK_ROWS


def distinct_records(counts: DataFrame, feed: DataFrame) -> DataFrame:
    """Drop re-sent copies: rows that share a record_id are identical.

    Shuffles on record_id only, which no key dominates, into partitions of
    about ``TASK_RECORDS`` records of ``feed``, the stored feed that
    ``counts`` comes from. Copies are few, so looking for them before the
    shuffle would only hold a whole file split in memory. When every column
    is fixed-width (dates already parsed, as in
    :func:`distinct_dated_counts`) Spark can use its hash aggregate; string
    columns force a sort-based one.
    """
    usual = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(usual, -(-feed.count() // TASK_RECORDS))
    return counts.repartition(parts, "record_id").dropDuplicates(["record_id"])


def distinct_dated_counts(counts: DataFrame) -> DataFrame:
    """Count records with a valid date, re-sent copies kept once.

    The date is parsed before de-duplicating (copies share it), so the
    de-duplication aggregates fixed-width columns only.
    """
    return distinct_records(dated_counts(counts), counts)


def product_name_ranks(products: DataFrame) -> DataFrame:
    """(product_id, name_rank): dense rank of each product's name.

    Names equal ignoring case and trailing spaces share a rank. Ranking the
    distinct names of the product table once lets the much larger fact
    table sort on a 64-bit integer instead of comparing collated strings
    row against row, which keeps fact sorts on Spark's fast prefix sort.
    """
    from stocktake.operators.ordering import sequence_rows
    keyed = products.select("product_id", name_key("product_name").alias("_name"))
    names = keyed.select("_name").distinct()
    ranked = sequence_rows(names, [F.col("_name")], "name_rank")
    # Checkpointed so that joins see its true size: an estimate multiplied
    # through the join above would make the fact side look the smaller one.
    return (keyed.join(ranked, "_name", "inner").select("product_id", "name_rank")
            .checkpoint(eager=True))


def product_facts(counts: DataFrame, products: DataFrame,
                  name_rank: bool = False, ranks: DataFrame | None = None) -> DataFrame:
    """Dated count records joined to their product.

    Columns: record_id, product_id, product_name, category_id,
    inventory_date, inventory_count, reorder_level, employee_id, and with
    ``name_rank`` the product's rank in name order, taken from ``ranks`` if given
    (see :func:`product_name_ranks`).
    Records of unknown products are left out. Spark broadcasts the product
    side when statistics show it is small; otherwise the records of busy
    products are dealt over several tasks.
    """
    dated = dated_counts(counts).select(
        "record_id", "product_id", "inventory_date", "inventory_count",
        "reorder_level", "employee_id")
    prods = products.select("product_id", "product_name", "category_id")
    if name_rank:
        prods = prods.join(product_name_ranks(products) if ranks is None else ranks, "product_id", "inner")
    return spread_join(dated, prods, "product_id", "inner", busy_keys(counts, "product_id"),
                       parts=task_parts(counts.sparkSession, counts.count()))


def category_groups(categories: DataFrame) -> DataFrame:
    """Categories with their name group.

    Names equal when case and trailing spaces are ignored form one group,
    shown by the binary-smallest original spelling. The category table is
    small and fixed, so this window stays tiny.
    """
    key = name_key("category_name")
    return categories.select(
        "category_id", "category_name",
        F.min("category_name").over(Window.partitionBy(key)).alias("group_name"))


def categorised(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner-join rows carrying category_id to the category list."""
    return df.join(category_groups(categories), "category_id", "inner")
