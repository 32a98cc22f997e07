"""Prices through time, and the stock ledger that values every count with them.

The price change log holds the price before each change; the product table holds
today's. Together they give, for any past day, the price that held then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.operators.ordering import carry_forward


def price_history(products: DataFrame, price_changes: DataFrame) -> DataFrame:
    """(product_id, valid_from, valid_to, unit_price): each product's price periods.

    A period includes valid_from and ends before valid_to, the next one's first day.
    The first period has no valid_from, the last no valid_to. Of several changes on one
    day the one with the smallest change_id tells the price before that day. Changes of
    unknown products are left out; equal prices in a row stay separate periods.

    Changes are reduced to one row per product and day first, so a product's window
    holds no more rows than there are days.
    """
    days = price_changes.groupBy("product_id", "changed_on").agg(F.min(F.struct("change_id", "old_price")).alias("change"))
    order = Window.partitionBy("product_id").orderBy("changed_on")
    past = days.select("product_id", F.lag("changed_on").over(order).alias("valid_from"),
                       F.col("changed_on").alias("valid_to"), F.col("change.old_price").alias("unit_price"))
    last = days.groupBy("product_id").agg(F.max("changed_on").alias("valid_from"))
    today = products.select("product_id", "unit_price").join(last, "product_id", "left").select(
        "product_id", "valid_from", F.lit(None).cast("date").alias("valid_to"), "unit_price")
    return past.join(products.select("product_id"), "product_id", "left_semi").unionByName(today)


def with_day_price(records: DataFrame, history: DataFrame, previous: dict[str, str] | None = None) -> DataFrame:
    """``records`` (product_id, inventory_date, record_id, ...) with unit_price, the
    price on their date; a null price stays null.

    Price periods and records are merged in one order of product and date, and each
    period's price is carried on to the records after its first day. No record meets
    more than one period, and a product with a third of all records is spread over
    many tasks. ``previous`` asks for values of the product's record before, by name.
    """
    periods = history.select("product_id", F.col("valid_from").alias("inventory_date"), F.col("unit_price").alias("_price"),
                             F.lit(True).alias("_is_price"), F.lit(False).alias("_is_record"))
    facts = records.withColumns({"_is_price": F.lit(False), "_is_record": F.lit(True)})
    merged = facts.unionByName(periods, allowMissingColumns=True)
    carries = {"unit_price": ("_is_price", "_price")} | {name: ("_is_record", value) for name, value in (previous or {}).items()}
    # Dates sort nulls first, and a period before the records of its first day.
    order = [F.col("product_id"), F.col("inventory_date"), F.col("_is_record"), F.col("record_id")]
    return carry_forward(merged, order, ["product_id"], carries).filter("_is_record").drop("_price", "_is_price", "_is_record")


def stock_ledger(records: DataFrame, history: DataFrame) -> DataFrame:
    """Every count with the units that came or went since the product's record before
    (by date, then record_id; a first record brings its own count) and its value at
    the day's price, unrounded."""
    priced = with_day_price(records, history, {"_before": "inventory_count"})
    change = F.col("inventory_count").cast("bigint") - F.coalesce("_before", F.lit(0))
    value = (F.col("inventory_count").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(38,4)")
    return priced.select("record_id", "product_id", "inventory_date", "inventory_count", change.alias("units_change"), "unit_price", value.alias("stock_value"))
