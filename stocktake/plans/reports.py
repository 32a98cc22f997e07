"""Price lists and monthly stock reports.

Report order is product name (Unicode root collation, ignoring case and
trailing spaces), then count date, then record key. Sorting happens once, at
the end of each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.dates import month_label, month_name
from stocktake.functions.money import format_dollars
from stocktake.functions.names import name_key
from stocktake.operators.joins import busy_keys, spread_join, task_parts
from stocktake.operators.ordering import sequence_rows
from stocktake.plans.facts import categorised, dated_counts, product_facts

def report_order():
    """Report order on fact rows carrying name_rank (see product_facts)."""
    return [F.col("name_rank"), F.col("inventory_date"), F.col("record_id")]


def product_prices(products: DataFrame) -> DataFrame:
    """Every product with its price as US dollars, by product name."""
    return (products.select("product_name",
                            format_dollars("unit_price").alias("us_dollars"))
            .orderBy(name_key("product_name")))


def category_product_prices(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Category and product names with the price in dollars.

    Products with no or an unknown category drop out (inner join).
    """
    rows = categorised(products.select("product_name", "category_id",
                                       "unit_price"), categories)
    return (rows.select("category_name", "product_name",
                        format_dollars("unit_price").alias("us_dollars"))
            .orderBy(name_key("category_name"), name_key("product_name")))


def product_inventory_dates(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Product name, count date and count for every matched count record."""
    facts = product_facts(counts, products, name_rank=True)
    return (facts.orderBy(*report_order())
            .select("product_name", "inventory_date", "inventory_count"))


def product_inventory_date_parts(counts: DataFrame, products: DataFrame) -> DataFrame:
    """As product_inventory_dates with the date as month name and year."""
    facts = product_facts(counts, products, name_rank=True)
    return (facts.orderBy(*report_order())
            .select("product_name",
                    month_name("inventory_date").alias("month_name"),
                    F.year("inventory_date").cast("int").alias("year"),
                    "inventory_count"))


def product_inventory(counts: DataFrame, products: DataFrame,
                      limit: int | None = None, ranks: DataFrame | None = None) -> DataFrame:
    """Monthly stock by product: name, 'January, 2017' label and count.

    With ``limit``, only the first ``limit`` rows in report order are kept;
    the cut is made by dense report row numbers, so no single task ever
    gathers the kept rows.
    """
    facts = product_facts(counts, products, name_rank=True, ranks=ranks).select(
        "product_name", "name_rank", "inventory_date", "record_id",
        "inventory_count")
    if limit is None:
        ordered = facts.orderBy(*report_order())
    else:
        ordered = (sequence_rows(facts, report_order(), "report_row",
                                 task_parts(counts.sparkSession, counts.count()))
                   .filter(F.col("report_row") <= limit))
    return ordered.select("product_name",
                          month_label("inventory_date").alias("month_label"),
                          "inventory_count")


def category_inventory_detail(counts: DataFrame, products: DataFrame,
                              categories: DataFrame) -> DataFrame:
    """Unaggregated stock rows with their category; no order."""
    facts = categorised(product_facts(counts, products), categories)
    return facts.select("category_name", "inventory_date",
                        month_label("inventory_date").alias("month_label"),
                        "inventory_count", "product_id")


def grouped_counts(facts: DataFrame, products: DataFrame, categories: DataFrame,
                   busy: dict[int | None, int] | None = None) -> DataFrame:
    """(group_name, inventory_date, category_count): counts summed by category
    name group and exact date.

    ``facts`` carries product_id, inventory_date and inventory_count. Products
    get their group first, so the facts are joined once and grouped once, with
    partial sums before the shuffle. Sums are 64-bit; NULL counts are ignored and
    an all-NULL group sums to NULL. Records of ``busy`` products are dealt by date.
    """
    groups = categorised(products.select("product_id", "category_id"), categories).select("product_id", "group_name")
    return (spread_join(facts, groups, "product_id", "inner", busy or {}, "inventory_date").groupBy("group_name", "inventory_date")
            .agg(F.sum("inventory_count").cast("bigint").alias("category_count")))


def category_totals(facts: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Total stock by category and date, in category and date order. Two dates in
    one month give two rows with the same label."""
    totals = grouped_counts(facts, products, categories)
    return labelled_totals(totals.orderBy(name_key("group_name"), "inventory_date"))


def ranked_category_totals(counts: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Total stock by category and count date with its row number in the report, stored
    once: the count feed is summed a single time for all that reads the totals."""
    facts = dated_counts(counts).select("product_id", "inventory_date", "inventory_count")
    return sequence_rows(grouped_counts(facts, products, categories, busy_keys(counts, "product_id")), [name_key("group_name"), F.col("inventory_date")], "report_row")


def labelled_totals(totals: DataFrame, limit: int | None = None) -> DataFrame:
    """Category totals labelled by month; with ``limit``, of ranked ones the first rows."""
    if limit is not None:
        totals = totals.filter(F.col("report_row") <= limit)
    return totals.select(F.col("group_name").alias("category_name"),
                         month_label("inventory_date").alias("month_label"),
                         "category_count")


def category_inventory(counts: DataFrame, products: DataFrame,
                       categories: DataFrame, limit: int | None = None) -> DataFrame:
    """Total stock by category and count date, labelled by month; with ``limit``,
    the first rows in report order, cut by dense row numbers."""
    return labelled_totals(ranked_category_totals(counts, products, categories), limit)
