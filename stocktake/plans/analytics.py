"""Stock analytics over de-duplicated count records.

Every aggregate here runs partial-then-final, so a hot product or employee
is reduced map-side before any shuffle; no group is ever gathered whole.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions.dates import month_label, month_start
from stocktake.operators.joins import deal
from stocktake.operators.ordering import previous_value, running_total
from stocktake.plans.facts import categorised, dated_counts, distinct_dated_counts


def distinct_dated(counts: DataFrame) -> DataFrame:
    """Records with a valid date, re-sent copies kept once."""
    return distinct_dated_counts(counts)


def arrival_key() -> Column:
    """Date, then record id, as one number: unlike a struct, a number keeps
    ``max_by`` in a hash aggregate, so records need no sort before the shuffle."""
    day = F.unix_date("inventory_date").cast("decimal(18,0)") * F.lit(Decimal(10) ** 19)
    return (day + F.col("record_id").cast("decimal(19,0)")).cast("decimal(38,0)")


def latest_inventory(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Latest count of each product: latest date, then largest record_id.

    ``max_by`` over a (date, record_id) key is a mergeable aggregate, so
    each task keeps one candidate per product and the hot product costs no
    more than any other. Re-sent copies are identical, so they cannot change
    the winner and need no de-duplication shuffle.
    """
    facts = dated_counts(counts)
    latest = facts.groupBy("product_id").agg(*[
        F.max_by(c, arrival_key()).alias(c) for c in ("inventory_date", "inventory_count", "reorder_level")])
    named = latest.join(products.select("product_id", "product_name"),
                        "product_id", "inner")
    return named.select("product_id", "product_name", "inventory_date",
                        "inventory_count", "reorder_level")


def reorder_alerts(latest: DataFrame) -> DataFrame:
    """Products whose latest count is at or below the reorder level."""
    due = latest.filter(F.col("inventory_count").isNotNull()
                        & (F.col("inventory_count") <= F.col("reorder_level")))
    return due.withColumn("shortfall", (F.col("reorder_level")
                                        - F.col("inventory_count")).cast("int"))


def inventory_gaps(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Calendar months with no count strictly between a product's first and
    last counted month.

    One aggregate per product collects its set of counted months; the set
    is bounded by the calendar span of the feed, not by the product's rows,
    and partial aggregation removes repeats before the shuffle. The missing
    months are the span's months minus that set. Copies add no month, so
    records are not de-duplicated first.
    """
    facts = dated_counts(counts).join(
        products.select("product_id"), "product_id", "left_semi")
    counted = facts.groupBy("product_id").agg(
        F.collect_set(month_start("inventory_date")).alias("months"))
    first, last = F.array_min("months"), F.array_max("months")
    inner = F.when(F.add_months(first, 1) < last,
                   F.sequence(F.add_months(first, 1), F.add_months(last, -1),
                              F.expr("INTERVAL 1 MONTH")))
    missing = counted.select("product_id", F.explode(
        F.array_except(inner, F.col("months"))).alias("missing_month"))
    return missing


def employee_count_activity(counts: DataFrame, employees: DataFrame) -> DataFrame:
    """Records and distinct products per employee and month.

    After copies are dropped, records are counted per employee, month and
    product first -- a shuffle on all three keys that spreads a busy
    employee over many tasks -- and those rows are then summed (records)
    and counted (products) per employee and month. Unknown employees are left
    out last, when a busy one has a single row for each month.
    """
    per_product = distinct_dated(counts).groupBy(
        "employee_id", month_start("inventory_date").alias("month_start"),
        "product_id").agg(F.count(F.lit(1)).alias("n"))
    activity = per_product.groupBy("employee_id", "month_start").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("products"))
    # Not a semi join, which Spark would move below the aggregates.
    return activity.join(employees.select("employee_id").distinct(), "employee_id")


def late_counts(counts: DataFrame) -> DataFrame:
    """Per count month: records, and those received on or after the first
    day of the following month (read in UTC, whatever the session zone)."""
    facts = distinct_dated(counts).withColumn("month_start",
                                              month_start("inventory_date"))
    next_month = F.add_months("month_start", 1)
    cutoff = F.make_timestamp(F.year(next_month), F.month(next_month),
                              F.lit(1), F.lit(0), F.lit(0), F.lit(0),
                              F.lit("UTC"))
    return facts.groupBy("month_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(F.col("received_at") >= cutoff).cast("bigint").alias("late_records"))


# Allowed relative error of the distinct-product estimate, and the
# relative standard deviation asked of the HyperLogLog++ sketch for it.
DISTINCT_ESTIMATE_RSD = 0.01


def approx_products_counted(counts: DataFrame, products: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Estimated distinct products per category and month (HyperLogLog++).

    A product's records are reduced to one row for each month before they meet
    its category, so a busy product fills no task; repeats don't change a sketch.
    With a relative standard deviation of 1%, a 5% error is five standard
    deviations away.
    """
    months = dated_counts(counts).select("product_id", month_start("inventory_date").alias("month_start")).distinct()
    facts = months.join(
        products.select("product_id", "category_id"), "product_id", "inner").join(
        categories.select("category_id"), "category_id", "left_semi")
    return facts.groupBy("category_id", "month_start").agg(
        F.approx_count_distinct("product_id", DISTINCT_ESTIMATE_RSD)
        .cast("double").alias("products_estimate"))


# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_count_quantiles(counts: DataFrame, products: DataFrame,
                           categories: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of counts per category.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error
    is at most n / 10,000, well inside the 1% allowed.
    """
    facts = dated_counts(counts).join(
        products.select("product_id", "category_id"), "product_id", "inner").join(
        categories.select("category_id"), "category_id", "left_semi")
    present = facts.filter(F.col("inventory_count").isNotNull())
    q = F.percentile_approx("inventory_count", [0.5, 0.9], QUANTILE_ACCURACY)
    return present.groupBy("category_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_counts"), q.alias("q")).select(
        "category_id", "n_counts", F.col("q")[0].cast("int").alias("median_count"),
        F.col("q")[1].cast("int").alias("p90_count"))


def monthly_latest(counts: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, month, inventory_date, inventory_count): the latest record of
    each known product in each month. Copies are equal and can't change it."""
    facts = dated_counts(counts).join(products.select("product_id"), "product_id", "left_semi")
    return facts.groupBy("product_id", month_start("inventory_date").alias("month")).agg(
        *[F.max_by(c, arrival_key()).alias(c) for c in ("inventory_date", "inventory_count")])


def stock_value_by_category(counts: DataFrame, products: DataFrame, categories: DataFrame,
                            price_changes: DataFrame) -> DataFrame:
    """Value of each month's latest counts, by category name group and month.

    The price on a day is the old price of the product's next change after it, or
    today's price if none follows. A null count or price adds nothing.
    """
    latest = monthly_latest(counts, products)
    later = latest.select("product_id", "month", "inventory_date").join(price_changes, "product_id").filter(
        F.col("changed_on") > F.col("inventory_date"))
    following = later.groupBy("product_id", "month").agg(
        F.min(F.struct("changed_on", "change_id", "old_price")).alias("change"))
    priced = latest.join(following, ["product_id", "month"], "left").join(
        products.select("product_id", "category_id", "unit_price"), "product_id")
    price = F.when(F.col("change").isNull(), F.col("unit_price")).otherwise(F.col("change.old_price"))
    value = F.col("inventory_count").cast("decimal(10,0)") * price
    totals = categorised(priced.withColumn("value", value), categories).groupBy("group_name", "month").agg(F.sum("value").alias("value"))
    return totals.select(F.col("group_name").alias("category_name"), month_label("month").alias("month_label"),
                         F.col("value").cast("decimal(38,4)").alias("stock_value"))


def month_end_stock(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's latest count at the end of every month, from its first
    counted month to the last month in which any product was counted.

    A month's count holds until the month before the product's next one, so each
    row is spread over those months; there is one row per product and month.
    """
    latest = monthly_latest(counts, products)
    end = latest.agg(F.max("month")).first()[0]
    following = F.lead("month").over(Window.partitionBy("product_id").orderBy("month"))
    spans = latest.withColumn("_next", following).withColumn(
        "_until", F.coalesce(F.add_months("_next", -1), F.lit(end).cast("date")))
    return spans.select("product_id", F.explode(F.expr("sequence(month, _until, interval 1 month)")).alias("month_start"),
                        "inventory_count", F.col("inventory_date").alias("counted_on"))


def suspect_counts(records: DataFrame) -> DataFrame:
    """Records whose count lies more than three interquartile ranges outside
    their product's quartiles.

    Quartiles are exact: the values at positions n/4 and 3n/4, rounded up, of the
    sorted counts. They come from running totals over each product's distinct
    counts, so equal counts are added up before any row moves. Records then meet the
    counts that are outside, not their product, whose records may be a large share.
    """
    values = records.groupBy("product_id", "inventory_count").agg(F.count(F.lit(1)).alias("n"))
    product = Window.partitionBy("product_id")
    ranked = values.withColumn("upto", F.sum("n").over(product.orderBy("inventory_count"))).withColumn("total", F.sum("n").over(product))

    def quartile(k: int) -> Column:
        return F.min(F.when(4 * F.col("upto") >= k * F.col("total"), F.col("inventory_count"))).over(product).cast("bigint")

    limits = ranked.select("product_id", "inventory_count", quartile(1).alias("q1"), quartile(3).alias("q3")).select(
        "product_id", "inventory_count", F.expr("q1 - 3 * (q3 - q1)").alias("low_limit"), F.expr("q3 + 3 * (q3 - q1)").alias("high_limit"))
    outside = limits.filter("inventory_count < low_limit or inventory_count > high_limit")
    return records.join(outside, ["product_id", "inventory_count"]).select(
        "record_id", "product_id", "inventory_date", "inventory_count", "low_limit", "high_limit")


def stock_reconciliation(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Every product's stock on the books beside its latest count, with the
    difference in units and at today's price. Null where a value is missing."""
    latest = dated_counts(counts).groupBy("product_id").agg(
        F.max_by("inventory_date", arrival_key()).alias("counted_on"),
        F.max_by("inventory_count", arrival_key()).alias("counted_units"))
    difference = F.col("counted_units").cast("bigint") - F.col("units_in_stock")
    return (products.join(latest, "product_id", "left")
            .withColumn("difference", difference)
            .select("product_id", "product_name", F.col("units_in_stock").alias("book_units"), "counted_on", "counted_units", "difference",
                    (F.col("difference").cast("decimal(11,0)") * F.col("unit_price")).cast("decimal(38,4)").alias("difference_value")))


def stockout_periods(records: DataFrame, parts: int | None = None) -> DataFrame:
    """Periods in which a product was out of stock: from the first date counted
    zero to the next date counted above it, null if none follows.

    A date's count is that of its largest record_id. Records are reduced to one
    row per product and date first, so a product's window holds its days at most.
    Both steps shuffle into ``parts`` partitions, if given.
    """
    counted = deal(records, parts, "product_id", "inventory_date").groupBy("product_id", "inventory_date")
    daily = deal(counted.agg(F.max_by("inventory_count", "record_id").alias("units")), parts, "product_id")
    order = Window.partitionBy("product_id").orderBy("inventory_date")
    out = F.col("units") == 0
    turns = daily.select("product_id", "inventory_date", out.alias("out"), F.lag(out).over(order).alias("was_out")).filter(
        ~F.col("out").eqNullSafe(F.col("was_out")))
    return turns.withColumn("back_on", F.lead("inventory_date").over(order)).filter("out").select(
        "product_id", F.col("inventory_date").alias("out_from"), "back_on")


def product_abc_classes(records: DataFrame, products: DataFrame) -> DataFrame:
    """Products by the value of the units they used up: those that make up the
    first 80% of it are A, the next 15% B, the rest C.

    Units used are all decreases from one record to the next. Previous counts and
    the running total over all products come from range-partitioned scans, so
    neither a busy product nor the ranking lands in one task.
    """
    scanned = previous_value(records, ["product_id", "inventory_date", "record_id"], "inventory_count", "_previous", partition_by=["product_id"])
    decrease = F.greatest(F.col("_previous").cast("bigint") - F.col("inventory_count"), F.lit(0))
    used = scanned.groupBy("product_id").agg(F.coalesce(F.sum(decrease), F.lit(0)).alias("units_used"))
    valued = used.join(products.filter("unit_price >= 0").select("product_id", "unit_price"), "product_id").select(
        "product_id", "units_used", (F.col("units_used").cast("decimal(19,0)") * F.col("unit_price")).cast("decimal(38,4)").alias("usage_value"))
    ranked = running_total(valued, [F.desc("usage_value"), F.col("product_id")], "usage_value", "_earlier").checkpoint()
    total = F.lit(ranked.agg(F.sum("usage_value")).first()[0])
    grade = F.when(F.col("_earlier") * 5 < total * 4, "A").when(F.col("_earlier") * 20 < total * 19, "B").otherwise("C")
    return ranked.select("product_id", "units_used", "usage_value", grade.alias("abc_class"))
