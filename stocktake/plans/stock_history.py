"""What happened to the stock: level shifts, peaks of stockouts, value changes,
and closed months that late records corrected.

Records are reduced to one row per product and day, or month, before any window, so
a window never holds more rows than the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions.dates import month_start
from stocktake.operators.joins import deal
from stocktake.plans.analytics import arrival_key, month_end_stock
from stocktake.plans.facts import dated_counts
from stocktake.plans.prices import with_day_price


def stock_level_shifts(records: DataFrame, parts: int | None = None) -> DataFrame:
    """The date that splits each product's counts into the two most different levels.

    A split into a and b records with sums s and t has the gain
    (s * b - t * a)^2 / (a * b * (a + b)); sums and counts are added up exactly before
    they are divided. The earliest of equal dates counts. Products with one date have
    no row; the share is null where all counts are equal. Records and days shuffle into
    ``parts`` partitions, if given.
    """
    count = F.col("inventory_count").cast("decimal(38,0)")
    days = deal(records, parts, "product_id", "inventory_date").groupBy("product_id", "inventory_date").agg(
        F.count(F.lit(1)).cast("decimal(18,0)").alias("n"), F.sum(F.col("inventory_count").cast("long")).cast("decimal(19,0)").alias("s"), F.sum(count * count).alias("q"))
    days = deal(days, parts, "product_id")
    before = Window.partitionBy("product_id").orderBy("inventory_date").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select("product_id", "inventory_date", *[F.sum(c).over(before).alias(f"{c}_a") for c in ("n", "s")],
                        *[F.sum(c).over(Window.partitionBy("product_id")).alias(c) for c in ("n", "s", "q")]).filter("n_a is not null")
    exact = [F.col(c).cast("decimal(19,0)") for c in ("n_a", "s_a", "n", "s")]
    a, s, n, total = exact
    apart = ((s * (n - a)) - ((total - s) * a)).cast("double")
    gain = apart * apart / (a.cast("double") * (n - a).cast("double") * n.cast("double"))
    spread = (n.cast("decimal(12,0)") * F.col("q").cast("decimal(26,0)") - total * total).cast("double") / n.cast("double")
    best = F.max(F.struct("gain", -F.unix_date("inventory_date"), "inventory_date", "level_before", "level_after", "spread")).alias("best")
    scored = split.select("product_id", "inventory_date", gain.alias("gain"), (s.cast("double") / a.cast("double")).alias("level_before"),
                          ((total - s).cast("double") / (n - a).cast("double")).alias("level_after"), spread.alias("spread"))
    return scored.groupBy("product_id").agg(best).select(
        "product_id", F.col("best.inventory_date").alias("shift_on"), "best.level_before", "best.level_after",
        F.when(F.col("best.spread") > 0, F.least(F.lit(1.0), F.col("best.gain") / F.col("best.spread"))).alias("shift_share"))


def peak_stockouts(periods: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """For each category, the first day on which the most of its products were out of
    stock, how many they were, and the last day of that stretch (null if it goes on).

    Period ends are added up by category and day, and a running total over those days
    gives the number out of stock. Days on which as many came back as ran out change
    nothing.
    """
    known = products.select("product_id", "category_id").join(categories.select("category_id"), "category_id", "left_semi")
    steps = F.array(F.struct(F.col("out_from").alias("day"), F.lit(1).alias("step")), F.struct(F.col("back_on").alias("day"), F.lit(-1).alias("step")))
    ends = periods.join(known, "product_id").select("category_id", F.inline(steps)).filter("day is not null")
    days = ends.groupBy("category_id", "day").agg(F.sum("step").alias("step")).filter("step <> 0")
    order = Window.partitionBy("category_id").orderBy("day")
    levels = days.select("category_id", "day", F.sum("step").over(order).alias("out"), F.date_sub(F.lead("day").over(order), 1).alias("until"))
    return levels.groupBy("category_id").agg(F.min(F.struct(-F.col("out"), "day", "until", "out")).alias("peak")).select(
        "category_id", F.col("peak.out").alias("peak_products"), F.col("peak.day").alias("peak_from"), F.col("peak.until").alias("peak_until"))


def stock_value_changes(records: DataFrame, products: DataFrame, categories: DataFrame, history: DataFrame) -> DataFrame:
    """Each category's stock value at the start and the end of every month, and how much
    of the change came from units and how much from prices.

    Units are those of a product's latest count up to the month's end, 0 before its first;
    prices are those of the month's last day, a null one counting as 0. Unit changes are
    valued at the old price, price changes on the new units, so both add up to the change.
    """
    known = products.select("product_id", "category_id").join(categories.select("category_id"), "category_id", "left_semi")
    latest = records.join(known, "product_id").groupBy("product_id", "category_id", month_start("inventory_date").alias("month")).agg(
        F.max_by("inventory_count", arrival_key()).alias("units")).checkpoint()
    end = F.lit(latest.agg(F.max("month")).first()[0]).cast("date")
    order = Window.partitionBy("product_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(order), -1), end)
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month_start")
    carried = latest.withColumn("until", until).select("product_id", "category_id", months, "units")
    # A month without stock before the first count, for the price that held then.
    first = latest.groupBy("product_id", "category_id").agg(F.add_months(F.min("month"), -1).alias("month_start")).withColumn("units", F.lit(0))
    ends = carried.unionByName(first).withColumns({"inventory_date": F.last_day("month_start"), "record_id": F.lit(0).cast("long")})
    order = Window.partitionBy("product_id").orderBy("month_start")
    priced = with_day_price(ends, history).select("product_id", "category_id", "month_start", F.col("units").cast("decimal(10,0)").alias("u"),
                                                  F.coalesce("unit_price", F.lit(0).cast("decimal(19,4)")).alias("p"))
    moved = priced.withColumns({"u0": F.lag("u").over(order), "p0": F.lag("p").over(order)}).filter("u0 is not null")
    sums = {"opening_value": "u0 * p0", "units_effect": "(u - u0) * p0", "price_effect": "u * (p - p0)", "closing_value": "u * p"}
    return moved.groupBy("category_id", "month_start").agg(*[F.sum(F.expr(e)).cast("decimal(38,4)").alias(name) for name, e in sums.items()])


def month_end_corrections(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Month-end counts that differ from what was known when the month closed, at midnight
    UTC after its last day.

    A record tells a month's stock as published from the month of its date or of its
    arrival on, whichever is later. The latest of those records so far is a running
    maximum over a product's months.
    """
    current = month_end_stock(counts, products).checkpoint()
    end = F.lit(current.agg(F.max("month_start")).first()[0]).cast("date")
    arrived = F.expr("date_from_unix_date(cast(floor(unix_micros(received_at) / 86400000000D) as int))")
    known = dated_counts(counts).join(products.select("product_id"), "product_id", "left_semi").groupBy(
        "product_id", month_start(F.greatest("inventory_date", arrived)).alias("month")).agg(F.max(F.struct(arrival_key().alias("key"), "inventory_count")).alias("latest"))
    order = Window.partitionBy("product_id").orderBy("month")
    spans = known.filter(F.col("month") <= end).select("product_id", "month", F.max("latest").over(order).alias("latest"),
                                                       F.coalesce(F.add_months(F.lead("month").over(order), -1), end).alias("until"))
    published = spans.select("product_id", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month_start"),
                             F.col("latest.inventory_count").alias("published_count"))
    return (current.join(published, ["product_id", "month_start"], "left").filter(~F.col("published_count").eqNullSafe(F.col("inventory_count")))
            .select("product_id", "month_start", "published_count", F.col("inventory_count").alias("current_count")))
