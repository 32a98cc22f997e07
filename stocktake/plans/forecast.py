"""Next-month stock count forecast per product.

Each product's monthly series is its latest count in each month (latest date,
then largest record); missing and negative counts are no history. The forecast is
the median of the series: a stray count, however wild, can't tilt it. The
per-month reduction comes first, so a product with very many records costs no
more than one with a record a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.dates import month_start
from stocktake.plans.analytics import arrival_key, latest_inventory
from stocktake.plans.facts import dated_counts


def monthly_series(counts: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, month, month_index, month_count) per counted month.

    Re-sent copies are identical and cannot change a month's latest count,
    so they are not removed first.
    """
    facts = (dated_counts(counts)
             .filter(F.col("inventory_count") >= 0)
             .join(products.select("product_id"), "product_id", "left_semi"))
    month = month_start("inventory_date")
    per_month = facts.groupBy("product_id", month.alias("month")).agg(
        F.max_by("inventory_count", arrival_key()).alias("month_count"))
    index = F.year("month") * 12 + F.month("month") - 1
    return per_month.withColumn("month_index", index.cast("long"))


def usual_counts(series: DataFrame) -> DataFrame:
    """Per product: months counted, last count and the median of all months.
    The monthly series has one value a month, so exact medians stay cheap."""
    return series.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("month_index").alias("last_index"),
        F.max_by("month_count", "month_index").alias("last_count"),
        F.median("month_count").alias("usual_count"))


def forecast_next(series: DataFrame) -> DataFrame:
    """One forecast per product for the month after its last counted month."""
    target = F.col("last_index") + 1
    month = F.make_date((target / 12).cast("int"), (target % 12 + 1).cast("int"),
                        F.lit(1))
    return usual_counts(series).select(
        "product_id", F.col("n").cast("int").alias("months_counted"),
        F.col("last_count").cast("int").alias("last_count"),
        month.alias("forecast_month"),
        F.round("usual_count", 2).alias("forecast_count"))


def stock_count_forecast(counts: DataFrame, products: DataFrame) -> DataFrame:
    series = monthly_series(counts, products)
    named = forecast_next(series).join(
        products.select("product_id", "product_name"), "product_id", "inner")
    return named.select("product_id", "product_name", "months_counted",
                        "last_count", "forecast_month", "forecast_count")


def holdout_error(series: DataFrame) -> DataFrame:
    """Mean and median absolute error of the forecast and of repeating the last
    count, predicting each product's last month from the months before it
    (products with at least three months)."""
    last = series.groupBy("product_id").agg(F.max("month_index").alias("_last"))
    tagged = series.join(last, "product_id")
    history = tagged.filter(F.col("month_index") < F.col("_last")).drop("_last")
    actual = tagged.filter(F.col("month_index") == F.col("_last")).select(
        "product_id", F.col("month_count").alias("actual"))
    known = usual_counts(history).filter(F.col("n") >= 2).join(actual, "product_id")
    error = F.abs(F.col("usual_count") - F.col("actual"))
    repeated = F.abs(F.col("last_count").cast("double") - F.col("actual"))
    return known.agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(error).alias("forecast_mae"), F.avg(repeated).alias("last_value_mae"),
        F.median(error).alias("forecast_median_error"), F.median(repeated).alias("last_value_median_error"))


def reorder_forecast_alerts(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose forecast next-month count is at or below the reorder
    level of their latest count, with the expected shortfall.

    Both sides are one row per product, so the join is between two
    product-sized tables, never the count records.
    """
    latest = latest_inventory(counts, products).filter(
        F.col("reorder_level").isNotNull())
    ahead = forecast_next(monthly_series(counts, products))
    joined = latest.join(ahead, "product_id", "inner")
    due = joined.filter(F.col("forecast_count") <= F.col("reorder_level"))
    return due.select(
        "product_id", "product_name", "forecast_month", "forecast_count",
        "reorder_level",
        F.round(F.col("reorder_level") - F.col("forecast_count"), 2)
        .alias("expected_shortfall"))
