"""Monthly snapshot table built from the product list.

Each product's stock figure s becomes three counts: January 2017 by
employee 5 (s), February 2017 by employee 7 (s + 10) and March 2017 by
employee 9 (|s - 10|). The three rows come from one scan of the products
(``inline`` over an array of structs), not from three scans and a union.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.operators.ordering import sequence_rows

# (count date, counting employee) of the three snapshot months.
SNAPSHOT_PERIODS = (
    (dt.date(2017, 1, 1), 5),
    (dt.date(2017, 2, 1), 7),
    (dt.date(2017, 3, 1), 9),
)
SNAPSHOT_EMPLOYEES = tuple(e for _, e in SNAPSHOT_PERIODS)


def _snapshot_count(stock, index: int):
    if index == 0:
        return stock
    if index == 1:
        return stock + F.lit(10)
    return F.abs(stock - F.lit(10))


def snapshot_rows(products: DataFrame) -> DataFrame:
    """Three dated rows per product; identical rows are kept once.

    Columns: inventory_date, employee_id, product_id, reorder_level,
    inventory_count. A NULL stock figure gives NULL counts.
    """
    stock = F.col("units_in_stock")
    entries = [F.struct(F.lit(day).alias("inventory_date"),
                        F.lit(emp).cast("bigint").alias("employee_id"),
                        _snapshot_count(stock, i).cast("int").alias("inventory_count"))
               for i, (day, emp) in enumerate(SNAPSHOT_PERIODS)]
    expanded = products.select("product_id", "reorder_level",
                               F.inline(F.array(*entries)))
    return expanded.select("inventory_date", "employee_id", "product_id",
                           "reorder_level", "inventory_count").distinct()


def snapshot_inventories(products: DataFrame) -> DataFrame:
    """Snapshot rows with dense inventory ids by date, employee, product."""
    rows = snapshot_rows(products)
    keyed = sequence_rows(rows, ["inventory_date", "employee_id", "product_id",
                                 "reorder_level", "inventory_count"],
                          "inventory_id")
    return keyed.select("inventory_id", "inventory_date", "employee_id",
                        "product_id", "reorder_level", "inventory_count")
