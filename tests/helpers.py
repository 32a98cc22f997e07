"""Small source folders built by the tests themselves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stocktake import schemas
from stocktake.sources.tables import table_path

UTC = dt.timezone.utc


def write_sources(spark, root, categories=(), products=(), employees=(), counts=()):
    for name, rows in (("src_categories", categories), ("src_products", products),
                       ("src_employees", employees), ("inventory_counts", counts)):
        spark.createDataFrame(list(rows), schemas.SOURCES[name]).coalesce(1) \
            .write.mode("overwrite").parquet(table_path(root, name))
    return root


# Golden case, made up for the tests: three categories, five products,
# nine employees.
GOLDEN_CATEGORIES = [(1, "Fruit"), (2, "Tools"), (3, "Unused")]
GOLDEN_PRODUCTS = [
    (1, "Wrench", 2, Decimal("1234.5"), 3, 10),
    (2, "apple", 1, Decimal("0"), 0, 5),
    (3, "Banana", 1, Decimal("2.675"), 10, 0),
    (4, "Cherry", None, Decimal("18"), 4, 5),
    (5, "Hammer", 2, Decimal("18"), 39, 25),
]
GOLDEN_EMPLOYEES = [(1, "Ann", "Head", None)] + [
    (i, f"First{i}", f"Last{i}", 1) for i in range(2, 10)]


def count_row(record_id, batch_id, date_text, employee, product, count,
              reorder=5, received=None):
    received = received or dt.datetime(2017, 1, 1, tzinfo=UTC)
    return (record_id, batch_id, date_text, employee, product, count, reorder, received)
