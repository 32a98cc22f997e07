"""Declared schemas of the source feeds and the loaded tables."""

from pyspark.sql import types as T

SRC_CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
])

SRC_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("unit_price", T.DecimalType(19, 4)),
    T.StructField("units_in_stock", T.IntegerType()),
    T.StructField("reorder_level", T.IntegerType()),
])

SRC_EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("reports_to", T.LongType()),
])

# Column order of the count feed as it arrives.
INVENTORY_COUNTS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("inventory_date", T.StringType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("inventory_count", T.IntegerType()),
    T.StructField("reorder_level", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

PRICE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("changed_on", T.DateType()),
    T.StructField("old_price", T.DecimalType(19, 4)),
])

# Rules that kept a load from writing its table.
BROKEN_RULES = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("violations", T.LongType()),
])

SOURCES = {
    "src_price_changes": PRICE_CHANGES,
    "src_categories": SRC_CATEGORIES,
    "src_products": SRC_PRODUCTS,
    "src_employees": SRC_EMPLOYEES,
    "inventory_counts": INVENTORY_COUNTS,
}

CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("unit_price", T.DecimalType(19, 4)),
])

EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("manager_id", T.LongType()),
])

# The loaded stock table. Note that the feed lists inventory_count before
# reorder_level while the table has them the other way round, so rows are
# always matched to it by column name.
INVENTORIES = T.StructType([
    T.StructField("inventory_id", T.LongType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("inventory_date", T.DateType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("reorder_level", T.IntegerType()),
    T.StructField("inventory_count", T.IntegerType()),
])

SNAPSHOT_INVENTORIES = T.StructType([
    T.StructField("inventory_id", T.LongType()),
    T.StructField("inventory_date", T.DateType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("reorder_level", T.IntegerType()),
    T.StructField("inventory_count", T.IntegerType()),
])

# Longest name the tables accept, in Unicode code points.
MAX_NAME_LENGTH = 100
