"""Rule checks over the four source feeds, the load gate and the quarantine.

Every check is a distributed job returning offending rows; ``validate_load``
turns them into one count per table and rule in a single query, and a load
writes only when all counts are zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.dates import compact_to_date
from stocktake.operators import rules
from stocktake.operators.joins import busy_keys, spread_join, task_parts
from stocktake.plans.facts import distinct_records
from stocktake.schemas import MAX_NAME_LENGTH


@dataclass
class Sources:
    """The four source feeds, as read with their declared schemas."""
    categories: DataFrame
    products: DataFrame
    employees: DataFrame
    counts: DataFrame


def not_null_report(src: Sources) -> DataFrame:
    """Missing values in every required column; invalid date text counts."""
    date_missing = compact_to_date("inventory_date").isNull()
    parts = [
        rules.null_counts(src.categories, "src_categories",
                          ["category_id", "category_name"]),
        rules.null_counts(src.products, "src_products",
                          ["product_id", "product_name", "unit_price"]),
        rules.null_counts(src.employees, "src_employees",
                          ["employee_id", "first_name", "last_name"]),
        rules.null_counts(src.counts, "inventory_counts",
                          ["record_id", "inventory_date", "employee_id",
                           "product_id", "reorder_level", "inventory_count"],
                          missing={"inventory_date": date_missing}),
    ]
    return _union(parts)


def primary_key_report(src: Sources) -> DataFrame:
    """Key values held by more than one row, or NULL, per source table."""
    return _union([
        rules.repeated_keys(src.categories, "src_categories", "category_id"),
        rules.repeated_keys(src.products, "src_products", "product_id"),
        rules.repeated_keys(src.employees, "src_employees", "employee_id"),
        rules.repeated_keys(src.counts, "inventory_counts", "record_id"),
    ])


def unique_name_report(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Category and product names repeated when case and trailing spaces
    are ignored."""
    return _union([
        rules.repeated_names(categories, "src_categories", "category_name"),
        rules.repeated_names(products, "src_products", "product_name"),
    ])


def foreign_key_report(src: Sources) -> DataFrame:
    """References that point to no parent row."""
    return _union([
        rules.missing_parents(src.products, "category_id", src.categories,
                              "category_id", "product_category", "product_id"),
        rules.missing_parents(src.counts, "product_id", src.products,
                              "product_id", "count_product", "record_id"),
        rules.missing_parents(src.counts, "employee_id", src.employees,
                              "employee_id", "count_employee", "record_id"),
    ])


def manager_reference_report(employees: DataFrame) -> DataFrame:
    """Employees whose manager is not an employee; NULL and self pass."""
    return rules.missing_parents(
        employees, "reports_to", employees, "employee_id", "manager",
        "employee_id").select(F.col("row_key").alias("employee_id"),
                              F.col("missing_key").alias("reports_to"))


def nonnegative_report(products: DataFrame, counts: DataFrame) -> DataFrame:
    """Negative prices and negative counted quantities; NULL passes."""
    money = "decimal(19,4)"
    prices = rules.failing(products, F.col("unit_price") >= 0).select(
        F.lit("src_products").alias("table_name"),
        F.col("product_id").alias("row_key"),
        F.col("unit_price").cast(money).alias("bad_value"))
    quantities = rules.failing(counts, F.col("inventory_count") >= 0).select(
        F.lit("inventory_counts").alias("table_name"),
        F.col("record_id").alias("row_key"),
        F.col("inventory_count").cast(money).alias("bad_value"))
    return prices.unionByName(quantities)


def max_length_report(src: Sources, limit: int = MAX_NAME_LENGTH) -> DataFrame:
    """Names longer than the tables allow."""
    return _union([
        rules.too_long(src.categories, "src_categories", "category_name",
                       "category_id", limit),
        rules.too_long(src.products, "src_products", "product_name",
                       "product_id", limit),
        rules.too_long(src.employees, "src_employees", "first_name",
                       "employee_id", limit),
        rules.too_long(src.employees, "src_employees", "last_name",
                       "employee_id", limit),
    ])


# Rules checked before a full load, per target table, in report order.
LOAD_RULES = {
    "categories": ("not_null", "primary_key", "unique_name", "max_length"),
    "products": ("not_null", "primary_key", "unique_name", "max_length",
                 "nonnegative", "foreign_key"),
    "employees": ("not_null", "primary_key", "max_length",
                  "manager_reference"),
    "inventories": ("not_null", "primary_key", "nonnegative", "foreign_key"),
}

_SOURCE_OF = {"categories": "src_categories", "products": "src_products",
              "employees": "src_employees", "inventories": "inventory_counts"}


def _known(parent: DataFrame, key: str, child_key: str, flag: str) -> DataFrame:
    """Distinct parent keys with a marker column, safe to left-join."""
    return parent.select(F.col(key).alias(child_key)).distinct().withColumn(
        flag, F.lit(True))


def _orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """(n): for each key that ``parent`` lacks, how many rows of ``child`` have it."""
    used = child.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    # Not an anti join, which Spark would move below the aggregate.
    return used.join(_known(parent, key, key, "_known"), key, "left").filter("_known is null").select("n")


def _row_rules(df: DataFrame, table: str, rules: dict) -> DataFrame:
    """(table_name, rule_name, violations) from one aggregate over one scan.

    ``rules`` maps a rule to an integer column: the violations a row adds.
    """
    aggs = [F.sum(expr).cast("bigint").alias(name) for name, expr in rules.items()]
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("rule_name"),
                        F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("violations"))
               for n in rules]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def _flag(cond):
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _nulls(*cols):
    out = None
    for c in cols:
        term = _flag(F.col(c).isNull()) if isinstance(c, str) else _flag(c)
        out = term if out is None else out + term
    return out


def validate_load(src: Sources, limit: int = MAX_NAME_LENGTH) -> DataFrame:
    """(table_name, rule_name, violations, ok) for every listed rule.

    Each count equals the number of rows the matching check job returns
    for that table's source. Row rules of one table (missing values,
    lengths, signs, references) are counted in a single aggregate over a
    single scan, with references looked up through left joins on distinct
    parent keys; key and name rules need their own grouping, and count records
    are added up by product and by employee before those are looked up. Everything
    runs as one query with one row per table and rule, zeros included. A
    load may be written only when every row is ok.
    """
    def long_(column):
        return _flag(F.char_length(F.col(column)) > limit)

    cats = _row_rules(src.categories, "categories", {
        "not_null": _nulls("category_id", "category_name"),
        "max_length": long_("category_name"),
    })
    prods = src.products.join(_known(src.categories, "category_id", "category_id",
                                     "_known"), "category_id", "left")
    products = _row_rules(prods, "products", {
        "not_null": _nulls("product_id", "product_name", "unit_price"),
        "max_length": long_("product_name"),
        "nonnegative": _flag(F.col("unit_price") < 0),
        "foreign_key": _flag(F.col("category_id").isNotNull() & F.col("_known").isNull()),
    })
    emps = src.employees.join(_known(src.employees, "employee_id", "reports_to",
                                     "_known"), "reports_to", "left")
    employees = _row_rules(emps, "employees", {
        "not_null": _nulls("employee_id", "first_name", "last_name"),
        "max_length": long_("first_name") + long_("last_name"),
        "manager_reference": _flag(F.col("reports_to").isNotNull()
                                   & F.col("_known").isNull()),
    })
    inventories = _row_rules(src.counts, "inventories", {
        "not_null": _nulls("record_id", compact_to_date("inventory_date").isNull(), "employee_id",
                           "product_id", "reorder_level", "inventory_count"),
        "nonnegative": _flag(F.col("inventory_count") < 0),
    })
    orphans = _row_rules(_orphans(src.counts, src.products, "product_id").unionByName(
        _orphans(src.counts, src.employees, "employee_id")), "inventories", {"foreign_key": F.col("n")})

    def keyed(df, table, rule):
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule_name"),
            "violations")

    key_rules = [
        keyed(rules.repeated_keys(src.categories, "", "category_id"), "categories", "primary_key"),
        keyed(rules.repeated_keys(src.products, "", "product_id"), "products", "primary_key"),
        keyed(rules.repeated_keys(src.employees, "", "employee_id"), "employees", "primary_key"),
        keyed(rules.repeated_keys(src.counts, "", "record_id"), "inventories", "primary_key"),
        keyed(rules.repeated_names(src.categories, "", "category_name"), "categories", "unique_name"),
        keyed(rules.repeated_names(src.products, "", "product_name"), "products", "unique_name"),
    ]
    totals = _union([cats, products, employees, inventories, orphans, *key_rules])
    spark = src.counts.sparkSession
    expected = spark.createDataFrame(
        [(t, r, i) for i, (t, r) in enumerate(
            (t, r) for t, rs in LOAD_RULES.items() for r in rs)],
        "table_name string, rule_name string, _pos int")
    return (expected.join(F.broadcast(totals), ["table_name", "rule_name"], "left")
            .orderBy("_pos")
            .select("table_name", "rule_name",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
            .withColumn("ok", F.col("violations") == 0))


# Names of the quarantine rules, in ascending alphabetical order.
QUARANTINE_RULES = ("bad_date", "negative_count", "null_count",
                    "null_employee", "unknown_employee", "unknown_product")


def flag_records(counts: DataFrame, products: DataFrame,
                 employees: DataFrame) -> DataFrame:
    """Distinct count records with their parsed date and broken rules.

    Adds ``valid_date`` and ``failed_rules`` (ascending rule names, empty
    when the record can be loaded). Product and employee keys are looked up
    with left joins on the source keys; Spark broadcasts a small side, and
    otherwise keys that hold a large share of all records are dealt over
    several tasks.
    """
    parsed = (counts.withColumn("valid_date", compact_to_date("inventory_date"))
              .drop("inventory_date"))
    return flag_parsed_records(distinct_records(parsed, counts), products, employees, counts)


def flag_parsed_records(records: DataFrame, products: DataFrame,
                        employees: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """As :func:`flag_records` for records already de-duplicated and parsed.

    Parent keys are made distinct first (on the small side), so a repeated
    source key can never multiply count records. ``feed``, the stored feed that
    the records come from, tells which products and employees have many.
    """
    known_products = _known(products, "product_id", "product_id", "_known_product")
    known_employees = _known(employees, "employee_id", "employee_id", "_known_employee")
    busy = {key: busy_keys(feed, key) if feed is not None else {} for key in ("product_id", "employee_id")}
    parts = task_parts(feed.sparkSession, feed.count()) if feed is not None else None
    flagged = spread_join(records, known_products, "product_id", "left", busy["product_id"], parts=parts)
    flagged = spread_join(flagged, known_employees, "employee_id", "left", busy["employee_id"], parts=parts)
    count = F.col("inventory_count")
    emp = F.col("employee_id")
    checks = {
        "bad_date": F.col("valid_date").isNull(),
        "negative_count": count < 0,
        "null_count": count.isNull(),
        "null_employee": emp.isNull(),
        "unknown_employee": emp.isNotNull() & F.col("_known_employee").isNull(),
        "unknown_product": F.col("_known_product").isNull(),
    }
    broken = F.array(*[F.when(checks[name], F.lit(name))
                       for name in QUARANTINE_RULES])
    return (flagged.withColumn("failed_rules",
                               F.filter(broken, lambda r: r.isNotNull()))
            .drop("_known_product", "_known_employee"))


def quarantine(flagged: DataFrame) -> DataFrame:
    """Records breaking at least one rule: record_id, batch_id, failed_rules."""
    return (flagged.filter(F.size("failed_rules") > 0)
            .select("record_id", "batch_id", "failed_rules"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
