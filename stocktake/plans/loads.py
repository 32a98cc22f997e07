"""Loading the source feeds into keyed, rule-checked tables.

A load builds candidate rows (fresh dense keys in source-key order), checks
the target table's rules as distributed jobs, and writes the table only when
no rule is broken. Only one count per rule reaches the driver. Writes replace
the target folder, so running a load again gives the same table.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake import schemas
from stocktake.operators import rules
from stocktake.operators.joins import task_parts
from stocktake.operators.ordering import sequence_rows
from stocktake.plans import quality
from stocktake.plans.snapshots import snapshot_rows
from stocktake.sources.sinks import conform, write_table

MAX_LEN = schemas.MAX_NAME_LENGTH
NOT_NULL, TOO_LONG = "not null", "max length"

log = logging.getLogger(__name__)

# (column, rule) -> offending rows, or groups of equal names
Checks = dict[tuple[str, str], DataFrame]


@dataclass
class LoadResult:
    """Outcome of one table load."""
    table_name: str
    rows: DataFrame                      # candidate rows, written or not
    broken: dict[tuple[str, str], int] = field(default_factory=dict)   # (column, rule) -> violations
    written: bool = False
    path: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def broken_rules(self) -> int:
        return len({rule for (_, rule), n in self.broken.items() if n > 0})


def fill_missing_date(df: DataFrame, column: str = "inventory_date",
                      as_of: dt.date | None = None) -> DataFrame:
    """Supply ``as_of`` (default: the run date) when the column is absent.

    A present column is left alone: an explicit NULL is never replaced.
    """
    if column in df.columns:
        return df
    value = F.lit(as_of) if as_of is not None else F.current_date()
    return df.withColumn(column, value.cast("date"))


def count_rules(checks: Checks) -> dict[tuple[str, str], int]:
    """Number of offending rows per column and rule, computed in one query."""
    if not checks:
        return {}
    parts = [df.select(F.lit(i).alias("rule")) for i, df in enumerate(checks.values())]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = {r["rule"]: r["n"] for r in
             union.groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: int(found.get(i, 0)) for i, name in enumerate(checks)}


def broken_rules_path(target: str) -> str:
    """Where a load into ``target`` leaves the rules it found broken."""
    return f"{target}_broken_rules"


def report_broken_rules(spark: SparkSession, result: LoadResult, target: str) -> None:
    """Log each broken rule and write all of them beside the target; a clean
    load leaves an empty table."""
    broken = [(result.table_name, column, rule, n) for (column, rule), n in result.broken.items() if n]
    for _, column, rule, n in broken:
        log.warning("%s not loaded: %d violations of %s on %s", result.table_name, n, rule, column)
    (spark.createDataFrame(broken, schemas.BROKEN_RULES).coalesce(1)
     .write.mode("overwrite").parquet(broken_rules_path(target)))


def _finish(name: str, rows: DataFrame, checks: Checks,
            target: str | None, schema) -> LoadResult:
    broken = count_rules(checks)
    result = LoadResult(name, rows, broken, path=target)
    if target is not None:
        report_broken_rules(rows.sparkSession, result, target)
    if target is not None and not any(broken.values()):
        write_table(conform(rows, schema), target)
        result.written = True
    return result


def _rank_by_source_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the source key as ``source_key`` and number rows 1..n by it."""
    return sequence_rows(df.withColumn("source_key", F.col(key)),
                         ["source_key"], "_new_key")


def _key_rule(rows: DataFrame, key: str) -> DataFrame:
    return rows.filter(~F.col(key).eqNullSafe(F.col("source_key")))


def load_categories(src: DataFrame, target: str | None = None,
                    require_source_keys: bool = False) -> LoadResult:
    """Categories with fresh keys 1..n in source-key order.

    Rules: name present, at most 100 characters, unique ignoring case and
    trailing spaces.
    """
    ranked = _rank_by_source_key(src, "category_id")
    rows = ranked.select(F.col("_new_key").alias("category_id"),
                         "category_name", "source_key")
    checks = {
        ("category_name", NOT_NULL): rows.filter(F.col("category_name").isNull()),
        ("category_name", TOO_LONG): rules.too_long(rows, "categories", "category_name",
                                     "category_id", MAX_LEN),
        ("category_name", "ukCategories"): rules.repeated_names(rows, "categories", "category_name"),
    }
    if require_source_keys:
        checks["category_id", "source key"] = _key_rule(rows, "category_id")
    return _finish("categories", rows, checks, target, schemas.CATEGORIES)


def load_products(src: DataFrame, category_keys: DataFrame,
                  target: str | None = None,
                  require_source_keys: bool = False) -> LoadResult:
    """Products with fresh keys 1..n; category keys copied, not remapped.

    Rules: name present, at most 100 characters and unique ignoring case
    and trailing spaces; price present and not negative; category NULL or
    one of ``category_keys`` (a frame with column category_id).
    """
    ranked = _rank_by_source_key(src, "product_id")
    rows = ranked.select(F.col("_new_key").alias("product_id"), "product_name",
                         "category_id", "unit_price", "source_key")
    checks = {
        ("product_name", NOT_NULL): rows.filter(F.col("product_name").isNull()),
        ("unit_price", NOT_NULL): rows.filter(F.col("unit_price").isNull()),
        ("product_name", TOO_LONG): rules.too_long(rows, "products", "product_name",
                                     "product_id", MAX_LEN),
        ("product_name", "ukProducts"): rules.repeated_names(rows, "products", "product_name"),
        ("unit_price", "ckProductUnitPriceZeroOrHigher"): rules.failing(rows, F.col("unit_price") >= 0),
        ("category_id", "fkProductsToCategories"): rules.missing_parents(rows, "category_id", category_keys,
                                             "category_id", "product_category",
                                             "product_id"),
    }
    if require_source_keys:
        checks["product_id", "source key"] = _key_rule(rows, "product_id")
    return _finish("products", rows, checks, target, schemas.PRODUCTS)


def load_employees(src: DataFrame, target: str | None = None,
                   require_source_keys: bool = False) -> LoadResult:
    """Employees with fresh keys 1..n; no manager means their own manager.

    Rules: names present and at most 100 characters; the manager is one of
    the loaded employees (self-references pass).
    """
    with_manager = src.withColumn(
        "manager_id", F.coalesce(F.col("reports_to"), F.col("employee_id")))
    ranked = _rank_by_source_key(with_manager, "employee_id")
    rows = ranked.select(F.col("_new_key").alias("employee_id"), "first_name",
                         "last_name", "manager_id", "source_key")
    checks = {
        **{(name, NOT_NULL): rows.filter(F.col(name).isNull()) for name in ("first_name", "last_name")},
        **{(name, TOO_LONG): rules.too_long(rows, "employees", name, "employee_id", MAX_LEN)
           for name in ("first_name", "last_name")},
        ("manager_id", "fkEmployeesToEmployeesManager"): rules.missing_parents(
            rows, "manager_id", rows, "employee_id", "manager", "employee_id"),
    }
    if require_source_keys:
        checks["employee_id", "source key"] = _key_rule(rows, "employee_id")
    return _finish("employees", rows, checks, target, schemas.EMPLOYEES)


def load_inventory_snapshots(products: DataFrame, employees: DataFrame,
                             target: str | None = None) -> LoadResult:
    """Three monthly snapshot rows per product with dense inventory ids.

    Rules: count present and not negative; product known; the three
    counting employees exist.
    """
    rows = sequence_rows(snapshot_rows(products),
                         ["inventory_date", "employee_id", "product_id",
                          "reorder_level", "inventory_count"], "inventory_id")
    rows = rows.select("inventory_id", "inventory_date", "employee_id",
                       "product_id", "reorder_level", "inventory_count")
    checks = {
        ("inventory_count", NOT_NULL): rows.filter(F.col("inventory_count").isNull()),
        ("inventory_count", "ckInventoryCountZeroOrHigher"): rules.failing(rows, F.col("inventory_count") >= 0),
        ("product_id", "fkInventoriesToProducts"): rules.missing_parents(rows, "product_id", products,
                                             "product_id", "inventory_product",
                                             "inventory_id"),
        ("employee_id", "fkInventoriesToEmployees"): rules.missing_parents(
            rows, "employee_id", employees, "employee_id", "inventory_employee", "inventory_id"),
    }
    return _finish("inventories", rows, checks, target,
                   schemas.SNAPSHOT_INVENTORIES)


INGEST_ORDER = ["inventory_date", "employee_id", "product_id", "record_id"]


def ingest_counts(counts: DataFrame, products: DataFrame, employees: DataFrame,
                  target: str | None = None,
                  quarantine_target: str | None = None) -> LoadResult:
    """Raw count records into the inventories table.

    Dates are parsed, re-sent copies kept once, rule-breaking records sent
    to the quarantine with every rule they break, and accepted records get
    dense inventory ids by date, employee, product and record. Both tables
    are replaced on every run, so a rerun gives identical outputs.
    """
    # Checkpointed once: the table and the quarantine both read it, but not when records arrived.
    flagged = quality.flag_records(counts, products, employees).drop("received_at").checkpoint(eager=True)
    accepted = (flagged.filter(F.size("failed_rules") == 0)
                .withColumn("inventory_date", F.col("valid_date")))
    keyed = sequence_rows(accepted.select(
        "record_id", "inventory_date", "employee_id", "product_id",
        "reorder_level", "inventory_count"), INGEST_ORDER, "inventory_id",
        task_parts(counts.sparkSession, counts.count()))
    rows = conform(keyed, schemas.INVENTORIES)
    held = quality.quarantine(flagged)
    result = LoadResult("inventories", rows, {}, path=target)
    if target is not None:
        write_table(rows, target)
        result.written = True
    if quarantine_target is not None:
        write_table(held, quarantine_target)
    result.extra["quarantine"] = held
    return result
