"""Ready-to-run jobs: each takes a session and a source folder.

The source folder holds the four feeds as ``src_categories.parquet``,
``src_products.parquet``, ``src_employees.parquet`` and
``inventory_counts.parquet``. Every job returns a DataFrame; jobs that write
tables put them in a fresh folder under the shared checkpoint folder unless
given a target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from stocktake import schemas
from stocktake.functions.dates import (
    compact_to_date, month_label as month_label_col, month_name,
    parse_month_label as parse_label_col,
)
from stocktake.functions.money import money_text
from stocktake.functions.sql import register_sql_functions
from stocktake.operators.hierarchy import chain_tops, subtree_sums
from stocktake.operators.joins import task_parts
from stocktake.operators.ordering import sequence_rows
from stocktake.plans import (
    analytics, batches, catalog, forecast, indicators, loads, prices, quality, reports, stock_history,
)
from stocktake.plans.facts import dated_counts
from stocktake.plans.facts import product_name_ranks as name_ranks
from stocktake.plans.lookup_layout import file_ranges, write_for_lookups
from stocktake.plans.similar_names import similar_names
from stocktake.plans.snapshots import snapshot_inventories
from stocktake.session import fresh_dir
from stocktake.sources.sinks import append_by_name as append_rows
from stocktake.sources.sinks import create_empty, write_table
from stocktake.sources.tables import (
    read_categories, read_counts, read_employees, read_price_changes, read_products, table_path,
)
from stocktake.streaming import counts as streams


def sources(spark: SparkSession, root: str) -> quality.Sources:
    """The four source feeds of ``root``, read with declared schemas."""
    return quality.Sources(read_categories(spark, root), read_products(spark, root),
                           read_employees(spark, root), read_counts(spark, root))


# ---------------------------------------------------------------- functions

def format_dollars(spark: SparkSession, root: str) -> DataFrame:
    """Every product price as US dollars, through the SQL function toDollars."""
    register_sql_functions(spark)
    return read_products(spark, root).select(
        "product_id", F.expr("toDollars(unit_price)").alias("us_dollars"))


def money_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Every product price as plain two-decimal text."""
    return read_products(spark, root).select(
        "product_id", money_text("unit_price").alias("price_text"))


def month_label(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct valid count date with its label, via SQL parseDate."""
    register_sql_functions(spark)
    dates = dated_counts(read_counts(spark, root)).select("inventory_date").distinct()
    return dates.select("inventory_date",
                        F.expr("parseDate(inventory_date)").alias("month_label"))


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct valid count date split into year, month and month name."""
    dates = dated_counts(read_counts(spark, root)).select("inventory_date").distinct()
    return dates.select("inventory_date",
                        F.year("inventory_date").cast("int").alias("year"),
                        F.month("inventory_date").cast("int").alias("month"),
                        month_name("inventory_date").alias("month_name"))


def compact_text_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text of the count feed and the date it names."""
    texts = (read_counts(spark, root).select(F.col("inventory_date").alias("date_text"))
             .filter(F.col("date_text").isNotNull()).distinct())
    return texts.select("date_text", compact_to_date("date_text").alias("parsed_date"))


def parse_month_label(spark: SparkSession, root: str) -> DataFrame:
    """Month labels of the count dates (and their lower-case forms) parsed
    back to the first day of the month."""
    dates = dated_counts(read_counts(spark, root)).select("inventory_date").distinct()
    labels = dates.select(month_label_col("inventory_date").alias("month_label"))
    both = labels.unionByName(labels.select(F.lower("month_label").alias("month_label")))
    return both.distinct().select("month_label",
                                  parse_label_col("month_label").alias("month_start"))


# ------------------------------------------------------------------ reports

def product_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price list: every product with its price in US dollars, by product name."""
    return reports.product_prices(read_products(spark, root))


def category_product_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price list by category, then product; products without a known category drop out."""
    return reports.category_product_prices(read_categories(spark, root),
                                           read_products(spark, root))


def product_inventory_dates(spark: SparkSession, root: str) -> DataFrame:
    """Product name, count date and count for every dated count of a known product, in report order."""
    return reports.product_inventory_dates(read_counts(spark, root),
                                           read_products(spark, root))


def product_inventory_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """As product_inventory_dates with the date as English month name and year."""
    return reports.product_inventory_date_parts(read_counts(spark, root),
                                                read_products(spark, root))


def product_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stock by product: name, 'January, 2017' label and count, in report order."""
    return reports.product_inventory(read_counts(spark, root),
                                     read_products(spark, root))


PRODUCT_VIEW_CAP = 10_000_000
KPI_VIEW_CAP = 100_000


def product_inventory_view(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stock by product, first 10,000,000 rows, as vProductInventories."""
    df = reports.product_inventory(read_counts(spark, root),
                                   read_products(spark, root),
                                   limit=PRODUCT_VIEW_CAP)
    df.createOrReplaceTempView("vProductInventories")
    return df


def category_inventory_detail(spark: SparkSession, root: str) -> DataFrame:
    """Unaggregated stock rows with their category name, date, label, count and product key."""
    return reports.category_inventory_detail(read_counts(spark, root),
                                             read_products(spark, root),
                                             read_categories(spark, root))


def category_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Total stock by category and date; the view vCategoryByInventories holds
    its first 10,000,000 rows."""
    totals = reports.ranked_category_totals(read_counts(spark, root), read_products(spark, root), read_categories(spark, root))
    reports.labelled_totals(totals, PRODUCT_VIEW_CAP).createOrReplaceTempView("vCategoryByInventories")
    return reports.labelled_totals(totals)


# --------------------------------------------------------------- indicators

def _indicators(spark, root, mode, **kw):
    return indicators.inventory_indicators(read_counts(spark, root),
                                           read_products(spark, root), mode, **kw)


def inventory_previous_count(spark: SparkSession, root: str) -> DataFrame:
    """Previous row's count across the whole report, as
    vProductInventoriesWithPreviousMonthCounts."""
    df = _indicators(spark, root, indicators.GLOBAL).drop("count_kpi")
    df.createOrReplaceTempView("vProductInventoriesWithPreviousMonthCounts")
    return df


def inventory_previous_count_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stock by product with the same product's previous count (0 for its first row)."""
    return _indicators(spark, root, indicators.PER_PRODUCT).drop("count_kpi")


def inventory_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Up / same / down indicator, previous count across the whole report,
    as vProductInventoriesWithPreviousMonthCountsWithKPIs."""
    df = _indicators(spark, root, indicators.GLOBAL)
    df.createOrReplaceTempView("vProductInventoriesWithPreviousMonthCountsWithKPIs")
    return df


def inventory_kpi_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stock by product with the same product's previous count and the up / same / down indicator."""
    return _indicators(spark, root, indicators.PER_PRODUCT)


CHECKED_KPIS = (1, 0, -1)


def _by_kpi(report: DataFrame, kpis) -> DataFrame:
    """Rows for each requested indicator value, in one pass over the report.

    Equal to the union of one filter per distinct value; NULL matches none.
    """
    if isinstance(kpis, int) or kpis is None:
        kpis = (kpis,)
    wanted = sorted({int(k) for k in kpis if k is not None})
    if len(wanted) == 1:
        return indicators.indicator_filter(report, wanted[0])
    return report.filter(F.col("count_kpi").isin(wanted))


def inventory_by_kpi(spark: SparkSession, root: str, kpis=CHECKED_KPIS) -> DataFrame:
    """Indicator rows whose value equals a requested value (1 up, 0 same,
    -1 down), previous counts taken over all rows before the filter; with
    several values, the calls' rows together."""
    return _by_kpi(_indicators(spark, root, indicators.GLOBAL), kpis)


def inventory_by_kpi_per_product(spark: SparkSession, root: str,
                                 kpis=CHECKED_KPIS) -> DataFrame:
    """As inventory_by_kpi on the per-product reading of the previous count."""
    return _by_kpi(_indicators(spark, root, indicators.PER_PRODUCT), kpis)


def inventory_kpi_capped(spark: SparkSession, root: str,
                         cap: int = KPI_VIEW_CAP) -> DataFrame:
    """The indicator report cut after its first ``cap`` rows in report order;
    previous counts are taken over all rows before the cut."""
    return _indicators(spark, root, indicators.GLOBAL, first_rows=cap)


def kpi_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per indicator value for both readings of the previous count."""
    return indicators.indicator_distribution(
        _indicators(spark, root, indicators.GLOBAL),
        _indicators(spark, root, indicators.PER_PRODUCT))


# ------------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in every required source column; invalid count-date text counts as missing."""
    return quality.not_null_report(sources(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Source key values held by more than one row, or NULL; re-sent count copies show here."""
    return quality.primary_key_report(sources(spark, root))


def check_unique_names(spark: SparkSession, root: str) -> DataFrame:
    """Category and product names repeated when case and trailing spaces are ignored."""
    return quality.unique_name_report(read_categories(spark, root),
                                      read_products(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose reference (product to category, count to product, count to employee) has no parent."""
    return quality.foreign_key_report(sources(spark, root))


def check_manager_reference(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose manager is not an employee."""
    return quality.manager_reference_report(read_employees(spark, root))


def check_nonnegative(spark: SparkSession, root: str) -> DataFrame:
    """Negative prices and negative counted quantities."""
    return quality.nonnegative_report(read_products(spark, root),
                                      read_counts(spark, root))


def check_max_length(spark: SparkSession, root: str) -> DataFrame:
    """Names longer than the 100 characters the tables allow."""
    return quality.max_length_report(sources(spark, root))


def validate_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per table and rule, the violations a full load would cause; the full
    load into ``target`` runs only when every rule is clean."""
    report = quality.validate_load(sources(spark, root)).checkpoint(eager=True)
    if report.filter(~F.col("ok")).limit(1).count() == 0:
        full_reload(spark, root, _target(spark, target, "validated-load"))
    return report


def quarantine_inventory_counts(spark: SparkSession, root: str,
                                target: str | None = None) -> DataFrame:
    """Count records that cannot be loaded, each with every rule it breaks,
    written to their own quarantine table."""
    src = sources(spark, root)
    held = quality.quarantine(quality.flag_records(src.counts, src.products,
                                                   src.employees))
    path = f"{_target(spark, target, 'quarantine')}/quarantine"
    write_table(held, path)
    return spark.read.parquet(path)


# ----------------------------------------------------------------- feed ops

def assign_identity(spark: SparkSession, root: str) -> DataFrame:
    """Number every raw count record 1..n in arrival order."""
    counts = read_counts(spark, root).select("received_at", "record_id")
    keyed = sequence_rows(counts, ["received_at", "record_id"], "row_key")
    return keyed.select("row_key", "record_id")


def dedupe_count_records(spark: SparkSession, root: str) -> DataFrame:
    """The count feed with re-sent copies kept once.

    Copies are equal in every column, so this is a plain ``distinct``: all
    columns are grouping keys, which Spark aggregates by hash (keeping the
    text date as a value of ``first`` would force a sort-based aggregate).
    """
    return read_counts(spark, root).distinct()


def fill_default_date(spark: SparkSession, root: str,
                      as_of: dt.date | None = None) -> DataFrame:
    """Count rows without a date column get ``as_of`` (default: run date);
    rows with the column keep their value, NULL included."""
    counts = read_counts(spark, root)
    without = loads.fill_missing_date(counts.drop("inventory_date"), "inventory_date", as_of)
    with_col = loads.fill_missing_date(
        counts.withColumn("inventory_date", compact_to_date("inventory_date")),
        "inventory_date", as_of)
    return (without.select(F.lit("A").alias("source"), "record_id", "inventory_date")
            .unionByName(with_col.select(F.lit("B").alias("source"), "record_id",
                                         "inventory_date")))


# -------------------------------------------------------------------- loads

def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target if target is not None else fresh_dir(spark, name)


def load_categories(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Categories with dense keys, written only when every rule passes."""
    out = _target(spark, target, "categories")
    return loads.load_categories(read_categories(spark, root), f"{out}/categories").rows.drop("source_key")


def load_products(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Products with dense keys, written only when names, prices and category references pass."""
    out = _target(spark, target, "products")
    return loads.load_products(read_products(spark, root), read_categories(spark, root),
                               f"{out}/products").rows.drop("source_key")


def load_employees(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Employees with dense keys (no manager: their own), written only when names and managers pass."""
    out = _target(spark, target, "employees")
    return loads.load_employees(read_employees(spark, root), f"{out}/employees").rows.drop("source_key")


def load_inventory_snapshots(spark: SparkSession, root: str,
                             target: str | None = None) -> DataFrame:
    """The three-month snapshot table with dense inventory ids, written only when its rules pass."""
    out = _target(spark, target, "snapshots")
    return loads.load_inventory_snapshots(read_products(spark, root),
                                          read_employees(spark, root),
                                          f"{out}/inventories").rows


def load_refusal_reasons(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the four table loads; per refused table, the columns and rules that
    kept it out and how many rows (or groups of equal names) broke each."""
    out = _target(spark, target, "table-loads")
    for load in (load_categories, load_products, load_employees, load_inventory_snapshots):
        load(spark, root, out)
    tables = ("categories", "products", "employees", "inventories")
    return spark.read.schema(schemas.BROKEN_RULES).parquet(*[loads.broken_rules_path(f"{out}/{t}") for t in tables])


def ingest_inventory_counts(spark: SparkSession, root: str,
                            target: str | None = None) -> DataFrame:
    """Accepted count records with dense inventory ids, as written."""
    out = _target(spark, target, "ingest")
    result = loads.ingest_counts(read_counts(spark, root), read_products(spark, root),
                                 read_employees(spark, root), f"{out}/inventories",
                                 f"{out}/quarantine")
    return spark.read.parquet(result.path)


def append_by_name(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the whole feed to a table whose column order differs, by name."""
    schema = T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("inventory_date", T.StringType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("reorder_level", T.IntegerType()),
        T.StructField("inventory_count", T.IntegerType()),
    ])
    path = f"{_target(spark, target, 'append')}/inventory_feed"
    create_empty(spark, path, schema)
    append_rows(read_counts(spark, root), path, schema)
    return spark.read.schema(schema).parquet(path)


def snapshot_inventory_kpi(spark: SparkSession, root: str,
                           target: str | None = None) -> DataFrame:
    """Three monthly snapshots per product, written, then the indicator
    report over them (previous count across the whole report)."""
    products = read_products(spark, root)
    path = f"{_target(spark, target, 'snapshot-kpi')}/inventories"
    write_table(snapshot_inventories(products), path)
    snaps = spark.read.parquet(path)
    named = products.select("product_id", "product_name").join(
        name_ranks(products), "product_id")
    facts = snaps.join(named, "product_id")
    rows = indicators.with_previous_counts(facts, indicators.GLOBAL,
                                           tiebreak="product_id")
    rows = rows.select(*indicators.INDICATOR_COLUMNS)
    rows.createOrReplaceTempView("vProductInventoriesWithPreviousMonthCountsWithKPIs")
    return rows


def snapshot_category_inventory(spark: SparkSession, root: str,
                                target: str | None = None) -> DataFrame:
    """Three monthly snapshots per product, written, then totals by category
    name group and date."""
    products = read_products(spark, root)
    path = f"{_target(spark, target, 'snapshot-category')}/inventories"
    write_table(snapshot_inventories(products), path)
    snaps = spark.read.parquet(path)
    return reports.category_totals(snaps, products, read_categories(spark, root))


def full_reload(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild all four tables from the sources, parents first.

    Targets start empty; a table is written only when its rules pass,
    including the rule that every new key equals its source key. Children
    are checked against the parent's candidate rows even when the parent
    is refused. Bad count records go to a quarantine table instead of
    blocking the load. Each table is replaced whole, so rerunning after a
    stop gives the same tables.
    """
    out = _target(spark, target, "reload")
    src = sources(spark, root)
    paths = {t: f"{out}/{t}" for t in ("categories", "products", "employees",
                                        "inventories")}
    for table, schema in (("categories", schemas.CATEGORIES),
                          ("products", schemas.PRODUCTS),
                          ("employees", schemas.EMPLOYEES),
                          ("inventories", schemas.INVENTORIES)):
        create_empty(spark, paths[table], schema)
    cat = loads.load_categories(src.categories, paths["categories"],
                                require_source_keys=True)
    prod = loads.load_products(src.products, cat.rows.select("category_id"),
                               paths["products"], require_source_keys=True)
    emp = loads.load_employees(src.employees, paths["employees"],
                               require_source_keys=True)
    inv = loads.ingest_counts(src.counts, prod.rows, emp.rows,
                              paths["inventories"], f"{out}/quarantine")
    summary = []
    for result, source in ((cat, src.categories), (prod, src.products),
                           (emp, src.employees), (inv, src.counts)):
        loaded = spark.read.parquet(paths[result.table_name]).count()
        summary.append((result.table_name, source.count(), loaded,
                        result.broken_rules))
    return spark.createDataFrame(
        summary, "table_name string, source_rows bigint, loaded_rows bigint, "
                 "broken_rules bigint")


def validated_append(spark: SparkSession, root: str, target: str | None = None,
                     batches_per_wave: int = 2_000) -> DataFrame:
    """Apply every count batch all-or-nothing; one decision row per batch."""
    out = _target(spark, target, "batches")
    counts = read_counts(spark, root)
    batches.apply_batches(counts, read_products(spark, root),
                          read_employees(spark, root), f"{out}/inventories",
                          f"{out}/ledger", batches_per_wave)
    return batches.read_ledger(spark, f"{out}/ledger").select(
        "batch_id", "batch_rows", "accepted", "violating_rows")


def resume_count_batches(spark: SparkSession, root: str, target: str | None = None,
                         batches_per_wave: int = 1_000,
                         max_waves: int | None = None) -> DataFrame:
    """Apply (or resume applying) count batches; returns the final table.

    Rerunning with the same ``target`` after a stop skips committed waves
    and redoes an interrupted one without appending anything twice.
    """
    out = _target(spark, target, "resume")
    counts = read_counts(spark, root)
    batches.apply_batches(counts, read_products(spark, root),
                          read_employees(spark, root), f"{out}/inventories",
                          f"{out}/ledger", batches_per_wave, max_waves)
    return batches.read_target(spark, f"{out}/inventories").select(
        "inventory_id", "record_id", "batch_id", "inventory_date", "employee_id",
        "product_id", "reorder_level", "inventory_count")


def publish_catalog(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the loaded tables, four report views, two scalar SQL functions
    and the indicator table function; returns what was published."""
    out = _target(spark, target, "catalog")
    src = sources(spark, root)
    cat = loads.load_categories(src.categories)
    prod = loads.load_products(src.products, src.categories)
    emp = loads.load_employees(src.employees)
    inv = loads.ingest_counts(src.counts, src.products, src.employees,
                              f"{out}/inventories")
    ranks = name_ranks(src.products)
    kpis = indicators.inventory_indicators(src.counts, src.products, ranks=ranks).checkpoint(eager=True)
    views = {
        "vCategories": cat.rows.drop("source_key"),
        "vProducts": prod.rows.drop("source_key"),
        "vEmployees": emp.rows.drop("source_key"),
        "vInventories": spark.read.parquet(inv.path),
        "vProductInventories": reports.product_inventory(src.counts, src.products, ranks=ranks),
        "vCategoryByInventories": reports.category_inventory(src.counts, src.products, src.categories),
        "vProductInventoriesWithPreviousMonthCounts": kpis.drop("count_kpi"),
        catalog.KPI_VIEW: kpis,
    }
    return catalog.publish(spark, views)


def kpi_table_function(spark: SparkSession, root: str) -> DataFrame:
    """The indicator table function called from SQL for 1, 0 and -1.

    The view behind the function is materialised once (checkpointed), so
    each call reads stored rows instead of recomputing the report.
    """
    report = indicators.inventory_indicators(read_counts(spark, root),
                                             read_products(spark, root))
    report.checkpoint(eager=True).createOrReplaceTempView(catalog.KPI_VIEW)
    fn = catalog.register_kpi_table_function(spark)
    return spark.sql(f"SELECT * FROM {fn}(1) UNION ALL SELECT * FROM {fn}(0) "
                     f"UNION ALL SELECT * FROM {fn}(-1)")


# ---------------------------------------------------------------- analytics

def latest_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Latest known count of every product (latest date, then largest record id)."""
    return analytics.latest_inventory(read_counts(spark, root), read_products(spark, root))


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Products whose latest count is at or below their reorder level, with the shortfall."""
    return analytics.reorder_alerts(
        analytics.latest_inventory(read_counts(spark, root), read_products(spark, root)))


def stock_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Value of the stock on hand per category and month, at the prices of the time."""
    return analytics.stock_value_by_category(read_counts(spark, root), read_products(spark, root),
                                             read_categories(spark, root), read_price_changes(spark, root))


def month_end_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock of every product at every month's end, the latest count carried forward."""
    return analytics.month_end_stock(read_counts(spark, root), read_products(spark, root))


def _accepted(src: quality.Sources) -> DataFrame:
    """Count records that break no rule, each once, with their dates parsed."""
    flagged = quality.flag_records(src.counts, src.products, src.employees)
    return flagged.filter(F.size("failed_rules") == 0).select(
        "record_id", "product_id", F.col("valid_date").alias("inventory_date"), "inventory_count")


def _record_parts(src: quality.Sources) -> int | None:
    """Partitions in which no task holds too many count records; None: the session's own."""
    return task_parts(src.counts.sparkSession, src.counts.count())


def suspect_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts far outside their product's usual range, for a recount."""
    return analytics.suspect_counts(_accepted(sources(spark, root)))


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every product's stock on the books against its latest count, with the value of the difference."""
    return analytics.stock_reconciliation(read_counts(spark, root), read_products(spark, root))


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a product was out of stock, from the first zero count to the count that found it back."""
    src = sources(spark, root)
    return analytics.stockout_periods(_accepted(src), _record_parts(src))


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Products in classes A, B and C by the value of the units they used up."""
    src = sources(spark, root)
    return analytics.product_abc_classes(_accepted(src), src.products)


def price_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every product's price with the period in which it held, as written."""
    path = f"{_target(spark, target, 'prices')}/price_history"
    write_table(prices.price_history(read_products(spark, root), read_price_changes(spark, root)), path)
    return spark.read.parquet(path)


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every count with the units that came or went since the one before and its value at that day's price."""
    src = sources(spark, root)
    return prices.stock_ledger(_accepted(src), prices.price_history(src.products, read_price_changes(spark, root)))


def similar_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of product names that are one or two typing errors apart."""
    return similar_names(read_products(spark, root), "product_id", "product_name")


def stock_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The date on which each product's usual stock level shifted most."""
    src = sources(spark, root)
    return stock_history.stock_level_shifts(_accepted(src), _record_parts(src))


def peak_stockouts(spark: SparkSession, root: str) -> DataFrame:
    """When the most products of each category were out of stock at once, and how many."""
    src = sources(spark, root)
    return stock_history.peak_stockouts(analytics.stockout_periods(_accepted(src), _record_parts(src)), src.products, src.categories)


def stock_value_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each category's stock value by month, with the effects of units and of prices on its change."""
    src = sources(spark, root)
    history = prices.price_history(src.products, read_price_changes(spark, root))
    return stock_history.stock_value_changes(_accepted(src), src.products, src.categories, history)


def month_end_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Month-end counts of closed months that records arriving later have changed."""
    return stock_history.month_end_corrections(read_counts(spark, root), read_products(spark, root))


def team_record_quality(spark: SparkSession, root: str) -> DataFrame:
    """For every manager, the size of their team down all levels, the count records it sent in and those rejected."""
    src = sources(spark, root)
    sent = quality.flag_records(src.counts, src.products, src.employees).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.size("failed_rules") > 0).alias("rejected_records"))
    members = src.employees.select("employee_id", "reports_to", F.lit(1).cast("bigint").alias("team_size")).join(sent, "employee_id", "left").fillna(0, ["records", "rejected_records"])
    teams = subtree_sums(members, "employee_id", "reports_to", ["team_size", "records", "rejected_records"])
    managers = src.employees.filter("reports_to <> employee_id").select(F.col("reports_to").alias("id")).distinct()
    return teams.join(managers, "id", "left_semi").withColumnRenamed("id", "employee_id")


def lookup_inventories(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the accepted count records so that looking up one product or one date reads few files; one row per file."""
    out = _target(spark, target, "lookup")
    write_for_lookups(ingest_inventory_counts(spark, root, out), f"{out}/by_product_and_date")
    return file_ranges(spark.read.parquet(f"{out}/by_product_and_date"))


def inventory_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months without a count between each product's first and last counted month."""
    return analytics.inventory_gaps(read_counts(spark, root), read_products(spark, root))


def employee_count_activity(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct products counted per employee and month."""
    return analytics.employee_count_activity(read_counts(spark, root),
                                             read_employees(spark, root))


def late_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per count month, records and those that arrived after the month had ended."""
    return analytics.late_counts(read_counts(spark, root))


def approx_products_counted(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products counted per category and month (within 5%)."""
    return analytics.approx_products_counted(read_counts(spark, root),
                                             read_products(spark, root),
                                             read_categories(spark, root))


def approx_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of counts per category (1% rank error)."""
    return analytics.approx_count_quantiles(read_counts(spark, root),
                                            read_products(spark, root),
                                            read_categories(spark, root))


def manager_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Top of every employee's management chain, its depth and status."""
    tops = chain_tops(read_employees(spark, root), "employee_id", "reports_to")
    return tops.select(F.col("id").alias("employee_id"), "status",
                       F.col("top").alias("top_manager_id"), "depth")


def stock_count_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-month count forecast per product from its monthly history."""
    return forecast.stock_count_forecast(read_counts(spark, root),
                                         read_products(spark, root))


# ---------------------------------------------------------------- streaming

def _stream_source(root: str) -> str:
    return table_path(root, "inventory_counts")


def stream_ingest_counts(spark: SparkSession, root: str,
                         target: str | None = None) -> DataFrame:
    """Stream the count feed into the inventories table and a quarantine;
    returns the accepted records once the available feed is processed."""
    out = _target(spark, target, "stream-ingest")
    query = streams.ingest_stream(
        streams.count_stream(spark, _stream_source(root), max_bytes_per_trigger=streams.BATCH_BYTES),
        read_products(spark, root), read_employees(spark, root), f"{out}/inventories", f"{out}/quarantine",
        f"{out}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/inventories").select(*streams.ACCEPTED_COLUMNS)


def stream_inventory_kpi(spark: SparkSession, root: str,
                         target: str | None = None) -> DataFrame:
    """Stream the feed and keep per-product indicators current."""
    out = _target(spark, target, "stream-kpi")
    query = streams.indicator_stream(
        streams.count_stream(spark, _stream_source(root)), read_products(spark, root),
        f"{out}/facts", f"{out}/indicators", f"{out}/_checkpoint")
    query.awaitTermination()
    return streams.read_indicators(spark, f"{out}/indicators")


def stream_category_inventory(spark: SparkSession, root: str,
                              target: str | None = None) -> DataFrame:
    """Stream the feed and keep totals by category and date current."""
    out = _target(spark, target, "stream-category")
    query = streams.category_totals_stream(
        streams.count_stream(spark, _stream_source(root), max_bytes_per_trigger=streams.BATCH_BYTES),
        read_products(spark, root), read_categories(spark, root), f"{out}/totals", f"{out}/_checkpoint")
    query.awaitTermination()
    return streams.read_category_totals(spark, f"{out}/totals")


def stock_count_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out check of the forecast: each product's last counted month is
    predicted from the months before it, by the median and by the last value;
    one row with the number of products and the errors of both."""
    series = forecast.monthly_series(read_counts(spark, root), read_products(spark, root))
    return forecast.holdout_error(series)


def product_name_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Each product's dense rank in name order (case and trailing spaces
    ignored), the sort key the stock reports use."""
    return name_ranks(read_products(spark, root))


def reorder_forecast_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Products expected to fall to or below their reorder level next month."""
    return forecast.reorder_forecast_alerts(read_counts(spark, root),
                                            read_products(spark, root))
