"""Rule checks on deliberately dirty rows (made up for the tests)."""

from decimal import Decimal

from stocktake import jobs
from tests.helpers import count_row, write_sources

CATS = [(1, "Fruit"), (2, "fruit "), (3, "Frûit"), (4, "x" * 101), (5, "y" * 100)]
PRODUCTS = [
    (1, "Apple", 1, Decimal("-1.5"), 3, 5),
    (2, "APPLE", 99, None, 3, 5),
    (3, "Pear", None, Decimal("0"), 3, 5),
]
EMPLOYEES = [(1, "A", "B", None), (2, "C", "D", 2), (3, "E", "F", 99),
             (4, "G", "H", 5), (5, "I", "J", 4)]
COUNTS = [
    count_row(1, 1, "20170101", 1, 1, 5),
    count_row(1, 1, "20170101", 1, 1, 5),          # re-sent copy
    count_row(2, 1, "20171301", None, 1, -1),      # impossible date
    count_row(3, 2, None, 77, 1000000000000, None),
]


def _root(spark, scratch):
    return write_sources(spark, scratch, CATS, PRODUCTS, EMPLOYEES, COUNTS)


def test_not_null_counts_every_required_column(spark, scratch):
    root = _root(spark, scratch)
    got = {(r.table_name, r.column_name): r.null_rows
           for r in jobs.check_not_null(spark, root).collect()}
    assert got[("src_products", "unit_price")] == 1
    assert got[("inventory_counts", "inventory_date")] == 2
    assert got[("inventory_counts", "employee_id")] == 1
    assert got[("inventory_counts", "inventory_count")] == 1
    assert got[("src_categories", "category_name")] == 0


def test_primary_key_reports_copies(spark, scratch):
    root = _root(spark, scratch)
    got = [tuple(r) for r in jobs.check_primary_key(spark, root).collect()]
    assert got == [("inventory_counts", 1, 2)]


def test_unique_names_ignore_case_and_trailing_space_only(spark, scratch):
    root = _root(spark, scratch)
    got = sorted(tuple(r) for r in jobs.check_unique_names(spark, root).collect())
    assert got == [("src_categories", "Fruit", 2), ("src_products", "APPLE", 2)]


def test_foreign_keys_and_manager(spark, scratch):
    root = _root(spark, scratch)
    got = sorted(tuple(r) for r in jobs.check_foreign_keys(spark, root).collect())
    assert got == [("count_employee", 3, 77), ("count_product", 3, 1000000000000),
                   ("product_category", 2, 99)]
    assert [tuple(r) for r in jobs.check_manager_reference(spark, root).collect()] == [(3, 99)]


def test_nonnegative_and_length(spark, scratch):
    root = _root(spark, scratch)
    neg = sorted(tuple(r) for r in jobs.check_nonnegative(spark, root).collect())
    assert neg == [("inventory_counts", 2, Decimal("-1.0000")),
                   ("src_products", 1, Decimal("-1.5000"))]
    long = [tuple(r) for r in jobs.check_max_length(spark, root).collect()]
    assert long == [("src_categories", "category_name", 4, 101)]


def test_validate_load_blocks_on_any_violation(spark, scratch):
    root = _root(spark, scratch)
    got = {(r.table_name, r.rule_name): (r.violations, r.ok)
           for r in jobs.validate_load(spark, root).collect()}
    assert len(got) == 18
    assert got[("categories", "unique_name")] == (1, False)
    assert got[("products", "not_null")] == (1, False)
    assert got[("products", "foreign_key")] == (1, False)
    assert got[("employees", "manager_reference")] == (1, False)
    assert got[("inventories", "foreign_key")] == (2, False)
    assert got[("inventories", "primary_key")] == (1, False)
    assert got[("employees", "not_null")] == (0, True)


def test_quarantine_lists_every_broken_rule(spark, scratch):
    root = _root(spark, scratch)
    got = sorted((r.record_id, tuple(r.failed_rules))
                 for r in jobs.quarantine_inventory_counts(spark, root).collect())
    assert got == [(2, ("bad_date", "negative_count", "null_employee")),
                   (3, ("bad_date", "null_count", "unknown_employee", "unknown_product"))]
