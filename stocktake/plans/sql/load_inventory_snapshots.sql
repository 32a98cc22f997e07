-- Reference result of the load_inventory_snapshots job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH snap AS (
  SELECT DISTINCT * FROM (
    SELECT DATE '2017-01-01' AS inventory_date, CAST(5 AS BIGINT) AS employee_id, product_id, reorder_level, units_in_stock AS inventory_count FROM src_products
    UNION ALL SELECT DATE '2017-02-01', 7, product_id, reorder_level, units_in_stock + 10 FROM src_products
    UNION ALL SELECT DATE '2017-03-01', 9, product_id, reorder_level, abs(units_in_stock - 10) FROM src_products)
)
SELECT row_number() OVER (ORDER BY inventory_date, employee_id, product_id) AS inventory_id, inventory_date, employee_id, product_id, reorder_level, CAST(inventory_count AS INTEGER) AS inventory_count FROM snap
