-- Reference result of the check_nonnegative job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT * FROM (
  SELECT 'src_products' AS table_name, product_id AS row_key, CAST(unit_price AS DECIMAL(19,4)) AS bad_value FROM src_products WHERE unit_price < 0
  UNION ALL SELECT 'inventory_counts', record_id, CAST(inventory_count AS DECIMAL(19,4)) FROM inventory_counts WHERE inventory_count < 0)
