-- Reference result of the check_not_null job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT * FROM (
  SELECT 'src_categories' AS table_name, 'category_id' AS column_name, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_rows FROM src_categories
  UNION ALL SELECT 'src_categories', 'category_name', count(*) FILTER (WHERE category_name IS NULL) FROM src_categories
  UNION ALL SELECT 'src_products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM src_products
  UNION ALL SELECT 'src_products', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM src_products
  UNION ALL SELECT 'src_products', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM src_products
  UNION ALL SELECT 'src_employees', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM src_employees
  UNION ALL SELECT 'src_employees', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM src_employees
  UNION ALL SELECT 'src_employees', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM src_employees
  UNION ALL SELECT 'inventory_counts', 'record_id', count(*) FILTER (WHERE record_id IS NULL) FROM inventory_counts
  UNION ALL SELECT 'inventory_counts', 'inventory_date', count(*) FILTER (WHERE CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END IS NULL) FROM inventory_counts
  UNION ALL SELECT 'inventory_counts', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM inventory_counts
  UNION ALL SELECT 'inventory_counts', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM inventory_counts
  UNION ALL SELECT 'inventory_counts', 'reorder_level', count(*) FILTER (WHERE reorder_level IS NULL) FROM inventory_counts
  UNION ALL SELECT 'inventory_counts', 'inventory_count', count(*) FILTER (WHERE inventory_count IS NULL) FROM inventory_counts)
