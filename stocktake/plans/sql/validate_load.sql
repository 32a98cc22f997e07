-- Reference result of the validate_load job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH counts AS (
  SELECT 'categories' AS table_name, 'not_null' AS rule_name, count(*) FILTER (WHERE category_id IS NULL) + count(*) FILTER (WHERE category_name IS NULL) AS v FROM src_categories
  UNION ALL SELECT 'categories', 'primary_key', (SELECT count(*) FROM (SELECT category_id FROM src_categories GROUP BY 1 HAVING count(*) > 1 OR category_id IS NULL))
  UNION ALL SELECT 'categories', 'unique_name', (SELECT count(*) FROM (SELECT 1 FROM src_categories WHERE category_name IS NOT NULL GROUP BY lower(rtrim(category_name, ' ')) HAVING count(*) > 1))
  UNION ALL SELECT 'categories', 'max_length', count(*) FILTER (WHERE length(category_name) > 100) FROM src_categories
  UNION ALL SELECT 'products', 'not_null', count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE product_name IS NULL) + count(*) FILTER (WHERE unit_price IS NULL) FROM src_products
  UNION ALL SELECT 'products', 'primary_key', (SELECT count(*) FROM (SELECT product_id FROM src_products GROUP BY 1 HAVING count(*) > 1 OR product_id IS NULL))
  UNION ALL SELECT 'products', 'unique_name', (SELECT count(*) FROM (SELECT 1 FROM src_products WHERE product_name IS NOT NULL GROUP BY lower(rtrim(product_name, ' ')) HAVING count(*) > 1))
  UNION ALL SELECT 'products', 'max_length', count(*) FILTER (WHERE length(product_name) > 100) FROM src_products
  UNION ALL SELECT 'products', 'nonnegative', count(*) FILTER (WHERE unit_price < 0) FROM src_products
  UNION ALL SELECT 'products', 'foreign_key', count(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM src_categories)) FROM src_products
  UNION ALL SELECT 'employees', 'not_null', count(*) FILTER (WHERE employee_id IS NULL) + count(*) FILTER (WHERE first_name IS NULL) + count(*) FILTER (WHERE last_name IS NULL) FROM src_employees
  UNION ALL SELECT 'employees', 'primary_key', (SELECT count(*) FROM (SELECT employee_id FROM src_employees GROUP BY 1 HAVING count(*) > 1 OR employee_id IS NULL))
  UNION ALL SELECT 'employees', 'max_length', count(*) FILTER (WHERE length(first_name) > 100) + count(*) FILTER (WHERE length(last_name) > 100) FROM src_employees
  UNION ALL SELECT 'employees', 'manager_reference', count(*) FILTER (WHERE reports_to IS NOT NULL AND reports_to NOT IN (SELECT employee_id FROM src_employees)) FROM src_employees
  UNION ALL SELECT 'inventories', 'not_null', count(*) FILTER (WHERE record_id IS NULL) + count(*) FILTER (WHERE CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END IS NULL) + count(*) FILTER (WHERE employee_id IS NULL) + count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE reorder_level IS NULL) + count(*) FILTER (WHERE inventory_count IS NULL) FROM inventory_counts
  UNION ALL SELECT 'inventories', 'primary_key', (SELECT count(*) FROM (SELECT record_id FROM inventory_counts GROUP BY 1 HAVING count(*) > 1 OR record_id IS NULL))
  UNION ALL SELECT 'inventories', 'nonnegative', count(*) FILTER (WHERE inventory_count < 0) FROM inventory_counts
  UNION ALL SELECT 'inventories', 'foreign_key', count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM src_products)) + count(*) FILTER (WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM src_employees)) FROM inventory_counts
)
SELECT table_name, rule_name, CAST(v AS BIGINT) AS violations, v = 0 AS ok FROM counts
