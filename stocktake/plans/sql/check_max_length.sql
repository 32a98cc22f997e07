-- Reference result of the check_max_length job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT * FROM (
  SELECT 'src_categories' AS table_name, 'category_name' AS column_name, category_id AS row_key, CAST(length(category_name) AS INTEGER) AS name_length FROM src_categories WHERE length(category_name) > 100
  UNION ALL SELECT 'src_products', 'product_name', product_id, length(product_name) FROM src_products WHERE length(product_name) > 100
  UNION ALL SELECT 'src_employees', 'first_name', employee_id, length(first_name) FROM src_employees WHERE length(first_name) > 100
  UNION ALL SELECT 'src_employees', 'last_name', employee_id, length(last_name) FROM src_employees WHERE length(last_name) > 100)
