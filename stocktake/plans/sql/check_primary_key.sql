-- Reference result of the check_primary_key job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT * FROM (
  SELECT 'src_categories' AS table_name, category_id AS key_value, count(*) AS n FROM src_categories GROUP BY 2 HAVING count(*) > 1 OR category_id IS NULL
  UNION ALL SELECT 'src_products', product_id, count(*) FROM src_products GROUP BY 2 HAVING count(*) > 1 OR product_id IS NULL
  UNION ALL SELECT 'src_employees', employee_id, count(*) FROM src_employees GROUP BY 2 HAVING count(*) > 1 OR employee_id IS NULL
  UNION ALL SELECT 'inventory_counts', record_id, count(*) FROM inventory_counts GROUP BY 2 HAVING count(*) > 1 OR record_id IS NULL)
