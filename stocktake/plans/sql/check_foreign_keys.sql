-- Reference result of the check_foreign_keys job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT * FROM (
  SELECT 'product_category' AS relation, p.product_id AS row_key, p.category_id AS missing_key FROM src_products p WHERE p.category_id IS NOT NULL AND p.category_id NOT IN (SELECT category_id FROM src_categories)
  UNION ALL SELECT 'count_product', c.record_id, c.product_id FROM inventory_counts c WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM src_products)
  UNION ALL SELECT 'count_employee', c.record_id, c.employee_id FROM inventory_counts c WHERE c.employee_id IS NOT NULL AND c.employee_id NOT IN (SELECT employee_id FROM src_employees))
