-- Reference result of the category_inventory_detail job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH facts AS (
  SELECT c.record_id, c.product_id, p.product_name, p.category_id,
         CASE WHEN regexp_full_match(c.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(c.inventory_date, '%Y%m%d') AS DATE) END AS inventory_date,
         c.inventory_count, c.employee_id, c.reorder_level
  FROM inventory_counts c JOIN src_products p ON c.product_id = p.product_id
  WHERE CASE WHEN regexp_full_match(c.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(c.inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
) SELECT c.category_name, f.inventory_date, monthname(f.inventory_date) || ', ' || CAST(year(f.inventory_date) AS VARCHAR) AS month_label, f.inventory_count, f.product_id FROM facts f JOIN src_categories c ON f.category_id = c.category_id
