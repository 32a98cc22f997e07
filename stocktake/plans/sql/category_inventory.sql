-- Reference result of the category_inventory job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH facts AS (
  SELECT c.record_id, c.product_id, p.product_name, p.category_id,
         CASE WHEN regexp_full_match(c.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(c.inventory_date, '%Y%m%d') AS DATE) END AS inventory_date,
         c.inventory_count, c.employee_id, c.reorder_level
  FROM inventory_counts c JOIN src_products p ON c.product_id = p.product_id
  WHERE CASE WHEN regexp_full_match(c.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(c.inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
), groups AS (
  SELECT category_id, category_name,
         min(category_name) OVER (PARTITION BY lower(rtrim(category_name, ' '))) AS group_name
  FROM src_categories
)
SELECT g.group_name AS category_name, monthname(f.inventory_date) || ', ' || CAST(year(f.inventory_date) AS VARCHAR) AS month_label, CAST(sum(f.inventory_count) AS BIGINT) AS category_count
FROM facts f JOIN groups g ON f.category_id = g.category_id
GROUP BY g.group_name, f.inventory_date
