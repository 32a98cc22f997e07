-- Reference result of the snapshot_category_inventory job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH snap AS (
  SELECT DISTINCT * FROM (
    SELECT DATE '2017-01-01' AS inventory_date, CAST(5 AS BIGINT) AS employee_id, product_id, reorder_level, units_in_stock AS inventory_count FROM src_products
    UNION ALL SELECT DATE '2017-02-01', 7, product_id, reorder_level, units_in_stock + 10 FROM src_products
    UNION ALL SELECT DATE '2017-03-01', 9, product_id, reorder_level, abs(units_in_stock - 10) FROM src_products)
), groups AS (
  SELECT category_id, category_name,
         min(category_name) OVER (PARTITION BY lower(rtrim(category_name, ' '))) AS group_name
  FROM src_categories
)
SELECT g.group_name AS category_name, monthname(s.inventory_date) || ', ' || CAST(year(s.inventory_date) AS VARCHAR) AS month_label, CAST(sum(s.inventory_count) AS BIGINT) AS category_count
FROM snap s JOIN src_products p ON s.product_id = p.product_id JOIN groups g ON p.category_id = g.category_id
GROUP BY g.group_name, s.inventory_date
