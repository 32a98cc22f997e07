-- Reference result of the inventory_by_kpi_per_product job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT * FROM (WITH facts AS (
  SELECT c.record_id, c.product_id, p.product_name, p.category_id,
         CASE WHEN regexp_full_match(c.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(c.inventory_date, '%Y%m%d') AS DATE) END AS inventory_date,
         c.inventory_count, c.employee_id, c.reorder_level
  FROM inventory_counts c JOIN src_products p ON c.product_id = p.product_id
  WHERE CASE WHEN regexp_full_match(c.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(c.inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
), lagged AS (
  SELECT *, coalesce(lag(inventory_count) OVER (PARTITION BY product_id ORDER BY inventory_date, record_id), 0) AS previous_month_count
  FROM facts
) SELECT product_name, monthname(inventory_date) || ', ' || CAST(year(inventory_date) AS VARCHAR) AS month_label, inventory_count, CAST(previous_month_count AS INTEGER) AS previous_month_count, CAST(CASE WHEN inventory_count > previous_month_count THEN 1 WHEN inventory_count = previous_month_count THEN 0 WHEN inventory_count < previous_month_count THEN -1 END AS INTEGER) AS count_kpi FROM lagged) WHERE count_kpi IN (1, 0, -1)
