-- Reference result of the inventory_gaps job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH recs AS (
  SELECT DISTINCT * FROM inventory_counts
), dated AS (
  SELECT record_id, batch_id, employee_id, product_id, inventory_count, reorder_level, received_at,
         CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END AS inventory_date
  FROM recs WHERE CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
), months AS (
  SELECT DISTINCT d.product_id, CAST(date_trunc('month', d.inventory_date) AS DATE) AS month
  FROM dated d JOIN src_products p ON d.product_id = p.product_id),
spans AS (SELECT product_id, min(month) AS first, max(month) AS last FROM months GROUP BY product_id),
grid AS (SELECT product_id, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans)
SELECT g.product_id, g.month AS missing_month FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM months m WHERE m.product_id = g.product_id AND m.month = g.month)
