-- Reference result of the latest_inventory job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH recs AS (
  SELECT DISTINCT * FROM inventory_counts
), dated AS (
  SELECT record_id, batch_id, employee_id, product_id, inventory_count, reorder_level, received_at,
         CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END AS inventory_date
  FROM recs WHERE CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
), ranked AS (
  SELECT d.*, row_number() OVER (PARTITION BY product_id ORDER BY inventory_date DESC, record_id DESC) AS rn FROM dated d)
SELECT r.product_id, p.product_name, r.inventory_date, r.inventory_count, r.reorder_level
FROM ranked r JOIN src_products p ON r.product_id = p.product_id WHERE rn = 1
