-- Reference result of the employee_count_activity job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH recs AS (
  SELECT DISTINCT * FROM inventory_counts
), dated AS (
  SELECT record_id, batch_id, employee_id, product_id, inventory_count, reorder_level, received_at,
         CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END AS inventory_date
  FROM recs WHERE CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
)
SELECT d.employee_id, CAST(date_trunc('month', d.inventory_date) AS DATE) AS month_start,
       CAST(count(DISTINCT d.record_id) AS BIGINT) AS records, CAST(count(DISTINCT d.product_id) AS BIGINT) AS products
FROM dated d WHERE d.employee_id IN (SELECT employee_id FROM src_employees)
GROUP BY 1, 2
