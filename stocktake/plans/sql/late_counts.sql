-- Reference result of the late_counts job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH recs AS (
  SELECT DISTINCT * FROM inventory_counts
), dated AS (
  SELECT record_id, batch_id, employee_id, product_id, inventory_count, reorder_level, received_at,
         CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END AS inventory_date
  FROM recs WHERE CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
)
SELECT CAST(date_trunc('month', inventory_date) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE received_at >= CAST(CAST(date_trunc('month', inventory_date) + INTERVAL 1 MONTH AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC') AS BIGINT) AS late_records
FROM dated GROUP BY 1
