-- Reference result of the stockout_periods job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH accepted AS (
  SELECT DISTINCT r.record_id, r.product_id, CASE WHEN regexp_full_match(r.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(r.inventory_date, '%Y%m%d') AS DATE) END AS day, r.inventory_count AS units
  FROM inventory_counts r
  WHERE r.inventory_count >= 0 AND CASE WHEN regexp_full_match(r.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(r.inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
    AND r.product_id IN (SELECT product_id FROM src_products) AND r.employee_id IN (SELECT employee_id FROM src_employees)
), daily AS (
  SELECT product_id, day, arg_max(units, record_id) AS units FROM accepted GROUP BY ALL
), before AS (
  SELECT *, lag(units) OVER (PARTITION BY product_id ORDER BY day) AS previous FROM daily
)
SELECT b.product_id, b.day AS out_from,
       (SELECT min(d.day) FROM daily d WHERE d.product_id = b.product_id AND d.day > b.day AND d.units > 0) AS back_on
FROM before b WHERE b.units = 0 AND (b.previous IS NULL OR b.previous > 0)
