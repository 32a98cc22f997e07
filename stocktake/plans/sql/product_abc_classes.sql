-- Reference result of the product_abc_classes job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH accepted AS (
  SELECT DISTINCT r.record_id, r.product_id, CASE WHEN regexp_full_match(r.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(r.inventory_date, '%Y%m%d') AS DATE) END AS day, r.inventory_count AS units
  FROM inventory_counts r
  WHERE r.inventory_count >= 0 AND CASE WHEN regexp_full_match(r.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(r.inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
    AND r.product_id IN (SELECT product_id FROM src_products) AND r.employee_id IN (SELECT employee_id FROM src_employees)
), steps AS (
  SELECT product_id, lag(units) OVER (PARTITION BY product_id ORDER BY day, record_id) - units::BIGINT AS used FROM accepted
), used AS (
  SELECT product_id, CAST(coalesce(sum(used) FILTER (used > 0), 0) AS BIGINT) AS units_used FROM steps GROUP BY product_id
), valued AS (
  SELECT u.product_id, u.units_used, CAST(u.units_used::DECIMAL(19,0) * p.unit_price AS DECIMAL(38,4)) AS usage_value
  FROM used u JOIN src_products p ON u.product_id = p.product_id WHERE p.unit_price >= 0
), ranked AS (
  SELECT *, coalesce(sum(usage_value) OVER (ORDER BY usage_value DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier,
         sum(usage_value) OVER () AS total FROM valued
)
SELECT product_id, units_used, usage_value,
       CASE WHEN earlier * 5 < total * 4 THEN 'A' WHEN earlier * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
