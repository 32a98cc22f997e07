-- Reference result of the stock_value_changes job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH accepted AS (
  SELECT DISTINCT r.record_id, r.product_id, CASE WHEN regexp_full_match(r.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(r.inventory_date, '%Y%m%d') AS DATE) END AS day, r.inventory_count AS units
  FROM inventory_counts r
  WHERE r.inventory_count >= 0 AND CASE WHEN regexp_full_match(r.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(r.inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
    AND r.product_id IN (SELECT product_id FROM src_products) AND r.employee_id IN (SELECT employee_id FROM src_employees)
), known AS (
  SELECT a.*, s.category_id FROM accepted a JOIN src_products s USING (product_id) WHERE s.category_id IN (SELECT category_id FROM src_categories)
), months AS (
  SELECT category_id, product_id, CAST(unnest(generate_series(date_trunc('month', min(day)), (SELECT date_trunc('month', max(day)) FROM known), INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM known GROUP BY category_id, product_id
), ends AS (SELECT DISTINCT product_id, CAST(unnest([month_start - 1, CAST(month_start + INTERVAL 1 MONTH AS DATE) - 1]) AS DATE) AS day FROM months),
units AS (
  SELECT e.product_id, e.day, coalesce(arg_max(k.units, struct_pack(d := k.day, i := k.record_id)), 0) AS u
  FROM ends e LEFT JOIN known k ON k.product_id = e.product_id AND k.day <= e.day GROUP BY ALL
), next_change AS (
  SELECT e.product_id, e.day, arg_min(struct_pack(price := c.old_price), struct_pack(d := c.changed_on, i := c.change_id)) AS old
  FROM ends e JOIN src_price_changes c ON c.product_id = e.product_id AND c.changed_on > e.day GROUP BY ALL
), valued AS (
  SELECT u.product_id, u.day, CAST(u.u AS DECIMAL(10,0)) AS u, coalesce(CASE WHEN n.old IS NULL THEN s.unit_price ELSE n.old.price END, 0) AS p
  FROM units u JOIN src_products s USING (product_id) LEFT JOIN next_change n ON n.product_id = u.product_id AND n.day = u.day
)
SELECT m.category_id, m.month_start, CAST(sum(a.u * a.p) AS DECIMAL(38,4)) AS opening_value, CAST(sum((b.u - a.u) * a.p) AS DECIMAL(38,4)) AS units_effect,
       CAST(sum(b.u * (b.p - a.p)) AS DECIMAL(38,4)) AS price_effect, CAST(sum(b.u * b.p) AS DECIMAL(38,4)) AS closing_value
FROM months m JOIN valued a ON a.product_id = m.product_id AND a.day = m.month_start - 1
JOIN valued b ON b.product_id = m.product_id AND b.day = CAST(m.month_start + INTERVAL 1 MONTH AS DATE) - 1 GROUP BY ALL
