-- Reference result of the peak_stockouts job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH periods AS (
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
), known AS (
  SELECT s.category_id, p.out_from, p.back_on FROM periods p JOIN src_products s USING (product_id) WHERE s.category_id IN (SELECT category_id FROM src_categories)
), days AS (
  SELECT category_id, CAST(unnest(generate_series(min(out_from), (SELECT max(greatest(out_from, coalesce(back_on, out_from))) FROM known), INTERVAL 1 DAY)) AS DATE) AS day FROM known GROUP BY category_id
), levels AS (
  SELECT d.category_id, d.day, (SELECT count(*) FROM known k WHERE k.category_id = d.category_id AND k.out_from <= d.day AND (k.back_on IS NULL OR k.back_on > d.day)) AS n FROM days d
), peaks AS (SELECT category_id, max(n) AS peak, arg_min(day, struct_pack(n := -n, day := day)) AS first_day FROM levels GROUP BY category_id)
SELECT p.category_id, CAST(p.peak AS BIGINT) AS peak_products, p.first_day AS peak_from,
       (SELECT CAST(min(l.day) - 1 AS DATE) FROM levels l WHERE l.category_id = p.category_id AND l.day > p.first_day AND l.n <> p.peak) AS peak_until
FROM peaks p
