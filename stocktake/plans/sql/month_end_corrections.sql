-- Reference result of the month_end_corrections job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH records AS (
  SELECT DISTINCT record_id, product_id, CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END AS day, inventory_count AS units, received_at
  FROM inventory_counts WHERE product_id IN (SELECT product_id FROM src_products) AND CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
), months AS (
  SELECT product_id, CAST(unnest(generate_series(date_trunc('month', min(day)), (SELECT date_trunc('month', max(day)) FROM records), INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM records GROUP BY product_id
), ends AS (
  SELECT m.product_id, m.month_start,
         arg_max(struct_pack(units := r.units), struct_pack(d := r.day, i := r.record_id)) AS latest,
         arg_max(struct_pack(units := r.units), struct_pack(d := r.day, i := r.record_id)) FILTER (WHERE r.received_at < CAST(m.month_start + INTERVAL 1 MONTH AS TIMESTAMPTZ)) AS published
  FROM months m JOIN records r ON r.product_id = m.product_id AND r.day < m.month_start + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT product_id, month_start, published.units AS published_count, latest.units AS current_count FROM ends WHERE published.units IS DISTINCT FROM latest.units
