-- Reference result of the stock_reconciliation job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH dated AS (
  SELECT r.product_id, r.record_id, r.inventory_count, CASE WHEN regexp_full_match(r.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(r.inventory_date, '%Y%m%d') AS DATE) END AS day FROM inventory_counts r
), latest AS (
  SELECT DISTINCT product_id, day, inventory_count FROM dated WHERE day IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY product_id ORDER BY day DESC, record_id DESC) = 1
)
SELECT p.product_id, p.product_name, p.units_in_stock AS book_units, l.day AS counted_on, l.inventory_count AS counted_units,
       CAST(l.inventory_count AS BIGINT) - p.units_in_stock AS difference,
       CAST((CAST(l.inventory_count AS BIGINT) - p.units_in_stock)::DECIMAL(11,0) * p.unit_price AS DECIMAL(38,4)) AS difference_value
FROM src_products p LEFT JOIN latest l ON p.product_id = l.product_id
