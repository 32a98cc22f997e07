-- Reference result of the stock_ledger job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH accepted AS (
  SELECT DISTINCT r.record_id, r.product_id, CASE WHEN regexp_full_match(r.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(r.inventory_date, '%Y%m%d') AS DATE) END AS day, r.inventory_count AS units
  FROM inventory_counts r
  WHERE r.inventory_count >= 0 AND CASE WHEN regexp_full_match(r.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(r.inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
    AND r.product_id IN (SELECT product_id FROM src_products) AND r.employee_id IN (SELECT employee_id FROM src_employees)
), pairs AS (SELECT DISTINCT product_id, day FROM accepted), next_change AS (
  SELECT p.product_id, p.day, arg_min(struct_pack(price := c.old_price), struct_pack(d := c.changed_on, i := c.change_id)) AS old
  FROM pairs p JOIN src_price_changes c ON c.product_id = p.product_id AND c.changed_on > p.day GROUP BY ALL
), priced AS (
  SELECT a.*, CASE WHEN n.old IS NULL THEN s.unit_price ELSE n.old.price END AS price,
         lag(units) OVER (PARTITION BY a.product_id ORDER BY a.day, a.record_id) AS before
  FROM accepted a JOIN src_products s USING (product_id) LEFT JOIN next_change n ON n.product_id = a.product_id AND n.day = a.day
)
SELECT record_id, product_id, day AS inventory_date, units AS inventory_count, CAST(units AS BIGINT) - coalesce(before, 0) AS units_change,
       price AS unit_price, CAST(CAST(units AS DECIMAL(10,0)) * price AS DECIMAL(38,4)) AS stock_value FROM priced
