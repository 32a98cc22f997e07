-- Reference result of the ingest_inventory_counts job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH recs AS (SELECT DISTINCT * FROM inventory_counts),
flagged AS (
  SELECT r.*, CASE WHEN regexp_full_match(r.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(r.inventory_date, '%Y%m%d') AS DATE) END AS valid_date,
    list_filter([
      CASE WHEN CASE WHEN regexp_full_match(r.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(r.inventory_date, '%Y%m%d') AS DATE) END IS NULL THEN 'bad_date' END,
      CASE WHEN r.inventory_count < 0 THEN 'negative_count' END,
      CASE WHEN r.inventory_count IS NULL THEN 'null_count' END,
      CASE WHEN r.employee_id IS NULL THEN 'null_employee' END,
      CASE WHEN r.employee_id IS NOT NULL AND e.employee_id IS NULL THEN 'unknown_employee' END,
      CASE WHEN p.product_id IS NULL THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM recs r
  LEFT JOIN src_products p ON r.product_id = p.product_id
  LEFT JOIN src_employees e ON r.employee_id = e.employee_id
)
SELECT row_number() OVER (ORDER BY valid_date, employee_id, product_id, record_id) AS inventory_id, record_id, valid_date AS inventory_date, employee_id, product_id, reorder_level, inventory_count
FROM flagged WHERE len(failed_rules) = 0
