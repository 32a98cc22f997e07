-- Reference result of the fill_default_date job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT 'A' AS source, record_id, current_date AS inventory_date FROM inventory_counts
UNION ALL SELECT 'B', record_id, CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END FROM inventory_counts
