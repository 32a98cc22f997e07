-- Reference result of the compact_text_to_date job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT DISTINCT inventory_date AS date_text, CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END AS parsed_date FROM inventory_counts WHERE inventory_date IS NOT NULL
