-- Reference result of the dedupe_count_records job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT DISTINCT * FROM inventory_counts
