-- Reference result of the assign_identity job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT row_number() OVER (ORDER BY received_at, record_id) AS row_key, record_id FROM inventory_counts
