-- Reference result of the append_by_name job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT record_id, inventory_date, employee_id, product_id, reorder_level, inventory_count FROM inventory_counts
