-- Reference result of the check_manager_reference job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT employee_id, reports_to FROM src_employees WHERE reports_to IS NOT NULL AND reports_to NOT IN (SELECT employee_id FROM src_employees)
