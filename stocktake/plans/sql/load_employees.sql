-- Reference result of the load_employees job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT row_number() OVER (ORDER BY employee_id) AS employee_id, first_name, last_name, coalesce(reports_to, employee_id) AS manager_id FROM src_employees
