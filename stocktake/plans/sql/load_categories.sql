-- Reference result of the load_categories job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT row_number() OVER (ORDER BY category_id) AS category_id, category_name FROM src_categories
