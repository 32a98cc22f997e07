-- Reference result of the load_products job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT row_number() OVER (ORDER BY product_id) AS product_id, product_name, category_id, unit_price FROM src_products
