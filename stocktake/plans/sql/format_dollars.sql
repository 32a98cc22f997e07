-- Reference result of the format_dollars job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT product_id, '$' || CAST(round(unit_price, 2) AS VARCHAR) AS us_dollars FROM src_products
