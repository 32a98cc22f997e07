-- Reference result of the category_product_prices job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT c.category_name, p.product_name, '$' || CAST(round(p.unit_price, 2) AS VARCHAR) AS us_dollars FROM src_products p JOIN src_categories c ON p.category_id = c.category_id
