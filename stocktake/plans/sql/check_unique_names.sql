-- Reference result of the check_unique_names job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT * FROM (
  SELECT 'src_categories' AS table_name, min(category_name) AS name, count(*) AS n FROM src_categories WHERE category_name IS NOT NULL GROUP BY lower(rtrim(category_name, ' ')) HAVING count(*) > 1
  UNION ALL SELECT 'src_products', min(product_name), count(*) FROM src_products WHERE product_name IS NOT NULL GROUP BY lower(rtrim(product_name, ' ')) HAVING count(*) > 1)
