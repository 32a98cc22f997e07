-- Reference result of the full_reload job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH cat AS (
  SELECT row_number() OVER (ORDER BY category_id) AS new_id, category_id AS src_id, category_name FROM src_categories),
prod AS (
  SELECT row_number() OVER (ORDER BY product_id) AS new_id, product_id AS src_id, product_name, category_id, unit_price FROM src_products),
emp AS (
  SELECT row_number() OVER (ORDER BY employee_id) AS new_id, employee_id AS src_id, first_name, last_name,
         coalesce(reports_to, employee_id) AS manager_id FROM src_employees),
cat_rules AS (
  SELECT (count(*) FILTER (WHERE category_name IS NULL) > 0)::INT
       + (count(*) FILTER (WHERE length(category_name) > 100) > 0)::INT
       + ((SELECT count(*) FROM (SELECT 1 FROM cat WHERE category_name IS NOT NULL GROUP BY lower(rtrim(category_name, ' ')) HAVING count(*) > 1)) > 0)::INT
       + (count(*) FILTER (WHERE new_id IS DISTINCT FROM src_id) > 0)::INT AS broken,
         count(*) AS n FROM cat),
prod_rules AS (
  SELECT (count(*) FILTER (WHERE product_name IS NULL OR unit_price IS NULL) > 0)::INT
       + (count(*) FILTER (WHERE length(product_name) > 100) > 0)::INT
       + ((SELECT count(*) FROM (SELECT 1 FROM prod WHERE product_name IS NOT NULL GROUP BY lower(rtrim(product_name, ' ')) HAVING count(*) > 1)) > 0)::INT
       + (count(*) FILTER (WHERE unit_price < 0) > 0)::INT
       + (count(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT new_id FROM cat)) > 0)::INT
       + (count(*) FILTER (WHERE new_id IS DISTINCT FROM src_id) > 0)::INT AS broken,
         count(*) AS n FROM prod),
emp_rules AS (
  SELECT (count(*) FILTER (WHERE first_name IS NULL OR last_name IS NULL) > 0)::INT
       + (count(*) FILTER (WHERE length(first_name) > 100 OR length(last_name) > 100) > 0)::INT
       + (count(*) FILTER (WHERE manager_id NOT IN (SELECT new_id FROM emp)) > 0)::INT
       + (count(*) FILTER (WHERE new_id IS DISTINCT FROM src_id) > 0)::INT AS broken,
         count(*) AS n FROM emp),
recs AS (SELECT DISTINCT * FROM inventory_counts),
accepted AS (
  SELECT count(*) AS n FROM recs r
  WHERE CASE WHEN regexp_full_match(r.inventory_date, '[0-9]{8}') THEN CAST(try_strptime(r.inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL
    AND r.employee_id IN (SELECT new_id FROM emp)
    AND r.product_id IN (SELECT new_id FROM prod)
    AND r.inventory_count >= 0)
SELECT 'categories' AS table_name, CAST(n AS BIGINT) AS source_rows, CAST(CASE WHEN broken = 0 THEN n ELSE 0 END AS BIGINT) AS loaded_rows, CAST(broken AS BIGINT) AS broken_rules FROM cat_rules
UNION ALL SELECT 'products', n, CASE WHEN broken = 0 THEN n ELSE 0 END, broken FROM prod_rules
UNION ALL SELECT 'employees', n, CASE WHEN broken = 0 THEN n ELSE 0 END, broken FROM emp_rules
UNION ALL SELECT 'inventories', (SELECT count(*) FROM inventory_counts), (SELECT n FROM accepted), 0
