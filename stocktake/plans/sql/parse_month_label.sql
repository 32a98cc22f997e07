-- Reference result of the parse_month_label job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH dates AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END AS d FROM inventory_counts WHERE CASE WHEN regexp_full_match(inventory_date, '[0-9]{8}') THEN CAST(try_strptime(inventory_date, '%Y%m%d') AS DATE) END IS NOT NULL),
labels AS (
  SELECT monthname(d) || ', ' || CAST(year(d) AS VARCHAR) AS month_label FROM dates
  UNION SELECT lower(monthname(d) || ', ' || CAST(year(d) AS VARCHAR)) FROM dates)
SELECT month_label, strptime(month_label, '%B, %Y') AS month_start FROM labels
