-- Reference result of the price_history job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH days AS (SELECT product_id, changed_on, arg_min(struct_pack(price := old_price), change_id) AS old FROM src_price_changes GROUP BY ALL),
starts AS (SELECT product_id, CAST(NULL AS DATE) AS valid_from FROM src_products
           UNION ALL SELECT product_id, changed_on FROM days WHERE product_id IN (SELECT product_id FROM src_products)),
periods AS (SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM starts)
SELECT r.product_id, r.valid_from, r.valid_to, CASE WHEN r.valid_to IS NULL THEN p.unit_price ELSE d.old.price END AS unit_price
FROM periods r JOIN src_products p USING (product_id) LEFT JOIN days d ON d.product_id = r.product_id AND d.changed_on = r.valid_to
