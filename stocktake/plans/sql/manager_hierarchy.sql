-- Reference result of the manager_hierarchy job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
WITH RECURSIVE walk(start, node, steps, path) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM src_employees
  UNION ALL
  SELECT w.start, e.reports_to, w.steps + 1, list_append(w.path, e.reports_to)
  FROM walk w JOIN src_employees e ON e.employee_id = w.node
  WHERE e.reports_to IS NOT NULL AND e.reports_to <> e.employee_id
    AND e.reports_to IN (SELECT employee_id FROM src_employees)
    AND NOT list_contains(w.path, e.reports_to)
),
ends AS (
  SELECT start, arg_max(node, steps) AS node, max(steps) AS steps FROM walk GROUP BY start
)
SELECT x.start AS employee_id,
  CASE WHEN e.reports_to IS NULL OR e.reports_to = e.employee_id THEN 'ok'
       WHEN e.reports_to NOT IN (SELECT employee_id FROM src_employees) THEN 'orphan'
       ELSE 'cycle' END AS status,
  CASE WHEN e.reports_to IS NULL OR e.reports_to = e.employee_id THEN x.node END AS top_manager_id,
  CAST(CASE WHEN e.reports_to IS NULL OR e.reports_to = e.employee_id THEN x.steps END AS INTEGER) AS depth
FROM ends x JOIN src_employees e ON e.employee_id = x.node
