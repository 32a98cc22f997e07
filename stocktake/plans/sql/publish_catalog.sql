-- Reference result of the publish_catalog job, in DuckDB SQL, over the source
-- tables registered as views under their own names. Used by the tests.
SELECT * FROM (VALUES
  ('vCategories', 'view'), ('vProducts', 'view'), ('vEmployees', 'view'), ('vInventories', 'view'),
  ('vProductInventories', 'view'), ('vCategoryByInventories', 'view'),
  ('vProductInventoriesWithPreviousMonthCounts', 'view'),
  ('vProductInventoriesWithPreviousMonthCountsWithKPIs', 'view'),
  ('toDollars', 'function'), ('parseDate', 'function'),
  ('fProductInventoriesWithPreviousMonthCountsWithKPIs', 'table function')) t(object_name, object_kind)
