"""Publishing tables, reports and functions to SQL users.

Views are session views over DataFrames whose heavy steps have already
run (ordered scans are checkpointed), so querying a view is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktake.functions.sql import register_sql_functions

KPI_VIEW = "vProductInventoriesWithPreviousMonthCountsWithKPIs"
KPI_TABLE_FUNCTION = "fProductInventoriesWithPreviousMonthCountsWithKPIs"


def register_kpi_table_function(spark: SparkSession, view: str = KPI_VIEW,
                                name: str = KPI_TABLE_FUNCTION) -> str:
    """SQL table function returning the indicator rows for one value."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(kpi INT)
        RETURNS TABLE (product_name STRING, month_label STRING,
                       inventory_count INT, previous_month_count INT,
                       count_kpi INT)
        RETURN SELECT product_name, month_label, inventory_count,
                      previous_month_count, count_kpi
               FROM {view} WHERE count_kpi = kpi""")
    return name


def publish(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """Register views, the scalar SQL functions and the table function.

    Returns (object_name, object_kind) for everything published.
    """
    published = []
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        published.append((name, "view"))
    for fn in register_sql_functions(spark):
        published.append((fn, "function"))
    if KPI_VIEW in views:
        published.append((register_kpi_table_function(spark), "table function"))
    return spark.createDataFrame(published, "object_name string, object_kind string")
