"""SQL forms of the column functions, for SQL callers.

These are SQL functions, not Python UDFs: Catalyst inlines their bodies, so a
query that calls them runs exactly like one that uses the column functions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from stocktake.functions.dates import MONTH_LABEL_FORMAT

SCALAR_FUNCTIONS = {
    "toDollars": (
        "CREATE OR REPLACE TEMPORARY FUNCTION toDollars(price DECIMAL(19,4)) "
        "RETURNS STRING "
        "RETURN concat('$', cast(round(price, 2) AS STRING))"),
    "parseDate": (
        "CREATE OR REPLACE TEMPORARY FUNCTION parseDate(d DATE) "
        "RETURNS STRING "
        f"RETURN date_format(d, '{MONTH_LABEL_FORMAT}')"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register toDollars(price) and parseDate(date) in the session."""
    for statement in SCALAR_FUNCTIONS.values():
        spark.sql(statement)
    return list(SCALAR_FUNCTIONS)
