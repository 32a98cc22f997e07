"""Table rules as distributed checks.

Each check returns the offending rows or keys as a DataFrame, never a
collected list, so a check over billions of rows stays on the executors.
Only rule-level counts are ever brought back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.names import name_key


def null_counts(df: DataFrame, table: str, columns: Sequence[str],
                missing: dict[str, Column] | None = None) -> DataFrame:
    """(table_name, column_name, null_rows), one row per column, zeros kept.

    ``missing`` can replace the plain NULL test of a column, e.g. to count
    text that is no valid date as missing. All columns are counted in one
    aggregate over one scan.
    """
    missing = missing or {}
    aggs = [F.count_if(missing.get(c, F.col(c).isNull())).alias(c)
            for c in columns]
    entries = [F.struct(F.lit(table).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("bigint").alias("null_rows"))
               for c in columns]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_value, n) for keys held by more than one row.

    All NULL keys form one row with their number of rows. The count is a
    partial-then-final aggregate, so a repeated key never gathers its rows.
    """
    counted = df.groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("n"))
    return (counted.filter((F.col("n") > 1) | F.col("key_value").isNull())
            .select(F.lit(table).alias("table_name"),
                    F.col("key_value").cast("bigint"), "n"))


def repeated_names(df: DataFrame, table: str, column: str) -> DataFrame:
    """(table_name, name, n) for name groups of more than one row.

    Names are equal when they match ignoring case and trailing spaces;
    ``name`` is the binary-smallest spelling in the group. NULLs are skipped.
    """
    groups = (df.filter(F.col(column).isNotNull())
              .groupBy(name_key(column).alias("_key"))
              .agg(F.min(column).alias("name"), F.count(F.lit(1)).alias("n")))
    return groups.filter(F.col("n") > 1).select(
        F.lit(table).alias("table_name"), "name", "n")


def missing_parents(child: DataFrame, child_key: str, parent: DataFrame,
                    parent_key: str, relation: str, row_key: str) -> DataFrame:
    """(relation, row_key, missing_key) for child rows with no parent.

    A NULL child key passes. Implemented as a left anti join, which never
    multiplies rows whatever the parent holds.
    """
    parents = parent.select(F.col(parent_key).alias(child_key))
    orphans = child.filter(F.col(child_key).isNotNull()).join(
        parents, child_key, "left_anti")
    return orphans.select(F.lit(relation).alias("relation"),
                          F.col(row_key).cast("bigint").alias("row_key"),
                          F.col(child_key).cast("bigint").alias("missing_key"))


def failing(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is false; unknown (NULL) passes."""
    return df.filter(~condition)


def too_long(df: DataFrame, table: str, column: str, row_key: str,
             max_length: int) -> DataFrame:
    """(table_name, column_name, row_key, name_length) over the limit.

    Length counts Unicode code points, spaces included; NULLs pass.
    """
    length = F.char_length(F.col(column))
    return df.filter(length > max_length).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(row_key).cast("bigint").alias("row_key"),
        length.cast("int").alias("name_length"))
