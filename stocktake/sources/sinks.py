"""Writing loaded tables as Parquet folders.

Targets are plain Parquet folders so that any Spark deployment can read them.
Appends always match columns by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give rows the target's column names, order and types, by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def append_by_name(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows to a target table, matching columns by name.

    The feed and the table list their integer columns in different orders;
    a positional insert would swap counts and reorder levels silently.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack target columns: {missing}")
    conform(df, schema).write.mode("append").parquet(path)


def create_empty(spark: SparkSession, path: str, schema: T.StructType) -> None:
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
