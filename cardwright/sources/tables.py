"""Read the catalog's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwright.spec import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least the cluster's default parallelism.

    A table stored as a few large row groups scans as a few tasks, which would leave JSON parsing and
    regex matching to a few cores. Large inputs already scan as many tasks and pass through unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder; known tables are read with their declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return spread(reader.parquet(table_path(tables_dir, name)))
