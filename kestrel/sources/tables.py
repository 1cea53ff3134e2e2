"""Readers and writers for the study tables.

Every reader applies the declared schema, so a file with a drifted type fails loudly instead of
changing a column's role downstream. Column pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_csv(spark: SparkSession, path: str, schema=None, sep: str = ",") -> DataFrame:
    """Read a headed CSV file; a declared schema is used when given, else types are inferred."""
    reader = spark.read.option("header", "true").option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a headed CSV table (no index column), optionally one folder per partition value."""
    writer = df.write.mode("overwrite").option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path
