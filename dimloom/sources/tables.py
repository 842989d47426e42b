"""Read the input tables of a load from a folder of Parquet files.

Each table is read with its declared schema, never inferred, so types stay
stable from run to run and timestamps are read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimloom.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
