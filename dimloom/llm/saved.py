"""Intermediate tables, written where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimloom.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before, and values that depend on partitioning stay fixed.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
