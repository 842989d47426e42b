"""The target dimension of a merge."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dimloom.schema import DIMENSION_SCHEMA


def empty_dimension(spark: SparkSession) -> DataFrame:
    """An empty dimension with the full schema, for a first load."""
    return spark.createDataFrame([], DIMENSION_SCHEMA)


def _condition(e: AnalysisException) -> str | None:
    get = getattr(e, "getCondition", None) or getattr(e, "getErrorClass")
    return get()


def read_dimension_or_empty(spark: SparkSession, path: str | None) -> DataFrame:
    """The dimension stored at ``path`` with the declared schema, or an empty
    one when nothing exists there (a first load).

    Only a missing path means a first load.  A path that exists but cannot be
    read fails the job when it is read, never turning into an empty target.
    """
    if path is None:
        return empty_dimension(spark)
    try:
        return spark.read.schema(DIMENSION_SCHEMA).parquet(path)
    except AnalysisException as e:
        if _condition(e) == "PATH_NOT_FOUND":
            return empty_dimension(spark)
        raise
