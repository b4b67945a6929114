"""Scans of the Parquet tables under one root folder, with declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airshed.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema.

    Declaring the schema skips inference and keeps column pruning and filter
    pushdown at the Parquet reader.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


def read_optional(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, bool]:
    """Scan a table that may be missing.

    Only a missing path counts as "no data"; any other read error propagates.
    Returns the DataFrame (typed and empty when missing) and whether it exists.
    """
    try:
        df = read_table(spark, root, name)
        df.schema  # resolves the relation, which fails for a missing path
        return df, True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err):
            return empty_table(spark, name), False
        raise
