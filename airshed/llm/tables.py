"""Corpus tables, shared checkpoints and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from airshed.session import checkpoint_root
from airshed.sources.tables import table_path

BROADCAST_ROWS = 2_000_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def settle(df: DataFrame) -> DataFrame:
    """Compute once and keep the rows in the shared checkpoint folder, where a lost executor costs nothing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(keys: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow, settled side for broadcast if it has few rows; a larger one is joined by shuffle."""
    return F.broadcast(keys) if keys.limit(most_rows + 1).count() <= most_rows else keys


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores behind it the first that is no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
