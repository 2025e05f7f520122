"""Read the engine's tables from a folder holding one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``name`` with its declared schema; filters and projections applied
    later reach the Parquet scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
