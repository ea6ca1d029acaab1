"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame (columns pruned lazily)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
