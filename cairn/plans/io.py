"""Writing job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.session import new_work_dir


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, name)


def write_table(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Reading back cuts the lineage: later actions scan the written files instead
    of recomputing the job.
    """
    path = output_dir(spark, name, out_dir)
    if partitions:
        df = df.repartition(partitions)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
