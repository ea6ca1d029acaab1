"""Operators over small typed records and mixed-type record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.records import from_avro_json, to_avro_json

LEFT_TYPE = "records.Left"
RIGHT_TYPE = "records.Right"


def widen_union(mixed: DataFrame, type_col: str = "record_type") -> DataFrame:
    """One wide (left, right) record per Left or Right record; -1 marks the absent side.

    Only the exact full names ``records.Left`` and ``records.Right`` are kept;
    other names (other case, no namespace, unknown types) are dropped.
    """
    t = F.col(type_col)
    kept = mixed.where(t.isin(LEFT_TYPE, RIGHT_TYPE))
    left_value = F.when(t == LEFT_TYPE, F.col("left.left_value")).otherwise(F.lit(-1))
    right_value = F.when(t == RIGHT_TYPE, F.col("right.right_value")).otherwise(F.lit(-1))
    return kept.select(F.struct(left_value.cast("int").alias("left_value")).alias("left"),
                       F.struct(right_value.cast("int").alias("right_value")).alias("right"))


def mixed_type_counts(mixed: DataFrame, type_col: str = "record_type") -> DataFrame:
    """Rows per record type name, whether the union merge keeps it, and missing branches."""
    t = F.col(type_col)
    missing = (((t == LEFT_TYPE) & F.col("left").isNull())
               | ((t == RIGHT_TYPE) & F.col("right").isNull()))
    return mixed.groupBy(type_col).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(missing, 1)).alias("missing_branch"),
    ).select(type_col, "records", F.col(type_col).isin(LEFT_TYPE, RIGHT_TYPE).alias("kept"),
             "missing_branch")


def sum_by_record(records: DataFrame, value: str = "left_value", out: str = "total") -> DataFrame:
    """Group by the whole record and sum its field as an exact 64-bit integer.

    The key is the full record (``struct(*)``), so any record shape works; the
    sum is partial before the shuffle, so a hot value costs one row per task.
    """
    key_cols = records.columns
    return (records.groupBy(*key_cols)
            .agg(F.sum(F.col(value).cast("long")).alias(out)))


def records_to_json(df: DataFrame, schema: str) -> DataFrame:
    """Each row as repeatable Avro JSON text under an Avro record schema, repeats kept."""
    return df.select(to_avro_json(schema).alias("json"))


def records_from_json(df: DataFrame, schema: str, col: str = "json") -> DataFrame:
    """Decode Avro JSON text back into rows of ``schema``."""
    return df.select(from_avro_json(F.col(col), schema).alias("_r")).select("_r.*")


def duplicate_records(df: DataFrame) -> DataFrame:
    """Groups of rows equal on every field (null equal to null) with two or more members.

    Grouping treats nulls as equal keys, matching null-safe record equality.
    """
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))
