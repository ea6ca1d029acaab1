"""Bulk transfer jobs over ``transfer_requests`` and ``remote_files``.

``remote_files`` is both the servers' listing and, through its ``content``
column, the store the bytes are fetched from (null content: the file vanished
after listing). Destinations (``file:///...``) are written below ``dest_root``,
a fresh folder under the checkpoint dir unless given, or, with ``in_place``,
exactly where the requests say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import ranges as R
from cairn.operators import transfer as X
from cairn.plans.io import output_dir
from cairn.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "transfer_requests"), read_table(spark, tables_dir, "remote_files")


def file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    req, remote = _inputs(spark, tables_dir)
    return X.file_listing(req, remote)


def transfer_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    req, remote = _inputs(spark, tables_dir)
    return X.transfer_manifest(X.file_listing(req, remote), req)


def transfer_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.transfer_clashes(transfer_manifest(spark, tables_dir))


def transfer_listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed on the servers between ``earlier_listing`` and ``remote_files``."""
    return X.listing_changes(read_table(spark, tables_dir, "earlier_listing"), read_table(spark, tables_dir, "remote_files"))


def run_transfer(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 max_passes: int = 1, dest_root: str | None = None,
                 in_place: bool = False) -> tuple[DataFrame, DataFrame]:
    """Copy every manifest file; retry failed copies up to ``max_passes`` passes.

    A later pass retries only rows still failed (never clashes), skips
    destinations already holding the right bytes, and the loop stops when a
    pass copies nothing new. Each pass's results are written once as a table.
    With ``in_place`` files go to the requested destinations themselves, not below
    ``dest_root``. Returns (results with ``attempts``, manifest).
    """
    req, remote = _inputs(spark, tables_dir)
    out = output_dir(spark, "bulk_transfer", out_dir)
    dest_root = None if in_place else dest_root or f"{out}/dest"
    manifest = X.transfer_manifest(X.file_listing(req, remote), req)
    manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    manifest = spark.read.parquet(f"{out}/manifest")
    plan = X.copy_plan(manifest)
    store = remote.where(~F.col("is_dir")).select("server", "path", "content")

    X.bulk_copy(plan, store, dest_root, skip_existing=True).withColumn("attempts", F.lit(1)) \
        .write.mode("overwrite").parquet(f"{out}/pass-1")
    current = spark.read.parquet(f"{out}/pass-1")
    for n in range(2, max_passes + 1):
        failed = current.where(F.col("status") == "failed")
        if failed.isEmpty():
            break
        retry_plan = failed.select("server", "source_path", "dest_path", F.lit(False).alias("clash"))
        retried = X.bulk_copy(retry_plan, store, dest_root, skip_existing=True)
        merged = (current.join(retried.select("server", "source_path", "dest_path",
                                              F.col("status").alias("_st"), F.col("bytes").alias("_b"),
                                              F.col("error").alias("_e")),
                               ["server", "source_path", "dest_path"], "left")
                  .select("server", "source_path", "dest_path",
                          F.coalesce("_st", "status").alias("status"), F.coalesce("_b", "bytes").alias("bytes"),
                          F.when(F.col("_st").isNotNull(), F.col("_e")).otherwise(F.col("error")).alias("error"),
                          (F.col("attempts") + F.col("_st").isNotNull().cast("int")).alias("attempts")))
        merged.write.mode("overwrite").parquet(f"{out}/pass-{n}")
        new = spark.read.parquet(f"{out}/pass-{n}")
        newly = new.where(F.col("status") == "copied").count() - current.where(F.col("status") == "copied").count()
        current = new
        if newly == 0:
            break
    return current, manifest


def bulk_transfer(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  in_place: bool = False) -> DataFrame:
    results, _ = run_transfer(spark, tables_dir, out_dir, max_passes=1, in_place=in_place)
    return results.drop("attempts")


def transfer_retry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    results, _ = run_transfer(spark, tables_dir, out_dir, max_passes=3)
    return results.select("server", "source_path", "dest_path", "status", "bytes",
                          F.col("attempts").cast("int").alias("attempts"))


def transfer_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    req, _ = _inputs(spark, tables_dir)
    results, manifest = run_transfer(spark, tables_dir, out_dir, max_passes=1)
    return X.transfer_report(req, manifest, results)


def transfer_incremental(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The copy requests run again, fetching only what is new or changed since ``earlier_listing``.

    Unchanged files aren't fetched and their destinations aren't touched.
    """
    req, remote = _inputs(spark, tables_dir)
    out = output_dir(spark, "transfer_incremental", out_dir)
    plan = X.copy_plan(X.transfer_manifest(X.file_listing(req, remote), req))
    changed = transfer_listing_changes(spark, tables_dir).select(F.col("server").alias("_s"), F.col("path").alias("_p"))
    same = (X.host_name(F.col("server")) == F.col("_s")) & (F.col("source_path") == F.col("_p"))
    settled = plan.where(~F.col("clash")).join(changed, same, "left_anti")
    due = plan.where("clash").unionByName(plan.where(~F.col("clash")).join(changed, same, "left_semi"))
    copied = X.bulk_copy(due, remote.where(~F.col("is_dir")).select("server", "path", "content"), f"{out}/dest")
    results = copied.select(*R.KEYS, "status", "bytes").unionByName(
        settled.select(*R.KEYS, F.lit("unchanged").alias("status"), F.lit(0).cast("long").alias("bytes")))
    results.write.mode("overwrite").parquet(f"{out}/results")
    return spark.read.schema(results.schema).parquet(f"{out}/results")


def files_to_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files that the requests copy, with size, version and digest of each."""
    req, remote = _inputs(spark, tables_dir)
    plan = X.copy_plan(X.transfer_manifest(X.file_listing(req, remote), req)).where(~F.col("clash")).drop("clash")
    found = remote.where(~F.col("is_dir") & F.col("content").isNotNull()).select(
        "server", F.col("path").alias("source_path"), F.octet_length("content").cast("long").alias("bytes"),
        R.source_version(F.col("size_bytes"), F.col("modified_ms")).alias("version"), F.sha2("content", 256).alias("sha256"))
    return plan.join(found, ["server", "source_path"]).select(*R.KEYS, "version", "bytes", "sha256")


def transfer_in_ranges(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       range_bytes: int = 64 << 20) -> DataFrame:
    """Copy the requested files in ranges, fetching only those that ``out_dir`` doesn't hold yet.

    Run it again with the same ``out_dir`` after it was stopped, or later for what has changed since.
    """
    out = output_dir(spark, "transfer_in_ranges", out_dir)
    store = read_table(spark, tables_dir, "remote_files").where(~F.col("is_dir")).select("server", "path", "content")
    files = files_to_copy(spark, tables_dir)
    missing = R.missing_ranges(R.plan_ranges(files, range_bytes), f"{out}/staging")
    missing.write.mode("overwrite").parquet(f"{out}/missing")  # looked up once, before any range is written
    missing = spark.read.schema(missing.schema).parquet(f"{out}/missing")
    fetched = R.fetch_ranges(missing, store, range_bytes, f"{out}/staging")
    fetched.write.mode("overwrite").parquet(f"{out}/fetched")
    fetched = spark.read.schema(fetched.schema).parquet(f"{out}/fetched")
    shown = R.assemble_files(files, range_bytes, f"{out}/staging", f"{out}/dest")
    results = (shown.join(fetched.groupBy(*R.KEYS).agg(F.sum("length").alias("fetched_bytes")), R.KEYS, "left")
               .select(*R.KEYS, "bytes", F.ceil(F.col("bytes") / range_bytes).cast("long").alias("ranges"),
                       F.coalesce("fetched_bytes", F.lit(0)).cast("long").alias("fetched_bytes"), "sha256"))
    results.write.mode("overwrite").parquet(f"{out}/results")
    return spark.read.schema(results.schema).parquet(f"{out}/results")
