"""Copying large files in byte ranges, so that many tasks share one file and a
stopped transfer goes on where it was.

Each range is kept as a file of its own below the destination's staging folder,
named by the version of the source (its size and time as listed). Ranges of
another version are out of date and don't count. Once all ranges of a file are
there, they are put together under a temporary name, checked and moved into place.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.transfer import local_target, write_atomically
from cairn.session import ship_package
from cairn.sources.storage import filesystem_for

KEYS = ["server", "source_path", "dest_path"]


def source_version(size: Column, modified_ms: Column) -> Column:
    return F.concat_ws("-", size, modified_ms)


def plan_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """One row per range of ``files(server, source_path, dest_path, version, bytes)``: its number and length."""
    count = F.ceil(F.col("bytes") / range_bytes).cast("long")
    numbered = files.where("bytes > 0").select(*KEYS, "version", "bytes",
                                               F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("range"))
    return numbered.withColumn("length", F.least(F.lit(range_bytes), F.col("bytes") - F.col("range") * range_bytes)).drop("bytes")


def _range_file(root: str, dest: str, version: str, number: int, length: int) -> str:
    return f"{local_target(dest, root)}.ranges/{version}/{number:09d}-{length}"


def missing_ranges(ranges: DataFrame, staging: str) -> DataFrame:
    """The planned ranges that ``staging`` doesn't hold. Only names and sizes are looked at."""
    ship_package(ranges.sparkSession)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("dest_path", "version", "range", "length")))
            paths = [(_range_file(staging, *row), row[-1]) for row in rows]
            lacking = []
            for path, length in paths:
                filesystem, inner = filesystem_for(path)
                info = filesystem.get_file_info(inner)
                lacking.append(info.type != fs.FileType.File or info.size != length)
            yield batch.filter(pa.array(lacking, pa.bool_()))

    return ranges.repartition("dest_path", "range").mapInArrow(look, ranges.schema)


def fetch_ranges(ranges: DataFrame, store: DataFrame, range_bytes: int, staging: str) -> DataFrame:
    """Copy the given ranges from ``store(server, path, content)`` to ``staging``; returns them once written.

    The bytes of a file are cut before they are spread, so that tasks get ranges, not files.
    """
    ship_package(ranges.sparkSession)
    columns = ranges.columns
    source = store.select(F.col("server").alias("_s"), F.col("path").alias("_p"), "content")
    cut = F.expr(f"substring(content, CAST(range * {range_bytes} + 1 AS INT), CAST(length AS INT))")
    bytes_of = (ranges.join(source, (F.col("server") == F.col("_s")) & (F.col("source_path") == F.col("_p")))
                .select(*columns, cut.alias("data")).repartition("dest_path", "range"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *row, data in zip(*(batch[c].to_pylist() for c in ("dest_path", "version", "range", "length", "data"))):
                write_atomically(_range_file(staging, *row), data)
            yield batch.select(columns)

    return bytes_of.mapInArrow(write, ranges.schema)


def assemble_files(files: DataFrame, range_bytes: int, staging: str, dest_root: str | None = None) -> DataFrame:
    """Put files together from their ranges and show them at their destinations.

    ``files`` has the columns of ``plan_ranges`` and ``sha256`` of the source. Returns
    ``files``; one whose bytes aren't the source's fails the job and isn't shown.
    """
    ship_package(files.sparkSession)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["dest_path", "version", "bytes", "sha256"]).to_pylist():
                _assemble(*row.values(), range_bytes, staging, dest_root)
            yield batch

    return files.repartition("dest_path").mapInArrow(join, files.schema)


def _assemble(dest: str, version: str, size: int, sha256: str, range_bytes: int, staging: str, dest_root: str | None) -> None:
    filesystem, target = filesystem_for(local_target(dest, dest_root))
    folder, name = target.rsplit("/", 1)
    filesystem.create_dir(folder, recursive=True)
    temporary = f"{folder}/.{name}.{uuid.uuid4().hex}.part"
    digest = hashlib.sha256()
    try:
        with filesystem.open_output_stream(temporary) as out:
            for number, start in enumerate(range(0, size, range_bytes)):
                held, path = filesystem_for(_range_file(staging, dest, version, number, min(range_bytes, size - start)))
                with held.open_input_stream(path) as part:
                    while chunk := part.read(1 << 20):
                        digest.update(chunk)
                        out.write(chunk)
        if digest.hexdigest() != sha256:
            raise OSError(f"{dest}: the copied ranges don't make up the source")
        filesystem.move(temporary, target)
    except BaseException:
        filesystem.delete_file(temporary)
        raise
