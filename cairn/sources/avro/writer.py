"""The ``cairn_avro`` Python data source: write DataFrames as Avro containers
(and read them back in byte-range splits, see ``reader``).

Each task writes one container file under ``<path>/_temporary/<job>/`` and
reports it in its commit message; the job commit (on the Spark driver) moves
every reported file into ``<path>`` and removes the job's own temporary
folder. A retried or speculative task writes a new temporary file, and only
the attempts Spark commits are moved, so reruns never leave partial files.

Paths are local (``/x`` or ``file:///x``) or anything ``pyarrow.fs`` opens
(HDFS, S3, GCS).
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from cairn.sources.avro.reader import RUN_MARK
from cairn.sources.storage import filesystem_for


@dataclass
class FileWritten(WriterCommitMessage):
    temp_path: str
    final_name: str
    records: int


class AvroWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, overwrite: bool):
        self.path = options["path"].rstrip("/")
        self.schema_json = options["avroschema"]
        self.codec = options.get("codec", "deflate")
        self.block = int(options.get("blockrecords", "4096"))
        self.job = options.get("jobid") or uuid.uuid4().hex
        self.overwrite = overwrite

    def write(self, iterator):
        from pyspark import TaskContext
        from cairn.sources.avro.codec import ContainerWriter
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        filesystem, root = filesystem_for(self.path)
        temp_dir = f"{root}/_temporary/{self.job}"
        filesystem.create_dir(temp_dir, recursive=True)
        temp = f"{temp_dir}/part-{part:05d}-{attempt}-{uuid.uuid4().hex[:8]}.avro"
        with filesystem.open_output_stream(temp) as out:
            w = ContainerWriter(out, self.schema_json, self.codec, self.block)
            for batch in iterator:
                for record in batch.to_pylist():
                    w.write(record)
            w.close()
        return FileWritten(temp, f"part-{part:05d}-{self.job}.avro", w.count)

    def commit(self, messages):
        filesystem, root = filesystem_for(self.path)
        for m in messages:
            if m is not None:
                filesystem.move(m.temp_path, f"{root}/{m.final_name}")
        if self.overwrite:
            # Earlier runs' files stay as they are; readers take the newest run that left a mark.
            with filesystem.open_output_stream(f"{root}/{RUN_MARK}{time.time_ns():020d}-{self.job}"):
                pass
        filesystem.delete_dir(f"{root}/_temporary/{self.job}")
        _remove_if_empty(filesystem, f"{root}/_temporary")

    def abort(self, messages):
        filesystem, root = filesystem_for(self.path)
        try:
            filesystem.delete_dir(f"{root}/_temporary/{self.job}")
        except OSError:
            pass


def _remove_if_empty(filesystem, folder: str) -> None:
    from pyarrow import fs as pafs
    try:
        if not filesystem.get_file_info(pafs.FileSelector(folder)):
            filesystem.delete_dir(folder)
    except (OSError, FileNotFoundError):
        pass


class AvroDataSource(DataSource):
    @classmethod
    def name(cls):
        return "cairn_avro"

    def schema(self):
        from cairn.sources.avro import codec as C
        from cairn.sources.avro import spark_type
        return spark_type(C.parse_schema(self.options["avroschema"]))

    def reader(self, schema):
        from cairn.sources.avro.reader import AvroReader
        return AvroReader(dict(self.options))

    def writer(self, schema, overwrite):
        return AvroWriter(dict(self.options), overwrite)


def register(spark) -> None:
    from cairn.session import ship_package
    ship_package(spark)
    spark.dataSource.register(AvroDataSource)


def write_avro(df: DataFrame, path: str, avro_schema: str, codec: str = "deflate",
               files: int = 0) -> None:
    """Write ``df`` as Avro containers with writer schema ``avro_schema``.

    ``read_avro`` then returns these records only, also after a rerun into the
    same folder. No earlier file is changed or removed: a run leaves a mark, and
    the reader skips the files of marked runs before the newest. Other readers
    see all files, so give them a fresh folder or remove old runs yourself.

    ``files > 0`` writes at most that many files (a shuffle to that many
    partitions; empty partitions still write an empty container); ``0`` keeps
    the DataFrame's own partitioning.
    """
    register(df.sparkSession)
    if files > 0:
        df = df.repartition(files)
    (df.write.format("cairn_avro").mode("overwrite").option("path", path)
     .option("avroschema", avro_schema).option("codec", codec).save())
