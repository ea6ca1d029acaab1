"""Avro container files as Spark DataFrames.

Avro files arrive either as a table of file contents (``file_id``, ``path``,
``content``; ``read_files`` builds one from a path with Spark's ``binaryFile``
source) or as files on storage. Tables are decoded on executors in
``mapInArrow``, one whole file at a time, so a file that does not decode to its
last byte yields no rows and shows up in ``inventory`` as not ok. Each scan can
also return such files as rows of their own, so that one pass gives both
(``split_scan``). Files on storage are read by the ``cairn_avro`` Python data source (``read_avro``) in
byte-range splits at sync markers. Writing goes through the same data source:
each task writes one container under a temporary name and the job commit
moves the files into place.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.session import ship_package
from cairn.sources.avro import codec as C
from cairn.sources.avro.resolution import SchemaMismatch, compile_reader
from cairn.sources.avro.writer import register, write_avro

__all__ = ["spark_type", "decode_files", "inventory", "failed_files", "union_scan", "avro_json",
           "read_files", "write_avro", "register", "generic_scan", "writer_schemas", "scan_by_writer_schema",
           "read_avro", "split_scan"]

OUT_BATCH = 4096


def spark_type(s: C.Schema) -> T.DataType:
    """The Spark type an Avro schema decodes to."""
    t = s.type
    simple = {"boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
              "float": T.FloatType(), "double": T.DoubleType(), "bytes": T.BinaryType(),
              "fixed": T.BinaryType(), "string": T.StringType(), "enum": T.StringType(),
              "null": T.NullType()}
    if t in simple:
        return simple[t]
    if t == "record":
        return T.StructType([T.StructField(n, spark_type(fs)) for n, fs, _, _ in s.fields])
    if t == "array":
        return T.ArrayType(spark_type(s.items))
    if t == "map":
        return T.MapType(T.StringType(), spark_type(s.values))
    if t == "union":
        non_null = [b for b in s.branches if b.type != "null"]
        if len(non_null) == 1:
            return spark_type(non_null[0])
        return T.StructType([T.StructField(f"member{i}", spark_type(b)) for i, b in enumerate(non_null)])
    raise C.AvroError(f"no Spark type for {t}")


def _arrow_schema(schema: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def _file_batches(batches, id_col: str):
    for batch in batches:
        ids = batch.column(id_col).to_pylist()
        contents = batch.column("content").to_pylist()
        for fid, content in zip(ids, contents):
            yield fid, content


def _chunks(rows: list, schema):
    import pyarrow as pa
    for i in range(0, len(rows), OUT_BATCH):
        yield pa.RecordBatch.from_pylist(rows[i:i + OUT_BATCH], schema=schema)


#: Marks a row that stands for a file which doesn't decode to its end; null in the rows of records.
FAILED = T.StructField("failed_file", T.StructType([T.StructField("schema_name", T.StringType()),
                                                    T.StructField("codec", T.StringType())]))


def _scan(files: DataFrame, fields: list[T.StructField], rows_of, id_col: str, failures: bool) -> DataFrame:
    """One pass over the files that ``rows_of`` takes.

    Given a writer schema, ``rows_of`` returns None for files to leave out, else
    the decoder of a record and a function from a record's position and value to a row.
    With ``failures``, files that don't decode to their end, or whose header can't be
    read, give a row each that has only the id and ``failed_file``.
    """
    out = T.StructType([T.StructField(id_col, files.schema[id_col].dataType), *fields, *[FAILED] * failures])
    arrow = _arrow_schema(out)

    def run(batches):
        for fid, content in _file_batches(batches, id_col):
            name = used = None
            try:
                header = C.read_header(bytes(content))
                writer = C.parse_schema(header.schema_json)
                name, used = C.schema_label(writer), header.codec
                taken = rows_of(writer, header)
                if taken is None:
                    continue
                decode, row = taken
                rows = [{id_col: fid, **row(i, r)} for i, r in enumerate(C.read_records(bytes(content), header, decode))]
            except SchemaMismatch as e:
                raise SchemaMismatch(f"file {fid}: {e}") from None
            except Exception:  # whatever damaged bytes lead to
                rows = [{id_col: fid, "failed_file": {"schema_name": name, "codec": used}}] if failures else []
            yield from _chunks(rows, arrow)

    ship_package(files.sparkSession)
    return files.select(id_col, "content").mapInArrow(run, out)


def split_scan(scanned: DataFrame, out: str) -> DataFrame:
    """The records of a scan made with ``failures``, whose failed files go to ``<out>/failed_files``.

    The scan is written once, to ``<out>/scanned``, and both are read from there.
    """
    spark = scanned.sparkSession
    scanned.write.mode("overwrite").parquet(f"{out}/scanned")
    written = spark.read.schema(scanned.schema).parquet(f"{out}/scanned")
    failed = written.where(F.col("failed_file").isNotNull()).select(scanned.columns[0], "failed_file.*")
    failed.write.mode("overwrite").parquet(f"{out}/failed_files")
    return written.where(F.col("failed_file").isNull()).drop("failed_file")


def decode_files(files: DataFrame, reader_schema: str, accept: list[str] | None = None,
                 id_col: str = "file_id", with_index: bool = False,
                 writer_schema_text: str | None = None, failures: bool = False) -> DataFrame:
    """The records of every file whose writer schema is ``accept`` (default: the
    reader record's full name or an alias of it), read with ``reader_schema``. With
    ``writer_schema_text`` only files whose header holds exactly that schema
    text are read.

    Fields are matched by name or alias at every depth, numbers widen and missing
    fields get their defaults. An accepted file that can't be read so fails the
    job with ``SchemaMismatch``.

    Columns: ``id_col``, optionally ``record_index``, then the reader's fields, and
    with ``failures`` also ``failed_file`` (see ``split_scan``).
    """
    reader = C.parse_schema(reader_schema)
    accepted = set(accept or [C.schema_label(reader), *reader.aliases])
    index = [T.StructField("record_index", T.LongType())] if with_index else []

    def rows_of(writer, header):
        if C.schema_label(writer) not in accepted or writer_schema_text not in (None, header.schema_json):
            return None
        return compile_reader(writer, reader), lambda i, record: {"record_index": i, **record} if with_index else record

    return _scan(files, [*index, *spark_type(reader).fields], rows_of, id_col, failures)


INVENTORY = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("codec", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("records", T.LongType()),
])


def _may_hold(content: bytes, types: set[str]) -> bool:
    """Whether all of a file's record types are among ``types``; true if its header cannot be read."""
    try:
        label = C.schema_label(C.parse_schema(C.read_header(content).schema_json))
    except Exception:
        return True
    return set(label.split("|")) <= types


def inventory(files: DataFrame, id_col: str = "file_id", types: list[str] | None = None) -> DataFrame:
    """Per file: writer schema name, codec, whether it decodes completely, record count.

    With ``types``, files that hold other record types are left out, and only their headers are read.
    """
    schema = T.StructType([T.StructField(id_col, files.schema[id_col].dataType)] + INVENTORY.fields[1:])
    arrow = _arrow_schema(schema)

    def run(batches):
        rows = []
        for fid, content in _file_batches(batches, id_col):
            if types is not None and content is not None and not _may_hold(bytes(content), set(types)):
                continue
            label, codec, ok, n = C.inspect_container(bytes(content)) if content is not None else (
                None, None, False, None)
            rows.append({id_col: fid, "schema_name": label, "codec": codec, "ok": ok, "records": n})
            if len(rows) >= OUT_BATCH:
                yield from _chunks(rows, arrow)
                rows = []
        yield from _chunks(rows, arrow)

    ship_package(files.sparkSession)
    return files.select(id_col, "content").mapInArrow(run, schema)


def failed_files(files: DataFrame, types: list[str] | None = None, id_col: str = "file_id") -> DataFrame:
    """Files that fail to decode to their end: all, or those of the given record types
    (alone or as a union in any order) and those without a readable header."""
    return inventory(files, id_col, types).where(~F.col("ok")).select(id_col, "schema_name", "codec")


def union_scan(files: DataFrame, types: dict[str, str], id_col: str = "file_id", failures: bool = False) -> DataFrame:
    """Records of files whose writer schema is one of ``types`` (full name → the
    value field) or a union of them; each row keeps its record's own type name.

    Output: ``id_col``, ``record_type``, then one nullable column per value field,
    and with ``failures`` also ``failed_file`` (see ``split_scan``).
    """
    values = list(dict.fromkeys(types.values()))

    def rows_of(writer, header):
        branches = writer.branches if writer.type == "union" else [writer]
        if not branches or any(b.type != "record" or b.name not in types for b in branches):
            return None

        def row(i, record):
            branch, record = record[1:] if writer.type == "union" else (writer, record)
            own = types[branch.name]
            return {"record_type": branch.name, own: record.get(own)}
        return C.make_decoder(writer, C.union_branches), row

    fields = [T.StructField("record_type", T.StringType()), *(T.StructField(v, T.IntegerType()) for v in values)]
    return _scan(files, fields, rows_of, id_col, failures)


def _json_value(v, s: C.Schema):
    """A decoded (tagged) value as its Avro JSON value."""
    t = s.type
    if t == "union":
        _, branch, inner = v
        if branch.type == "null":
            return None
        return {C.type_name(branch): _json_value(inner, branch)}
    if t == "record":
        return {n: _json_value(v[n], fs) for n, fs, _, _ in s.fields}
    if t == "array":
        return [_json_value(x, s.items) for x in v]
    if t == "map":
        return {k: _json_value(x, s.values) for k, x in v.items()}
    if t in ("bytes", "fixed"):
        return v.decode("latin-1")
    if t in ("float", "double") and v != v:
        return "NaN"
    return v


def avro_json(files: DataFrame, pretty: bool = False, id_col: str = "file_id", failures: bool = False) -> DataFrame:
    """Every record of every file as Avro JSON text under its writer schema:
    ``id_col``, ``record_index``, ``json``, and with ``failures`` also ``failed_file``.

    Fields appear in schema order; a non-null union value is wrapped in an
    object keyed by its branch's type name; a union-schema file wraps each
    top-level record the same way. Damaged files give no records.
    """
    indent = 2 if pretty else None
    seps = (",", ": ") if pretty else (",", ":")

    def rows_of(writer, header):
        return C.make_decoder(writer, C.union_branches), lambda i, record: {"record_index": i, "json": json.dumps(
            _json_value(record, writer), ensure_ascii=False, indent=indent, separators=seps)}

    fields = [T.StructField("record_index", T.LongType()), T.StructField("json", T.StringType())]
    return _scan(files, fields, rows_of, id_col, failures)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Avro files under ``path`` (a folder or glob) as (file_id, path, content) rows.

    ``file_id`` is a stable hash of the path, so reruns give the same ids.
    """
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", "*.avro")
           .option("recursiveFileLookup", "true").load(path))
    return raw.select(F.xxhash64("path").alias("file_id"), "path", "content")


def _plain(v, s: C.Schema):
    """A decoded (tagged) value as plain JSON, without the names of union branches, and the schema it was written with."""
    if s.type == "union":
        return _plain(v[2], v[1])[0], v[1]
    if s.type == "record":
        return {n: _plain(v[n], fs)[0] for n, fs, _, _ in s.fields}, s
    if s.type == "array":
        return [_plain(x, s.items)[0] for x in v], s
    if s.type == "map":
        return {k: _plain(x, s.values)[0] for k, x in v.items()}, s
    return v.hex() if s.type in ("bytes", "fixed") else v, s


def generic_scan(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Each file read with the schema in its own header, as one table.

    Record files of different schemas do not share columns, so every record
    is returned as its plain JSON value next to its writer schema label:
    (file_id, schema_name, record_index, record). A union-schema file's rows
    carry the label of the branch each record was written with.
    """

    def rows_of(writer, header):
        def row(i, record):
            value, used = _plain(record, writer)
            return {"schema_name": C.type_name(used), "record_index": i,
                    "record": json.dumps(value, ensure_ascii=False, separators=(",", ":"))}
        return C.make_decoder(writer, C.union_branches), row

    fields = [T.StructField("schema_name", T.StringType()), T.StructField("record_index", T.LongType()),
              T.StructField("record", T.StringType())]
    return _scan(files, fields, rows_of, id_col, failures=False)


WRITER_SCHEMAS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("schema_json", T.StringType()),
])


def writer_schemas(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """(file id, schema label, schema JSON) from each readable header (headers only)."""
    schema = T.StructType([T.StructField(id_col, files.schema[id_col].dataType)] + WRITER_SCHEMAS.fields[1:])
    arrow = _arrow_schema(schema)

    def run(batches):
        rows = []
        for fid, content in _file_batches(batches, id_col):
            try:
                header = C.read_header(bytes(content))
                label = C.schema_label(C.parse_schema(header.schema_json))
            except Exception:
                continue
            rows.append({id_col: fid, "schema_name": label, "schema_json": header.schema_json})
        yield from _chunks(rows, arrow)

    ship_package(files.sparkSession)
    return files.select(id_col, "content").mapInArrow(run, schema)


def scan_by_writer_schema(files: DataFrame, id_col: str = "file_id") -> dict[str, DataFrame]:
    """Typed tables, one per distinct record writer schema: label → DataFrame.

    Only the distinct schema texts reach the Spark driver (a handful of
    strings); each group of files is then decoded with its own schema as the
    reader. Union-schema files are left to ``union_scan``/``generic_scan``.
    When two schema texts share a label, the later ones get ``#2``, ``#3``.
    """
    distinct = (writer_schemas(files, id_col).select("schema_name", "schema_json").distinct()
                .orderBy("schema_name", "schema_json").collect())
    out: dict[str, DataFrame] = {}
    for row in distinct:
        parsed = C.parse_schema(row.schema_json)
        if parsed.type != "record":
            continue
        name = row.schema_name if row.schema_name not in out else f"{row.schema_name}#{len(out) + 1}"
        out[name] = decode_files(files, row.schema_json, [row.schema_name], id_col,
                                 writer_schema_text=row.schema_json)
    return out


def read_avro(spark: SparkSession, path: str, reader_schema: str, split_bytes: int = 128 << 20) -> DataFrame:
    """Avro files under ``path`` read with ``reader_schema``, split into byte ranges.

    Unlike ``read_files`` + ``decode_files`` (one task per whole file, and a
    damaged file yields nothing), large files are decoded by many tasks and a
    damaged block fails the read.
    """
    register(spark)
    return (spark.read.format("cairn_avro").option("avroschema", reader_schema)
            .option("splitbytes", str(split_bytes)).load(path))
