"""Bulk file transfer: list remote directories, build a copy manifest, reject
clashing destinations and copy files in parallel on executors.

A request's ``source_uri`` is ``ftp://HOST/PATH``. ``PATH`` names a directory
(every entry in it matches) or, when its last segment holds ``*``, a base-name
pattern in the parent directory. Hosts match ignoring ASCII case; paths and
patterns match exactly. Copies run in ``mapInArrow`` tasks: each file is
written under a temporary name and renamed into place, so a retried task or
a rerun never leaves a partial file and gives the same result.
"""

from __future__ import annotations

import hashlib
import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.session import ship_package
from cairn.sources.storage import filesystem_for

_URI = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)(/.*)?$"


def _dirname(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def _basename(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def _glob_regex(glob: Column) -> Column:
    """A ``*`` glob as an anchored, otherwise literal Java regex."""
    return F.concat(F.lit("(?s)\\A\\Q"), F.replace(glob, F.lit("*"), F.lit("\\E.*\\Q")), F.lit("\\E\\z"))


def host_name(name: Column) -> Column:
    """A host name with only A-Z in lower case."""
    return F.translate(name, ascii_uppercase, ascii_lowercase)


def parse_requests(requests: DataFrame, uri: str = "source_uri") -> DataFrame:
    """Adds ``_host`` (lower case), ``_dir`` and ``_pattern`` (regex or null)."""
    host = host_name(F.regexp_extract(F.col(uri), _URI, 1))
    path = F.regexp_extract(F.col(uri), _URI, 2)
    last = _basename(path)
    has_glob = F.instr(last, "*") > 0
    directory = F.when(has_glob, _dirname(path)).otherwise(F.regexp_replace(path, "/$", ""))
    return (requests.withColumn("_host", host).withColumn("_dir", directory)
            .withColumn("_pattern", F.when(has_glob, _glob_regex(last))))


def file_listing(requests: DataFrame, remote_files: DataFrame) -> DataFrame:
    """Remote entries matched by each request: one row per (request, entry).

    An equi-join on (lower-case host, directory), then the base-name pattern
    as a filter; a directory requested twice gets rows for both requests.
    """
    req = parse_requests(requests).select("request_id", "_host", "_dir", "_pattern")
    entries = (remote_files.select("server", "path", "is_dir", "size_bytes")
               .withColumn("_host", host_name(F.col("server"))).withColumn("_dir", _dirname(F.col("path")))
               .withColumn("_base", _basename(F.col("path"))))
    joined = req.join(entries, ["_host", "_dir"])
    matched = joined.where(F.col("_pattern").isNull() | F.expr("_base rlike _pattern"))
    return matched.select("request_id", "server", "path", "is_dir", "size_bytes")


def transfer_manifest(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, server, source_path, dest_path) for every listed file.

    Directories are skipped; the destination is the request's ``dest_uri``
    without one trailing ``/``, then ``/`` and the source's base name.
    """
    dest = requests.select("request_id", F.regexp_replace("dest_uri", "/$", "").alias("_dest"))
    files = listing.where(~F.col("is_dir"))
    return (files.join(dest, "request_id")
            .select("request_id", "server", F.col("path").alias("source_path"),
                    F.concat(F.col("_dest"), F.lit("/"), _basename(F.col("path"))).alias("dest_path")))


def listing_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Files that are ``new``, ``gone`` or ``changed`` in size or time between two listings.

    Servers match ignoring ASCII case. Of a file listed more than once, the
    newest entry counts, then the largest. Both listings go through one
    aggregate, so there is one shuffle and no join.
    """
    def files(listing: DataFrame, side: str) -> DataFrame:
        return listing.where(~F.col("is_dir")).select(
            host_name(F.col("server")).alias("server"), "path",
            F.struct("modified_ms", "size_bytes").alias(side))

    found = (files(earlier, "old").unionByName(files(later, "new"), allowMissingColumns=True)
             .groupBy("server", "path").agg(F.max("old").alias("old"), F.max("new").alias("new")))
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("changed"))
    return (found.where(~F.col("old").eqNullSafe(F.col("new")))
            .select("server", "path", change.alias("change"), F.col("old.size_bytes").alias("old_size_bytes"),
                    F.col("old.modified_ms").alias("old_modified_ms"), "new.size_bytes", "new.modified_ms"))


def transfer_clashes(manifest: DataFrame) -> DataFrame:
    """Destinations that two or more distinct (server, source_path) sources map to."""
    sources = manifest.select("dest_path", "server", "source_path").distinct()
    return (sources.groupBy("dest_path").agg(F.count(F.lit(1)).alias("sources"))
            .where(F.col("sources") >= 2))


def copy_plan(manifest: DataFrame) -> DataFrame:
    """Distinct (server, source_path, dest_path) triples with a ``clash`` flag."""
    triples = manifest.select("server", "source_path", "dest_path").distinct()
    clashes = transfer_clashes(manifest).select("dest_path", F.lit(True).alias("clash"))
    return (triples.join(clashes, "dest_path", "left")
            .select("server", "source_path", "dest_path",
                    F.coalesce(F.col("clash"), F.lit(False)).alias("clash")))


RESULT = T.StructType([
    T.StructField("server", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("dest_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("error", T.StringType()),
])


def local_target(dest_uri: str, dest_root: str | None) -> str:
    """Where a destination URI is written.

    ``file:///a/b`` is ``/a/b``; with ``dest_root`` (a local folder or a
    shared-storage URI) the same path is placed under that root, a staging
    mount for the destination tree.
    """
    path = dest_uri
    if path.startswith("file://"):
        path = path[len("file://"):]
    elif path.startswith("file:"):
        path = path[len("file:"):]
    if dest_root:
        return dest_root.rstrip("/") + "/" + path.lstrip("/")
    return path


def _same_bytes(target: str, content: bytes) -> bool:
    from pyarrow import fs as pafs
    filesystem, path = filesystem_for(target)
    try:
        info = filesystem.get_file_info(path)
        if info.type != pafs.FileType.File or info.size != len(content):
            return False
        h = hashlib.md5()
        with filesystem.open_input_stream(path) as f:
            while chunk := f.read(1 << 20):
                h.update(chunk)
        return h.digest() == hashlib.md5(content).digest()
    except OSError:
        return False


def write_atomically(target: str, content: bytes) -> None:
    """Write under a unique temporary name beside the target, then move it into place."""
    filesystem, path = filesystem_for(target)
    folder, name = path.rsplit("/", 1) if "/" in path else (".", path)
    filesystem.create_dir(folder, recursive=True)
    temp = f"{folder}/.{name}.{uuid.uuid4().hex}.part"
    try:
        with filesystem.open_output_stream(temp) as f:
            f.write(content)
        filesystem.move(temp, path)
    except BaseException:
        try:
            filesystem.delete_file(temp)
        except OSError:
            pass
        raise


def _copy_rows(dest_root: str | None, skip_existing: bool):
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(RESULT)

    def run(batches):
        for batch in batches:
            cols = batch.to_pydict()
            out = {f.name: [] for f in RESULT.fields}
            for server, src, dest, clash, content in zip(cols["server"], cols["source_path"],
                                                         cols["dest_path"], cols["clash"], cols["content"]):
                status, nbytes, error = "copied", 0, None
                if clash:
                    status, error = "clash", "destination shared by several sources"
                elif content is None:
                    status, error = "failed", "source file not found"
                else:
                    target = local_target(dest, dest_root)
                    try:
                        if not (skip_existing and _same_bytes(target, content)):
                            write_atomically(target, content)
                        nbytes = len(content)
                    except OSError as e:
                        status, error = "failed", f"{type(e).__name__}: {e}"
                for k, v in zip(("server", "source_path", "dest_path", "status", "bytes", "error"),
                                (server, src, dest, status, nbytes, error)):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=arrow)
    return run


def bulk_copy(plan: DataFrame, store: DataFrame, dest_root: str | None = None,
              partitions: int | None = None, skip_existing: bool = False) -> DataFrame:
    """Copy every non-clashing plan row's source bytes to its destination.

    ``store`` holds the source files as (server, path, content); a null or
    absent content means the file is gone. Clashing rows are never written.
    The store is inner-joined with the plan, so when the plan is small Spark
    broadcasts it (under its size threshold) and the bytes are copied where
    they are read, never shuffled; rows without a source come from an
    anti-join on the keys alone. Returns one result row per plan row; the
    copy is a side effect, so write the result once (it is lazy) and read it
    back. ``partitions`` spreads a plan-side shuffle when no broadcast happens.
    """
    ship_package(plan.sparkSession)
    src = store.select(F.col("server").alias("_s"), F.col("path").alias("_p"), "content")
    cond = (F.col("server") == F.col("_s")) & (F.col("source_path") == F.col("_p"))
    keyed = plan.select("server", "source_path", "dest_path", "clash")
    if partitions:
        keyed = keyed.repartition(partitions, "dest_path")
    found = (src.where(F.col("content").isNotNull()).join(keyed, cond)
             .select("server", "source_path", "dest_path", "clash",
                     F.when(~F.col("clash"), F.col("content")).alias("content")))
    present = src.where(F.col("content").isNotNull()).select("_s", "_p")
    missing = (keyed.join(present, cond, "left_anti")
               .select("server", "source_path", "dest_path", "clash",
                       F.lit(None).cast("binary").alias("content")))
    return found.unionByName(missing).mapInArrow(_copy_rows(dest_root, skip_existing), RESULT)


def transfer_report(requests: DataFrame, manifest: DataFrame, results: DataFrame) -> DataFrame:
    """Per request: files listed, copied, failed, clashed and bytes copied."""
    per = manifest.join(results.select("server", "source_path", "dest_path", "status", "bytes"),
                        ["server", "source_path", "dest_path"], "left")
    counts = per.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("status") == "copied", 1)).alias("copied"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "clash", 1)).alias("clashed"),
        F.sum(F.when(F.col("status") == "copied", F.col("bytes")).otherwise(0)).alias("bytes_copied"))
    return (requests.select("request_id").join(counts, "request_id", "left")
            .select("request_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                    for c in ("files", "copied", "failed", "clashed", "bytes_copied")]))
