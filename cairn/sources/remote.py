"""Remote file servers (FTP) as Spark sources and copy targets.

``list_remote`` lists every requested directory once, on executors, and
returns a listing shaped like a ``remote_files`` table (without contents), so
``cairn.operators.transfer.file_listing`` applies unchanged. ``ftp_copy``
downloads each manifest file inside the copy task, straight to a temporary
file next to its destination, then renames it into place. Tasks keep one
connection per server. Connections come from ``connect(host)``, which returns
an object with ``mlsd(path, facts)``, ``retrbinary(cmd, callback, blocksize)``
and ``quit()`` (``ftplib.FTP`` by default, logged in anonymously).
"""

from __future__ import annotations

import uuid
import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators.transfer import RESULT, local_target, parse_requests
from cairn.session import ship_package
from cairn.sources.storage import filesystem_for

LISTING = T.StructType([
    T.StructField("server", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_ms", T.LongType()),
])


def anonymous_ftp(host: str):
    import ftplib
    client = ftplib.FTP(host, timeout=120)
    client.login()
    return client


def _modified_ms(fact: str | None) -> int:
    if not fact:
        return 0
    dt = datetime.strptime(fact[:14], "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
    return int(dt.timestamp() * 1000)


class _Connections:
    def __init__(self, connect):
        self.connect = connect
        self.open: dict = {}

    def get(self, host: str):
        if host not in self.open:
            self.open[host] = self.connect(host)
        return self.open[host]

    def drop(self, host: str) -> None:
        """Forget a connection that failed, so the next call opens a new one."""
        self.open.pop(host, None)

    def close(self) -> None:
        for c in self.open.values():
            try:
                c.quit()
            except Exception:
                pass


_LIST_LINE = re.compile(r"([-dl])\S+(?:\s+\S+){3}\s+(\d+)\s+\S+\s+\S+\s+\S+ (.+)")


def _entries(client, folder: str) -> list:
    """(name, facts) of a folder's entries, also from servers that do not know MLSD.

    Those give a Unix-style listing; its times have no year or no minutes, so
    each file's time is asked for.
    """
    try:
        return list(client.mlsd(folder, facts=["type", "size", "modify"]))
    except Exception as error:
        if str(error)[:3] not in ("500", "502"):
            raise
    lines: list[str] = []
    client.retrlines(f"LIST {folder}", lines.append)
    entries = []
    for kind, size, name in (m.groups() for m in map(_LIST_LINE.fullmatch, lines) if m):
        facts = {"type": "dir" if kind == "d" else "file", "size": size}
        if kind == "-":
            facts["modify"] = client.sendcmd(f"MDTM {folder.rstrip('/')}/{name}")[4:]
        entries.append((name, facts))
    return entries


def _list_folder(conns: _Connections, host: str, folder: str, attempts: int = 3) -> list:
    """A folder's entries; none if the server says that it does not exist.

    Other failures are tried again on a new connection and then fail the task,
    since a listing without the folder's files would look complete.
    """
    for attempt in range(attempts):
        try:
            return _entries(conns.get(host), folder or "/")
        except Exception as error:
            if str(error).startswith("550"):
                return []
            conns.drop(host)
            if attempt == attempts - 1:
                raise
    return []


def list_remote(requests: DataFrame, connect=anonymous_ftp, partitions: int | None = None) -> DataFrame:
    """Entries of every distinct requested (host, directory), listed on executors.

    A directory that does not exist gives no rows; any other error that lasts
    fails the job. Directories are spread
    by hash over tasks, so one busy server does not land in one task.
    """
    ship_package(requests.sparkSession)
    dirs = parse_requests(requests).select(F.col("_host").alias("host"), F.col("_dir").alias("dir")).distinct()
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(LISTING)

    def run(batches):
        import pyarrow as pa
        conns = _Connections(connect)
        try:
            for batch in batches:
                rows = []
                for host, folder in zip(batch.column("host").to_pylist(), batch.column("dir").to_pylist()):
                    entries = _list_folder(conns, host, folder)
                    for name, facts in entries:
                        kind = facts.get("type", "file")
                        if kind in ("cdir", "pdir") or name in (".", ".."):
                            continue
                        rows.append({"server": host, "path": f"{folder}/{name}", "is_dir": kind == "dir",
                                     "size_bytes": int(facts.get("size", 0) or 0),
                                     "modified_ms": _modified_ms(facts.get("modify"))})
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)
        finally:
            conns.close()

    return dirs.repartition(n, "host", "dir").mapInArrow(run, LISTING)


def ftp_copy(plan: DataFrame, dest_root: str | None = None, connect=anonymous_ftp,
             partitions: int | None = None, block: int = 1 << 20) -> DataFrame:
    """Download every non-clashing plan row to its destination; one result row each.

    The download streams to a temporary file beside the target and is renamed
    into place only when complete; a failure removes the temporary file.
    """
    ship_package(plan.sparkSession)
    n = partitions or plan.sparkSession.sparkContext.defaultParallelism
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(RESULT)

    def run(batches):
        import pyarrow as pa
        conns = _Connections(connect)
        try:
            for batch in batches:
                out = {f.name: [] for f in RESULT.fields}
                cols = batch.to_pydict()
                for server, src, dest, clash in zip(cols["server"], cols["source_path"], cols["dest_path"],
                                                    cols["clash"]):
                    status, nbytes, error = "copied", 0, None
                    if clash:
                        status, error = "clash", "destination shared by several sources"
                    else:
                        filesystem, target = filesystem_for(local_target(dest, dest_root))
                        folder, name = target.rsplit("/", 1)
                        temp = f"{folder}/.{name}.{uuid.uuid4().hex}.part"
                        try:
                            filesystem.create_dir(folder, recursive=True)
                            written = [0]
                            with filesystem.open_output_stream(temp) as f:
                                def sink(chunk, f=f):
                                    f.write(chunk)
                                    written[0] += len(chunk)
                                conns.get(server.lower()).retrbinary(f"RETR {src}", sink, block)
                            filesystem.move(temp, target)
                            nbytes = written[0]
                        except Exception as e:
                            conns.drop(server.lower())
                            status, nbytes, error = "failed", 0, f"{type(e).__name__}: {e}"
                            try:
                                filesystem.delete_file(temp)
                            except OSError:
                                pass
                    for k, v in zip(out, (server, src, dest, status, nbytes, error)):
                        out[k].append(v)
                yield pa.RecordBatch.from_pydict(out, schema=arrow)
        finally:
            conns.close()

    return plan.repartition(n, "dest_path").mapInArrow(run, RESULT)


def list_storage(dirs: DataFrame, dir_col: str = "dir", partitions: int | None = None) -> DataFrame:
    """Entries of each directory URI in ``dirs`` (local, HDFS, S3 ...), listed in tasks.

    Directories are spread over tasks by hash; each task lists its folders
    through ``pyarrow.fs`` (one level, directories and empty files included),
    so the listing never passes through the Spark driver. ``server`` is the
    URI authority (empty for local folders). A folder that does not
    exist gives no rows; other errors fail the job.
    """
    ship_package(dirs.sparkSession)
    n = partitions or dirs.sparkSession.sparkContext.defaultParallelism
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(LISTING)

    def run(batches):
        import re
        import pyarrow as pa
        from pyarrow import fs as pafs
        for batch in batches:
            rows = []
            for folder in batch.column(dir_col).to_pylist():
                if folder is None:
                    continue
                m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)", folder)
                server = m.group(1) if m and not folder.startswith("file:") else ""
                try:
                    filesystem, inner = filesystem_for(folder)
                    infos = filesystem.get_file_info(pafs.FileSelector(inner.rstrip("/") or "/"))
                except FileNotFoundError:
                    continue
                for i in infos:
                    path = "/" + i.path.lstrip("/") if server or not i.path.startswith("/") else i.path
                    rows.append({"server": server, "path": path, "is_dir": i.type == pafs.FileType.Directory,
                                 "size_bytes": int(i.size or 0) if i.type == pafs.FileType.File else 0,
                                 "modified_ms": int(i.mtime_ns // 1_000_000) if i.mtime_ns else 0})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return dirs.select(dir_col).distinct().repartition(n, dir_col).mapInArrow(run, LISTING)
