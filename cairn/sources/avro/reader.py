"""Splittable reading of Avro container files for the ``cairn_avro`` data source.

The Spark driver lists the files (metadata only) and cuts each into byte
ranges of ``splitBytes``. A task owns the blocks whose sync marker *before*
them starts inside its range: it seeks to the range start, scans forward to
the next sync marker, and decodes blocks until it passes the range end. Every
block is read by exactly one task, so a large file is decoded in parallel
and no task holds more than one block at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.datasource import DataSourceReader, InputPartition

from cairn.sources.avro import codec as C
from cairn.sources.avro.resolution import SchemaMismatch, compile_reader
from cairn.sources.storage import filesystem_for


#: Begins the name of the empty file that a run leaves when its records replace those of earlier runs.
RUN_MARK = "_run-"


def current_files(infos: list) -> list:
    """The listed files without those of marked runs that a newer marked run replaced."""
    runs = sorted(i.base_name for i in infos if i.base_name.startswith(RUN_MARK))
    replaced = tuple(f"-{name.rsplit('-', 1)[1]}.avro" for name in runs[:-1])
    return [i for i in infos if not i.base_name.endswith(replaced)]


@dataclass
class FileRange(InputPartition):
    path: str
    start: int
    end: int
    size: int


def listed_uri(root: str, path: str) -> str:
    """A path listed below ``root`` as a URI again: listings lose the scheme, and for HDFS the host."""
    if "://" not in root or root.startswith("file:"):
        return path
    scheme, rest = root.split("://", 1)
    return f"{scheme}://{rest.split('/', 1)[0]}{path}" if path.startswith("/") else f"{scheme}://{path}"


def list_ranges(path: str, split_bytes: int) -> list[FileRange]:
    from pyarrow import fs as pafs
    filesystem, root = filesystem_for(path)
    info = filesystem.get_file_info(root)
    if info.type == pafs.FileType.Directory:
        infos = current_files(filesystem.get_file_info(pafs.FileSelector(root, recursive=True)))
        files = [i for i in infos if i.type == pafs.FileType.File and i.path.endswith(".avro")
                 and "/_temporary/" not in i.path and not i.base_name.startswith((".", "_"))]
    else:
        files = [info]
    ranges = []
    for f in sorted(files, key=lambda i: i.path):
        start = 0
        while True:
            end = min(start + split_bytes, f.size)
            ranges.append(FileRange(listed_uri(path, f.path), start, end, f.size))
            if end >= f.size:
                break
            start = end
    return ranges


class _Stream:
    """Sequential buffered reads from a random-access file."""

    def __init__(self, f, pos: int, chunk: int = 1 << 20):
        self.f, self.pos, self.chunk = f, pos, chunk
        self.buf, self.buf_pos = b"", pos

    def _ensure(self, n: int) -> None:
        have = self.buf_pos + len(self.buf) - self.pos
        if have >= n:
            return
        self.buf = self.buf[self.pos - self.buf_pos:]
        self.buf_pos = self.pos
        more = self.f.read_at(max(self.chunk, n - len(self.buf)), self.buf_pos + len(self.buf))
        self.buf += more

    def take(self, n: int) -> bytes:
        self._ensure(n)
        i = self.pos - self.buf_pos
        out = self.buf[i:i + n]
        if len(out) < n:
            raise C.AvroError("truncated data")
        self.pos += n
        return out

    def long(self) -> int:
        self._ensure(10)
        r = C.Reader(self.buf, self.pos - self.buf_pos)
        v = r.long()
        self.pos = self.buf_pos + r.pos
        return v


def first_marker_at_or_after(f, marker: bytes, start: int, limit: int, chunk: int = 1 << 20) -> int | None:
    """Offset of the first ``marker`` starting in ``[start, limit)``, else None."""
    pos = start
    overlap = len(marker) - 1
    while pos < limit:
        data = f.read_at(chunk + overlap, pos)
        if not data:
            return None
        i = data.find(marker)
        if i >= 0:
            return pos + i if pos + i < limit else None
        pos += chunk
    return None


def read_range(part: FileRange, reader_schema: C.Schema):
    """Records (tuples of the reader's fields) of the blocks this range owns.

    A block belongs to the range holding the start of the sync marker that
    precedes it (the header's marker for the first block).
    """
    filesystem, inner = filesystem_for(part.path)
    with filesystem.open_input_file(inner) as f:
        n = min(part.size, 1 << 16)
        while True:
            try:
                header = C.read_header(f.read_at(n, 0))
                break
            except C.AvroError:
                if n >= part.size:
                    raise
                n = min(part.size, n * 4)
        writer = C.parse_schema(header.schema_json)
        try:
            decode = compile_reader(writer, reader_schema)
        except SchemaMismatch as e:
            raise SchemaMismatch(f"{part.path}: {e}") from None
        fields = [name for name, *_ in reader_schema.fields]
        header_marker = header.end - C.SYNC_SIZE
        if part.start <= header_marker:
            marker = header_marker
        else:
            marker = first_marker_at_or_after(f, header.sync, part.start, part.end)
        if marker is None or marker >= part.end:
            return
        s = _Stream(f, marker + C.SYNC_SIZE)
        while s.pos < part.size:
            count = s.long()
            size = s.long()
            data = C.decompress(header.codec, s.take(size))
            marker = s.pos
            if s.take(C.SYNC_SIZE) != header.sync:
                raise C.AvroError(f"sync marker mismatch in {part.path}")
            r = C.Reader(data)
            for _ in range(count):
                rec = decode(r)
                yield tuple(rec[name] for name in fields)
            if r.pos != len(data):
                raise C.AvroError(f"a block of {part.path} holds more than the {count} records it names")
            if marker >= part.end:
                return


class AvroReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.schema_json = options["avroschema"]
        self.split = int(options.get("splitbytes", str(128 << 20)))

    def partitions(self):
        return list_ranges(self.path, self.split)

    def read(self, partition: FileRange):
        yield from read_range(partition, C.parse_schema(self.schema_json))
