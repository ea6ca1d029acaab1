"""Avro binary encoding and object container files, for use inside Spark tasks.

Only what the record jobs need: parse a schema, decode and encode values,
walk and check container blocks, and write containers. Codecs: ``null`` and
``deflate`` (plus ``bzip2``, ``xz`` and ``zstandard`` when their modules import).
"""

from __future__ import annotations

import bz2
import json
import lzma
import os
import struct
import zlib
from dataclasses import dataclass, field

try:
    import zstandard as _zstd
except ImportError:
    _zstd = None

MAGIC = b"Obj\x01"
SYNC_SIZE = 16
PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


class AvroError(ValueError):
    """The bytes are not a valid Avro value or container."""


# ---------------------------------------------------------------- schemas

@dataclass
class Schema:
    """A parsed schema node. ``type`` is the Avro type name."""
    type: str
    name: str | None = None          # full name of a named type
    fields: list = field(default_factory=list)   # records: [(name, Schema, default, has_default)]
    items: "Schema | None" = None    # arrays
    values: "Schema | None" = None   # maps
    branches: list = field(default_factory=list)  # unions
    symbols: list = field(default_factory=list)   # enums
    size: int = 0                    # fixed
    aliases: list = field(default_factory=list)   # other full names of a named type
    field_aliases: dict = field(default_factory=dict)  # records: other names of a field
    default: str | None = None       # enums: the symbol that stands for unknown ones


def _full_name(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def _aliases(obj: dict, full: str) -> list[str]:
    return [_full_name(a, full.rpartition(".")[0]) for a in obj.get("aliases", [])]


def parse_schema(text_or_obj, names: dict | None = None, namespace: str | None = None) -> Schema:
    """Parse Avro schema JSON (text or decoded object) into ``Schema`` nodes."""
    names = {} if names is None else names
    obj = text_or_obj
    if isinstance(obj, bytes):
        obj = obj.decode("utf-8")
    if isinstance(obj, str) and obj.lstrip()[:1] in ("{", "[", '"'):
        obj = json.loads(obj)
    if isinstance(obj, list):
        return Schema("union", branches=[parse_schema(b, names, namespace) for b in obj])
    if isinstance(obj, str):
        if obj in PRIMITIVES:
            return Schema(obj)
        full = _full_name(obj, namespace)
        if full in names:
            return names[full]
        if obj in names:
            return names[obj]
        raise AvroError(f"unknown type {obj}")
    t = obj.get("type")
    if isinstance(t, (list, dict)) or (t not in PRIMITIVES and t not in
                                       ("record", "error", "enum", "array", "map", "fixed")):
        return parse_schema(t, names, namespace)
    if t in PRIMITIVES:
        return Schema(t)
    if t in ("record", "error"):
        ns = obj.get("namespace", namespace if "." not in obj["name"] else None)
        full = _full_name(obj["name"], ns)
        node = Schema("record", name=full, aliases=_aliases(obj, full))
        names[full] = node
        inner_ns = full.rsplit(".", 1)[0] if "." in full else None
        for f in obj.get("fields", []):
            node.fields.append((f["name"], parse_schema(f["type"], names, inner_ns),
                                f.get("default"), "default" in f))
            if f.get("aliases"):
                node.field_aliases[f["name"]] = f["aliases"]
        return node
    if t == "enum":
        full = _full_name(obj["name"], obj.get("namespace", namespace))
        node = Schema("enum", name=full, symbols=list(obj["symbols"]), aliases=_aliases(obj, full),
                      default=obj.get("default"))
        names[full] = node
        return node
    if t == "fixed":
        full = _full_name(obj["name"], obj.get("namespace", namespace))
        node = Schema("fixed", name=full, size=int(obj["size"]), aliases=_aliases(obj, full))
        names[full] = node
        return node
    if t == "array":
        return Schema("array", items=parse_schema(obj["items"], names, namespace))
    if t == "map":
        return Schema("map", values=parse_schema(obj["values"], names, namespace))
    raise AvroError(f"bad schema {obj!r}")


def type_name(s: Schema) -> str:
    """The name Avro JSON uses for a union branch: full name or primitive name."""
    return s.name if s.name else s.type


def schema_label(s: Schema) -> str:
    """A record's full name, or the members of a union joined by ``|``."""
    if s.type == "union":
        return "|".join(type_name(b) for b in s.branches)
    return type_name(s)


# ---------------------------------------------------------------- decoding

class Reader:
    __slots__ = ("buf", "pos")

    def __init__(self, buf: bytes, pos: int = 0):
        self.buf = buf
        self.pos = pos

    def long(self) -> int:
        buf, pos = self.buf, self.pos
        shift = 0
        acc = 0
        while True:
            if pos >= len(buf):
                raise AvroError("truncated varint")
            b = buf[pos]
            pos += 1
            acc |= (b & 0x7F) << shift
            if not b & 0x80:
                break
            shift += 7
            if shift > 63:
                raise AvroError("varint too long")
        self.pos = pos
        return (acc >> 1) ^ -(acc & 1)

    def take(self, n: int) -> bytes:
        if n < 0 or self.pos + n > len(self.buf):
            raise AvroError("truncated data")
        out = self.buf[self.pos:self.pos + n]
        self.pos += n
        return bytes(out)

    def skip(self, n: int) -> None:
        if n < 0 or self.pos + n > len(self.buf):
            raise AvroError("truncated data")
        self.pos += n


def make_decoder(s: Schema, union=None):
    """A function ``Reader -> value`` for schema ``s``.

    Records decode to dicts, unions to the branch value, enums to the symbol,
    bytes and fixed to ``bytes``. ``union`` may give, for a union schema, a
    function of branch number and value that shapes the union's values.
    """
    t = s.type
    if t == "null":
        return lambda r: None
    if t == "boolean":
        def dec_bool(r):
            v = r.take(1)[0]
            if v > 1:
                raise AvroError("bad boolean")
            return v == 1
        return dec_bool
    if t == "int":
        def dec_int(r):
            v = r.long()
            if not -(1 << 31) <= v < (1 << 31):
                raise AvroError("int out of range")
            return v
        return dec_int
    if t == "long":
        return Reader.long
    if t == "float":
        return lambda r: struct.unpack("<f", r.take(4))[0]
    if t == "double":
        return lambda r: struct.unpack("<d", r.take(8))[0]
    if t == "bytes":
        return lambda r: r.take(r.long())
    if t == "string":
        return lambda r: r.take(r.long()).decode("utf-8")
    if t == "fixed":
        return lambda r: r.take(s.size)
    if t == "enum":
        def dec_enum(r):
            i = r.long()
            if not 0 <= i < len(s.symbols):
                raise AvroError("bad enum index")
            return s.symbols[i]
        return dec_enum
    if t == "array":
        item = make_decoder(s.items, union)

        def dec_array(r):
            out = []
            while True:
                n = r.long()
                if n == 0:
                    return out
                if n < 0:
                    r.long()
                    n = -n
                for _ in range(n):
                    out.append(item(r))
        return dec_array
    if t == "map":
        val = make_decoder(s.values, union)

        def dec_map(r):
            out = {}
            while True:
                n = r.long()
                if n == 0:
                    return out
                if n < 0:
                    r.long()
                    n = -n
                for _ in range(n):
                    k = r.take(r.long()).decode("utf-8")
                    out[k] = val(r)
        return dec_map
    if t == "union":
        decs = [make_decoder(b, union) for b in s.branches]
        shape = union(s) if union else None

        def dec_union(r):
            i = r.long()
            if not 0 <= i < len(decs):
                raise AvroError("bad union index")
            return shape(i, decs[i](r)) if shape else decs[i](r)
        return dec_union
    if t == "record":
        # Recursive records: resolve the field decoders lazily.
        cache: list = []

        def dec_record(r):
            if not cache:
                cache.extend((n, make_decoder(fs, union)) for n, fs, _, _ in s.fields)
            return {n: d(r) for n, d in cache}
        return dec_record
    raise AvroError(f"cannot decode {t}")


def union_branches(s: Schema):
    """Unions as (mark, branch schema, value), for writers that must name the branch (Avro JSON)."""
    return lambda i, v: ("__branch__", s.branches[i], v)


# ---------------------------------------------------------------- containers

@dataclass
class Header:
    meta: dict
    sync: bytes
    end: int            # offset of the first block

    @property
    def codec(self) -> str:
        return self.meta.get("avro.codec", b"null").decode("utf-8") or "null"

    @property
    def schema_json(self) -> str:
        return self.meta["avro.schema"].decode("utf-8")


def read_header(buf: bytes) -> Header:
    if buf[:4] != MAGIC:
        raise AvroError("not an Avro container")
    r = Reader(buf, 4)
    meta = {}
    while True:
        n = r.long()
        if n == 0:
            break
        if n < 0:
            r.long()
            n = -n
        for _ in range(n):
            k = r.take(r.long()).decode("utf-8")
            meta[k] = r.take(r.long())
    if "avro.schema" not in meta:
        raise AvroError("header has no schema")
    sync = r.take(SYNC_SIZE)
    return Header(meta, sync, r.pos)


def decompress(codec: str, data: bytes) -> bytes:
    if codec == "null":
        return data
    if codec == "deflate":
        d = zlib.decompressobj(-15)
        out = d.decompress(data) + d.flush()
        if d.unused_data or not d.eof:
            raise AvroError("bad deflate block")
        return out
    if codec == "bzip2":
        return bz2.decompress(data)
    if codec == "xz":
        return lzma.decompress(data)
    if codec == "zstandard" and _zstd is not None:
        return _zstd.ZstdDecompressor().decompressobj().decompress(data)
    raise AvroError(f"unsupported codec {codec}")


def compress(codec: str, data: bytes) -> bytes:
    if codec == "null":
        return data
    if codec == "deflate":
        c = zlib.compressobj(6, zlib.DEFLATED, -15)
        return c.compress(data) + c.flush()
    if codec == "bzip2":
        return bz2.compress(data)
    if codec == "xz":
        return lzma.compress(data)
    if codec == "zstandard" and _zstd is not None:
        return _zstd.ZstdCompressor().compress(data)
    raise AvroError(f"unsupported codec {codec}")


def blocks(buf: bytes, header: Header):
    """Yield (record count, decompressed data) per block, checking sizes and sync markers."""
    r = Reader(buf, header.end)
    codec = header.codec
    while r.pos < len(buf):
        count = r.long()
        size = r.long()
        if count < 0 or size < 0:
            raise AvroError("negative block count or size")
        data = r.take(size)
        if r.take(SYNC_SIZE) != header.sync:
            raise AvroError("sync marker mismatch")
        yield count, decompress(codec, data)


def read_records(buf: bytes, header: Header, decode) -> list:
    """The records of a whole container, each read by ``decode``.

    Raises ``AvroError`` unless every block decodes to its end with exactly its
    record count, so a damaged file yields nothing.
    """
    records = []
    for count, data in blocks(buf, header):
        r = Reader(data)
        for _ in range(count):
            records.append(decode(r))
        if r.pos != len(data):
            raise AvroError("block has trailing bytes")
    return records


def decode_container(buf: bytes, tagged: bool = False):
    """(header, writer schema, list of records) for a whole container."""
    header = read_header(buf)
    schema = parse_schema(header.schema_json)
    return header, schema, read_records(buf, header, make_decoder(schema, union_branches if tagged else None))


def inspect_container(buf: bytes) -> tuple[str | None, str | None, bool, int | None]:
    """(schema label, codec, ok, records) for one container's bytes."""
    try:
        header = read_header(buf)
        schema = parse_schema(header.schema_json)
        label, codec = schema_label(schema), header.codec
    except (AvroError, ValueError, KeyError, IndexError, UnicodeDecodeError):
        return None, None, False, None
    try:
        _, _, records = decode_container(buf)
        return label, codec, True, len(records)
    except (AvroError, ValueError, KeyError, IndexError, UnicodeDecodeError, zlib.error,
            OSError, lzma.LZMAError, struct.error):
        return label, codec, False, None


# ---------------------------------------------------------------- encoding

def _zigzag(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n & ~0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def make_encoder(s: Schema):
    """A function ``(value, bytearray) -> None`` appending the encoding of value."""
    t = s.type
    if t == "null":
        return lambda v, out: None
    if t == "boolean":
        return lambda v, out: out.append(1 if v else 0)
    if t == "int":
        def enc_int(v, out):
            if not -(1 << 31) <= v < (1 << 31):
                raise AvroError("int out of range")
            out += _zigzag(v)
        return enc_int
    if t == "long":
        return lambda v, out: out.extend(_zigzag(v))
    if t == "float":
        return lambda v, out: out.extend(struct.pack("<f", v))
    if t == "double":
        return lambda v, out: out.extend(struct.pack("<d", v))
    if t in ("bytes", "string"):
        def enc_bytes(v, out):
            b = v.encode("utf-8") if isinstance(v, str) else bytes(v)
            out += _zigzag(len(b))
            out += b
        return enc_bytes
    if t == "fixed":
        return lambda v, out: out.extend(bytes(v))
    if t == "enum":
        return lambda v, out: out.extend(_zigzag(s.symbols.index(v)))
    if t == "array":
        item = make_encoder(s.items)

        def enc_array(v, out):
            if v:
                out += _zigzag(len(v))
                for x in v:
                    item(x, out)
            out.append(0)
        return enc_array
    if t == "map":
        val = make_encoder(s.values)

        def enc_map(v, out):
            if v:
                out += _zigzag(len(v))
                for k, x in v.items():
                    kb = k.encode("utf-8")
                    out += _zigzag(len(kb))
                    out += kb
                    val(x, out)
            out.append(0)
        return enc_map
    if t == "union":
        encs = [make_encoder(b) for b in s.branches]
        null_index = next((i for i, b in enumerate(s.branches) if b.type == "null"), None)
        other = [i for i, b in enumerate(s.branches) if b.type != "null"]

        def enc_union(v, out):
            if isinstance(v, dict) and "__branch__" in v:
                i, v = v["__branch__"], v["value"]
            elif isinstance(v, dict) and v and len(other) > 1 and all(k.startswith("member") for k in v):
                # Spark's shape for such a union: one field per non-null branch.
                set_ = [(int(k[6:]), x) for k, x in v.items() if x is not None]
                i, v = (other[set_[0][0]], set_[0][1]) if set_ else (None, None)
            elif v is None:
                i = None
            elif len(other) == 1:
                i = other[0]
            else:
                i = next((j for j in other if _fits(s.branches[j], v)), None)
                if i is None:
                    raise AvroError("value fits no union branch")
            if i is None:
                if null_index is None:
                    raise AvroError("null for a union without null")
                out += _zigzag(null_index)
                return
            out += _zigzag(i)
            encs[i](v, out)
        return enc_union
    if t == "record":
        cache: list = []

        def enc_record(v, out):
            if not cache:
                cache.extend((n, make_encoder(fs)) for n, fs, _, _ in s.fields)
            for n, e in cache:
                e(v.get(n) if isinstance(v, dict) else getattr(v, n), out)
        return enc_record
    raise AvroError(f"cannot encode {t}")


def _fits(b: Schema, v) -> bool:
    """Whether a Python value can be written as branch ``b`` (first fit wins)."""
    t = b.type
    if t == "boolean":
        return isinstance(v, bool)
    if t in ("int", "long"):
        return isinstance(v, int) and not isinstance(v, bool) and (t == "long" or -(1 << 31) <= v < (1 << 31))
    if t in ("float", "double"):
        return isinstance(v, float)
    if t == "string":
        return isinstance(v, str)
    if t == "enum":
        return isinstance(v, str) and v in b.symbols
    if t == "bytes":
        return isinstance(v, (bytes, bytearray))
    if t == "fixed":
        return isinstance(v, (bytes, bytearray)) and len(v) == b.size
    if t == "array":
        return isinstance(v, list)
    if t == "map":
        return isinstance(v, dict)
    if t == "record":
        return isinstance(v, dict) and set(v) <= {n for n, _, _, _ in b.fields}
    return False


#: A block is written once it holds so much, however few its records.
BLOCK_BYTES = 4 << 20


class ContainerWriter:
    """Write records to a binary stream as one Avro object container file."""

    def __init__(self, stream, schema_json: str, codec: str = "deflate", block_records: int = 4096):
        self.stream = stream
        self.schema = parse_schema(schema_json)
        self.encode = make_encoder(self.schema)
        self.codec = codec
        self.block_records = block_records
        self.sync = os.urandom(SYNC_SIZE)
        self.buf = bytearray()
        self.pending = 0
        self.count = 0
        meta = {"avro.schema": schema_json.encode("utf-8"), "avro.codec": codec.encode("utf-8")}
        head = bytearray(MAGIC)
        head += _zigzag(len(meta))
        for k, v in meta.items():
            kb = k.encode("utf-8")
            head += _zigzag(len(kb)) + kb + _zigzag(len(v)) + v
        head.append(0)
        head += self.sync
        stream.write(bytes(head))

    def write(self, record) -> None:
        self.encode(record, self.buf)
        self.pending += 1
        self.count += 1
        if self.pending >= self.block_records or len(self.buf) >= BLOCK_BYTES:
            self.flush()

    def flush(self) -> None:
        if not self.pending:
            return
        data = compress(self.codec, bytes(self.buf))
        self.stream.write(_zigzag(self.pending) + _zigzag(len(data)) + data + self.sync)
        self.buf = bytearray()
        self.pending = 0

    def close(self) -> None:
        self.flush()
