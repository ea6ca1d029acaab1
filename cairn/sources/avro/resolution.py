"""Reading Avro data that was written under one schema as another.

``compile_reader`` turns the two schemas into one function, so that matching
names, widening numbers and filling in defaults is settled once for a file, not
for every record. Fields that the reader doesn't ask for are stepped over
without being decoded. Values come out in the shape that Spark rows have.
"""

from __future__ import annotations

from collections.abc import Callable

from cairn.sources.avro.codec import AvroError, Reader, Schema, make_decoder, type_name

_WIDER = {"int": {"long", "float", "double"}, "long": {"float", "double"}, "float": {"double"},
          "string": {"bytes"}, "bytes": {"string"}}
_NAMED = {"record", "enum", "fixed"}
Decoder = Callable[[Reader], object]


class SchemaMismatch(AvroError):
    """Data of the writer's schema can't be read with the reader's."""


def same_name(writer: Schema, reader: Schema) -> bool:
    """Whether a named type is the reader's, under its own name, an alias, or in another namespace."""
    last = lambda name: name.rsplit(".", 1)[-1]
    return writer.name in (reader.name, *reader.aliases) or last(writer.name) == last(reader.name)


def _matches(writer: Schema, reader: Schema, widened: bool) -> bool:
    if writer.type != reader.type:
        return widened and reader.type in _WIDER.get(writer.type, ())
    return writer.type not in _NAMED or same_name(writer, reader)


def _members(union: Schema) -> Callable[[int, object], object]:
    """Values of a union as Spark has them: with several branches beside null, one field for each."""
    members = [i for i, b in enumerate(union.branches) if b.type != "null"]
    if len(members) <= 1:
        return lambda i, value: value
    return lambda i, value: {f"member{n}": value if m == i else None for n, m in enumerate(members)} if i in members else None


def default_value(schema: Schema, default: object) -> object:
    """A field's default, as the schema's JSON states it, as a value."""
    if schema.type == "union":
        return _members(schema)(0, default_value(schema.branches[0], default))
    if schema.type == "record":
        given = {n: default[n] if n in default else own for n, _, own, has in schema.fields if has or n in default}
        if lacking := [n for n, *_ in schema.fields if n not in given]:
            raise SchemaMismatch(f"the default of {schema.name} lacks {', '.join(lacking)}")
        return {n: default_value(field, given[n]) for n, field, *_ in schema.fields}
    if schema.type == "array":
        return [default_value(schema.items, x) for x in default]
    if schema.type == "map":
        return {k: default_value(schema.values, x) for k, x in default.items()}
    if schema.type in ("bytes", "fixed"):
        return default.encode("latin-1")
    return float(default) if schema.type in ("float", "double") else default


def skipper(schema: Schema, known: dict | None = None) -> Decoder:
    """A function that steps over a value of ``schema``."""
    known = {} if known is None else known
    kind = schema.type
    if kind in ("null", "boolean", "float", "double", "fixed"):
        size = {"null": 0, "boolean": 1, "float": 4, "double": 8}.get(kind, schema.size)
        return lambda r: r.skip(size)
    if kind in ("int", "long", "enum"):
        return Reader.long
    if kind in ("bytes", "string"):
        return lambda r: r.skip(r.long())
    if kind == "union":
        branches = [skipper(b, known) for b in schema.branches]
        return lambda r: _branch(r, branches)(r)
    if kind == "record":
        if id(schema) not in known:  # a record may hold itself
            known[id(schema)] = steps = []
            steps.extend(skipper(field, known) for _, field, *_ in schema.fields)
        steps = known[id(schema)]

        def record(r: Reader) -> None:
            for step in steps:
                step(r)
        return record
    step = skipper(schema.items or schema.values, known)

    def blocks(r: Reader) -> None:
        while n := r.long():
            if n < 0:
                r.skip(r.long())
                continue
            for _ in range(n):
                if kind == "map":
                    r.skip(r.long())
                step(r)
    return blocks


def _branch(r: Reader, branches: list) -> object:
    i = r.long()
    if not 0 <= i < len(branches):
        raise AvroError("bad union index")
    return branches[i]


def compile_reader(writer: Schema, reader: Schema, known: dict | None = None) -> Decoder:
    """A function that decodes the writer's values as the reader's.

    Record fields are matched by name, then by alias, never by position; one
    that the writer lacks gets its default. Numbers widen, text and bytes turn
    into each other, and an unknown enum symbol becomes the reader's default.
    Raises ``SchemaMismatch`` if no value could be read, or later for a value
    of a union branch or a symbol that the reader has no place for.
    """
    known = {} if known is None else known
    if writer.type == "union":
        return _from_union(writer, reader, known)
    if reader.type == "union":
        shape = _members(reader)
        for widened in (False, True):
            for i, branch in enumerate(reader.branches):
                if _matches(writer, branch, widened):
                    inner = compile_reader(writer, branch, known)
                    return lambda r: shape(i, inner(r))
        raise SchemaMismatch(f"{type_name(writer)} is no branch of the reader's union")
    if not _matches(writer, reader, widened=True):
        raise SchemaMismatch(f"{type_name(writer)} can't be read as {type_name(reader)}")
    kind = reader.type
    if kind == "record":
        return _record(writer, reader, known)
    if kind == "enum":
        return _enum(writer, reader)
    if kind == "fixed" and writer.size != reader.size:
        raise SchemaMismatch(f"{writer.name} has {writer.size} bytes, not {reader.size}")
    if kind in ("array", "map"):
        inner = compile_reader(writer.items or writer.values, reader.items or reader.values, known)
        return _blocks(inner, kind == "map")
    decode = make_decoder(writer)
    if writer.type != kind and kind in ("float", "double"):
        return lambda r: float(decode(r))
    if {writer.type, kind} == {"string", "bytes"}:
        return make_decoder(reader)  # both are written alike
    return decode


def _from_union(writer: Schema, reader: Schema, known: dict) -> Decoder:
    branches, reasons = [], []
    for branch in writer.branches:
        try:
            branches.append(compile_reader(branch, reader, known))
        except SchemaMismatch as e:
            reasons.append(e)

            def misfit(r: Reader, reason: SchemaMismatch = e) -> object:
                raise reason
            branches.append(misfit)
    if len(reasons) == len(branches):
        raise reasons[0] if reasons else SchemaMismatch("the writer's union has no branches")
    return lambda r: _branch(r, branches)(r)


def _record(writer: Schema, reader: Schema, known: dict) -> Decoder:
    pair = id(writer), id(reader)
    if pair not in known:  # a record may hold itself
        steps, defaults = [], {}
        written = {n for n, *_ in writer.fields}
        source = {}
        for name, field, default, has_default in reader.fields:
            found = name if name in written else next((a for a in reader.field_aliases.get(name, ()) if a in written), None)
            if found is not None:
                source[found] = name, field
            elif has_default:
                defaults[name] = default_value(field, default)
            else:
                raise SchemaMismatch(f"{writer.name} lacks {name}, for which the reader has no default")
        known[pair] = steps, defaults
        try:
            for name, field, *_ in writer.fields:
                if name in source:
                    steps.append((source[name][0], compile_reader(field, source[name][1], known)))
                else:
                    steps.append((None, skipper(field)))
        except SchemaMismatch:
            del known[pair]
            raise
    steps, defaults = known[pair]

    def record(r: Reader) -> dict:
        out = dict(defaults)
        for name, step in steps:
            if name is None:
                step(r)
            else:
                out[name] = step(r)
        return out
    return record


def _enum(writer: Schema, reader: Schema) -> Decoder:
    symbols = [s if s in reader.symbols else reader.default for s in writer.symbols]

    def enum(r: Reader) -> str:
        symbol = _branch(r, symbols)
        if symbol is None:
            raise SchemaMismatch(f"a symbol of {writer.name} is unknown to the reader")
        return symbol
    return enum


def _blocks(inner: Decoder, keyed: bool) -> Decoder:
    def blocks(r: Reader) -> list | dict:
        out = []
        while n := r.long():
            if n < 0:
                n = -n
                r.long()
            out.extend((r.take(r.long()).decode(), inner(r)) if keyed else inner(r) for _ in range(n))
        return dict(out) if keyed else out
    return blocks
