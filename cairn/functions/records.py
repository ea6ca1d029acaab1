"""Record expressions: Avro JSON text and null-safe record equality.

The encoding follows an Avro schema to any depth with built-in expressions: a
union value that isn't null is an object keyed by its type's name, and every
field of a record is written, in schema order. Unions may have one type beside
null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.sources.avro.codec import Schema, parse_schema, type_name

_TYPES = {"string": T.StringType(), "enum": T.StringType(), "bytes": T.StringType(), "fixed": T.StringType(),
          "int": T.IntegerType(), "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
          "boolean": T.BooleanType()}


def _optional(union: Schema) -> Schema:
    """The one type that a union has beside null."""
    others = [b for b in union.branches if b.type != "null"]
    if len(others) != 1:
        raise TypeError(f"a union needs one type beside null, not {', '.join(map(type_name, others))}")
    return others[0]


def _encoded(value: Column, s: Schema) -> Column:
    if s.type == "union":
        inner = _optional(s)
        return F.when(value.isNotNull(), F.struct(_encoded(value, inner).alias(type_name(inner))))
    if s.type == "record":
        return F.struct(*(_encoded(value.getField(n), field).alias(n) for n, field, *_ in s.fields))
    if s.type == "array":
        return F.transform(value, lambda x: _encoded(x, s.items))
    if s.type == "map":
        return F.transform_values(value, lambda _, x: _encoded(x, s.values))
    return F.decode(value, "ISO-8859-1") if s.type in ("bytes", "fixed") else value


def _json_type(s: Schema) -> T.DataType:
    """The type that the encoded form of a schema's values has."""
    if s.type == "union":
        inner = _optional(s)
        return T.StructType([T.StructField(type_name(inner), _json_type(inner))])
    if s.type == "record":
        return T.StructType([T.StructField(n, _json_type(field)) for n, field, *_ in s.fields])
    if s.type == "array":
        return T.ArrayType(_json_type(s.items))
    return T.MapType(T.StringType(), _json_type(s.values)) if s.type == "map" else _TYPES[s.type]


def _decoded(value: Column, s: Schema) -> Column:
    if s.type == "union":
        inner = _optional(s)
        return F.when(value.isNotNull(), _decoded(value.getField(type_name(inner)), inner))
    if s.type == "record":
        return F.struct(*(_decoded(value.getField(n), field).alias(n) for n, field, *_ in s.fields))
    if s.type == "array":
        return F.transform(value, lambda x: _decoded(x, s.items))
    if s.type == "map":
        return F.transform_values(value, lambda _, x: _decoded(x, s.values))
    return F.encode(value, "ISO-8859-1") if s.type in ("bytes", "fixed") else value


def to_avro_json(avro_schema: str) -> Column:
    """The row, whose columns are the fields of a record schema, as Avro JSON text.

    Text is written byte for byte, so equal rows give identical text.
    """
    fields = parse_schema(avro_schema).fields
    return F.to_json(F.struct(*(_encoded(F.col(n), s).alias(n) for n, s, *_ in fields)), {"ignoreNullFields": "false"})


def from_avro_json(text: Column, avro_schema: str) -> Column:
    """Inverse of ``to_avro_json``: a struct of the schema's fields. Text that isn't such JSON fails the job."""
    schema = parse_schema(avro_schema)
    return _decoded(F.from_json(text, _json_type(schema), {"mode": "FAILFAST"}), schema)


def records_equal(left: list[Column], right: list[Column]) -> Column:
    """True when every field pair is equal, null counting as equal to null."""
    return F.struct(*left).eqNullSafe(F.struct(*right))
