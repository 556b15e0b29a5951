"""Struct types written as ``"name type, name type"``, usable before any Spark session exists."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_SIMPLE: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def _type(name: str) -> DataType:
    m = _DECIMAL.fullmatch(name)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[name]


def struct(spec: str) -> StructType:
    """``struct("id bigint, avg decimal(18,2)")``: nullable fields in the order given."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, kind = part.split(None, 1)
        fields.append(StructField(name, _type(kind.strip())))
    return StructType(fields)
