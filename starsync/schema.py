"""Declared table schemas as explicit Spark types (usable before a session exists)."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(19, 4)
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def struct(*columns: tuple[str, DataType]) -> StructType:
    """A schema from (name, type) pairs; every column nullable."""
    return StructType([StructField(name, dtype, True) for name, dtype in columns])
