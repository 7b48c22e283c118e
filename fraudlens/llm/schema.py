"""Schemas of tables that an operator adds columns to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def added(table: DataFrame, kind: T.DataType, *names: str) -> T.StructType:
    """The table's schema with further columns of one type."""
    return T.StructType([*table.schema.fields, *(T.StructField(n, kind) for n in names)])
