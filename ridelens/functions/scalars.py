"""One-row aggregates as typed literals.

Reports often need a whole-table figure (a total, a bound, a quantile) inside
a per-row expression. Evaluating that one-row aggregate first and passing its
value as a literal keeps each plan flat: nested scalar subqueries would repeat
the whole input plan inside every expression that uses them.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


class StructValue:
    """Fields of a struct result, each read as a typed literal column."""

    def __init__(self, value: Any, dtype: StructType):
        self._value = value
        self._dtype = dtype

    def __getitem__(self, name: str):
        field = self._dtype[name]
        v = None if self._value is None else self._value[name]
        return _literal(v, field.dataType)


def _literal(v: Any, dtype: DataType):
    if isinstance(dtype, StructType):
        return StructValue(v, dtype)
    if v is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, MapType):
        if not v:
            return F.create_map().cast(dtype)
        pairs = [part for k, x in v.items() for part in (F.lit(k), F.lit(x))]
        return F.create_map(*pairs).cast(dtype)
    if isinstance(dtype, ArrayType) and not isinstance(dtype.elementType, (MapType, StructType)):
        return F.array(*[F.lit(x) for x in v]).cast(dtype) if v else F.array().cast(dtype)
    return F.lit(v).cast(dtype)


def one_value(df: DataFrame) -> Column | StructValue:
    """The single value of a one-column, at most one-row frame; NULL when it is empty."""
    field = df.schema.fields[0]
    rows = df.take(2)
    if len(rows) > 1:
        raise ValueError("one_value expects at most one row")
    return _literal(rows[0][0] if rows else None, field.dataType)
