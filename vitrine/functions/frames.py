"""Small literal DataFrames built inside the JVM.

A fixed-size result computed from a few scalars (a metrics record, a
profile row, a progress entry) becomes a DataFrame through a one-row
``range`` and ``inline``, so no Python worker is needed to run it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def _literal(value, dtype: T.DataType):
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(value, float) and math.isnan(value):
        return F.lit(float("nan")).cast(dtype)
    if isinstance(value, (list, tuple)):
        inner = dtype.elementType if isinstance(dtype, T.ArrayType) else None
        return F.array(*[_literal(v, inner) if inner is not None else F.lit(v) for v in value]).cast(dtype)
    return F.lit(value).cast(dtype)


def small_frame(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A DataFrame of ``rows`` with the schema ``ddl`` (``"name type, ..."``)."""
    schema = _schema(ddl)
    if not rows:
        empty = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        return empty
    structs = [F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
