"""Stage tables: Parquet written in replace mode and read back, and JSON-lines records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_stage(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier version; no index column is added."""
    df.write.mode("overwrite").parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_json_lines(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write records as JSON lines (NULL fields omitted, NaN kept) and read them back."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)
    reader = df.sparkSession.read.option("allowNonNumericNumbers", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
