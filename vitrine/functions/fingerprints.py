"""Tell whether saved progress belongs to the same input and parameters."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.frames import small_frame


def fingerprint(df: DataFrame, *params) -> str:
    """A digest of the rows of ``df``, in any order, and of ``params``."""
    columns = sorted(df.columns)
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((columns, row[0], row[1], params)).encode()).hexdigest()[:16]


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing is at the path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def folder_for(spark: SparkSession, folder: str, identity: str) -> str:
    """``folder`` if it is new or was begun with ``identity``, else its subfolder for ``identity``."""
    path = f"{folder}/input-id"
    try:
        known = spark.read.schema("id string").parquet(path).first()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        known = None
    if known is None:
        small_frame(spark, [(identity,)], "id string").write.mode("append").parquet(path)
        return folder
    return folder if known["id"] == identity else f"{folder}/{identity}"
