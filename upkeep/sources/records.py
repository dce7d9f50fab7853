"""Strict JSON records: one object per line, every field present, no NaN or infinity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _json_safe(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd").alias(field.name)
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss").alias(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
        return F.when(bad, F.raise_error(F.lit(f"non-finite value in column {field.name}"))) \
            .otherwise(c).alias(field.name)
    return c


def invalid_records(df: DataFrame) -> DataFrame:
    """Rows that strict JSON cannot hold: NaN or infinite floating-point values."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    if not floats:
        return df.limit(0)
    cond = None
    for n in floats:
        c = F.isnan(n) | (F.abs(n) == F.lit(float("inf")))
        cond = c if cond is None else (cond | c)
    return df.where(cond)


def write_json_records(df: DataFrame, path: str) -> None:
    """Write one JSON record per row with nulls written explicitly.

    A non-finite number fails the task that meets it, so the job aborts and commits
    nothing: the write is refused as a whole, in the same pass that writes it.
    """
    out = df.select(*[_json_safe(f) for f in df.schema.fields])
    out.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)
