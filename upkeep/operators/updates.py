"""Keyed updates expressed as joins and conditional projections.

Parquet tables cannot be updated in place, so an update computes the next state of the
table as a DataFrame, which the caller writes to a new location in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, condition: Column, values: dict[str, Column]) -> DataFrame:
    """Set columns on the rows where ``condition`` is true; other rows are unchanged."""
    return df.withColumns({c: F.when(condition, v).otherwise(F.col(c)) for c, v in values.items()})


def flag_matching_keys(df: DataFrame, key: Column, keys: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column telling whether the row's key is among ``keys._key``.

    The key set is de-duplicated first (partial aggregation), so repeated requests act
    once and the join cannot multiply rows.
    """
    distinct_keys = keys.select("_key").where(F.col("_key").isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))
    out = df.withColumn("_key", key).join(distinct_keys, "_key", "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_key")


def upsert(target: DataFrame, source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Insert new keys; on a match overwrite ``columns`` with the source's values, nulls
    included (not a coalesce, which would keep old values over new nulls)."""
    s = source.select(key, *columns, F.lit(True).alias("_in_source"))
    t = target.withColumn("_in_target", F.lit(True))
    j = t.alias("t").join(s.alias("s"), key, "full")
    in_s = F.col("_in_source").isNotNull()
    out = [F.col(key)]
    for c in target.columns:
        if c == key:
            continue
        out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                   if c in columns else F.col(f"t.{c}").alias(c))
    return j.select(*out)
