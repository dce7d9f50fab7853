"""Table-wide cleaning and shaping: text normalisation, projection, cell cleaning,
distinct values and unions of exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upkeep.functions.text import norm_or, strip


def normalize_text(df: DataFrame, columns, missing: str = "NAN") -> DataFrame:
    """Trim and upper-case whichever of ``columns`` exist; null becomes ``missing``."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: norm_or(c, missing) for c in present})


def clean_cells(df: DataFrame) -> DataFrame:
    """Every cell as trimmed text; missing and non-finite numbers become null."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(~(F.isnan(c) | (F.abs(c) == F.lit(float("inf")))), c)
        out.append(strip(c.cast("string")).alias(f.name))
    return df.select(*out)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-null values of a column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


def union_exports(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates and filling absent columns."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
