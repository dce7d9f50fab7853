"""Ranks and positions.

``ranked`` is for aggregated inputs with one row per value of a dimension (types, areas,
months), where a single ordered window is cheap. ``row_positions`` numbers any number of
rows in a total order without moving them into one task: rows are range-partitioned and
sorted, numbered inside each partition, and shifted by the row counts of the partitions
before them (one small aggregate of one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upkeep.sources.tables import stored_rows

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits

#: Up to here, a range of rows is found without numbering the whole table.
EARLY_ROWS = 100_000


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based distinct rank over a global order, for small aggregated inputs."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows in a total order with their rank; each task keeps only k rows."""
    top = df.orderBy(*order).limit(k)
    return ranked(top, order, name)


def within_group_rank(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """1-based distinct rank inside each group, for aggregated inputs."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def row_positions(df: DataFrame, order: list[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Consecutive positions start, start+1, ... in the given total order.

    The order must be total (end it with a unique column) for positions to be stable.
    """
    cols = df.columns
    parted = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rid = F.monotonically_increasing_id()
    with_id = stored_rows(parted.select(*cols, F.shiftright(rid, _LOCAL_BITS).alias("_part"),
                                        (rid.bitwiseAND((1 << _LOCAL_BITS) - 1)).alias("_local")), "positions")
    sizes = with_id.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    # One offset row per partition: a bounded, broadcastable side.
    return (with_id.join(F.broadcast(offsets), "_part")
            .select(*cols, (F.col("_offset") + F.col("_local") + start).alias(name)))


def scan_range(df: DataFrame, order: list[Column], start: int, end: int, name: str = "row_index",
               early: int = EARLY_ROWS) -> DataFrame:
    """Rows start..end inclusive (counted from 0) of ``df`` in a total order.

    For a range that ends among the first ``early`` rows each task keeps only the rows up to its end;
    beyond that all rows are numbered.
    """
    if end < early:
        numbered = top_k(df, order, max(end + 1, 0), name).withColumn(name, F.col(name).cast("long") - 1)
    else:
        numbered = row_positions(df, order, name, start=0)
    return numbered.where(F.col(name).between(start, end)).select(name, *df.columns)


def share_of_total(df: DataFrame, column: str, name: str = "pct") -> DataFrame:
    """Each row's percentage of the column's total, for aggregated rows (one per group)."""
    total = df.agg(F.sum(column)).scalar()
    return df.withColumn(name, F.try_divide(F.col(column) * 100.0, total))
