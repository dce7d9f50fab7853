"""Running counts kept current as files arrive: work orders and corrective history.

Aggregates live in Spark's state store, keyed by group, and the checkpoint records which
files have been read, so a restarted run counts no file twice. No watermark is set:
lines dated months before their file, or history rows years older than the rest, still
count, because the counts are per file period or per completion month, not per arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.functions.text import strip
from upkeep.plans.history import clean_history, is_closed
from upkeep.plans.work_orders import prepare_work_orders, with_file_period
from upkeep.sources.tables import new_run_dir, table_path
from upkeep.sources.versions import VersionedTable
from upkeep.streaming.common import run_all_available, run_available, stream_files

#: Each trigger rewrites the counts, so it takes many files; the limit bounds what a stop repeats.
FILES_PER_TRIGGER = 1000
PERIOD = ["file_year", "month_name", "area"]


def _publish(table: VersionedTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, batch_id)
    return write


def keep_work_order_counts(spark: SparkSession, source: str, run_dir: str) -> DataFrame:
    """Process the work-order files that have arrived and return the current counts per
    file year, file month and area: lines and distinct trimmed order numbers.

    Two stateful streams share the source: one counts lines per period, the other drops
    repeated (period, order) pairs before counting, which keeps distinct counts exact.
    """
    lines = with_file_period(prepare_work_orders(stream_files(spark, source, FILES_PER_TRIGGER)))
    lines = lines.select(*PERIOD, strip("wonum").alias("wonum"))
    orders = VersionedTable(spark, f"{run_dir}/orders")
    distinct = VersionedTable(spark, f"{run_dir}/distinct_orders")
    run_all_available([
        (lines.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("orders"))
         .writeStream.outputMode("complete").foreachBatch(_publish(orders)), f"{run_dir}/checkpoint/orders"),
        (lines.where(F.col("wonum").isNotNull()).dropDuplicates([*PERIOD, "wonum"])
         .groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("distinct_orders"))
         .writeStream.outputMode("complete").foreachBatch(_publish(distinct)), f"{run_dir}/checkpoint/distinct_orders"),
    ])
    o = orders.read()
    d = distinct.read()
    return (o.join(d, [o[c].eqNullSafe(d[c]) for c in PERIOD], "left")
            .select(*[o[c] for c in PERIOD], "orders",
                    F.coalesce(d["distinct_orders"], F.lit(0)).alias("distinct_orders")))


def stream_work_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-order counts per file period and area, kept by a stream over the exports."""
    return keep_work_order_counts(spark, table_path(data_dir, "work_orders"), new_run_dir(spark, "work-order-counts"))


def keep_history_monthly(spark: SparkSession, source: str, run_dir: str) -> DataFrame:
    """Process the history files that have arrived and return orders, open and closed per
    year and month of the completion date."""
    rows = clean_history(stream_files(spark, source, FILES_PER_TRIGGER)).where(F.col("month_num").isNotNull())
    closed = F.count_if(is_closed())
    counts = rows.groupBy("year", "month_num").agg(
        F.count(F.lit(1)).alias("orders"), (F.count(F.lit(1)) - closed).alias("open"), closed.alias("closed"))
    table = VersionedTable(spark, f"{run_dir}/monthly")
    run_available(counts.writeStream.outputMode("complete").foreachBatch(_publish(table)),
                  f"{run_dir}/checkpoint")
    return table.read()


def stream_history_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running corrective-order counts per year and month, late rows included."""
    return keep_history_monthly(spark, table_path(data_dir, "corrective_history"), new_run_dir(spark, "history-monthly"))
