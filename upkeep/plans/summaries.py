"""Repair-time figures from small stored summaries instead of the failure log.

One summary per month, area, canteen and failure type holds counts, the sum of the repair minutes, a
quantile sketch of them and a distinct-count sketch of the technicians. Sketches merge, so any choice
of months, areas and canteens is answered from the summaries alone, however long the log is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.functions.rules import ALL_VALUES
from upkeep.plans.failures import read_failures, select_failures
from upkeep.sources.tables import new_run_dir, publish, read_current

DIMENSIONS = ["month_name", "area", "site", "failure_type"]
#: Sketch sizes: quantiles are off by about 0.4 % of the ranks, distinct counts by 0.8 %.
QUANTILE_K, DISTINCT_LG_K = 800, 14


def summarize_repairs(failures: DataFrame) -> DataFrame:
    """One row per month, area, canteen and failure type. Unknown technicians ('NAN') do not count."""
    technician = F.when(F.col("technician") != "NAN", F.col("technician"))
    return failures.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("failures"), F.count("repair_min").alias("timed"), F.sum("repair_min").alias("repair_min"),
        F.kll_sketch_agg_double("repair_min", F.lit(QUANTILE_K)).alias("minutes"),
        F.hll_sketch_agg(technician, F.lit(DISTINCT_LG_K)).alias("technicians"))


def repair_figures(summaries: DataFrame) -> DataFrame:
    """Figures per failure type, and over all types in a row without one, which is always there."""
    merged = [F.coalesce(F.sum("failures"), F.lit(0)).alias("failures"), F.sum("timed").alias("timed"),
              F.coalesce(F.sum("repair_min"), F.lit(0.0)).alias("total_repair_min"),
              F.kll_merge_agg_double("minutes", F.lit(QUANTILE_K)).alias("minutes"),
              F.hll_union_agg("technicians").alias("technicians")]
    rows = summaries.groupBy("failure_type").agg(*merged).unionByName(
        summaries.agg(*merged).withColumn("failure_type", F.lit(None).cast("string")))

    def quantile(share: float) -> Column:
        return F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_double("minutes", F.lit(share)))

    return rows.select("failure_type", "failures", "total_repair_min", quantile(0.5).alias("p50_min"),
                       quantile(0.9).alias("p90_min"), F.hll_sketch_estimate("technicians").cast("double").alias("technicians"))


def ask_summaries(spark: SparkSession, summaries: str, months=(), areas=(), sites=()) -> DataFrame:
    """Repair figures of the chosen months, areas and canteens from the summaries stored at ``summaries``.

    An empty choice or one with TODOS takes all values; 'NAN' stands for missing ones.
    """
    return repair_figures(select_failures(read_current(spark, summaries), months, areas, sites))


def repair_time_summaries(spark: SparkSession, data_dir: str, months=("ENERO", "FEBRERO", "MARZO", "ABRIL"),
                          areas=("COCINA", "LAVADO", "NAN"), sites=(ALL_VALUES,), target: str | None = None) -> DataFrame:
    """Write the summaries of the failure log, then answer one choice from them."""
    path = target or new_run_dir(spark, "repair-summaries")
    publish(summarize_repairs(read_failures(spark, data_dir)), path)
    return ask_summaries(spark, path, months, areas, sites)
