"""The reliability dashboard for a choice of months, areas and canteens.

Figures cover the chosen failures; ratings compare them with thresholds of the whole log, and
work orders follow the chosen months only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.functions.metrics import rate_higher_is_worse, rate_lower_is_worse, round2_exact
from upkeep.plans.failures import (DEFAULT_YEAR, area_repairs, month_condition, monthly_report, pooled, read_failures,
                                   select_failures, site_reliability, thresholds, type_counts,
                                   work_orders_in_failure_months)
from upkeep.plans.work_orders import area_counts, read_work_orders, with_total

#: Choices that are followed side by side: months, areas and sites; a missing list means all.
SELECTIONS = {
    "quarter": {"months": ["ENERO", "FEBRERO", "MARZO"], "areas": ["COCINA", "LAVADO", "NAN"]},
    "central": {"sites": ["COMEDOR CENTRAL"]},
}


def chosen_work_orders(work_orders: DataFrame, failures: DataFrame, months) -> DataFrame:
    """Work orders of the chosen months, as far as the whole failure log has them."""
    return work_orders_in_failure_months(work_orders, failures).where(month_condition(months))


def selected_summary(failures: DataFrame, work_orders: DataFrame, year: int, months=(), areas=(), sites=()) -> DataFrame:
    """The executive summary of the chosen failures; no row if there are none.

    The worst months are given only when all months of the log are chosen.
    """
    limits = thresholds(failures, year).select(F.struct("*")).scalar()
    orders = chosen_work_orders(work_orders, failures, months).agg(F.count(F.lit(1))).scalar()
    all_months = failures.agg(F.count_if(~F.coalesce(month_condition(months), F.lit(False))) == 0).scalar()
    n = F.col("failures")
    figures = pooled(select_failures(failures, months, areas, sites), year).where(n > 0).select(
        "failures", round2_exact(F.col("total_repair_min") / n).alias("mttr_min"),
        round2_exact(F.col("hours") / n * 60).alias("mtbf_min"), orders.cast("long").alias("work_orders"),
        *[F.when(all_months, F.col(c)).alias(c) for c in ("worst_mttr_month", "highest_mtbf_month", "lowest_mtbf_month")])
    return figures.select(
        "failures", "mttr_min", "mtbf_min", "work_orders",
        rate_higher_is_worse(F.col("mttr_min"), limits["mttr_p75"], limits["mttr_p50"]).alias("mttr_status"),
        rate_lower_is_worse(F.col("mtbf_min"), limits["mtbf_p25"], limits["mtbf_p50"]).alias("mtbf_status"),
        "worst_mttr_month", "highest_mtbf_month", "lowest_mtbf_month")


def filtered_executive_summary(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                               selections: dict[str, dict] | None = None) -> DataFrame:
    """One summary row for each named selection that keeps any failure."""
    failures, work_orders = read_failures(spark, data_dir), read_work_orders(spark, data_dir)
    rows = [selected_summary(failures, work_orders, year, **chosen).select(F.lit(name).alias("selection"), "*")
            for name, chosen in (selections or SELECTIONS).items()]
    return reduce(DataFrame.unionByName, rows)


def filtered_reliability_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                                months=("ENERO", "FEBRERO", "MARZO", "ABRIL"), areas=("COCINA", "LAVADO", "NAN"),
                                sites=("TODOS",)) -> DataFrame:
    """By month, area, canteen and failure type, and work orders by area, in one table."""
    failures = read_failures(spark, data_dir)
    kept = select_failures(failures, months, areas, sites)
    orders = with_total(area_counts(chosen_work_orders(read_work_orders(spark, data_dir), failures, months)))
    sections = [("month", monthly_report(kept, year), "month_name", "failures"), ("area", area_repairs(kept), "area", "failures"),
                ("site", site_reliability(kept, year), "site", "failures"),
                ("failure_type", type_counts(kept), "failure_type", "failures"), ("work_orders", orders, "area", "orders")]
    figures = ["total_repair_min", "mttr_min", "mtbf_min", "mttr_trend", "mtbf_trend"]
    return reduce(DataFrame.unionByName, [
        table.select(F.lit(name).alias("section"), F.col(item).alias("item"), F.col(total).cast("long").alias("total"),
                     *[F.col(c).cast("double").alias(c) if c in table.columns else F.lit(None).cast("double").alias(c)
                       for c in figures])
        for name, table, item, total in sections])
