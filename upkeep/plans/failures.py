"""Failure log: ingestion and reliability reports (MTTR, MTBF, ratings).

A failure row carries a Spanish month name but no year, so MTBF is calendar time divided
by the number of failures, with the year passed in. Every report starts from
``clean_failures``: one typed row per raw row, repeats kept, each counted as a failure.

Plans aggregate first and only then apply windows or attach one-row results, so
unpartitioned windows only ever see one row per month, type or area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.functions.metrics import (rate_higher_is_worse, rate_lower_is_worse, round2,
                                      round2_exact)
from upkeep.functions.months import hours_in_month, month_name, month_number
from upkeep.functions.parse import PLAIN_NUMBER, plain_number
from upkeep.functions.rules import ALL_VALUES
from upkeep.functions.text import norm_or, strip
from upkeep.operators.ranking import ranked
from upkeep.plans.fragments import D_MONTHS, FAILURES_SQL, FILTER_WORK_ORDERS_SQL, _d_norm, _d_strip
from upkeep.sources.headers import english_headers
from upkeep.sources.tables import (new_run_dir, normalize_headers, publish, read_table, replace_table,
                                   require_columns, with_optional_columns)

TEXT_COLUMNS = ["month_name", "area", "site", "failure_type", "description", "owner", "technician"]
REQUIRED_COLUMNS = ["site"]
FAILURE_COLUMNS = ["month_name", "month_num", "area", "site", "failure_type", "repair_min",
                   "description", "owner", "technician"]
DEFAULT_YEAR = 2024


# ---------------------------------------------------------------- ingestion

def clean_failures(raw: DataFrame, missing: str = "NAN") -> DataFrame:
    """Typed failure rows: text trimmed and upper-cased (null as ``missing``), month
    numbered, repair minutes parsed. Fails, naming the present columns, without ``site``."""
    df = require_columns(english_headers(normalize_headers(raw), "failure_log"), REQUIRED_COLUMNS)
    df = with_optional_columns(df, TEXT_COLUMNS + ["repair_min"])
    cleaned = df.select(
        *[norm_or(c, missing).alias(c) for c in TEXT_COLUMNS],
        plain_number("repair_min").alias("repair_min"),
    )
    return cleaned.select(
        "month_name", month_number("month_name").alias("month_num"), "area", "site",
        "failure_type", "repair_min", "description", "owner", "technician")


def read_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_failures(read_table(spark, data_dir, "failure_log"))


def ingest_failure_log(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the failure workbook as a typed table, one row per input row, and return it."""
    return publish(read_failures(spark, data_dir), target or new_run_dir(spark, "failures"),
                   unknown_months=F.count_if(F.col("month_num").isNull()),
                   unreadable_repair_times=F.count_if(F.col("repair_min").isNull()))


def reject_reasons(raw: DataFrame) -> DataFrame:
    """Failure rows whose month or repair time cannot be read, with the first reason."""
    df = with_optional_columns(require_columns(english_headers(normalize_headers(raw), "failure_log"),
                                               REQUIRED_COLUMNS), ["month_name", "repair_min"])
    text = strip("repair_min")
    num = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    reason = (F.when(month_number(norm_or("month_name")).isNull(), F.lit("unknown_month"))
              .when(F.coalesce(text, F.lit("")) == "", F.lit("missing_repair_time"))
              .when(num.isNull(), F.lit("unreadable_repair_time"))
              .when(num < 0, F.lit("negative_repair_time")))
    return (df.select("month_name", "repair_min", norm_or("site").alias("site"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def failure_log_rejects(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Set aside the rows with an unreadable month or repair time, raw values kept, and return them."""
    return publish(reject_reasons(read_table(spark, data_dir, "failure_log")), target or new_run_dir(spark, "rejects"))


def store_failure_log(raw: DataFrame, clean_path: str, rejects_path: str) -> tuple[int, int]:
    """Write the typed failure table and, apart from it, the rejected rows; returns the
    rows of each. Both are versioned tables (see ``replace_table``)."""
    return (replace_table(clean_failures(raw), clean_path),
            replace_table(reject_reasons(raw), rejects_path))


# ---------------------------------------------------------------- monthly figures

def month_groups(failures: DataFrame, year: int) -> DataFrame:
    """One row per month_num (null included): failures, repair minutes and hours.

    All pooled figures derive from these at most thirteen rows, so the failure log is
    aggregated once (partial aggregation before the shuffle) however many figures use it.
    """
    return (failures.groupBy("month_num")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.coalesce(F.sum("repair_min"), F.lit(0.0)).alias("total_repair_min"))
            .withColumn("hours", F.when(F.col("month_num").isNotNull(),
                                        hours_in_month(year, "month_num"))))


def monthly_report(failures: DataFrame, year: int) -> DataFrame:
    """Per month: failures, repair minutes, MTTR and MTBF rounded, and 3-row trends."""
    g = month_groups(failures, year).where(F.col("month_num").isNotNull())
    n, t = F.col("failures"), F.col("total_repair_min")
    mttr = t / n
    mtbf_hr = F.col("hours") / n
    rep = g.select(
        "month_num", month_name("month_num").alias("month_name"), "failures",
        round2(t).alias("total_repair_min"), round2(mttr).alias("mttr_min"),
        round2(mttr / 60).alias("mttr_hr"), round2(mtbf_hr).alias("mtbf_hr"),
        round2(mtbf_hr * 60).alias("mtbf_min"))
    w = Window.orderBy("month_num").rowsBetween(-2, 0)

    def trend(c: str) -> Column:
        return F.when(F.count(c).over(w) == 3, round2(F.avg(c).over(w)))

    return rep.select("*", trend("mttr_min").alias("mttr_trend"), trend("mtbf_min").alias("mtbf_trend"))


def monthly_reliability_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """MTTR and MTBF per month of the failure log with trailing three-month trends."""
    return monthly_report(read_failures(spark, data_dir), year).orderBy("month_num")


def baseline(failures: DataFrame, year: int) -> DataFrame:
    """Unrounded MTTR and MTBF minutes per known month."""
    g = month_groups(failures, year).where(F.col("month_num").isNotNull())
    return g.select("month_num", "failures",
                    (F.col("total_repair_min") / F.col("failures")).alias("mttr_min"),
                    (F.col("hours") / F.col("failures") * 60).alias("mtbf_min"))


def reliability_baseline(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Unrounded monthly MTTR and MTBF over the whole log, the basis of the thresholds."""
    return baseline(read_failures(spark, data_dir), year).orderBy("month_num")


def threshold_columns(mttr: Column, mtbf: Column) -> list[Column]:
    """Linearly interpolated percentiles across months, one value per month."""
    return [F.percentile(mttr, 0.5).alias("mttr_p50"), F.percentile(mttr, 0.75).alias("mttr_p75"),
            F.percentile(mtbf, 0.25).alias("mtbf_p25"), F.percentile(mtbf, 0.5).alias("mtbf_p50")]


def thresholds(failures: DataFrame, year: int) -> DataFrame:
    b = baseline(failures, year)
    return b.agg(*threshold_columns(F.col("mttr_min"), F.col("mtbf_min")))


def reliability_thresholds(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """MTTR p50/p75 and MTBF p25/p50 across the months of the baseline."""
    return thresholds(read_failures(spark, data_dir), year)


def hours_of(failures: DataFrame, year: int) -> DataFrame:
    g = month_groups(failures, year).where(F.col("month_num").isNotNull())
    return g.agg(F.coalesce(F.sum("hours"), F.lit(0)).cast("long").alias("hours"),
                 F.count(F.lit(1)).alias("months"))


def operating_hours(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Calendar hours of the months that have at least one failure."""
    return hours_of(read_failures(spark, data_dir), year)


def known_month_names(failures: DataFrame) -> DataFrame:
    """Canonical names of the months present in the failure log (at most twelve rows)."""
    return (failures.where(F.col("month_num").isNotNull()).select("month_num").distinct()
            .select(month_name("month_num").alias("month_name")))


def work_orders_in_failure_months(work_orders: DataFrame, failures: DataFrame) -> DataFrame:
    """Work orders whose file month is a month of the failure log.

    The month list has at most twelve rows, so broadcasting it is always safe.
    """
    return work_orders.join(F.broadcast(known_month_names(failures)), "month_name", "left_semi")


def pooled(failures: DataFrame, year: int) -> DataFrame:
    """One row of pooled figures computed from the month groups: totals, hours,
    thresholds and the worst months."""
    g = month_groups(failures, year)
    known = F.col("month_num").isNotNull()
    n, t = F.col("failures"), F.col("total_repair_min")
    total_n = F.sum(n)
    hours = F.coalesce(F.sum("hours"), F.lit(0)).cast("long")
    mttr_m = F.when(known, t / n)
    mtbf_m = F.when(known, F.col("hours") / n * 60)
    mttr_r = round2(mttr_m)
    mtbf_r = round2(F.col("hours") / n * 60)
    name = month_name("month_num")
    return g.agg(
        F.coalesce(total_n, F.lit(0)).cast("long").alias("failures"),
        F.coalesce(F.sum(t), F.lit(0.0)).alias("total_repair_min"),
        hours.alias("hours"),
        *threshold_columns(mttr_m, mtbf_m),
        F.max_by(name, F.when(known, F.struct(mttr_r, -F.col("month_num")))).alias("worst_mttr_month"),
        F.max_by(name, F.when(known, F.struct(mtbf_r, -F.col("month_num")))).alias("highest_mtbf_month"),
        F.min_by(name, F.when(known, F.struct(mtbf_r, F.col("month_num")))).alias("lowest_mtbf_month"),
    )


def kpis(failures: DataFrame, work_orders: DataFrame, year: int) -> DataFrame:
    """One row: failures, pooled MTTR and MTBF, work orders in the failure months."""
    p = pooled(failures, year)
    wo = work_orders_in_failure_months(work_orders, failures).agg(F.count(F.lit(1)))
    n = F.col("failures")
    return p.select(
        "failures", "total_repair_min",
        F.when(n > 0, round2_exact(F.col("total_repair_min") / n)).alias("mttr_min"),
        F.when(n > 0, round2_exact(F.col("hours") / n * 60)).alias("mtbf_min"),
        wo.scalar().cast("long").alias("work_orders"),
        "mttr_p50", "mttr_p75", "mtbf_p25", "mtbf_p50",
        "worst_mttr_month", "highest_mtbf_month", "lowest_mtbf_month")


def _work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    from upkeep.plans.work_orders import read_work_orders
    return read_work_orders(spark, data_dir)


def overall_kpis(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Headline figures: failures, pooled MTTR and MTBF, work orders in the log's months."""
    k = kpis(read_failures(spark, data_dir), _work_orders(spark, data_dir), year)
    return k.select("failures", "total_repair_min", "mttr_min", "mtbf_min", "work_orders")


def executive(failures: DataFrame, work_orders: DataFrame, year: int) -> DataFrame:
    k = kpis(failures, work_orders, year)
    mttr, mtbf = F.col("mttr_min"), F.col("mtbf_min")
    return (k.where(F.col("failures") > 0)
            .select("failures", "mttr_min", "mtbf_min", "work_orders",
                    rate_higher_is_worse(mttr, F.col("mttr_p75"), F.col("mttr_p50")).alias("mttr_status"),
                    rate_lower_is_worse(mtbf, F.col("mtbf_p25"), F.col("mtbf_p50")).alias("mtbf_status"),
                    "worst_mttr_month", "highest_mtbf_month", "lowest_mtbf_month"))


def executive_summary(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: pooled figures rated against monthly percentiles, and the worst months."""
    return executive(read_failures(spark, data_dir), _work_orders(spark, data_dir), year)


def kpi_status_by_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each month's rounded MTTR and MTBF rated against the whole log's thresholds."""
    f = read_failures(spark, data_dir)
    th = thresholds(f, year).select(F.struct("*").alias("t")).scalar()
    rep = monthly_report(f, year)
    mttr, mtbf = F.col("mttr_min"), F.col("mtbf_min")
    return rep.select(
        "month_num", "mttr_min", "mtbf_min",
        rate_higher_is_worse(mttr, th["mttr_p75"], th["mttr_p50"]).alias("mttr_status"),
        rate_lower_is_worse(mtbf, th["mtbf_p25"], th["mtbf_p50"]).alias("mtbf_status"),
    ).orderBy("month_num")


# ---------------------------------------------------------------- breakdowns

def _counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("failures"),
                                 F.coalesce(F.sum("repair_min"), F.lit(0.0)).alias("total_repair_min"))


def area_repairs(failures: DataFrame) -> DataFrame:
    g = _counts(failures, "area")
    return (g.select("area", "failures", "total_repair_min",
                     round2(F.col("total_repair_min") / F.col("failures")).alias("mttr_min"))
            .orderBy(F.desc("failures"), "area"))


def mttr_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures, repair minutes and rounded MTTR per area, unknown months included."""
    return area_repairs(read_failures(spark, data_dir))


def site_reliability(failures: DataFrame, year: int) -> DataFrame:
    hours = hours_of(failures, year).select("hours").scalar()
    g = _counts(failures, "site")
    n = F.col("failures")
    return (g.select("site", "failures", "total_repair_min",
                     round2(F.col("total_repair_min") / n).alias("mttr_min"),
                     round2(hours / n * 60).alias("mtbf_min"))
            .orderBy(F.desc("failures"), "site"))


def reliability_by_site(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Failures, MTTR and MTBF per canteen; every site shares the same operating hours."""
    return site_reliability(read_failures(spark, data_dir), year)


def _by_dimension_month(failures: DataFrame, dim: str, year: int) -> DataFrame:
    g = _counts(failures.where(F.col("month_num").isNotNull()), dim, "month_num")
    n = F.col("failures")
    return g.select(dim, "month_num", "failures", "total_repair_min",
                    (F.col("total_repair_min") / n).alias("mttr_min"),
                    (hours_in_month(year, "month_num") / n * 60).alias("mtbf_min"))


def reliability_by_site_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Unrounded MTTR and MTBF per canteen and known month."""
    return _by_dimension_month(read_failures(spark, data_dir), "site", year)


def reliability_by_area_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Unrounded MTTR and MTBF per area and known month."""
    return _by_dimension_month(read_failures(spark, data_dir), "area", year)


def failure_types_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures and MTTR per area and failure type, with each type's share of its area."""
    g = _counts(read_failures(spark, data_dir), "area", "failure_type")
    in_area = F.sum("failures").over(Window.partitionBy("area"))
    return g.select("area", "failure_type", "failures",
                    (F.col("total_repair_min") / F.col("failures")).alias("mttr_min"),
                    (F.col("failures") / in_area).alias("share_in_area"))


def type_counts(failures: DataFrame) -> DataFrame:
    g = failures.groupBy("failure_type").agg(F.count(F.lit(1)).alias("failures"))
    return ranked(g, [F.desc("failures"), F.asc("failure_type")], "rank")


def failure_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of every type, most frequent first, with distinct ranks."""
    return type_counts(read_failures(spark, data_dir))


def dimension_values(failures: DataFrame) -> DataFrame:
    """Distinct months (known ones, in calendar order), areas and sites, numbered within
    each dimension. One aggregation with grouping sets reads the log once."""
    g = (failures.groupingSets([["month_num"], ["area"], ["site"]], "month_num", "area", "site")
         .agg(F.grouping_id().alias("_set")))
    # grouping_id bits follow month_num, area, site: 0b011 keeps month_num, 0b101 area, 0b110 site.
    dim = (F.when(F.col("_set") == 0b011, F.lit("month"))
           .when(F.col("_set") == 0b101, F.lit("area")).otherwise(F.lit("site")))
    value = (F.when(F.col("_set") == 0b011, month_name("month_num"))
             .when(F.col("_set") == 0b101, F.col("area")).otherwise(F.col("site")))
    rows = (g.where((F.col("_set") != 0b011) | F.col("month_num").isNotNull())
            .select(dim.alias("dimension"), value.alias("value"),
                    F.when(F.col("_set") == 0b011, F.col("month_num")).alias("sort_key")))
    w = Window.partitionBy("dimension").orderBy("sort_key", "value")
    return rows.select("dimension", "value", F.row_number().over(w).cast("int").alias("position"))


def failure_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered for filtering: months in calendar order, areas and sites sorted."""
    return dimension_values(read_failures(spark, data_dir))


def _selection(c: str, values) -> Column | None:
    vals = [v.strip().upper() for v in (values or [])]
    if not vals or ALL_VALUES in vals:
        return None
    return F.col(c).isin(vals)


def month_condition(months) -> Column:
    """Whether ``month_name`` is chosen; an empty list or TODOS accepts all."""
    chosen = _selection("month_name", months)
    return F.lit(True) if chosen is None else chosen


def select_failures(failures: DataFrame, months=(), areas=(), sites=()) -> DataFrame:
    """AND of three value lists; an empty list or one containing TODOS accepts all."""
    conds = [c for c in (_selection("month_name", months), _selection("area", areas),
                         _selection("site", sites)) if c is not None]
    for c in conds:
        failures = failures.where(c)
    return failures


def filter_failures(spark: SparkSession, data_dir: str,
                    months=("ENERO", "FEBRERO", "MARZO"), areas=("COCINA", "LAVADO", "NAN"),
                    sites=(ALL_VALUES,)) -> DataFrame:
    """Failures of the chosen months, areas and sites; 'NAN' selects missing values."""
    f = select_failures(read_failures(spark, data_dir), months, areas, sites)
    return f.select("month_name", "month_num", "area", "site", "failure_type", "repair_min")


def site_failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canteens ranked by failures, with each one's share and the cumulative share of all
    failures, to pick the few sites that hold most of the work."""
    g = read_failures(spark, data_dir).groupBy("site").agg(F.count(F.lit(1)).alias("failures"))
    total = g.agg(F.sum("failures")).scalar()
    r = ranked(g, [F.desc("failures"), F.asc("site")])
    running = F.sum("failures").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    return r.select("site", "failures", "rank", (F.col("failures") / total).alias("share"),
                    (running / total).alias("cumulative_share"))


def repair_time_outliers(spark: SparkSession, data_dir: str, least: int = 20, factor: float = 10) -> DataFrame:
    """Failures whose repair took over ``factor`` times the usual time, or less than its part.

    Usual is the median of the same area, canteen and type; of area and type where those are
    fewer than ``least`` failures; and of the whole log where these are too few as well.
    """
    f = read_failures(spark, data_dir).where(F.col("repair_min").isNotNull())

    def usual(*keys: str) -> DataFrame:
        return f.groupBy(*keys).agg(F.struct(F.median("repair_min").alias("expected_min"),
                                             F.count(F.lit(1)).alias("compared_failures")).alias("_".join(["usual", *keys])))

    near, wide = ["area", "site", "failure_type"], ["area", "failure_type"]
    enough = lambda c: F.when(F.col(f"{c}.compared_failures") >= least, F.col(c))
    usual_here = F.coalesce(enough("usual_area_site_failure_type"), enough("usual_area_failure_type"), usual().scalar())
    repair, expected = F.col("repair_min"), F.col("usual.expected_min")
    return (f.join(usual(*near), near).join(usual(*wide), wide).withColumn("usual", usual_here)
            .where((repair > factor * expected) | (repair < expected / factor))
            .select("month_name", "area", "site", "failure_type", "repair_min", "usual.expected_min",
                    "usual.compared_failures", "description", "technician"))


def approx_repair_quantiles_by_site(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Estimated p50, p90 and p99 of repair minutes per canteen.

    ``percentile_approx`` keeps a mergeable sketch per site, so a site holding a large
    share of all rows is summarised by partial aggregation instead of being sorted in
    one task; rank error is at most 1/accuracy of the site's rows.
    """
    f = read_failures(spark, data_dir).where(F.col("repair_min").isNotNull())
    q = F.percentile_approx("repair_min", [0.5, 0.9, 0.99], accuracy)
    g = f.groupBy("site").agg(q.alias("q"), F.count(F.lit(1)).alias("failures"))
    return g.select("site", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "failures")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables registered as views, used by the tests.

MONTH_GROUPS_SQL = f"""
SELECT month_num, count(*) AS n, coalesce(sum(repair_min), 0.0) AS t,
       CASE WHEN month_num IS NOT NULL THEN 24 * day(last_day(make_date(2024, month_num, 1))) END AS hours
FROM ({FAILURES_SQL}) f GROUP BY month_num
"""

MONTHLY_RELIABILITY_REPORT_SQL = f"""
WITH g AS (SELECT * FROM ({MONTH_GROUPS_SQL}) WHERE month_num IS NOT NULL),
r AS (
  SELECT month_num, {D_MONTHS}[month_num] AS month_name, CAST(n AS BIGINT) AS failures,
         round_even(t * 100, 0) / 100 AS total_repair_min,
         round_even(t / n * 100, 0) / 100 AS mttr_min,
         round_even(t / n / 60 * 100, 0) / 100 AS mttr_hr,
         round_even(hours / n * 100, 0) / 100 AS mtbf_hr,
         round_even(hours / n * 60 * 100, 0) / 100 AS mtbf_min
  FROM g)
SELECT *,
  CASE WHEN count(mttr_min) OVER w = 3 THEN round_even(avg(mttr_min) OVER w * 100, 0) / 100 END AS mttr_trend,
  CASE WHEN count(mtbf_min) OVER w = 3 THEN round_even(avg(mtbf_min) OVER w * 100, 0) / 100 END AS mtbf_trend
FROM r WINDOW w AS (ORDER BY month_num ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

RELIABILITY_BASELINE_SQL = f"""
SELECT month_num, CAST(n AS BIGINT) AS failures, t / n AS mttr_min, hours / n * 60 AS mtbf_min
FROM ({MONTH_GROUPS_SQL}) WHERE month_num IS NOT NULL
"""

RELIABILITY_THRESHOLDS_SQL = f"""
SELECT quantile_cont(mttr_min, 0.5) AS mttr_p50, quantile_cont(mttr_min, 0.75) AS mttr_p75,
       quantile_cont(mtbf_min, 0.25) AS mtbf_p25, quantile_cont(mtbf_min, 0.5) AS mtbf_p50
FROM ({RELIABILITY_BASELINE_SQL})
"""

OPERATING_HOURS_SQL = f"""
SELECT CAST(coalesce(sum(hours), 0) AS BIGINT) AS hours, count(*) AS months
FROM ({MONTH_GROUPS_SQL}) WHERE month_num IS NOT NULL
"""

MTTR_BY_AREA_SQL = f"""
SELECT area, count(*) AS failures, coalesce(sum(repair_min), 0.0) AS total_repair_min,
       round_even(coalesce(sum(repair_min), 0.0) / count(*) * 100, 0) / 100 AS mttr_min
FROM ({FAILURES_SQL}) GROUP BY area
"""

RELIABILITY_BY_SITE_SQL = f"""
WITH h AS ({OPERATING_HOURS_SQL})
SELECT site, count(*) AS failures, coalesce(sum(repair_min), 0.0) AS total_repair_min,
       round_even(coalesce(sum(repair_min), 0.0) / count(*) * 100, 0) / 100 AS mttr_min,
       round_even((SELECT hours FROM h) / count(*) * 60 * 100, 0) / 100 AS mtbf_min
FROM ({FAILURES_SQL}) GROUP BY site
"""


def _d_by_month(dim: str) -> str:
    return f"""
SELECT {dim}, month_num, count(*) AS failures, coalesce(sum(repair_min), 0.0) AS total_repair_min,
       coalesce(sum(repair_min), 0.0) / count(*) AS mttr_min,
       24 * day(last_day(make_date(2024, month_num, 1))) / count(*) * 60 AS mtbf_min
FROM ({FAILURES_SQL}) WHERE month_num IS NOT NULL GROUP BY {dim}, month_num
"""


RELIABILITY_BY_SITE_MONTH_SQL = _d_by_month("site")
RELIABILITY_BY_AREA_MONTH_SQL = _d_by_month("area")

FAILURE_TYPES_BY_AREA_SQL = f"""
SELECT area, failure_type, count(*) AS failures, coalesce(sum(repair_min), 0.0) / count(*) AS mttr_min,
       count(*) / sum(count(*)) OVER (PARTITION BY area) AS share_in_area
FROM ({FAILURES_SQL}) GROUP BY area, failure_type
"""

FAILURE_TYPE_COUNTS_SQL = f"""
SELECT failure_type, count(*) AS failures,
       CAST(row_number() OVER (ORDER BY count(*) DESC, failure_type) AS INTEGER) AS rank
FROM ({FAILURES_SQL}) GROUP BY failure_type
"""

FAILURE_DIMENSION_VALUES_SQL = f"""
WITH f AS ({FAILURES_SQL}),
v AS (
  SELECT DISTINCT 'month' AS dimension, month_name AS value, month_num AS k FROM f WHERE month_num IS NOT NULL
  UNION ALL SELECT DISTINCT 'area', area, NULL FROM f
  UNION ALL SELECT DISTINCT 'site', site, NULL FROM f)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY k, value) AS INTEGER) AS position
FROM v
"""

FILTER_FAILURES_SQL = f"""
SELECT month_name, month_num, area, site, failure_type, repair_min FROM ({FAILURES_SQL})
WHERE month_name IN ('ENERO', 'FEBRERO', 'MARZO') AND area IN ('COCINA', 'LAVADO', 'NAN')
"""

FAILURE_LOG_REJECTS_SQL = f"""
WITH r AS (
  SELECT month_name, repair_min, {_d_norm('site')} AS site,
         nullif(list_position({D_MONTHS}, {_d_norm('month_name')}), 0) AS month_num,
         {_d_strip('repair_min')} AS txt
  FROM failure_log),
c AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(txt AS DOUBLE) END AS num FROM r)
SELECT month_name, repair_min, site,
       CASE WHEN month_num IS NULL THEN 'unknown_month'
            WHEN coalesce(txt, '') = '' THEN 'missing_repair_time'
            WHEN num IS NULL THEN 'unreadable_repair_time'
            WHEN num < 0 THEN 'negative_repair_time' END AS reason
FROM c WHERE month_num IS NULL OR coalesce(txt, '') = '' OR num IS NULL OR num < 0
"""

INGEST_FAILURE_LOG_SQL = f"""
WITH raw AS (
  SELECT {_d_norm('month_name')} AS month_name, {_d_norm('area')} AS area, {_d_norm('site')} AS site,
         {_d_norm('failure_type')} AS failure_type, {_d_strip('repair_min')} AS repair_txt,
         {_d_norm('description')} AS description, {_d_norm('owner')} AS owner, {_d_norm('technician')} AS technician
  FROM failure_log)
SELECT month_name, CAST(nullif(list_position({D_MONTHS}, month_name), 0) AS INTEGER) AS month_num,
       area, site, failure_type,
       CASE WHEN regexp_full_match(repair_txt, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(repair_txt AS DOUBLE) END AS repair_min,
       description, owner, technician
FROM raw
"""

KPI_STATUS_BY_MONTH_SQL = f"""
WITH r AS ({MONTHLY_RELIABILITY_REPORT_SQL}), th AS ({RELIABILITY_THRESHOLDS_SQL})
SELECT month_num, mttr_min, mtbf_min,
       CASE WHEN mttr_min > mttr_p75 THEN 'high' WHEN mttr_min > mttr_p50 THEN 'medium' ELSE 'controlled' END AS mttr_status,
       CASE WHEN mtbf_min < mtbf_p25 THEN 'low' WHEN mtbf_min < mtbf_p50 THEN 'medium' ELSE 'controlled' END AS mtbf_status
FROM r, th
"""


def _d_work_order_count() -> str:
    return f"SELECT count(*) FROM ({FILTER_WORK_ORDERS_SQL})"


OVERALL_KPIS_SQL = f"""
WITH g AS ({MONTH_GROUPS_SQL})
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS failures, coalesce(sum(t), 0.0) AS total_repair_min,
       CASE WHEN sum(n) > 0 THEN CAST(printf('%.2f', sum(t) / sum(n)) AS DOUBLE) END AS mttr_min,
       CASE WHEN sum(n) > 0 THEN CAST(printf('%.2f', coalesce(sum(hours), 0) / sum(n) * 60) AS DOUBLE) END AS mtbf_min,
       ({_d_work_order_count()}) AS work_orders
FROM g
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH k AS ({OVERALL_KPIS_SQL}), th AS ({RELIABILITY_THRESHOLDS_SQL}), r AS ({MONTHLY_RELIABILITY_REPORT_SQL})
SELECT failures, mttr_min, mtbf_min, work_orders,
       CASE WHEN mttr_min > mttr_p75 THEN 'high' WHEN mttr_min > mttr_p50 THEN 'medium' ELSE 'controlled' END AS mttr_status,
       CASE WHEN mtbf_min < mtbf_p25 THEN 'low' WHEN mtbf_min < mtbf_p50 THEN 'medium' ELSE 'controlled' END AS mtbf_status,
       (SELECT month_name FROM r ORDER BY mttr_min DESC, month_num LIMIT 1) AS worst_mttr_month,
       (SELECT month_name FROM r ORDER BY mtbf_min DESC, month_num LIMIT 1) AS highest_mtbf_month,
       (SELECT month_name FROM r ORDER BY mtbf_min ASC, month_num LIMIT 1) AS lowest_mtbf_month
FROM k, th WHERE failures > 0
"""

SITE_FAILURE_PARETO_SQL = f"""
SELECT site, count(*) AS failures, CAST(row_number() OVER (ORDER BY count(*) DESC, site) AS INTEGER) AS rank,
       count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER (ORDER BY count(*) DESC, site ROWS UNBOUNDED PRECEDING) / sum(count(*)) OVER () AS cumulative_share
FROM ({FAILURES_SQL}) GROUP BY site
"""
