"""Work orders: monthly workbook exports tagged with file month, year and area.

Every line counts, including lines repeated by re-saved copies of a file; the
duplicate-line report is how a user finds those copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.functions.classify import classify_area
from upkeep.functions.months import NO_MONTH, file_stem, month_from_stem, month_number, year_from_filename
from upkeep.functions.parse import parse_timestamp
from upkeep.functions.text import strip
from upkeep.operators.ranking import ranked
from upkeep.plans.fragments import FILTER_WORK_ORDERS_SQL, WORK_ORDERS_SQL, _d_strip
from upkeep.sources.headers import english_headers
from upkeep.sources.tables import (new_run_dir, normalize_headers, publish, read_table, replace_table,
                                   require_columns, with_optional_columns)

BASE_COLUMNS = ["source_file", "month_name", "wonum", "location_code", "area", "scheduled_finish"]
LINE_COLUMNS = ["wonum", "location_code", "scheduled_finish", "description", "status", "worktype"]


def prepare_work_orders(raw: DataFrame) -> DataFrame:
    """Tag each line with the month named in its file, its area and a parsed finish time.

    Columns other than the known ones pass through unchanged after the known ones.
    """
    df = require_columns(english_headers(normalize_headers(raw), "work_orders"), ["source_file"])
    df = with_optional_columns(df, LINE_COLUMNS)
    extra = [c for c in df.columns if c not in ["source_file"] + LINE_COLUMNS + ["month_name", "area"]]
    df = df.withColumn("_stem", file_stem("source_file"))
    return df.select(
        "source_file", month_from_stem("_stem").alias("month_name"), "wonum",
        "location_code", classify_area("location_code").alias("area"),
        parse_timestamp("scheduled_finish").alias("scheduled_finish"),
        "description", "status", "worktype", *extra)


def read_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_work_orders(read_table(spark, data_dir, "work_orders"))


def ingest_work_order_exports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write all work-order lines as one table with file, file month and area, and return it."""
    lines = read_work_orders(spark, data_dir)
    return publish(lines, target or new_run_dir(spark, "work-orders"),
                   files_without_month=F.count_if(F.col("month_name") == NO_MONTH)).select(lines.columns)


def store_work_orders(work_orders: DataFrame, target: str) -> int:
    """Write the ingested work-order lines, partitioned by file year, in one job; returns
    the rows written."""
    return replace_table(with_file_period(work_orders), target, partition_by=["file_year"])


def area_counts(work_orders: DataFrame) -> DataFrame:
    return work_orders.groupBy("area").agg(F.count(F.lit(1)).alias("orders"))


def work_orders_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per area across all exports, largest first, with a distinct rank."""
    return ranked(area_counts(read_work_orders(spark, data_dir)), [F.desc("orders"), F.asc("area")])


def with_total(counts: DataFrame) -> DataFrame:
    """Per-area counts followed by a TOTAL row (0 when there are none)."""
    total = counts.agg(F.lit("TOTAL").alias("area"),
                       F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"))
    return (counts.withColumn("_last", F.lit(0))
            .unionByName(total.withColumn("_last", F.lit(1)))
            .orderBy("_last", F.desc("orders"), "area").drop("_last"))


def _failures(spark: SparkSession, data_dir: str) -> DataFrame:
    from upkeep.plans.failures import read_failures
    return read_failures(spark, data_dir)


def filter_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders whose file month is one of the months present in the failure log."""
    from upkeep.plans.failures import work_orders_in_failure_months
    wo = work_orders_in_failure_months(read_work_orders(spark, data_dir), _failures(spark, data_dir))
    return wo.select(*BASE_COLUMNS)


def work_orders_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per area in the failure log's months, then a TOTAL row."""
    return with_total(area_counts(filter_work_orders(spark, data_dir)))


def work_order_area_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's percentage of all work orders."""
    counts = area_counts(read_work_orders(spark, data_dir))
    total = counts.agg(F.sum("orders")).scalar()
    return counts.select("area", "orders", (F.col("orders") * 100.0 / total).alias("pct"))


def with_file_period(work_orders: DataFrame) -> DataFrame:
    return work_orders.withColumn("file_year", year_from_filename("source_file"))


def by_area_month(work_orders: DataFrame) -> DataFrame:
    """Lines and distinct trimmed order numbers per file year, file month and area.

    The exact distinct count is planned by Spark as a two-level aggregation keyed on the
    order number too, so one busy area does not end up in a single task.
    """
    return (with_file_period(work_orders)
            .groupBy("file_year", "month_name", "area")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct(strip("wonum")).alias("distinct_orders")))


def work_orders_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workload per file year, file month and area across all exports."""
    return by_area_month(read_work_orders(spark, data_dir))


def newest_lines(orders: DataFrame) -> DataFrame:
    """One row per order number out of several that each stand for ``lines`` lines.

    Files count by year and month, unknown ones as oldest; then the latest scheduled finish
    decides. ``lines`` is summed.
    """
    line = ["source_file", "file_year", "month_name", "location_code", "area", "scheduled_finish", "description",
            "status", "worktype"]
    newest = F.struct(F.coalesce("file_year", F.lit(0)), F.coalesce(month_number("month_name"), F.lit(0)), "scheduled_finish")
    return (orders.groupBy("wonum").agg(F.max_by(F.struct(*line), newest).alias("line"), F.sum("lines").alias("lines"))
            .select("wonum", "line.*", "lines"))


def single_lines(work_orders: DataFrame) -> DataFrame:
    """Work-order lines as ``newest_lines`` takes them, by trimmed order number."""
    return with_file_period(work_orders).withColumn("wonum", strip("wonum")).withColumn("lines", F.lit(1).cast("long"))


def latest_lines(work_orders: DataFrame) -> DataFrame:
    """One line per trimmed order number, from the newest file that lists it, and how many there are."""
    return newest_lines(single_lines(work_orders))


def current_work_orders(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the table of current work orders and return it."""
    return publish(latest_lines(read_work_orders(spark, data_dir)), target or new_run_dir(spark, "current-work-orders"))


def work_order_schedule_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose scheduled finish falls outside their file's month, by months of lag.

    Lines are first counted per file and finish month; the file's year and month are
    then read once per file from that small result, not once per line.
    """
    raw = require_columns(normalize_headers(read_table(spark, data_dir, "work_orders")),
                          ["source_file", "scheduled_finish"])
    sf = parse_timestamp("scheduled_finish")
    per_month = (raw.select("source_file", sf.alias("sf")).where(F.col("sf").isNotNull())
                 .groupBy("source_file", F.trunc("sf", "month").alias("finish_month"))
                 .agg(F.count(F.lit(1)).alias("lines")))
    per_file = (per_month.withColumn("_stem", file_stem("source_file"))
                .withColumn("file_year", year_from_filename("source_file"))
                .withColumn("file_month", month_number(month_from_stem("_stem"))))
    file_start = F.make_date(F.col("file_year"), F.col("file_month"), F.lit(1))
    lag = F.months_between(F.col("finish_month"), file_start)
    # Lines without a lag, or with lag 0, add nothing to the sum and their groups are
    # dropped afterwards; filtering on the sum keeps the file-name parsing on the
    # aggregated rows instead of letting it be copied into a filter on every line.
    lines = F.sum(F.when(F.col("lag_months") != 0, F.col("lines")))
    return (per_file.select("source_file", lag.cast("int").alias("lag_months"), "lines")
            .groupBy("source_file", "lag_months").agg(lines.alias("lines"))
            .where(F.col("lines").isNotNull()))


def work_order_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers on more than one line, with files and identical-line counts."""
    raw = normalize_headers(read_table(spark, data_dir, "work_orders"))
    # A digest stands for the whole line, so that long descriptions are not moved.
    line = F.struct(*[c for c in raw.columns if c != "source_file"])
    digest = F.sha2(F.to_json(line, {"ignoreNullFields": "false"}), 256)
    g = (raw.groupBy(strip("wonum").alias("wonum_key"))
         .agg(F.count(F.lit(1)).alias("lines"),
              F.count_distinct("source_file").alias("files"),
              F.count_distinct(digest).alias("_distinct")))
    return (g.where(F.col("lines") > 1)
            .select(F.col("wonum_key").alias("wonum"), "lines", "files",
                    (F.col("lines") - F.col("_distinct")).alias("identical_lines")))


def approx_distinct_work_orders_by_area(spark: SparkSession, data_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """Estimated distinct order numbers per area (HyperLogLog++), exact line counts.

    The sketch is a fixed-size partial aggregate, so the whole export history is counted
    without shuffling every distinct number.
    """
    wo = read_work_orders(spark, data_dir)
    return wo.groupBy("area").agg(
        F.approx_count_distinct(strip("wonum"), rsd).cast("double").alias("distinct_orders_estimate"),
        F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------- DuckDB statements

INGEST_WORK_ORDER_EXPORTS_SQL = WORK_ORDERS_SQL

WORK_ORDERS_BY_AREA_SQL = f"""
SELECT area, count(*) AS orders, CAST(row_number() OVER (ORDER BY count(*) DESC, area) AS INTEGER) AS rank
FROM ({WORK_ORDERS_SQL}) GROUP BY area
"""

WORK_ORDERS_WITH_TOTAL_SQL = f"""
WITH a AS (SELECT area, count(*) AS orders FROM ({FILTER_WORK_ORDERS_SQL}) GROUP BY area)
SELECT area, orders FROM a
UNION ALL SELECT 'TOTAL', CAST(coalesce(sum(orders), 0) AS BIGINT) FROM a
"""

WORK_ORDER_AREA_SHARE_SQL = f"""
SELECT area, count(*) AS orders, count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM ({WORK_ORDERS_SQL}) GROUP BY area
"""

_D_FILE_YEAR = "CAST(nullif(regexp_extract(source_file, '(20[0-9]{2})', 1), '') AS INTEGER)"
_D_TRIM_WONUM = _d_strip("wonum")

WORK_ORDERS_BY_AREA_MONTH_SQL = f"""
SELECT {_D_FILE_YEAR} AS file_year, month_name, area, count(*) AS orders,
       count(DISTINCT {_D_TRIM_WONUM}) AS distinct_orders
FROM ({WORK_ORDERS_SQL}) GROUP BY ALL
"""

WORK_ORDER_SCHEDULE_LAG_SQL = f"""
WITH w AS (
  SELECT source_file, {_D_FILE_YEAR} AS file_year,
         nullif(list_position(['ENERO','FEBRERO','MARZO','ABRIL','MAYO','JUNIO','JULIO','AGOSTO','SEPTIEMBRE','OCTUBRE','NOVIEMBRE','DICIEMBRE'], month_name), 0) AS fm,
         scheduled_finish AS sf
  FROM ({WORK_ORDERS_SQL}))
SELECT source_file, CAST((year(sf) * 12 + month(sf)) - (file_year * 12 + fm) AS INTEGER) AS lag_months, count(*) AS lines
FROM w WHERE file_year IS NOT NULL AND fm IS NOT NULL AND sf IS NOT NULL
  AND (year(sf) * 12 + month(sf)) <> (file_year * 12 + fm)
GROUP BY ALL
"""

WORK_ORDER_DUPLICATE_LINES_SQL = f"""
WITH g AS (
  SELECT {_D_TRIM_WONUM} AS wonum_key, count(*) AS lines, count(DISTINCT source_file) AS files,
         count(DISTINCT (wonum, location_code, scheduled_finish, description, status, worktype)) AS d
  FROM work_orders GROUP BY 1)
SELECT wonum_key AS wonum, lines, files, lines - d AS identical_lines FROM g WHERE lines > 1
"""
