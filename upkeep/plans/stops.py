"""Reports from failures that are logged with their time: measured MTBF, down time and overlaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.functions.text import norm, norm_or
from upkeep.sources.tables import read_table, stored_rows


def read_longest_repairs(spark: SparkSession, data_dir: str, *details: Column) -> DataFrame:
    """(site, *details, failed_at, repair_min): one row per canteen, details and time, with the longest repair.

    Grouping first bounds what one canteen can hold by the minutes it was observed.
    """
    repair = F.when((F.col("repair_min") > 0) & (F.col("repair_min") < float("inf")), F.col("repair_min"))
    rows = (read_table(spark, data_dir, "dated_failures")
            .select(norm("site").alias("site"), *details, F.col("failed_at").cast("timestamp_ntz").alias("failed_at"), repair.alias("repair_min"))
            .where((F.col("site") != "") & F.col("failed_at").isNotNull()))
    return rows.groupBy(*rows.columns[:-1]).agg(F.max("repair_min").alias("repair_min"))


def read_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """(site, failed_at, repair_min): one row per canteen and time, with the longest repair."""
    return read_longest_repairs(spark, data_dir)


def minutes(moment: Column) -> Column:
    """Minutes since 1970, fractions kept, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), moment) / 60e6


def time_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and longest time between consecutive failures of each canteen, in hours."""
    stops = read_stops(spark, data_dir)
    at = minutes(F.col("failed_at"))
    gap = (at - F.lag(at).over(Window.partitionBy("site").orderBy("failed_at"))) / 60
    return (stops.withColumn("gap", gap).groupBy("site")
            .agg(F.count(F.lit(1)).alias("stops"), F.avg("gap").alias("mtbf_hours"), F.median("gap").alias("median_gap_hours"),
                 F.max("gap").alias("longest_gap_hours"), F.max("failed_at").alias("last_failed_at"))
            .where(F.col("stops") >= 2))


def site_downtime_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and share of every month in which a canteen had a failure under repair.

    Each repair adds only the time after all earlier repairs of its canteen had ended, so
    overlaps count once.
    """
    stops = read_stops(spark, data_dir)
    first, last = (stops.agg(f(F.trunc("failed_at", "month"))).scalar() for f in (F.min, F.max))
    start, month_start = minutes(F.col("failed_at")), minutes(F.col("month").cast("timestamp_ntz"))
    horizon = minutes(F.add_months(last, 1).cast("timestamp_ntz"))
    earlier = Window.partitionBy("site").orderBy("failed_at").rowsBetween(Window.unboundedPreceding, -1)
    down = (stops.where(F.col("repair_min").isNotNull())
            .select("site", "failed_at", start.alias("start"), F.least(start + F.col("repair_min"), horizon).alias("stop"))
            .withColumn("start", F.greatest("start", F.max("stop").over(earlier))).where(F.col("start") < F.col("stop")))
    day = lambda c: F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(c) / 1440).cast("int"))
    month_hours = F.dayofmonth(F.last_day("month")) * 24
    months = F.explode(F.sequence(F.trunc(day("start"), "month"), F.least(F.trunc(day("stop"), "month"), last), F.expr("INTERVAL 1 MONTH")))
    held = (down.withColumn("month", months)
            .withColumn("minutes", F.least("stop", month_start + month_hours * 60) - F.greatest("start", month_start))
            .groupBy("site", "month").agg(F.sum("minutes").alias("minutes")))
    every = stops.select("site").distinct().withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    hours = F.least(F.coalesce(F.col("minutes") / 60, F.lit(0.0)), month_hours.cast("double"))
    return (every.join(held, ["site", "month"], "left")
            .select("site", "month", month_hours.alias("month_hours"), hours.alias("down_hours"),
                    (hours / month_hours).alias("down_share")))


def count_overlaps(failures: DataFrame) -> DataFrame:
    """(site, running_type, new_type, pairs, new_failures): failures that began during another one's repair.

    How many repairs of a type are running at a moment is the number begun before it less the number
    ended by then, so no pair is ever built. Days are counted apart, each starting from the repairs
    that the days before left open; a canteen with very many failures is thus spread over tasks by day.
    """
    day = F.floor(F.col("at") / 1440).cast("int").alias("day")
    rows = failures.withColumn("at", minutes(F.col("failed_at")))
    last = rows.agg(F.max(day)).scalar()
    timed = rows.where(F.col("repair_min").isNotNull()).withColumnRenamed("failure_type", "running_type")
    # Of one minute, repairs that end come first, then the question what is running, then new repairs.
    ended, asked, begun = 0, 1, 2
    # Ends past the last failure are all the same; bringing them forward keeps the days few.
    end = F.least(F.col("at") + F.col("repair_min"), (last + 1) * 1440.0)
    changes = (timed.select("site", "running_type", F.explode(F.array(
                   F.struct(F.col("at"), F.lit(begun).alias("step"), F.lit(1).alias("change")),
                   F.struct(end.alias("at"), F.lit(ended).alias("step"), F.lit(-1).alias("change")))).alias("c"))
               .select("site", "running_type", "c.*")
               .groupBy("site", "running_type", day, "at", "step").agg(F.sum("change").alias("change")))
    by_day = Window.partitionBy("site", "running_type").orderBy("day")
    left_open = (changes.groupBy("site", "running_type", "day").agg(F.sum("change").alias("change"))
                 .select("site", "running_type", F.sum("change").over(by_day).alias("change"), (F.col("day") + 1).alias("first"),
                         F.coalesce(F.lead("day").over(by_day), last).alias("last"))
                 .where((F.col("change") > 0) & (F.col("first") <= F.col("last")))
                 .select("site", "running_type", F.explode(F.sequence("first", "last")).alias("day"),
                         F.lit(None).cast("double").alias("at"), F.lit(ended).alias("step"), "change"))
    steps = changes.unionByName(left_open)
    new = rows.groupBy("site", day, "at", F.col("failure_type").alias("new_type")).agg(F.count(F.lit(1)).alias("new"))
    questions = (new.join(steps.where("change > 0").select("site", "day", "running_type").distinct(), ["site", "day"])
                 .withColumns({"step": F.lit(asked), "change": F.lit(0).cast("long")}))
    so_far = Window.partitionBy("site", "running_type", "day").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    return (steps.unionByName(questions, allowMissingColumns=True).withColumn("running", F.sum("change").over(so_far))
            .where((F.col("step") == asked) & (F.col("running") > 0)).groupBy("site", "running_type", "new_type")
            .agg(F.sum(F.col("running") * F.col("new")).alias("pairs"), F.sum("new").alias("new_failures")))


def failures_during_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a failure of one type struck a canteen while another type was under repair.

    ``share`` is the part of all failures of ``new_type`` that began during such a repair.
    """
    details = [norm_or(c).alias(c) for c in ("area", "failure_type")]
    failures = stored_rows(read_longest_repairs(spark, data_dir, *details), "dated-failures")
    totals = failures.groupBy(F.col("failure_type").alias("new_type")).agg(F.count(F.lit(1)).alias("all"))
    return (count_overlaps(failures).groupBy("running_type", "new_type")
            .agg(F.sum("pairs").alias("pairs"), F.sum("new_failures").alias("new_failures"), F.count(F.lit(1)).alias("sites"))
            .join(totals, "new_type")
            .select("running_type", "new_type", "pairs", "new_failures", "sites", (F.col("new_failures") / F.col("all")).alias("share")))
