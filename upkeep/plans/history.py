"""Corrective-order history: cleaned load, status counts, trends, busiest locations and
the parts requested where and when.

The stored history keeps ten text columns trimmed, the completion date as ISO text, and
year and month_num for pruning; the table is written partitioned by year, so a period
filter on the stored table reads only that year's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.functions.classify import with_description_category
from upkeep.functions.months import month_abbreviation
from upkeep.functions.parse import extract_date
from upkeep.functions.rules import DEFAULT_CATEGORY, HISTORY_CLOSED, NO_LOCATION
from upkeep.functions.text import norm, strip
from upkeep.operators.ranking import scan_range, top_k, within_group_rank
from upkeep.plans.fragments import _d_strip
from upkeep.sources.csv_exports import read_csv_latin1
from upkeep.sources.tables import (new_run_dir, normalize_headers, publish, read_current, read_table, replace_table,
                                   require_columns, stored_rows)

HISTORY_COLUMNS = ["wonum", "status", "location", "adesc", "cdate", "description", "worktype",
                   "lead", "owner", "ldesc"]
DEFAULT_TOP = 8


# ---------------------------------------------------------------- load

def clean_history(raw: DataFrame) -> DataFrame:
    """Ten columns as trimmed text, cdate as the parsed date in yyyy-MM-dd, year and month.

    Fails when one of the ten columns is missing.
    """
    df = require_columns(normalize_headers(raw), HISTORY_COLUMNS)
    parsed = extract_date("cdate")
    cols = [strip(c).alias(c) if c != "cdate" else F.date_format(parsed, "yyyy-MM-dd").alias("cdate")
            for c in HISTORY_COLUMNS]
    return df.select(*cols, F.year(parsed).alias("year"), F.month(parsed).alias("month_num"))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_history(read_table(spark, data_dir, "corrective_history"))


def read_history_upload(spark: SparkSession, path: str) -> DataFrame:
    """A corrective-history CSV upload (Latin-1) as the cleaned history table."""
    return clean_history(read_csv_latin1(spark, path))


def load_corrective_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the stored history with the cleaned upload and return it, one row per upload row."""
    return publish(read_history(spark, data_dir), target or new_run_dir(spark, "history"), partition_by=["year"]) \
        .select(*HISTORY_COLUMNS, "year", "month_num")


def replace_history(cleaned: DataFrame, target: str) -> int:
    """Replace the stored history with ``cleaned``, partitioned by year, in one job.

    After the load the table holds exactly these rows. Returns the number of rows
    loaded, counted while writing.
    """
    return replace_table(cleaned, target, partition_by=["year"])


def read_stored_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history; filters on year read only that year's files."""
    return read_current(spark, path).select(*HISTORY_COLUMNS, "year", "month_num")


# ---------------------------------------------------------------- counts and trends

def is_closed() -> F.Column:
    """Only CLOSE, in any case and padding, is closed; every other status is open."""
    return F.coalesce(norm("status") == HISTORY_CLOSED, F.lit(False))


def status_counts(history: DataFrame) -> DataFrame:
    closed = F.count_if(is_closed())
    return history.agg(F.count(F.lit(1)).alias("total"), (F.count(F.lit(1)) - closed).alias("open"),
                       closed.alias("closed"))


def history_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, open and closed corrective orders."""
    return status_counts(read_history(spark, data_dir))


def status_breakdown(history: DataFrame) -> DataFrame:
    c = status_counts(history)
    rows = c.select("total", F.expr("stack(2, 'Cerradas', closed, 'Abiertas', open) AS (label, orders)"))
    return rows.select("label", "orders",
                       F.when(F.col("total") > 0, F.col("orders") * 100.0 / F.col("total")).alias("pct"))


def history_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed and open orders as two labelled rows with their share, even at zero."""
    return status_breakdown(read_history(spark, data_dir))


def monthly_trend(history: DataFrame) -> DataFrame:
    return (history.where(F.col("month_num").isNotNull()).groupBy("month_num")
            .agg(F.count(F.lit(1)).alias("orders"))
            .select("month_num", month_abbreviation("month_num").alias("month_abbr"), "orders")
            .orderBy("month_num"))


def history_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per calendar month, all years pooled."""
    return monthly_trend(read_history(spark, data_dir))


def yearly_monthly_trend(history: DataFrame) -> DataFrame:
    closed = F.count_if(is_closed())
    return (history.where(F.col("month_num").isNotNull()).groupBy("year", "month_num")
            .agg(F.count(F.lit(1)).alias("orders"), (F.count(F.lit(1)) - closed).alias("open"),
                 closed.alias("closed")))


def history_yearly_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per year and month of the completion date, open and closed."""
    return yearly_monthly_trend(read_history(spark, data_dir))


# ---------------------------------------------------------------- locations and parts

def location_of() -> F.Column:
    """ldesc as cleaned, with null or empty counted as SIN UBICACION."""
    return F.coalesce(F.when(F.col("ldesc") != "", F.col("ldesc")), F.lit(NO_LOCATION))


def location_counts(history: DataFrame) -> DataFrame:
    return history.groupBy(location_of().alias("location")).agg(F.count(F.lit(1)).alias("orders"))


def busiest(history: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The k locations with most orders; each task keeps only k candidates."""
    return top_k(location_counts(history), [F.desc("orders"), F.asc("location")], k)


def top_locations(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP) -> DataFrame:
    """The k busiest locations, ranked by orders then name."""
    return busiest(read_history(spark, data_dir), k)


def in_top_locations(history: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """History rows whose ldesc is a top location; null ldesc never matches.

    The top list has at most k rows, so it is broadcast.
    """
    top = busiest(history, k).select(F.col("location").alias("ldesc"))
    return history.join(F.broadcast(top), "ldesc", "left_semi")


def rows_in_top_locations(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP) -> DataFrame:
    """History rows at the k busiest locations, the ten cleaned columns."""
    return in_top_locations(read_history(spark, data_dir), k).select(*HISTORY_COLUMNS)


def with_category(history: DataFrame) -> DataFrame:
    return with_description_category(history, "description")


def description_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part category of every corrective order's description."""
    return with_category(read_history(spark, data_dir)).select("wonum", "description", "category")


def categories_at(rows: DataFrame) -> DataFrame:
    g = (with_category(rows).where(F.col("category").isNotNull())
         .groupBy(F.col("ldesc").alias("location"), "category").agg(F.count(F.lit(1)).alias("orders")))
    return within_group_rank(g, ["location"], [F.desc("orders"), F.asc("category")])


def categories_by_location(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP) -> DataFrame:
    """Part categories at each of the k busiest locations, most frequent first."""
    return categories_at(in_top_locations(read_history(spark, data_dir), k))


def part_demand(history: DataFrame) -> DataFrame:
    return (with_category(history).where(F.col("month_num").isNotNull() & F.col("category").isNotNull())
            .groupBy(location_of().alias("location"), "year", "month_num", "category")
            .agg(F.count(F.lit(1)).alias("orders")))


def part_demand_by_location_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per location, year, month and part category, every location included."""
    return part_demand(read_history(spark, data_dir))


def request_words() -> F.Column:
    """The distinct words of a request, upper-cased."""
    return F.array_distinct(F.regexp_extract_all(F.upper("description"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))


def uncategorised_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of requests without a part category, with how many orders of either kind hold them."""
    other = F.col("category") != DEFAULT_CATEGORY
    return (with_category(read_history(spark, data_dir)).select("category", F.explode(request_words()).alias("word"))
            .groupBy("word").agg(F.count_if(~other).alias("otros_orders"), F.count_if(other).alias("other_orders"))
            .where(F.col("otros_orders") > 0)
            .withColumn("otros_share", F.col("otros_orders") / (F.col("otros_orders") + F.col("other_orders"))))


def approx_top_history_locations(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Locations holding at least ``share`` of all orders, with their order counts.

    Counting per location is a partially aggregated group-by: each task pre-counts its
    rows, so a location holding a third of the table costs one counter per task, and
    the counts are exact, well inside any estimate tolerance. The default share keeps
    every location above 2% and none below 0.5%.
    """
    h = read_history(spark, data_dir)
    counts = location_counts(h)
    n = h.agg(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("orders") >= n * share)
            .select("location", F.col("orders").cast("double").alias("orders_estimate")))


# ---------------------------------------------------------------- period, page, copies

def period(history: DataFrame, year: int | None, first_month: int = 1, last_month: int = 12) -> DataFrame:
    """Rows of one year within an inclusive month range; with no year, every row."""
    if year is None:
        return history
    if first_month > last_month:
        raise ValueError(f"first_month {first_month} is after last_month {last_month}")
    return history.where((F.col("year") == year) & F.col("month_num").between(first_month, last_month))


def filter_history_period(spark: SparkSession, data_dir: str, year: int | None = 2024,
                          first_month: int = 1, last_month: int = 6) -> DataFrame:
    """Corrective orders of a year and month range by completion date."""
    return period(read_history(spark, data_dir), year, first_month, last_month)


def page(history: DataFrame, start: int, end: int) -> DataFrame:
    """Rows start..end (inclusive, from 0) in a fixed total order of all ten columns."""
    order = [F.col(c).asc_nulls_first() for c in HISTORY_COLUMNS]
    return scan_range(history.select(*HISTORY_COLUMNS), order, start, end)


def history_page(spark: SparkSession, data_dir: str, start: int = 0, end: int = 5000) -> DataFrame:
    """One page of the stored history, rows start to end inclusive."""
    return page(read_history(spark, data_dir), start, end)


def history_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers on more than one row, and how many of those rows are exact copies."""
    h = read_history(spark, data_dir).where(F.col("wonum").isNotNull() & (F.col("wonum") != ""))
    g = h.groupBy("wonum").agg(F.count(F.lit(1)).alias("rows"),
                               F.count_distinct(F.struct(*HISTORY_COLUMNS)).alias("distinct_rows"))
    return (g.where(F.col("rows") > 1)
            .select("wonum", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("copies")))


def repeat_orders_by_asset(spark: SparkSession, data_dir: str, within_days: int = 30) -> DataFrame:
    """Locations and assets whose corrective orders repeat within ``within_days`` of the
    one before, to find fixes that did not hold.

    Orders with a completion date are counted per (location, asset, day) first, so the
    window that compares each day with the previous one sees one row per day with
    orders, however many orders a busy asset has. Orders on the same day as another
    count as repeats; the first order of an asset does not.
    """
    h = read_history(spark, data_dir).where(F.col("cdate").isNotNull() & F.col("adesc").isNotNull())
    per_day = (h.groupBy(location_of().alias("location"), "adesc", F.to_date("cdate").alias("day"))
               .agg(F.count(F.lit(1)).alias("orders")))
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("location", "adesc").orderBy("day")))
    per_day = per_day.withColumn("gap", gap)
    # Every order of a day within reach of the previous day repeats; otherwise all but
    # the day's first order do.
    repeats = F.when(F.col("gap") <= within_days, F.col("orders")).otherwise(F.col("orders") - 1)
    g = per_day.groupBy("location", "adesc").agg(
        F.sum("orders").alias("orders"), F.sum(repeats).alias("repeat_orders"), F.max("day").alias("last_day"))
    return (g.where(F.col("repeat_orders") > 0)
            .select("location", "adesc", "orders", "repeat_orders",
                    (F.col("repeat_orders") / F.col("orders")).alias("repeat_share"), "last_day"))


# ---------------------------------------------------------------- full analysis

ANALYSIS_SCHEMA = "section string, item string, detail string, position int, orders bigint, pct double"


def analysis(history: DataFrame, year: int | None = None, first_month: int = 1, last_month: int = 12,
             k: int = DEFAULT_TOP) -> DataFrame:
    """Status counts, monthly trend, top locations and categories per top location for a
    period, as one long table computed from a single aggregation with grouping sets."""
    h = with_category(period(history, year, first_month, last_month))
    h = h.select(is_closed().alias("closed"), "month_num", location_of().alias("location"),
                 F.col("ldesc").alias("at"), "category")
    g = (h.groupingSets([["closed"], ["month_num"], ["location"], ["at", "category"]],
                        "closed", "month_num", "location", "at", "category")
         .agg(F.count(F.lit(1)).alias("orders"), F.grouping_id().alias("_set")))
    # Stored, so that every section reads these counts and none the history again.
    g = stored_rows(g, "history-counts")
    # grouping_id bits follow the columns closed, month_num, location, at, category.
    by_status = g.where(F.col("_set") == 0b01111)
    by_month = g.where((F.col("_set") == 0b10111) & F.col("month_num").isNotNull())
    by_location = g.where(F.col("_set") == 0b11011)
    by_category = g.where((F.col("_set") == 0b11100) & F.col("category").isNotNull() & F.col("at").isNotNull())

    counts = by_status.agg(
        F.coalesce(F.sum(F.when(F.col("closed"), F.col("orders"))), F.lit(0)).alias("closed"),
        F.coalesce(F.sum(F.when(~F.col("closed"), F.col("orders"))), F.lit(0)).alias("open"))
    total = by_status.agg(F.sum("orders")).scalar()
    status = counts.select(F.expr("stack(2, 'Cerradas', closed, 1, 'Abiertas', open, 2) AS (item, orders, position)"))
    status = status.select(F.lit("status").alias("section"), "item", F.lit(None).cast("string").alias("detail"),
                           "position", "orders",
                           F.when(total > 0, F.col("orders") * 100.0 / total).alias("pct"))
    months = by_month.select(F.lit("month").alias("section"), month_abbreviation("month_num").alias("item"),
                             F.lit(None).cast("string").alias("detail"), F.col("month_num").alias("position"),
                             "orders", F.lit(None).cast("double").alias("pct"))
    top = top_k(by_location.select("location", "orders"), [F.desc("orders"), F.asc("location")], k)
    locations = top.select(F.lit("location").alias("section"), F.col("location").alias("item"),
                           F.lit(None).cast("string").alias("detail"), F.col("rank").alias("position"),
                           "orders", (F.col("orders") * 100.0 / total).alias("pct"))
    cats = (by_category.join(F.broadcast(top.select(F.col("location").alias("at"))), "at", "left_semi")
            .select(F.col("at").alias("location"), "category", "orders"))
    cats = within_group_rank(cats, ["location"], [F.desc("orders"), F.asc("category")])
    categories = cats.select(F.lit("category").alias("section"), F.col("location").alias("item"),
                             F.col("category").alias("detail"), F.col("rank").alias("position"),
                             "orders", F.lit(None).cast("double").alias("pct"))
    out = status.unionByName(months).unionByName(locations).unionByName(categories)
    return out.select(F.col("section"), F.col("item"), F.col("detail"), F.col("position").cast("int"),
                      F.col("orders").cast("long"), F.col("pct"))


def history_analysis(spark: SparkSession, data_dir: str, year: int | None = None,
                     first_month: int = 1, last_month: int = 12) -> DataFrame:
    """The historical analysis for a period: status, monthly trend, busiest locations and
    the part categories requested at each."""
    return analysis(read_history(spark, data_dir), year, first_month, last_month)


# ---------------------------------------------------------------- DuckDB statements

_D_PARSED = ("CAST(try_strptime(regexp_replace(regexp_extract(regexp_replace(cdate, '[\\x{00A0}\\x{202F}]', ' ', 'g'), "
             "'([A-Za-z]{3}\\s+[0-9]{1,2},\\s+[0-9]{4})', 1), '\\s+', ' ', 'g'), '%b %d, %Y') AS DATE)")

HISTORY_SQL = f"""
SELECT {', '.join(_d_strip(c) + ' AS ' + c if c != 'cdate' else "strftime(d, '%Y-%m-%d') AS cdate" for c in HISTORY_COLUMNS)},
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month_num
FROM (SELECT *, {_D_PARSED} AS d FROM corrective_history)
"""

LOAD_CORRECTIVE_HISTORY_SQL = HISTORY_SQL
FILTER_HISTORY_PERIOD_SQL = f"SELECT * FROM ({HISTORY_SQL}) WHERE year = 2024 AND month_num BETWEEN 1 AND 6"

_D_CLOSED = "coalesce(upper(status) = 'CLOSE', false)"

HISTORY_STATUS_COUNTS_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE NOT {_D_CLOSED}) AS open, count(*) FILTER (WHERE {_D_CLOSED}) AS closed
FROM ({HISTORY_SQL})
"""

HISTORY_STATUS_BREAKDOWN_SQL = f"""
WITH c AS ({HISTORY_STATUS_COUNTS_SQL})
SELECT 'Cerradas' AS label, closed AS orders, CASE WHEN total > 0 THEN closed * 100.0 / total END AS pct FROM c
UNION ALL SELECT 'Abiertas', open, CASE WHEN total > 0 THEN open * 100.0 / total END FROM c
"""

HISTORY_MONTHLY_TREND_SQL = f"""
SELECT month_num, ['ENE','FEB','MAR','ABR','MAY','JUN','JUL','AGO','SEP','OCT','NOV','DIC'][month_num] AS month_abbr,
       count(*) AS orders
FROM ({HISTORY_SQL}) WHERE month_num IS NOT NULL GROUP BY month_num
"""

HISTORY_YEARLY_MONTHLY_TREND_SQL = f"""
SELECT year, month_num, count(*) AS orders, count(*) FILTER (WHERE NOT {_D_CLOSED}) AS open,
       count(*) FILTER (WHERE {_D_CLOSED}) AS closed
FROM ({HISTORY_SQL}) WHERE month_num IS NOT NULL GROUP BY year, month_num
"""

_D_LOCATION = "coalesce(nullif(ldesc, ''), 'SIN UBICACION')"

TOP_LOCATIONS_SQL = f"""
SELECT location, orders, CAST(row_number() OVER (ORDER BY orders DESC, location) AS INTEGER) AS rank
FROM (SELECT {_D_LOCATION} AS location, count(*) AS orders FROM ({HISTORY_SQL}) GROUP BY 1)
QUALIFY rank <= 8
"""

ROWS_IN_TOP_LOCATIONS_SQL = f"""
SELECT {', '.join(HISTORY_COLUMNS)} FROM ({HISTORY_SQL}) WHERE ldesc IN (SELECT location FROM ({TOP_LOCATIONS_SQL}))
"""


def _d_category(x: str) -> str:
    from upkeep.plans.tickets import _d_category as cat
    return cat(x)


DESCRIPTION_CATEGORIES_SQL = f"SELECT wonum, description, {_d_category('description')} AS category FROM ({HISTORY_SQL})"

CATEGORIES_BY_LOCATION_SQL = f"""
SELECT location, category, orders,
       CAST(row_number() OVER (PARTITION BY location ORDER BY orders DESC, category) AS INTEGER) AS rank
FROM (SELECT ldesc AS location, {_d_category('description')} AS category, count(*) AS orders
      FROM ({ROWS_IN_TOP_LOCATIONS_SQL}) GROUP BY 1, 2)
WHERE category IS NOT NULL
"""

PART_DEMAND_BY_LOCATION_MONTH_SQL = f"""
SELECT {_D_LOCATION} AS location, year, month_num, {_d_category('description')} AS category, count(*) AS orders
FROM ({HISTORY_SQL}) WHERE month_num IS NOT NULL AND {_d_category('description')} IS NOT NULL GROUP BY ALL
"""

HISTORY_PAGE_SQL = f"""
SELECT row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in HISTORY_COLUMNS)}) - 1 AS row_index,
       {', '.join(HISTORY_COLUMNS)}
FROM ({HISTORY_SQL}) QUALIFY row_index BETWEEN 0 AND 5000
"""

HISTORY_DUPLICATE_ORDERS_SQL = f"""
SELECT wonum, count(*) AS rows, count(DISTINCT ({', '.join(HISTORY_COLUMNS)})) AS distinct_rows,
       count(*) - count(DISTINCT ({', '.join(HISTORY_COLUMNS)})) AS copies
FROM ({HISTORY_SQL}) WHERE wonum IS NOT NULL AND wonum <> '' GROUP BY wonum HAVING count(*) > 1
"""

REPEAT_ORDERS_BY_ASSET_SQL = f"""
WITH d AS (
  SELECT {_D_LOCATION} AS location, adesc, CAST(cdate AS DATE) AS day, count(*) AS orders
  FROM ({HISTORY_SQL}) WHERE cdate IS NOT NULL AND adesc IS NOT NULL GROUP BY ALL),
g AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY location, adesc ORDER BY day), day) AS gap FROM d),
r AS (
  SELECT location, adesc, sum(orders) AS orders,
         sum(CASE WHEN gap <= 30 THEN orders ELSE orders - 1 END) AS repeat_orders, max(day) AS last_day
  FROM g GROUP BY ALL)
SELECT location, adesc, CAST(orders AS BIGINT) AS orders, CAST(repeat_orders AS BIGINT) AS repeat_orders,
       repeat_orders / orders AS repeat_share, last_day
FROM r WHERE repeat_orders > 0
"""
