"""Stored corrective tickets: backlog, ages, owners and manual edits.

A ticket is open unless its status, upper-cased but not trimmed, is REALIZADO. Keys are
compared trimmed and upper-cased, so a stored number with padding still matches. Edit
jobs never collect key lists: keys stay DataFrames and reach the tickets by joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.functions.classify import with_description_category
from upkeep.functions.metrics import age_band, as_date, days_open
from upkeep.functions.rules import OWNER_LABELS, TICKET_CLOSED, TICKET_OPEN
from upkeep.functions.text import norm
from upkeep.operators.ranking import row_positions
from upkeep.operators.updates import flag_matching_keys, update_where
from upkeep.plans.fragments import _d_strip
from upkeep.sources.records import read_json_records, write_json_records
from upkeep.sources.headers import english_headers
from upkeep.sources.tables import new_run_dir, normalize_headers, publish, read_table

TICKET_COLUMNS = ["id", "ticket_no", "part", "quantity", "opened_on", "closed_on", "status", "owner"]
DEFAULT_AS_OF = dt.date(2025, 1, 2)


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets", TICKET_COLUMNS)


def ticket_table(df: DataFrame) -> DataFrame:
    """A ticket table with the source system's headers (numero_cm, estatus, ...) renamed
    to this library's and its columns in order."""
    return english_headers(normalize_headers(df), "tickets").select(*TICKET_COLUMNS)


def read_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_edits")


def is_open(status: Column | str = "status") -> Column:
    """Open unless upper(status) is REALIZADO; null is open, padding keeps it open."""
    s = F.col(status) if isinstance(status, str) else status
    return ~F.upper(s).eqNullSafe(TICKET_CLOSED)


def open_only(tickets: DataFrame) -> DataFrame:
    return tickets.where(is_open())


def open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tickets that are still open."""
    return open_only(read_tickets(spark, data_dir))


def open_ticket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and total stored tickets in one row."""
    t = read_tickets(spark, data_dir)
    return t.agg(F.count_if(is_open()).alias("open_tickets"), F.count(F.lit(1)).alias("total_tickets"))


def missing_close() -> Column:
    """Exactly REALIZADO (case and padding matter) and no close date."""
    return (F.col("status") == TICKET_CLOSED) & F.col("closed_on").isNull()


def missing_close_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed tickets without a close date: the rows a backfill stamps."""
    t = read_tickets(spark, data_dir)
    return t.where(missing_close())


def with_age(tickets: DataFrame, as_of) -> DataFrame:
    d = days_open("opened_on", "closed_on", as_of)
    return tickets.withColumn("days_open", d).withColumn("age_band", age_band("days_open"))


def ticket_ages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age in days and age band of every stored ticket."""
    return with_age(read_tickets(spark, data_dir), as_of).select("id", "ticket_no", "days_open", "age_band")


def backlog(tickets: DataFrame, as_of, owners=OWNER_LABELS) -> DataFrame:
    """Open tickets with age, band, one flag per owner and their position, oldest first.

    Positions come from a range-partitioned sort, not from a single ordered window, so
    the listing scales with the backlog.
    """
    t = with_age(open_only(tickets), as_of)
    flags = [F.upper("owner").eqNullSafe(o).alias(f"is_{o.lower()}") for o in owners]
    t = t.select("id", "ticket_no", "part", "quantity", "days_open", "age_band", *flags)
    order = [F.col("days_open").desc_nulls_last(), F.col("ticket_no").asc(), F.col("id").asc()]
    return row_positions(t, order, "rank")


def backlog_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open tickets, oldest first, with part, quantity, age, band and owner flags."""
    return backlog(read_tickets(spark, data_dir), as_of)


def owner_backlog_by_band(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open tickets and the oldest age per owner and age band."""
    t = with_age(open_only(read_tickets(spark, data_dir)), as_of)
    owner = F.coalesce(norm("owner"), F.lit(""))
    return (t.groupBy(owner.alias("owner"), "age_band")
            .agg(F.count(F.lit(1)).alias("tickets"), F.max("days_open").alias("oldest_days")))


def open_parts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tickets and requested pieces per part category."""
    t = with_description_category(open_only(read_tickets(spark, data_dir)), "part")
    return (t.groupBy("category")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("pieces")))


def time_to_close_curve(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per part category, the share of tickets still open after each number of days.

    Open tickets count as watched up to ``as_of`` (the Kaplan-Meier estimate). Tickets are first
    counted by category and days, so the running product sees one row per day.
    """
    still_open = is_open()
    days = F.when(still_open, F.datediff(as_date(as_of), "opened_on")).otherwise(F.datediff("closed_on", "opened_on"))
    counted = (with_description_category(read_tickets(spark, data_dir), "part")
               .select("category", days.alias("days"), still_open.alias("open")).where(F.col("days") >= 0)
               .groupBy("category", "days").agg(F.count_if(~F.col("open")).alias("closed"), F.count(F.lit(1)).alias("tickets")))
    by_days = Window.partitionBy("category").orderBy("days")
    at_risk = F.sum("tickets").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    remaining = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return (counted.withColumn("at_risk", at_risk).withColumn("share_open", remaining).where(F.col("closed") > 0)
            .select("category", "days", "closed", "at_risk", "share_open"))


def ticket_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tickets whose numbers coincide once trimmed and upper-cased."""
    t = read_tickets(spark, data_dir).select("id", "ticket_no", norm("ticket_no").alias("normalized_key"))
    shared = (t.groupBy("normalized_key").agg(F.count(F.lit(1)).alias("tickets"))
              .where(F.col("tickets") > 1))
    return t.join(shared, "normalized_key").select("id", "ticket_no", "normalized_key", "tickets")


# ---------------------------------------------------------------- edits

def backfill(tickets: DataFrame, as_of) -> DataFrame:
    """Stamp as_of on closed tickets without a close date; idempotent."""
    return update_where(tickets, missing_close(), {"closed_on": as_date(as_of)})


def backfill_close_dates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Closed tickets lacking a close date get as_of; everything else as stored."""
    return publish_tickets(backfill(read_tickets(spark, data_dir), as_of), target)


def edit_keys(edits: DataFrame, action: str) -> DataFrame:
    return edits.where(F.col("action") == action).select(norm("ticket_no").alias("_key"))


def close(tickets: DataFrame, keys: DataFrame, as_of) -> DataFrame:
    """Tickets with a requested key become REALIZADO closed on as_of."""
    t = flag_matching_keys(tickets, norm("ticket_no"), keys, "_hit")
    t = update_where(t, F.col("_hit"), {"status": F.lit(TICKET_CLOSED), "closed_on": as_date(as_of)})
    return t.drop("_hit")


def reopen(tickets: DataFrame, keys: DataFrame) -> DataFrame:
    """Tickets with a requested key become PENDIENTE with no close date."""
    t = flag_matching_keys(tickets, norm("ticket_no"), keys, "_hit")
    t = update_where(t, F.col("_hit"), {"status": F.lit(TICKET_OPEN),
                                        "closed_on": F.lit(None).cast("date")})
    return t.drop("_hit")


def close_tickets(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Apply the CLOSE requests of the edit log, all dated as_of."""
    changed = close(read_tickets(spark, data_dir), edit_keys(read_edits(spark, data_dir), "CLOSE"), as_of)
    return publish_tickets(changed, target)


def reopen_tickets(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the REOPEN requests of the edit log to any ticket, open or closed."""
    changed = reopen(read_tickets(spark, data_dir), edit_keys(read_edits(spark, data_dir), "REOPEN"))
    return publish_tickets(changed, target)


def _edit_order() -> Column:
    return F.struct("acted_at", "edit_id")


def latest_edits(edits: DataFrame) -> DataFrame:
    """Per normalised key: the latest owner assignment and the latest close or reopen.

    Edits are reduced with ``max_by`` on (acted_at, edit_id), which aggregates partially
    before the shuffle, so late or repeated edits need no ordering pass and a busy key
    stays cheap.
    """
    action = F.col("action")
    assign_order = F.when(action == "ASSIGN", _edit_order())
    state_order = F.when(action.isin("CLOSE", "REOPEN"), _edit_order())
    return (edits.groupBy(norm("ticket_no").alias("_key"))
            .agg(F.max_by("owner", assign_order).alias("_owner"),
                 F.max(F.when(action == "ASSIGN", F.lit(True))).alias("_assigned"),
                 F.max_by(F.struct(action.alias("action"), F.col("acted_at")), state_order).alias("_state")))


def apply_latest(tickets: DataFrame, latest: DataFrame) -> DataFrame:
    """Final ticket values after the latest assignment and close/reopen of each key."""
    t = tickets.withColumn("_key", norm("ticket_no")).join(latest, "_key", "left")
    last = F.col("_state.action")
    assigned = F.coalesce(F.col("_assigned"), F.lit(False))
    return t.select(
        "id", "ticket_no", "part", "quantity", "opened_on",
        F.when(last == "CLOSE", F.to_date(F.col("_state.acted_at")))
         .when(last == "REOPEN", F.lit(None).cast("date"))
         .otherwise(F.col("closed_on")).alias("closed_on"),
        F.when(last == "CLOSE", F.lit(TICKET_CLOSED))
         .when(last == "REOPEN", F.lit(TICKET_OPEN))
         .otherwise(F.col("status")).alias("status"),
        F.when(assigned, F.col("_owner")).otherwise(F.col("owner")).alias("owner"))


def apply_edits(tickets: DataFrame, edits: DataFrame) -> DataFrame:
    return apply_latest(tickets, latest_edits(edits))


def apply_ticket_edits(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the manual edit log per ticket in time order, write the tickets and return them.

    The report counts the edits whose number no ticket has.
    """
    tickets, edits = read_tickets(spark, data_dir), read_edits(spark, data_dir)
    return publish_tickets(apply_edits(tickets, edits), target, {"unknown_edits": unknown_edits(tickets, edits).count()})


def unknown_edits(tickets: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits whose key matches no stored ticket; they change nothing."""
    keys = tickets.select(norm("ticket_no").alias("_key"))
    return (edits.withColumn("_key", norm("ticket_no"))
            .join(keys, "_key", "left_anti").drop("_key"))


def assign(tickets: DataFrame, edits: DataFrame) -> DataFrame:
    return apply_edits(tickets, edits.where(F.col("action") == "ASSIGN"))


def assign_owners(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each ticket's owner from its latest assignment; others unchanged."""
    return publish_tickets(assign(read_tickets(spark, data_dir), read_edits(spark, data_dir)), target)


def ticket_owner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket key with owner assignments in the edit log: how many there were, how
    many distinct owners, and the latest owner and time, to spot tickets passed around."""
    e = read_edits(spark, data_dir).where(F.col("action") == "ASSIGN")
    order = F.struct("acted_at", "edit_id")
    return (e.groupBy(norm("ticket_no").alias("ticket_no"))
            .agg(F.count(F.lit(1)).alias("assignments"),
                 F.count_distinct("owner").alias("distinct_owners"),
                 F.max_by("owner", order).alias("last_owner"),
                 F.max("acted_at").alias("last_assigned_at")))


def publish_tickets(tickets: DataFrame, target: str | None = None, report: dict | None = None, **counts) -> DataFrame:
    """Write a ticket table in one step and return it; nothing becomes current if any row lacks
    its id or number. The report and counts stay with the version (see ``publish``)."""
    complete = F.col("id").isNotNull() & F.col("ticket_no").isNotNull()
    checked = F.when(complete, F.col("id")).otherwise(F.raise_error(F.lit("ticket without id or number")).cast("long"))
    return publish(tickets.select(checked.alias("id"), *TICKET_COLUMNS[1:]),
                   target or new_run_dir(tickets.sparkSession, "tickets"), report=report, **counts)


# ---------------------------------------------------------------- JSON export

JSON_SCHEMA = ("id bigint, ticket_no string, part string, quantity bigint, opened_on string, "
               "closed_on string, status string, owner string")


def export_tickets_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tickets as strict JSON records and return them as read back."""
    path = out_dir or new_run_dir(spark, "tickets-json")
    write_json_records(read_tickets(spark, data_dir), path)
    return read_json_records(spark, path, JSON_SCHEMA)


# ---------------------------------------------------------------- DuckDB statements

_D_OPEN = "upper(status) IS DISTINCT FROM 'REALIZADO'"
_D_DAYS = "CAST(date_diff('day', opened_on, coalesce(closed_on, DATE '2025-01-02')) AS INTEGER)"
_D_BAND = "CASE WHEN d >= 30 THEN 'critical' WHEN d >= 15 THEN 'warning' ELSE 'recent' END"
_D_NORM_KEY = f"upper({_d_strip('ticket_no')})"
_COLS = "id, ticket_no, part, quantity, opened_on, closed_on, status, owner"

OPEN_TICKETS_SQL = f"SELECT {_COLS} FROM tickets WHERE {_D_OPEN}"

OPEN_TICKET_COUNT_SQL = f"SELECT count(*) FILTER (WHERE {_D_OPEN}) AS open_tickets, count(*) AS total_tickets FROM tickets"

MISSING_CLOSE_DATE_SQL = f"SELECT {_COLS} FROM tickets WHERE status = 'REALIZADO' AND closed_on IS NULL"

TICKET_AGES_SQL = f"""
SELECT id, ticket_no, d AS days_open, {_D_BAND} AS age_band FROM (SELECT *, {_D_DAYS} AS d FROM tickets)
"""

BACKLOG_REPORT_SQL = f"""
SELECT id, ticket_no, part, quantity, d AS days_open, {_D_BAND} AS age_band,
       coalesce(upper(owner) = 'CONTRATISTA', false) AS is_contratista,
       coalesce(upper(owner) = 'CLIENTE', false) AS is_cliente,
       coalesce(upper(owner) = 'PROVEEDOR', false) AS is_proveedor,
       row_number() OVER (ORDER BY d DESC NULLS LAST, ticket_no, id) AS rank
FROM (SELECT *, {_D_DAYS} AS d FROM tickets WHERE {_D_OPEN})
"""

OWNER_BACKLOG_BY_BAND_SQL = f"""
SELECT coalesce(upper({_d_strip('owner')}), '') AS owner,
       {_D_BAND} AS age_band, count(*) AS tickets, max(d) AS oldest_days
FROM (SELECT *, {_D_DAYS} AS d FROM tickets WHERE {_D_OPEN}) GROUP BY 1, 2
"""

TICKET_KEY_COLLISIONS_SQL = f"""
SELECT id, ticket_no, k AS normalized_key, count(*) OVER (PARTITION BY k) AS tickets
FROM (SELECT id, ticket_no, {_D_NORM_KEY} AS k FROM tickets)
QUALIFY count(*) OVER (PARTITION BY k) > 1
"""

BACKFILL_CLOSE_DATES_SQL = f"""
SELECT id, ticket_no, part, quantity, opened_on,
       CASE WHEN status = 'REALIZADO' AND closed_on IS NULL THEN DATE '2025-01-02' ELSE closed_on END AS closed_on,
       status, owner
FROM tickets
"""


def _d_keyed(action: str) -> str:
    return f"SELECT DISTINCT {_D_NORM_KEY} AS k FROM ticket_edits WHERE action = '{action}'"


CLOSE_TICKETS_SQL = f"""
SELECT id, ticket_no, part, quantity, opened_on,
       CASE WHEN hit THEN DATE '2025-01-02' ELSE closed_on END AS closed_on,
       CASE WHEN hit THEN 'REALIZADO' ELSE status END AS status, owner
FROM (SELECT *, {_D_NORM_KEY} IN ({_d_keyed('CLOSE')}) AS hit FROM tickets)
"""

REOPEN_TICKETS_SQL = f"""
SELECT id, ticket_no, part, quantity, opened_on,
       CASE WHEN hit THEN NULL ELSE closed_on END AS closed_on,
       CASE WHEN hit THEN 'PENDIENTE' ELSE status END AS status, owner
FROM (SELECT *, {_D_NORM_KEY} IN ({_d_keyed('REOPEN')}) AS hit FROM tickets)
"""

_D_LATEST = """
WITH e AS (
  SELECT {norm_key} AS k, * EXCLUDE (ticket_no)
  FROM ticket_edits WHERE action IN ({actions})),
a AS (
  SELECT k, owner AS new_owner FROM e WHERE action = 'ASSIGN'
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY acted_at DESC, edit_id DESC) = 1),
s AS (
  SELECT k, action AS last_action, CAST(acted_at AS DATE) AS acted_on FROM e WHERE action IN ('CLOSE', 'REOPEN')
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY acted_at DESC, edit_id DESC) = 1),
t AS (SELECT *, {norm_key} AS k FROM tickets)
SELECT t.id, t.ticket_no, t.part, t.quantity, t.opened_on,
       CASE s.last_action WHEN 'CLOSE' THEN s.acted_on WHEN 'REOPEN' THEN NULL ELSE t.closed_on END AS closed_on,
       CASE s.last_action WHEN 'CLOSE' THEN 'REALIZADO' WHEN 'REOPEN' THEN 'PENDIENTE' ELSE t.status END AS status,
       CASE WHEN a.k IS NOT NULL THEN a.new_owner ELSE t.owner END AS owner
FROM t LEFT JOIN a ON t.k = a.k LEFT JOIN s ON t.k = s.k
"""

_D_LATEST = _D_LATEST.replace("{norm_key}", _D_NORM_KEY)
APPLY_TICKET_EDITS_SQL = _D_LATEST.replace("{actions}", "'ASSIGN', 'CLOSE', 'REOPEN'")
ASSIGN_OWNERS_SQL = _D_LATEST.replace("{actions}", "'ASSIGN'")

OPEN_PARTS_BY_CATEGORY_SQL_TEMPLATE = """
SELECT {category} AS category, count(*) AS tickets, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS pieces
FROM tickets WHERE upper(status) IS DISTINCT FROM 'REALIZADO' GROUP BY 1
"""


def _d_category(x: str) -> str:
    from upkeep.functions.rules import DEFAULT_CATEGORY, DESCRIPTION_RULES

    def group(words):
        return "(" + " OR ".join(f"contains(upper({x}), '{w}')" for w in words) + ")"

    whens = " ".join("WHEN " + " AND ".join(group(g) for g in groups) + f" THEN '{label}'"
                     for label, groups in DESCRIPTION_RULES)
    return f"CASE WHEN {x} IS NULL THEN NULL {whens} ELSE '{DEFAULT_CATEGORY}' END"


OPEN_PARTS_BY_CATEGORY_SQL = OPEN_PARTS_BY_CATEGORY_SQL_TEMPLATE.format(category=_d_category("part"))

EXPORT_TICKETS_JSON_SQL = """
SELECT id, ticket_no, part, quantity, strftime(opened_on, '%Y-%m-%d') AS opened_on,
       strftime(closed_on, '%Y-%m-%d') AS closed_on, status, owner FROM tickets
"""

TICKET_OWNER_CHANGES_SQL = f"""
SELECT {_D_NORM_KEY} AS ticket_no, count(*) AS assignments, count(DISTINCT owner) AS distinct_owners,
       arg_max_null(owner, (acted_at, edit_id)) AS last_owner, max(acted_at) AS last_assigned_at
FROM ticket_edits WHERE action = 'ASSIGN' GROUP BY 1
"""
