"""Open-ticket exports: ingestion, reconciliation with the stored tickets, and trends.

Each export lists the tickets open on its day. A sync takes one export as the snapshot:
tickets it no longer lists are closed, new keys are inserted and listed tickets are
refreshed, keeping their owners. Lines without a key, and keys listed with different
content, are quarantined: they change nothing and are reported.

Replaying many exports is done in closed form rather than one job per export. For a
ticket, the final state after syncing exports 1..N in order depends only on:

* the last export where its key was validly listed (content, PENDIENTE), and
* the last export that did not list it at all while the ticket existed (REALIZADO,
  closed on that day); quarantined listings leave the ticket unchanged.

Whichever of the two is later decides the status; the close date is that of the last
absence (a refresh never clears it). The last absence is found from the run of
consecutive listings that ends at the latest export. This turns any number of syncs into
one aggregation per key and one join with the stored tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.functions.metrics import age_band
from upkeep.functions.parse import day_from_filename, extract_date, extract_quantity, strip_quantity
from upkeep.functions.rules import TICKET_CLOSED, TICKET_OPEN
from upkeep.functions.text import norm, normalize_key
from upkeep.operators.ranking import row_positions
from upkeep.plans.fragments import D_SPACE, _d_strip
from upkeep.plans.tickets import TICKET_COLUMNS, publish_tickets, read_tickets
from upkeep.sources.csv_exports import read_csv_export
from upkeep.sources.tables import (new_run_dir, normalize_headers, read_table, require_columns,
                                   with_optional_columns)

LINE_COLUMNS = ["export_file", "export_day", "ticket_no", "part", "quantity", "opened_on", "status"]
CONTENT = ["part", "quantity", "opened_on"]


# ---------------------------------------------------------------- preparation

def prepare_export_lines(raw: DataFrame) -> DataFrame:
    """Turn export lines into ticket candidates: key, part, quantity and open date."""
    df = require_columns(normalize_headers(raw), ["export_file"])
    df = with_optional_columns(df, ["wonum", "longdesc", "rptdate"])
    return df.select(
        "export_file", day_from_filename("export_file").alias("export_day"),
        normalize_key("wonum").alias("ticket_no"), strip_quantity("longdesc").alias("part"),
        extract_quantity("longdesc").alias("quantity"), extract_date("rptdate").alias("opened_on"),
        F.lit(TICKET_OPEN).alias("status"))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_export_lines(read_table(spark, data_dir, "ticket_export"))


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Open-ticket CSV export files (a file, folder or glob) as ticket candidates."""
    return prepare_export_lines(read_csv_export(spark, path))


def ingest_ticket_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line as a ticket candidate, repeats kept."""
    return read_export_lines(spark, data_dir)


def latest_export(lines: DataFrame) -> DataFrame:
    """Lines of the export with the latest export day."""
    last = lines.agg(F.max("export_day")).scalar()
    return lines.where(F.col("export_day") == last)


def export_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First n lines of the latest export, raw beside their prepared form."""
    raw = normalize_headers(read_table(spark, data_dir, "ticket_export"))
    raw = with_optional_columns(raw, ["wonum", "longdesc", "rptdate"])
    prepared = raw.select(
        "wonum", "longdesc", "rptdate", normalize_key("wonum").alias("ticket_no"),
        strip_quantity("longdesc").alias("part"), extract_quantity("longdesc").alias("quantity"),
        extract_date("rptdate").alias("opened_on"), day_from_filename("export_file").alias("export_day"))
    last = prepared.agg(F.max("export_day")).scalar()
    order = [F.col(c).asc_nulls_last() for c in ("ticket_no", "wonum", "longdesc", "rptdate")]
    return (prepared.where(F.col("export_day") == last).orderBy(*order).limit(n)
            .select("wonum", "longdesc", "rptdate", "ticket_no", "part", "quantity", "opened_on"))


# ---------------------------------------------------------------- listings

def key_listings(lines: DataFrame, by: str = "export_day") -> DataFrame:
    """One row per export and non-null key: whether the listing is valid (a single
    distinct content after identical lines are merged) and that content."""
    keyed = lines.where(F.col("ticket_no").isNotNull())
    distinct_lines = keyed.groupBy(by, "ticket_no", *CONTENT).agg(F.count(F.lit(1)).alias("lines"))
    return (distinct_lines.groupBy(by, "ticket_no")
            .agg((F.count(F.lit(1)) == 1).alias("valid"),
                 F.any_value(F.struct(*CONTENT)).alias("content"),
                 F.sum("lines").alias("lines")))


def export_days(lines: DataFrame) -> Column:
    """Sorted array of the distinct export days, as a scalar (one entry per export)."""
    return lines.agg(F.array_sort(F.collect_set("export_day"))).scalar()


def key_history(lines: DataFrame, days: Column) -> DataFrame:
    """Per listed key, with exports numbered 1..n by day (indices into ``days``):

    * first_valid, last_valid: first and last export listing the key validly, and
      last_content, the content of the last valid listing;
    * last_absent: the last export not listing the key, found from the run of
      consecutive listings that ends at the latest export;
    * valid_before_absent and first_absent_after_it: the last valid listing before
      last_absent and the first export after it that does not list the key;
      first_absent: the first export not listing the key at all.

    Listings of one key are at most one per export, so the windows over a key are bounded.
    """
    n = F.size(days)
    idx = F.col("idx")
    by_key = Window.partitionBy("ticket_no")
    listed = key_listings(lines).withColumn("idx", F.array_position(days, F.col("export_day")).cast("int"))
    listed = (listed
              .withColumn("_in_last_run", idx + F.row_number().over(by_key.orderBy(F.desc("idx"))) == n + 1)
              .withColumn("_island", idx - F.row_number().over(by_key.orderBy("idx"))))
    listed = (listed
              .withColumn("_island_end", F.max("idx").over(Window.partitionBy("ticket_no", "_island")))
              .withColumn("_absent", n - F.count_if("_in_last_run").over(by_key)))
    absent = F.when(F.col("_absent") >= 1, F.col("_absent"))
    valid = F.col("valid")
    before_absent = F.when(valid & (idx < absent), idx)
    per_key = listed.groupBy(F.col("ticket_no").alias("_key")).agg(
        F.min(F.when(valid, idx)).alias("first_valid"),
        F.max(F.when(valid, idx)).alias("last_valid"),
        F.max_by("content", F.when(valid, idx)).alias("last_content"),
        F.max(absent).cast("int").alias("last_absent"),
        F.max(before_absent).alias("valid_before_absent"),
        (F.max_by("_island_end", before_absent) + 1).alias("first_absent_after_it"),
        F.coalesce(F.max(F.when(idx == 1, F.col("_island_end"))) + 1, F.lit(1)).alias("first_absent"))
    return per_key.withColumn("_listed", F.lit(True))


def apply_exports(tickets: DataFrame, lines: DataFrame, clear_on_reopen: bool = False,
                  keep_close_dates: bool = False) -> DataFrame:
    """Stored tickets after syncing every export of ``lines`` in day order.

    Equivalent to running one sync per export, each starting from the previous result,
    with the export's day as as_of. Stored rows keep id and raw ticket_no; new keys get
    unused ids after the largest stored one.

    By default every absence closes the ticket again with that day, and a listed ticket
    keeps its close date. ``keep_close_dates`` leaves tickets that are already closed
    untouched, so a ticket's close date is the first absence after it was last open;
    ``clear_on_reopen`` removes the close date of a ticket that is open after the last
    export.
    """
    days = export_days(lines)
    n = F.size(days)
    hist = key_history(lines, days)
    stored = tickets.select(*TICKET_COLUMNS).withColumn("_key", norm("ticket_no"))

    s = stored.join(hist, "_key", "left")
    # A stored key no export listed is absent from every export, the last one included.
    never_listed = F.col("_listed").isNull()
    absent = F.when(never_listed, F.when(n >= 1, n)).otherwise(F.col("last_absent"))
    s = s.withColumn("_absent", absent.cast("int"))
    a, v = F.col("_absent"), F.col("last_valid")
    closed_last = a.isNotNull() & (v.isNull() | (a > v))
    refreshed_last = v.isNotNull() & (a.isNull() | (v > a))
    if keep_close_dates:
        # Absences only write while the ticket is open: at the start when stored open,
        # and after each valid listing. The last write follows the last such point
        # before the last absence.
        was_open = ~F.upper(F.col("status")).eqNullSafe(TICKET_CLOSED)
        vb = F.col("valid_before_absent")
        writes = a.isNotNull() & (vb.isNotNull() | was_open)
        written = F.when(vb.isNotNull(), F.col("first_absent_after_it")) \
            .otherwise(F.when(never_listed, F.lit(1)).otherwise(F.col("first_absent")))
        close_day = F.when(writes, F.element_at(days, written)).otherwise(F.col("closed_on"))
        closed_status = F.when(writes, F.lit(TICKET_CLOSED)).otherwise(F.col("status"))
    else:
        close_day = F.when(a.isNotNull(), F.element_at(days, a)).otherwise(F.col("closed_on"))
        closed_status = F.lit(TICKET_CLOSED)
    stored_out = s.select(
        "id", "ticket_no",
        *[F.when(v.isNotNull(), F.col(f"last_content.{c}")).otherwise(F.col(c)).alias(c) for c in CONTENT],
        F.when(refreshed_last & F.lit(clear_on_reopen), F.lit(None).cast("date"))
         .otherwise(close_day).alias("closed_on"),
        F.when(closed_last, closed_status).when(refreshed_last, F.lit(TICKET_OPEN))
         .otherwise(F.col("status")).alias("status"),
        F.when(v.isNotNull(), F.coalesce(F.col("owner"), F.lit(""))).otherwise(F.col("owner")).alias("owner"))

    # Keys first validly listed while no stored ticket has them are inserted; an absence
    # counts only after the insert.
    new = (hist.where(F.col("first_valid").isNotNull())
           .join(stored.select("_key"), "_key", "left_anti"))
    absent_new = F.when(F.col("last_absent") > F.col("first_valid"), F.col("last_absent"))
    written_new = F.col("first_absent_after_it") if keep_close_dates else absent_new
    reopened = absent_new < F.col("last_valid")
    new = new.select(
        F.col("_key").alias("ticket_no"), "first_valid",
        *[F.col(f"last_content.{c}").alias(c) for c in CONTENT],
        F.when(absent_new.isNotNull() & ~(reopened & F.lit(clear_on_reopen)),
               F.element_at(days, written_new)).alias("closed_on"),
        F.when(absent_new > F.col("last_valid"), F.lit(TICKET_CLOSED))
         .otherwise(F.lit(TICKET_OPEN)).alias("status"),
        F.lit("").alias("owner"))
    return stored_out.unionByName(with_new_ids(new, tickets, [F.col("first_valid"), F.col("ticket_no")]))


def with_new_ids(new: DataFrame, tickets: DataFrame, order: list[Column]) -> DataFrame:
    """Give new tickets consecutive unused ids after the largest stored id."""
    max_id = tickets.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    pos = row_positions(new, order, "_pos")
    return pos.select((max_id + F.col("_pos")).alias("id"), "ticket_no", *CONTENT,
                      "closed_on", "status", "owner")


# ---------------------------------------------------------------- one sync

def sync(tickets: DataFrame, snapshot: DataFrame, clear_on_reopen: bool = False,
         keep_close_dates: bool = False) -> DataFrame:
    """Reconcile one export (lines of a single day, which is as_of) with the tickets."""
    return apply_exports(tickets, snapshot, clear_on_reopen, keep_close_dates)


def sync_ticket_snapshot(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Tickets after syncing the latest export: close vanished, insert new, refresh the
    rest keeping owners; quarantined keys leave their tickets unchanged."""
    return write_sync(read_tickets(spark, data_dir), latest_export(read_export_lines(spark, data_dir)), target)


def summarize_sync(tickets: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row counting what a sync of ``snapshot`` does, computed before any write.

    Snapshot keys (blank ones as one group) and stored keys meet in one full outer join,
    and every count is one aggregate over it, so each table is read once.
    """
    per_line = snapshot.groupBy("ticket_no", *CONTENT).agg(F.count(F.lit(1)).alias("lines"))
    listings = per_line.groupBy(F.col("ticket_no").alias("_key")).agg(
        ((F.count(F.lit(1)) == 1) & F.col("_key").isNotNull()).alias("valid"),
        F.sum("lines").alias("lines"))
    stored = tickets.groupBy(norm("ticket_no").alias("_key")).agg(F.count(F.lit(1)).alias("stored"))
    j = stored.join(listings, "_key", "full")
    valid = F.coalesce(F.col("valid"), F.lit(False))
    listed = F.col("lines").isNotNull()
    return j.agg(
        F.count_if(valid).alias("rows_loaded"),
        F.count_if(valid & F.col("stored").isNull()).alias("new_tickets"),
        F.coalesce(F.sum(F.when(valid, F.col("stored"))), F.lit(0)).cast("long").alias("refreshed_tickets"),
        F.coalesce(F.sum(F.when(~listed, F.col("stored"))), F.lit(0)).cast("long").alias("closed_tickets"),
        F.coalesce(F.sum(F.when(listed & ~valid, F.col("lines"))), F.lit(0)).cast("long").alias("quarantined_lines"))


def sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines loaded, keys inserted, refreshed and closed, and lines quarantined."""
    return summarize_sync(read_tickets(spark, data_dir), latest_export(read_export_lines(spark, data_dir)))


def vanished(tickets: DataFrame, snapshot: DataFrame) -> DataFrame:
    keys = snapshot.where(F.col("ticket_no").isNotNull()).select(F.col("ticket_no").alias("_key"))
    return (tickets.select(norm("ticket_no").alias("_key")).distinct()
            .join(keys, "_key", "left_anti").select(F.col("_key").alias("ticket_no")))


def vanished_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored keys the latest export no longer lists: the tickets a sync closes."""
    return vanished(read_tickets(spark, data_dir), latest_export(read_export_lines(spark, data_dir)))


def owners_by_key(tickets: DataFrame) -> DataFrame:
    """Stored owner per normalised key; with colliding keys the smallest id decides."""
    return (tickets.groupBy(norm("ticket_no").alias("_key"))
            .agg(F.min_by("owner", "id").alias("owner"), F.lit(True).alias("known")))


def carry(tickets: DataFrame, snapshot: DataFrame) -> DataFrame:
    keys = snapshot.where(F.col("ticket_no").isNotNull()).select(F.col("ticket_no").alias("_key")).distinct()
    j = keys.join(owners_by_key(tickets), "_key", "left")
    return j.select(F.col("_key").alias("ticket_no"), F.coalesce("owner", F.lit("")).alias("owner"),
                    F.coalesce("known", F.lit(False)).alias("known"))


def carry_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot key with its stored owner ('' when unknown) and whether it is stored."""
    return carry(read_tickets(spark, data_dir), latest_export(read_export_lines(spark, data_dir)))


def upsert_snapshot(tickets: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Insert new valid keys and overwrite matched tickets with the snapshot's part,
    quantity, opened_on and status (nulls included); nothing is closed."""
    valid = (key_listings(snapshot).where("valid")
             .select(F.col("ticket_no").alias("_key"), *[F.col(f"content.{c}").alias(c) for c in CONTENT]))
    stored = tickets.select(*TICKET_COLUMNS).withColumn("_key", norm("ticket_no"))
    src = valid.select("_key", *[F.col(c).alias(f"_s_{c}") for c in CONTENT], F.lit(True).alias("_hit"))
    j = stored.join(src, "_key", "left")
    hit = F.col("_hit").isNotNull()
    matched = j.select(
        "id", "ticket_no", *[F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in CONTENT],
        "closed_on", F.when(hit, F.lit(TICKET_OPEN)).otherwise(F.col("status")).alias("status"), "owner")
    new = (valid.join(stored.select("_key"), "_key", "left_anti")
           .select(F.col("_key").alias("ticket_no"), *CONTENT, F.lit(None).cast("date").alias("closed_on"),
                   F.lit(TICKET_OPEN).alias("status"), F.lit(None).cast("string").alias("owner")))
    return matched.unionByName(with_new_ids(new, tickets, [F.col("ticket_no")]))


def upsert_tickets(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Insert and overwrite from the latest export's valid lines, closing nothing."""
    merged = upsert_snapshot(read_tickets(spark, data_dir), latest_export(read_export_lines(spark, data_dir)))
    return publish_tickets(merged, target)


def key_rejects(lines: DataFrame) -> DataFrame:
    """Per export file: lines with a blank key, and keys listed with different content."""
    d = (lines.groupBy("export_file", "ticket_no", *CONTENT).agg(F.count(F.lit(1)).alias("lines")))
    blank = d.where(F.col("ticket_no").isNull()).withColumn("reason", F.lit("blank_key"))
    conflicted = (d.where(F.col("ticket_no").isNotNull()).groupBy("export_file", "ticket_no")
                  .agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") > 1).drop("_variants"))
    conflicts = d.join(conflicted, ["export_file", "ticket_no"]).withColumn("reason", F.lit("conflicting_key"))
    cols = ["export_file", "ticket_no", *CONTENT, "reason", "lines"]
    return blank.select(*cols).unionByName(conflicts.select(*cols))


def snapshot_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines a sync must not apply: blank keys and conflicting keys."""
    return key_rejects(read_export_lines(spark, data_dir))


# ---------------------------------------------------------------- many exports

def replay_ticket_exports(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Final tickets after syncing every export in day order, starting from the stored ones.

    The state under ``state_dir`` records the last applied export, so a later run goes on from it.
    """
    return replay_into(spark, read_tickets(spark, data_dir), read_export_lines(spark, data_dir),
                       state_dir or new_run_dir(spark, "replay"))


def tickets_as_of_export(spark: SparkSession, data_dir: str, export_day: str = "2024-06-16") -> DataFrame:
    """The tickets as they stood after the exports up to and including ``export_day``."""
    lines = read_export_lines(spark, data_dir).where(F.col("export_day") <= F.lit(export_day).cast("date"))
    return apply_exports(read_tickets(spark, data_dir), lines)


def key_presence(lines: DataFrame) -> tuple[DataFrame, Column]:
    """Distinct (export index, key) listings and the sorted export days."""
    days = export_days(lines)
    pres = (lines.where(F.col("ticket_no").isNotNull())
            .select(F.array_position(days, F.col("export_day")).cast("int").alias("idx"), "ticket_no")
            .distinct())
    return pres, days


def key_spans(lines: DataFrame) -> tuple[DataFrame, Column]:
    """Per key: first and last export index listing it and the number of returns (a
    listing whose previous export did not list the key, after an earlier listing)."""
    pres, days = key_presence(lines)
    prev = F.lag("idx").over(Window.partitionBy("ticket_no").orderBy("idx"))
    spans = (pres.withColumn("_gap", F.col("idx") - prev > 1)
             .groupBy("ticket_no")
             .agg(F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"),
                  F.count_if("_gap").alias("returns")))
    return spans, days


def ticket_reappearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that leave the exports and later come back, with how often."""
    spans, days = key_spans(read_export_lines(spark, data_dir))
    return (spans.where(F.col("returns") > 0)
            .select("ticket_no", "returns", F.element_at(days, F.col("first_idx")).alias("first_seen"),
                    F.element_at(days, F.col("last_idx")).alias("last_seen")))


def ticket_resolution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a key's first listing to the first export after its last listing."""
    spans, days = key_spans(read_export_lines(spark, data_dir))
    first = F.element_at(days, F.col("first_idx"))
    resolved = F.element_at(days, F.col("last_idx") + 1)
    return (spans.where(F.col("last_idx") < F.size(days))
            .select("ticket_no", first.alias("first_seen"), resolved.alias("resolved_on"),
                    F.datediff(resolved, first).alias("days_to_resolve"), "returns"))


def backlog_trend(lines: DataFrame) -> DataFrame:
    """Per export: lines, open keys, keys new since the previous export and keys dropped."""
    files = lines.groupBy("export_file", "export_day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("ticket_no").alias("open_tickets"))
    pres, days = key_presence(lines)
    by_key = Window.partitionBy("ticket_no").orderBy("idx")
    # A key is new where its last listing is not the export before, and dropped from the next
    # export where that does not list it.
    changes = (pres.withColumn("new", ~F.lag("idx").over(by_key).eqNullSafe(F.col("idx") - 1))
               .withColumn("gone", ~F.lead("idx").over(by_key).eqNullSafe(F.col("idx") + 1))
               .select("ticket_no", F.explode(F.array(F.struct("idx", F.col("new").alias("new"), F.lit(False).alias("gone")),
                                                      F.struct((F.col("idx") + 1).alias("idx"), F.lit(False).alias("new"), "gone"))).alias("c"))
               .groupBy("c.idx").agg(F.count_if("c.new").alias("new_tickets"), F.count_if("c.gone").alias("dropped_tickets")))
    return (files.withColumn("idx", F.array_position(days, F.col("export_day")).cast("int")).join(changes, "idx", "left")
            .select("export_file", "export_day", "lines", "open_tickets",
                    F.coalesce("new_tickets", F.lit(0)).alias("new_tickets"),
                    F.coalesce("dropped_tickets", F.lit(0)).alias("dropped_tickets"))
            .orderBy("export_day", "export_file"))


def export_backlog_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, open tickets, and tickets appearing and disappearing, per export."""
    return backlog_trend(read_export_lines(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

_D_QTY = f"(?i)(pz|pieza|pzas){D_SPACE}*[:=]?{D_SPACE}*([0-9]+)"


_D_DATE = ("CAST(try_strptime(regexp_replace(regexp_extract(regexp_replace(rptdate, '[\\x{00A0}\\x{202F}]', ' ', 'g'), "
           "'([A-Za-z]{3}\\s+[0-9]{1,2},\\s+[0-9]{4})', 1), '\\s+', ' ', 'g'), '%b %d, %Y') AS DATE)")

_D_PREPARED = f"""
  export_file,
  CAST(try_strptime(regexp_extract(export_file, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS export_day,
  nullif(upper({_d_strip('wonum')}), '') AS ticket_no,
  {_d_strip(f"regexp_replace(coalesce(longdesc, ''), '{_D_QTY}', '', 'g')")} AS part,
  coalesce(TRY_CAST(nullif(regexp_extract(coalesce(longdesc, ''), '{_D_QTY}', 2), '') AS BIGINT), 1) AS quantity,
  {_D_DATE} AS opened_on
"""

EXPORT_LINES_SQL = f"SELECT {_D_PREPARED}, 'PENDIENTE' AS status FROM ticket_export"

INGEST_TICKET_EXPORT_SQL = EXPORT_LINES_SQL

EXPORT_PREVIEW_SQL = f"""
WITH p AS (SELECT wonum, longdesc, rptdate, {_D_PREPARED} FROM ticket_export)
SELECT wonum, longdesc, rptdate, ticket_no, part, quantity, opened_on FROM p
WHERE export_day = (SELECT max(export_day) FROM p)
ORDER BY ticket_no NULLS LAST, wonum NULLS LAST, longdesc NULLS LAST, rptdate NULLS LAST LIMIT 5
"""

_D_NORM_STORED = f"upper({_d_strip('ticket_no')})"

_D_SNAPSHOT = f"""
l AS ({EXPORT_LINES_SQL}),
s AS (SELECT * FROM l WHERE export_day = (SELECT max(export_day) FROM l)),
k AS (SELECT ticket_no AS k, count(*) AS variants, any_value(part) AS part, any_value(quantity) AS quantity,
             any_value(opened_on) AS opened_on, sum(n) AS lines
      FROM (SELECT ticket_no, part, quantity, opened_on, count(*) AS n FROM s WHERE ticket_no IS NOT NULL GROUP BY ALL)
      GROUP BY ticket_no),
t AS (SELECT *, {_D_NORM_STORED} AS k FROM tickets)
"""

VANISHED_TICKETS_SQL = f"""
WITH {_D_SNAPSHOT}
SELECT DISTINCT k AS ticket_no FROM t WHERE k NOT IN (SELECT k FROM k)
"""

CARRY_OWNER_SQL = f"""
WITH {_D_SNAPSHOT},
o AS (SELECT k, arg_min_null(owner, id) AS owner FROM t GROUP BY k)
SELECT k.k AS ticket_no, coalesce(o.owner, '') AS owner, o.k IS NOT NULL AS known
FROM k LEFT JOIN o ON k.k = o.k
"""

SYNC_TICKET_SNAPSHOT_SQL = f"""
WITH {_D_SNAPSHOT}
SELECT t.id, t.ticket_no,
       CASE WHEN k.variants = 1 THEN k.part ELSE t.part END AS part,
       CASE WHEN k.variants = 1 THEN k.quantity ELSE t.quantity END AS quantity,
       CASE WHEN k.variants = 1 THEN k.opened_on ELSE t.opened_on END AS opened_on,
       CASE WHEN k.k IS NULL THEN (SELECT max(export_day) FROM l) ELSE t.closed_on END AS closed_on,
       CASE WHEN k.k IS NULL THEN 'REALIZADO' WHEN k.variants = 1 THEN 'PENDIENTE' ELSE t.status END AS status,
       CASE WHEN k.variants = 1 THEN coalesce(t.owner, '') ELSE t.owner END AS owner
FROM t LEFT JOIN k ON t.k = k.k
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM tickets) + row_number() OVER (ORDER BY k), k, part, quantity, opened_on,
       NULL, 'PENDIENTE', ''
FROM k WHERE variants = 1 AND k NOT IN (SELECT k FROM t)
"""

UPSERT_TICKETS_SQL = f"""
WITH {_D_SNAPSHOT}
SELECT t.id, t.ticket_no,
       CASE WHEN k.variants = 1 THEN k.part ELSE t.part END AS part,
       CASE WHEN k.variants = 1 THEN k.quantity ELSE t.quantity END AS quantity,
       CASE WHEN k.variants = 1 THEN k.opened_on ELSE t.opened_on END AS opened_on,
       t.closed_on,
       CASE WHEN k.variants = 1 THEN 'PENDIENTE' ELSE t.status END AS status,
       t.owner
FROM t LEFT JOIN k ON t.k = k.k
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM tickets) + row_number() OVER (ORDER BY k), k, part, quantity, opened_on,
       NULL, 'PENDIENTE', NULL
FROM k WHERE variants = 1 AND k NOT IN (SELECT k FROM t)
"""

SYNC_SUMMARY_SQL = f"""
WITH {_D_SNAPSHOT}
SELECT (SELECT count(*) FROM k WHERE variants = 1) AS rows_loaded,
       (SELECT count(*) FROM k WHERE variants = 1 AND k NOT IN (SELECT k FROM t)) AS new_tickets,
       (SELECT count(*) FROM t JOIN k ON t.k = k.k WHERE variants = 1) AS refreshed_tickets,
       (SELECT count(*) FROM t WHERE k NOT IN (SELECT k FROM k)) AS closed_tickets,
       CAST((SELECT coalesce(sum(lines), 0) FROM k WHERE variants > 1)
            + (SELECT count(*) FROM s WHERE ticket_no IS NULL) AS BIGINT) AS quarantined_lines
"""

SNAPSHOT_KEY_REJECTS_SQL = f"""
WITH l AS ({EXPORT_LINES_SQL}),
d AS (SELECT export_file, ticket_no, part, quantity, opened_on, count(*) AS lines FROM l GROUP BY ALL),
c AS (SELECT export_file, ticket_no FROM d WHERE ticket_no IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT export_file, ticket_no, part, quantity, opened_on, 'blank_key' AS reason, lines FROM d WHERE ticket_no IS NULL
UNION ALL
SELECT d.export_file, d.ticket_no, part, quantity, opened_on, 'conflicting_key', lines
FROM d JOIN c ON d.export_file = c.export_file AND d.ticket_no = c.ticket_no
"""

_D_PRESENCE = f"""
l AS ({EXPORT_LINES_SQL}),
x AS (SELECT export_day, CAST(row_number() OVER (ORDER BY export_day) AS INTEGER) AS idx
      FROM (SELECT DISTINCT export_day FROM l)),
p AS (SELECT DISTINCT x.idx, l.ticket_no FROM l JOIN x USING (export_day) WHERE l.ticket_no IS NOT NULL),
g AS (SELECT ticket_no, min(idx) AS fi, max(idx) AS li,
             count(*) FILTER (WHERE gap) AS returns
      FROM (SELECT *, idx - lag(idx) OVER (PARTITION BY ticket_no ORDER BY idx) > 1 AS gap FROM p)
      GROUP BY ticket_no)
"""

TICKET_REAPPEARANCES_SQL = f"""
WITH {_D_PRESENCE}
SELECT ticket_no, returns, (SELECT export_day FROM x WHERE idx = fi) AS first_seen,
       (SELECT export_day FROM x WHERE idx = li) AS last_seen
FROM g WHERE returns > 0
"""

TICKET_RESOLUTION_DAYS_SQL = f"""
WITH {_D_PRESENCE}, r AS (
  SELECT ticket_no, (SELECT export_day FROM x WHERE idx = fi) AS first_seen,
         (SELECT export_day FROM x WHERE idx = li + 1) AS resolved_on, returns
  FROM g WHERE li < (SELECT max(idx) FROM x))
SELECT ticket_no, first_seen, resolved_on, CAST(date_diff('day', first_seen, resolved_on) AS INTEGER) AS days_to_resolve,
       returns
FROM r
"""

EXPORT_BACKLOG_TREND_SQL = f"""
WITH {_D_PRESENCE},
f AS (SELECT export_file, export_day, count(*) AS lines, count(DISTINCT ticket_no) AS open_tickets FROM l GROUP BY ALL),
nw AS (SELECT p.idx, count(*) AS c FROM p LEFT JOIN p q ON q.idx = p.idx - 1 AND q.ticket_no = p.ticket_no
       WHERE q.ticket_no IS NULL GROUP BY p.idx),
dr AS (SELECT p.idx + 1 AS idx, count(*) AS c FROM p LEFT JOIN p q ON q.idx = p.idx + 1 AND q.ticket_no = p.ticket_no
       WHERE q.ticket_no IS NULL AND p.idx < (SELECT max(idx) FROM x) GROUP BY p.idx)
SELECT f.export_file, f.export_day, f.lines, f.open_tickets, coalesce(nw.c, 0) AS new_tickets,
       coalesce(dr.c, 0) AS dropped_tickets
FROM f JOIN x USING (export_day) LEFT JOIN nw ON nw.idx = x.idx LEFT JOIN dr ON dr.idx = x.idx
"""


def owner_workload_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tickets per export day and owner, with the owners stored for their keys
    ('' when unknown), to follow how each owner's share of the backlog moves."""
    lines = read_export_lines(spark, data_dir).where(F.col("ticket_no").isNotNull())
    keys = lines.select("export_day", F.col("ticket_no").alias("_key")).distinct()
    owners = owners_by_key(read_tickets(spark, data_dir)) \
        .select("_key", F.coalesce(norm("owner"), F.lit("")).alias("owner"))
    return (keys.join(owners, "_key", "left")
            .groupBy("export_day", F.coalesce("owner", F.lit("")).alias("owner"))
            .agg(F.count(F.lit(1)).alias("open_tickets")))


def export_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export day and age band: the tickets the export lists and the oldest age, with
    a ticket's age counted from its earliest open date on that export to the export day."""
    lines = read_export_lines(spark, data_dir).where(F.col("ticket_no").isNotNull())
    keys = lines.groupBy("export_day", "ticket_no").agg(F.min("opened_on").alias("opened_on"))
    aged = keys.withColumn("days_open", F.datediff("export_day", "opened_on"))
    return (aged.groupBy("export_day", age_band("days_open").alias("age_band"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.max("days_open").alias("oldest_days")))


# ---------------------------------------------------------------- writing syncs

def write_sync(tickets: DataFrame, snapshot: DataFrame, target: str | None = None) -> DataFrame:
    """Sync one export, write the new ticket table in one step and return it.

    The report (see ``read_report``) counts what the sync did. A row without id or number
    refuses the whole table, and the previous version stays current.
    """
    return publish_tickets(sync(tickets, snapshot), target, summarize_sync(tickets, snapshot).first().asDict())


def replay_into(spark: SparkSession, tickets: DataFrame, lines: DataFrame, state_dir: str) -> DataFrame:
    """Apply, in day order, every export newer than the last one applied to the ticket
    table kept under ``state_dir``, and return the current table.

    The state is a versioned table whose commit records the last applied export day: a
    run stopped before its commit is redone from the previous state, and a finished run
    applies nothing twice. All pending exports are applied in one step (the closed form
    equals syncing them one at a time), so each state is written by a single job.
    """
    from upkeep.sources.versions import VersionedTable
    state = VersionedTable(spark, state_dir)
    version, meta = state.latest()
    current = state.read(version) if version is not None else tickets.select(*TICKET_COLUMNS)
    pending = lines
    if meta.get("last_export_day"):
        pending = lines.where(F.col("export_day") > F.lit(meta["last_export_day"]).cast("date"))
    newest = pending.agg(F.max("export_day")).collect()[0][0]
    if newest is None:
        return current
    nxt = 0 if version is None else version + 1
    state.commit(apply_exports(current, pending).select(*TICKET_COLUMNS), nxt,
                 {"last_export_day": newest.isoformat()})
    return state.read(nxt)

OWNER_WORKLOAD_BY_EXPORT_SQL = f"""
WITH l AS ({EXPORT_LINES_SQL}),
k AS (SELECT DISTINCT export_day, ticket_no FROM l WHERE ticket_no IS NOT NULL),
o AS (SELECT {_D_NORM_STORED} AS k, arg_min_null(owner, id) AS owner FROM tickets GROUP BY 1)
SELECT export_day, coalesce(upper({_d_strip('o.owner')}), '') AS owner, count(*) AS open_tickets
FROM k LEFT JOIN o ON k.ticket_no = o.k GROUP BY ALL
"""

EXPORT_BACKLOG_AGING_SQL = f"""
WITH l AS ({EXPORT_LINES_SQL}),
k AS (SELECT export_day, ticket_no, min(opened_on) AS opened_on FROM l WHERE ticket_no IS NOT NULL GROUP BY ALL),
a AS (SELECT export_day, CAST(date_diff('day', opened_on, export_day) AS INTEGER) AS d FROM k)
SELECT export_day, CASE WHEN d >= 30 THEN 'critical' WHEN d >= 15 THEN 'warning' ELSE 'recent' END AS age_band,
       count(*) AS tickets, max(d) AS oldest_days
FROM a GROUP BY ALL
"""
