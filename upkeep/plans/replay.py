"""Open-ticket exports and manual edits replayed together, in the order in which they happened.

An export acts as one sync on its day, before the edits of that day; an edit acts on the tickets that
exist at its time. Nothing is replayed step by step. A ticket's state at any moment follows from the
last of each kind of event before it: the last export that listed it validly, the last one that did
not list it, the last manual close or reopening and the last assignment. Exports are numbered by day
from 1, and an edit carries the number of the last export before it, so that the later of two events
is told by comparing numbers.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.functions.rules import TICKET_CLOSED, TICKET_OPEN
from upkeep.functions.text import norm
from upkeep.plans.exports import CONTENT, key_history, key_listings, key_rejects, read_export_lines, with_new_ids
from upkeep.plans.tickets import TICKET_COLUMNS, publish_tickets, read_edits, read_tickets
from upkeep.sources.tables import stored_rows

EDIT_COLUMNS = ["edit_id", "ticket_no", "action", "owner", "acted_at"]


class Replay(NamedTuple):
    """What the exports and edits say about each ticket number (``_key``).

    ``history`` is ``key_history`` of the exports. ``edits`` has every edit with ``idx``, the exports
    before it, and ``since``, the export that inserted its ticket: 0 for stored ones, null if none does.
    """

    days: Column
    history: DataFrame
    edits: DataFrame


def day_list(lines: DataFrame) -> list[dt.date]:
    """The days of the exports in order: one per export, so the list stays small whatever they hold."""
    return [row[0] for row in lines.select("export_day").distinct().orderBy("export_day").collect()]


def listing_runs(lines: DataFrame, days: Column) -> DataFrame:
    """(_key, idx, valid, content, run_start): each key's listings, with the first export of the run of
    consecutive ones that each belongs to."""
    by_key = Window.partitionBy("_key").orderBy("idx")
    return (key_listings(lines).select(F.col("ticket_no").alias("_key"), "valid", "content",
                                       F.array_position(days, F.col("export_day")).cast("int").alias("idx"))
            .withColumn("run", F.col("idx") - F.row_number().over(by_key))
            .withColumn("run_start", F.min("idx").over(Window.partitionBy("_key", "run")))
            .drop("run"))


def prepare(tickets: DataFrame, lines: DataFrame, edits: DataFrame) -> Replay:
    days = F.array(*[F.lit(day) for day in day_list(lines)]).cast("array<date>")
    history = stored_rows(key_history(lines, days), "listing-history")
    stored = tickets.select(norm("ticket_no").alias("_key")).distinct().withColumn("_stored", F.lit(True))
    since = F.when(F.col("_stored"), 0).otherwise(F.col("first_valid"))
    known = history.select("_key", "_listed", "first_valid").join(stored, "_key", "full").select(
        "_key", "_listed", since.alias("since"))
    before = F.size(F.filter(days, lambda day: day <= F.to_date("acted_at")))
    numbered = edits.select(*EDIT_COLUMNS, norm("ticket_no").alias("_key"), before.alias("idx")).join(known, "_key", "left")
    return Replay(days, history, stored_rows(numbered, "numbered-edits"))


def matched() -> Column:
    """Whether an edit's ticket exists at its time."""
    return F.coalesce(F.col("idx") >= F.col("since"), F.lit(False))


def state_edit() -> Column:
    """An edit that closes or reopens its ticket; null for others."""
    return F.when(F.col("action").isin("CLOSE", "REOPEN"),
                  F.struct("idx", "action", F.to_date("acted_at").alias("day")))


def owner_edit() -> Column:
    return F.when(F.col("action") == "ASSIGN", F.struct("idx", "owner"))


def state_after(days: Column) -> dict[str, Column]:
    """A ticket's closed_on, status and owner, from its stored ones and the last event of each kind.

    Columns: ``_valid`` and ``_absent`` are exports, ``_state`` and ``_assigned`` edits; null if there
    was none.
    """
    valid, absent, state, assigned = (F.col(c) for c in ("_valid", "_absent", "_state", "_assigned"))
    by_hand = F.col("_state.action")
    after_absence = state.isNotNull() & (F.col("_state.idx") >= F.coalesce(absent, F.lit(0)))
    after_exports = after_absence & (F.col("_state.idx") >= F.coalesce(valid, F.lit(0)))
    owner = F.when(assigned.isNotNull(), F.col("_assigned.owner")).otherwise(F.col("owner"))
    return {
        "closed_on": F.when(after_absence, F.when(by_hand == "CLOSE", F.col("_state.day")))
                      .when(absent.isNotNull(), F.try_element_at(days, absent)).otherwise(F.col("closed_on")),
        "status": F.when(after_exports, F.when(by_hand == "CLOSE", TICKET_CLOSED).otherwise(TICKET_OPEN))
                   .when(absent > F.coalesce(valid, F.lit(0)), TICKET_CLOSED)
                   .when(valid.isNotNull(), TICKET_OPEN).otherwise(F.col("status")),
        # A listing leaves the owner, but for a missing one, which becomes empty.
        "owner": F.when(valid > F.coalesce(F.col("_assigned.idx"), F.lit(0)), F.coalesce(owner, F.lit("")))
                  .otherwise(owner)}


def rebuild(tickets: DataFrame, replay: Replay) -> DataFrame:
    """The ticket table after all exports and edits: stored tickets, and every key inserted since."""
    latest = replay.edits.where(matched()).groupBy("_key").agg(
        F.max_by(state_edit(), F.when(state_edit().isNotNull(), F.struct("acted_at", "edit_id"))).alias("_state"),
        F.max_by(owner_edit(), F.when(owner_edit().isNotNull(), F.struct("acted_at", "edit_id"))).alias("_assigned"))
    stored = tickets.select(*TICKET_COLUMNS, norm("ticket_no").alias("_key"))
    listed = replay.history.select("_key", "_listed", "first_valid", "last_absent", "last_content",
                                   F.col("last_valid").alias("_valid"))
    content = [F.when(F.col("_valid").isNotNull(), F.col(f"last_content.{c}")).otherwise(F.col(c)).alias(c) for c in CONTENT]

    # A key that no export lists is absent from all of them, the last one included.
    exports = F.size(replay.days)
    never_listed = F.when(F.col("_listed").isNull(), F.when(exports > 0, exports)).otherwise(F.col("last_absent"))
    old = (stored.join(listed, "_key", "left").join(latest, "_key", "left")
           .withColumn("_absent", never_listed).select("id", "ticket_no", *content, *named(state_after(replay.days))))

    nothing = {c: F.lit(None).cast(tickets.schema[c].dataType) for c in (*CONTENT, "closed_on", "status", "owner")}
    new = (listed.where(F.col("first_valid").isNotNull()).join(stored.select("_key"), "_key", "left_anti")
           .join(latest, "_key", "left").withColumns(nothing)
           .withColumn("_absent", F.when(F.col("last_absent") > F.col("first_valid"), F.col("last_absent")))
           .select(F.col("_key").alias("ticket_no"), "first_valid", *content, *named(state_after(replay.days))))
    return old.unionByName(with_new_ids(new, tickets, [F.col("first_valid"), F.col("ticket_no")]))


def named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unmatched_edits(replay: Replay) -> DataFrame:
    """Edits whose ticket did not exist at their time, with the reason and the day it was inserted."""
    inserted_on = F.try_element_at(replay.days, F.col("since"))
    reason = (F.when(F.col("since").isNotNull(), "not_yet_listed")
              .when(F.col("_listed"), "only_quarantined").otherwise("unknown_ticket"))
    return replay.edits.where(~matched()).select(*EDIT_COLUMNS, reason.alias("reason"), inserted_on.alias("inserted_on"))


def states_at_edits(tickets: DataFrame, lines: DataFrame, replay: Replay) -> DataFrame:
    """Each edit with the state in which it found its ticket, and whether it changed anything.

    An edit looks up the events before it in its ticket's own sequence of listings and edits. Exports
    that do not list a ticket have no rows there: each listing says where its run of listings began.
    """
    listings = listing_runs(lines, replay.days).drop("content")
    events = listings.unionByName(replay.edits.where(matched()), allowMissingColumns=True)
    earlier = (Window.partitionBy("_key").orderBy("idx", F.col("edit_id").isNotNull(), "acted_at", "edit_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    listed = F.last(F.when(F.col("run_start").isNotNull(), F.struct("idx", "run_start")), ignorenulls=True).over(earlier)
    absent = F.when(F.col("_last.idx") == F.col("idx"), F.col("_last.run_start") - 1).otherwise(F.col("idx"))
    found = (events.select("*", listed.alias("_last"),
                           F.last(F.when(F.col("valid"), F.col("idx")), ignorenulls=True).over(earlier).alias("_valid"),
                           F.last(state_edit(), ignorenulls=True).over(earlier).alias("_state"),
                           F.last(owner_edit(), ignorenulls=True).over(earlier).alias("_assigned"))
             .where(F.col("edit_id").isNotNull())
             .select("_key", "edit_id", "action", F.col("owner").alias("new_owner"), "acted_at", "since", "_valid", "_state",
                     "_assigned", F.when(absent > F.col("since"), absent).alias("_absent")))
    # An edit of an inserted ticket finds no stored values; one of a shared number finds several tickets.
    stored = tickets.select("ticket_no", "closed_on", "status", "owner", norm("ticket_no").alias("_key"))
    before = found.join(stored, "_key", "left").select(
        "edit_id", F.coalesce("ticket_no", "_key").alias("ticket_no"), "action", "new_owner", "acted_at",
        *[column.alias(f"{name}_before") for name, column in state_after(replay.days).items()])
    closes = F.col("action") == "CLOSE"
    status = F.when(closes, TICKET_CLOSED).otherwise(TICKET_OPEN)
    closed_on = F.when(closes, F.to_date("acted_at"))
    unchanged = (F.when(F.col("action") == "ASSIGN", F.col("owner_before").eqNullSafe(F.col("new_owner")))
                 .otherwise(F.col("status_before").eqNullSafe(status) & F.col("closed_on_before").eqNullSafe(closed_on)))
    return before.select("edit_id", "ticket_no", "action", "new_owner", "acted_at", "status_before", "closed_on_before",
                         "owner_before", (~unchanged).alias("changed"))


def _read(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, Replay]:
    tickets, lines = read_tickets(spark, data_dir), read_export_lines(spark, data_dir)
    return tickets, lines, prepare(tickets, lines, read_edits(spark, data_dir))


def rebuild_ticket_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The ticket table rebuilt from all exports and manual edits in time order, written in one step.

    The report counts the export lines left out and the edits that matched no ticket at their time.
    """
    tickets, lines, replay = _read(spark, data_dir)
    quarantined = key_rejects(lines).agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    return publish_tickets(rebuild(tickets, replay), target, {
        "quarantined_lines": quarantined, "unmatched_edits": replay.edits.where(~matched()).count()})


def rebuild_ticket_table_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual edits that matched no ticket at their time, with the reason, for whoever enters edits."""
    return unmatched_edits(_read(spark, data_dir)[2])


def ticket_state_at_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status, close date and owner that each manual edit found, and whether it changed them."""
    return states_at_edits(*_read(spark, data_dir))
