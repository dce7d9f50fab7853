"""Alerts for tickets that grow old, given while the open-ticket exports arrive.

A ticket is listed by an export for as long as it is open, and keeps its state until the next export.
So for each listing the first day on which the ticket is old enough can be computed, up to the day
before the next export. Between micro-batches only the ticket table, the last export day and the
alerts already given are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.functions.text import norm
from upkeep.plans.exports import CONTENT, apply_exports, prepare_export_lines
from upkeep.plans.replay import day_list, listing_runs
from upkeep.plans.tickets import TICKET_COLUMNS, is_open, read_tickets
from upkeep.sources.tables import new_run_dir, table_path
from upkeep.sources.versions import VersionedTable
from upkeep.streaming.common import run_available, stream_files

AGE_LIMITS = (15, 30)
ALERT_COLUMNS = ["ticket_no", "limit_days", "alerted_on", "days_open", "part", "owner"]


def open_spells(tickets: DataFrame, lines: DataFrame, days: list[dt.date], previous: dt.date | None) -> DataFrame:
    """(ticket_no, part, opened_on, closed_on, owner, first_day, last_day) of every open ticket from each
    export to the next one; the last export's day stands alone.

    ``tickets`` is the table after the export of ``previous``, or the stored one before the first.
    """
    exports = F.array(*[F.lit(day) for day in days]).cast("array<date>")
    so_far = Window.partitionBy("_key").orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = F.when(F.col("valid"), F.col("idx"))
    listed = listing_runs(lines, exports).select(
        "_key", "idx", "run_start", F.min(valid).over(so_far).alias("first"), F.max(valid).over(so_far).alias("last"),
        F.last(F.when(F.col("valid"), F.col("content")), ignorenulls=True).over(so_far).alias("content"))
    stored = tickets.select(*TICKET_COLUMNS, norm("ticket_no").alias("_key"))
    known, refreshed, absent = F.col("id").isNotNull(), F.col("last").isNotNull(), F.col("run_start") - 1
    # Open since a valid listing in this run of listings, or as before if the run began with the first export.
    still_open = F.when(refreshed, F.col("last") >= F.col("run_start")).otherwise(known & (absent == 0) & is_open())

    def content(name: str) -> Column:
        return F.when(refreshed, F.col(f"content.{name}")).otherwise(F.col(name)).alias(name)

    closed_on = F.when((absent > 0) & (known | (absent > F.col("first"))), F.try_element_at(exports, absent)).otherwise(F.col("closed_on"))
    next_day = F.try_element_at(exports, F.col("idx") + 1)
    spells = listed.join(stored, "_key", "left").where(still_open).select(
        F.coalesce("ticket_no", "_key").alias("ticket_no"), content("part"), content("opened_on"), closed_on.alias("closed_on"),
        F.when(refreshed, F.coalesce("owner", F.lit(""))).otherwise(F.col("owner")).alias("owner"),
        F.try_element_at(exports, F.col("idx")).alias("first_day"),
        F.coalesce(F.date_sub(next_day, 1), F.lit(days[-1])).alias("last_day"))
    if previous is None:
        return spells
    waiting = tickets.where(is_open()).select("ticket_no", "part", "opened_on", "closed_on", "owner",
                                              F.lit(previous).alias("first_day"), F.lit(days[0] - dt.timedelta(1)).alias("last_day"))
    return spells.unionByName(waiting)


def first_alerts(spells: DataFrame, limits: tuple[int, ...] = AGE_LIMITS) -> DataFrame:
    """The first day on which each open ticket had each age. A ticket that is open but has a close date
    is as old as on that date."""
    due = F.greatest("first_day", F.expr("date_add(opened_on, limit_days)"))
    frozen = F.when(F.datediff("closed_on", "opened_on") >= F.col("limit_days"), F.col("first_day"))
    alerted_on = F.when(F.col("closed_on").isNotNull(), frozen).when(due <= F.col("last_day"), due)
    aged = (spells.where(F.col("opened_on").isNotNull())
            .withColumn("limit_days", F.explode(F.array(*[F.lit(limit) for limit in limits])))
            .withColumn("alerted_on", alerted_on).where(F.col("alerted_on").isNotNull()))
    days_open = F.datediff(F.coalesce("closed_on", "alerted_on"), "opened_on").alias("days_open")
    first = F.min_by(F.struct("alerted_on", days_open, "part", "owner"), "alerted_on").alias("first")
    return aged.groupBy("ticket_no", "limit_days").agg(first).select("ticket_no", "limit_days", "first.*")


def keep_alerts(spark: SparkSession, tickets: DataFrame, source: str, run_dir: str) -> DataFrame:
    """Read the exports that have arrived, give the alerts that are due and return all given so far.

    Each micro-batch first commits its alerts, then the ticket table. One that is repeated after a stop
    finds what it had committed and commits the rest, so no alert is given twice. Exports must arrive in
    the order of their days; older ones are left out.
    """
    state, alerts = VersionedTable(spark, f"{run_dir}/tickets"), VersionedTable(spark, f"{run_dir}/alerts")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        version, meta = state.latest()
        if version is not None and version >= batch_id:
            return
        previous = dt.date.fromisoformat(meta["last_export_day"]) if version is not None else None
        current = state.read(version) if version is not None else tickets
        lines = prepare_export_lines(batch)
        if previous:
            lines = lines.where(F.col("export_day") > F.lit(previous))
        days = day_list(lines)
        if not days:
            return
        given, _ = alerts.latest()
        if given is None or given < batch_id:
            new = first_alerts(open_spells(current, lines, days, previous))
            if given is not None:
                earlier = alerts.read(given)
                new = new.join(earlier, ["ticket_no", "limit_days"], "left_anti").unionByName(earlier)
            alerts.commit(new.select(*ALERT_COLUMNS), batch_id)
        state.commit(apply_exports(current, lines).select(*TICKET_COLUMNS), batch_id, {"last_export_day": days[-1].isoformat()})

    run_available(stream_files(spark, source).writeStream.foreachBatch(apply_batch), f"{run_dir}/checkpoint")
    if alerts.latest()[0] is None:
        return spark.createDataFrame([], "ticket_no string, limit_days int, alerted_on date, days_open int, part string, owner string")
    return alerts.read()


def ticket_age_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert when an open ticket reaches 15 days and one at 30, as the exports arrive."""
    return keep_alerts(spark, read_tickets(spark, data_dir), table_path(data_dir, "ticket_export"),
                       new_run_dir(spark, "age-alerts"))
