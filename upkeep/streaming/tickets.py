"""Ticket table kept current from arriving exports and manual edits.

Each micro-batch writes the next ticket table as a new version (see ``VersionedTable``);
the Spark checkpoint replays an unfinished batch with the same id after a stop, and a
batch whose version is already committed is skipped, so nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.plans.exports import apply_exports, prepare_export_lines
from upkeep.plans.tickets import TICKET_COLUMNS, apply_latest, latest_edits, read_tickets
from upkeep.sources.tables import new_run_dir, read_table, table_path
from upkeep.sources.versions import VersionedTable
from upkeep.streaming.common import run_available, stream_files
from upkeep.streaming.counts import FILES_PER_TRIGGER


def keep_tickets_synced(spark: SparkSession, tickets: DataFrame, source: str, run_dir: str) -> DataFrame:
    """Sync every export that has arrived, in export-day order, and return the tickets.

    An export whose day is not after the last applied one is not applied; its file and
    day are written to ``<run_dir>/out_of_order``. All files that have arrived make one
    micro-batch, applied in one write, so that an export spread over several files is never
    applied in part.
    """
    state = VersionedTable(spark, f"{run_dir}/tickets")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        version, meta = state.latest()
        if version is not None and version >= batch_id:
            return
        current = state.read(version) if version is not None else tickets
        last = meta.get("last_export_day")
        lines = prepare_export_lines(batch)
        if last is not None:
            late = lines.where(F.col("export_day") <= F.lit(last).cast("date"))
            late.select("export_file", "export_day", F.lit(batch_id).alias("batch")).distinct() \
                .write.mode("append").parquet(f"{run_dir}/out_of_order")
            lines = lines.where(F.col("export_day") > F.lit(last).cast("date"))
        newest = lines.agg(F.max("export_day")).collect()[0][0]
        if newest is None:
            return
        state.commit(apply_exports(current, lines).select(*TICKET_COLUMNS), batch_id,
                     {"last_export_day": newest.isoformat()})

    run_available(stream_files(spark, source).writeStream.foreachBatch(apply_batch),
                  f"{run_dir}/checkpoint")
    version, _ = state.latest()
    return state.read(version) if version is not None else tickets


def stream_ticket_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets kept current by syncing each arriving export in day order."""
    return keep_tickets_synced(spark, read_tickets(spark, data_dir), table_path(data_dir, "ticket_export"),
                               new_run_dir(spark, "ticket-exports"))


def keep_tickets_edited(spark: SparkSession, tickets: DataFrame, source: str, run_dir: str) -> DataFrame:
    """Apply the edits that have arrived and return the current tickets.

    The latest assignment and the latest close or reopen of each key are kept in the
    state store, ordered by (acted_at, edit_id) rather than arrival, so a late edit lands
    before later ones and a repeated edit changes nothing. Each micro-batch merges only
    the keys it changed into the stored summary, so its cost follows the edits, not the
    ticket table; the current ticket table is written once the arrived files are done,
    and only when the summary moved on since the last one.
    """
    edits = stream_files(spark, source, FILES_PER_TRIGGER)
    summary = VersionedTable(spark, f"{run_dir}/latest_edits")
    current = VersionedTable(spark, f"{run_dir}/tickets")

    def merge(changed: DataFrame, batch_id: int) -> None:
        version, _ = summary.latest()
        if version is not None and version >= batch_id:
            return
        merged = changed
        if version is not None:
            merged = summary.read(version).join(changed.select("_key"), "_key", "left_anti") \
                .unionByName(changed)
        summary.commit(merged, batch_id)

    run_available(latest_edits(edits).writeStream.outputMode("update").foreachBatch(merge),
                  f"{run_dir}/checkpoint")
    edits_version, _ = summary.latest()
    if edits_version is None:
        return tickets
    version, meta = current.latest()
    if version is None or meta.get("edits_version") != edits_version:
        current.commit(apply_latest(tickets, summary.read(edits_version)).select(*TICKET_COLUMNS),
                       edits_version, {"edits_version": edits_version})
    return current.read()


def stream_ticket_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets kept current by applying manual edits as they arrive, late ones included."""
    return keep_tickets_edited(spark, read_table(spark, data_dir, "tickets", TICKET_COLUMNS),
                               table_path(data_dir, "ticket_edits"), new_run_dir(spark, "ticket-edits"))
