"""The nightly refresh: every table that the dashboard reads, made from the raw inputs and published together.

A refresh writes its tables to a new folder. Readers find them through a list of tables, which is
written last and replaced in one step, so they see all tables of one refresh or all of another. A
refresh that fails leaves no list behind and changes nothing for them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from upkeep.plans.exports import snapshot_key_rejects
from upkeep.plans.failures import DEFAULT_YEAR, executive, failure_log_rejects, ingest_failure_log, monthly_report
from upkeep.plans.history import load_corrective_history, part_demand, yearly_monthly_trend
from upkeep.plans.replay import rebuild_ticket_table
from upkeep.plans.tickets import DEFAULT_AS_OF, backlog
from upkeep.plans.work_orders import ingest_work_order_exports
from upkeep.sources.tables import new_run_dir, publish, read_current, read_report

#: Rows that the refresh sets aside for a person to look at.
REJECTS = ("failure_log_rejects", "snapshot_key_rejects")


def write_tables(spark: SparkSession, data_dir: str, folder: str, year: int, as_of) -> list[str]:
    """Write the tables of one refresh below ``folder`` and return their names.

    Reports are computed from the tables just written rather than from the raw inputs, so that
    they agree with them even if an input changes meanwhile.
    """
    made: dict[str, DataFrame] = {}

    def load(name: str, job: Callable[..., DataFrame]) -> None:
        made[name] = job(spark, data_dir, target=f"{folder}/{name}")

    def report(name: str, rows: DataFrame) -> None:
        made[name] = publish(rows, f"{folder}/{name}")

    load("failures", ingest_failure_log)
    load("work_orders", ingest_work_order_exports)
    load("history", load_corrective_history)
    load("tickets", rebuild_ticket_table)
    report("backlog", backlog(made["tickets"], as_of))
    report("monthly_reliability", monthly_report(made["failures"], year))
    report("executive_summary", executive(made["failures"], made["work_orders"], year))
    report("history_trend", yearly_monthly_trend(made["history"]))
    report("part_demand", part_demand(made["history"]))
    return list(made)


def refresh_dashboard_tables(spark: SparkSession, data_dir: str, target: str | None = None, year: int = DEFAULT_YEAR,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Make all dashboard tables and publish them at ``target``: one row per table, with its rows.

    The inputs stay as they are, so a second refresh of the same inputs publishes the same tables.
    """
    target = (target or new_run_dir(spark, "dashboard")).rstrip("/")
    folder = f"{target}/refresh-{uuid.uuid4().hex}"
    names = write_tables(spark, data_dir, folder, year, as_of)
    failure_log_rejects(spark, data_dir, target=f"{folder}/{REJECTS[0]}")
    publish(snapshot_key_rejects(spark, data_dir), f"{folder}/{REJECTS[1]}")
    rows = [(name, read_report(spark, f"{folder}/{name}")["rows"]) for name in names]
    listed = spark.createDataFrame(rows, "table_name string, rows long")
    return publish(listed, target, report={"folder": folder})


def read_dashboard(spark: SparkSession, target: str, *names: str) -> list[DataFrame]:
    """The named tables, or rejects, as the last complete refresh published them at ``target``.

    Tables asked for together come from the same refresh.
    """
    folder = read_report(spark, target)["folder"]
    return [read_current(spark, f"{folder}/{name}") for name in names]
