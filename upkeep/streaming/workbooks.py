"""Current work orders, kept up to date while monthly workbooks arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upkeep.plans.work_orders import LINE_COLUMNS, newest_lines, prepare_work_orders, single_lines
from upkeep.sources.versions import VersionedTable
from upkeep.sources.workbooks import stream_workbook_folder
from upkeep.streaming.common import run_available


def keep_current_work_orders(spark: SparkSession, folder: str, run_dir: str,
                             workbooks_per_trigger: int | None = None) -> DataFrame:
    """Read the workbooks that arrived since the last call and return the table of current work orders.

    The table holds the newest line of every order and the number of its lines, which is all that
    later workbooks need, so they may arrive in any order and no other state is kept. A trigger
    rewrites the table and so takes all workbooks that have arrived, unless a limit is given.
    Progress is kept in ``run_dir``: no workbook is read twice, also after a stop in the middle.
    """
    table = VersionedTable(spark, f"{run_dir}/work_orders")

    def merge(arrived: DataFrame, batch_id: int) -> None:
        # A trigger that is repeated after a stop starts from the same version again.
        orders = table.read(batch_id - 1).unionByName(arrived) if batch_id else arrived
        table.commit(newest_lines(orders), batch_id)

    lines = stream_workbook_folder(spark, folder, LINE_COLUMNS, workbooks_per_trigger)
    run_available(single_lines(prepare_work_orders(lines)).writeStream.foreachBatch(merge), f"{run_dir}/checkpoint")
    return table.read()
