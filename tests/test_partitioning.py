"""Results do not depend on how many partitions the shuffles use."""

import pytest

from upkeep.plans import exports, failures, history, tickets, work_orders

JOBS = [tickets.backlog_report, exports.replay_ticket_exports, exports.upsert_tickets, history.history_page,
        failures.failure_type_counts, work_orders.work_orders_by_area_month, history.categories_by_location]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_for_any_shuffle_width(spark, odd_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for width in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append(sorted((tuple(r) for r in job(spark, odd_dir).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
