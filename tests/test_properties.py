"""Properties of a sync on generated tickets and snapshots (all made up for the test)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from upkeep.plans import exports

KEYS = st.sampled_from(["CM1", "CM2", " cm3", "CM4 ", "cm5", "CM6", "7", None])
STATUS = st.sampled_from(["PENDIENTE", "REALIZADO", "realizado", None])
TICKET_SCHEMA = ("id long, ticket_no string, part string, quantity long, opened_on date, closed_on date, "
                 "status string, owner string")


@st.composite
def cases(draw):
    stored_keys = draw(st.lists(st.sampled_from(["CM1", "CM2", "CM3", "cm4", " CM5 "]), unique=True, max_size=5))
    stored = [(i + 1, k, draw(st.sampled_from(["a", None])), 1, dt.date(2024, 1, 1), None, draw(STATUS),
               draw(st.sampled_from(["CLIENTE", None])))
              for i, k in enumerate(stored_keys)]
    lines = draw(st.lists(st.tuples(KEYS, st.sampled_from(["x pz 2", "y", None]),
                                    st.sampled_from(["May 1, 2024", None])), max_size=8))
    return stored, [("open_cm_20240601.csv",) + ln for ln in lines]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(case=cases())
def test_sync_properties(spark, case):
    stored_rows, line_rows = case
    stored = spark.createDataFrame(stored_rows, TICKET_SCHEMA)
    raw = spark.createDataFrame(line_rows, "export_file string, wonum string, longdesc string, rptdate string")
    snap = exports.prepare_export_lines(raw)
    once = exports.sync(stored, snap)
    first = sorted(tuple(r) for r in once.collect())
    # Syncing the same export again on the same day changes nothing.
    again = sorted(tuple(r) for r in exports.sync(once, snap).collect())
    assert again == first
    # Stored tickets are kept and new rows are the valid snapshot keys matching no stored key.
    stored_keys = {r[1].strip().upper() for r in stored_rows}
    valid = {r["_key"] for r in exports.key_listings(snap).where("valid").selectExpr("ticket_no AS _key").collect()}
    assert len(first) == len(stored_rows) + len(valid - stored_keys)
    # The result does not depend on how the input is partitioned.
    spread = sorted(tuple(r) for r in exports.sync(stored.repartition(3), snap.repartition(4)).collect())
    assert spread == first
    summary = exports.summarize_sync(stored, snap).collect()[0]
    assert summary["refreshed_tickets"] + summary["closed_tickets"] <= len(stored_rows)
