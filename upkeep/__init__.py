"""Maintenance and reliability analytics on Spark.

The library turns failure logs, work-order exports, corrective-ticket exports and the
corrective-order history into typed tables and reports: mean time to repair and between
failures, work-order volumes, the open-ticket backlog and its reconciliation with each
export, and where and when parts are needed. Every job is a lazy DataFrame plan.
"""

__version__ = "0.1.0"
