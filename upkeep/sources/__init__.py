"""Readers and writers: stored tables, workbooks, CSV exports, JSON records and table versions."""
