"""Rounding, ticket age and rating expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from upkeep.functions.text import col_of


def round2(c: Column | str) -> Column:
    """Two decimals, ties to even on the scaled value (scale, round half even, unscale)."""
    return F.rint(col_of(c) * 100) / 100


def round2_exact(c: Column | str) -> Column:
    """Two decimals, ties to even on the exact binary value of the double."""
    return F.call_function("format_number", col_of(c), F.lit("0.00")).try_cast("double")


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_open(opened_on: Column | str, closed_on: Column | str, as_of) -> Column:
    """Whole days from opening to the close date, or to as_of when not closed."""
    return F.datediff(F.coalesce(col_of(closed_on), as_date(as_of)), col_of(opened_on))


def age_band(days: Column | str, critical: int = 30, warning: int = 15) -> Column:
    d = col_of(days)
    return (F.when(d >= critical, F.lit("critical"))
            .when(d >= warning, F.lit("warning"))
            .otherwise(F.lit("recent")))


def rate_higher_is_worse(value: Column, alert: Column, warn: Column) -> Column:
    """'high' above the alert threshold, 'medium' above the warning one, else 'controlled'."""
    return (F.when(value > alert, F.lit("high"))
            .when(value > warn, F.lit("medium"))
            .otherwise(F.lit("controlled")))


def rate_lower_is_worse(value: Column, alert: Column, warn: Column) -> Column:
    """'low' below the alert threshold, 'medium' below the warning one, else 'controlled'."""
    return (F.when(value < alert, F.lit("low"))
            .when(value < warn, F.lit("medium"))
            .otherwise(F.lit("controlled")))
