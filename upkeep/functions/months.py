"""Spanish month names, numbers, abbreviations and calendar hours."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from upkeep.functions.text import col_of

# Canonical Spanish month names in calendar order (January to December).
MONTHS = [
    "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO",
    "JULIO", "AGOSTO", "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
]
# Three-letter abbreviations used on charts: ENE, FEB, MAR, ABR, MAY, JUN, JUL, AGO, SEP, OCT, NOV, DIC.
MONTH_ABBREVIATIONS = [m[:3] for m in MONTHS]

NO_MONTH = "SIN_MES"


def _lookup(keys, values) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in zip(keys, values)))


def month_number(name: Column | str) -> Column:
    """Normalised month name to 1..12; anything else (SETIEMBRE, NAN) is null."""
    return F.try_element_at(_lookup(MONTHS, range(1, 13)), col_of(name)).cast("int")


def month_name(num: Column | str) -> Column:
    """1..12 to the canonical month name, otherwise null."""
    return F.try_element_at(_lookup(range(1, 13), MONTHS), col_of(num).cast("int"))


def month_abbreviation(num: Column | str) -> Column:
    """1..12 to ENE..DIC, otherwise null."""
    return F.try_element_at(_lookup(range(1, 13), MONTH_ABBREVIATIONS), col_of(num).cast("int"))


def file_stem(file_name: Column | str) -> Column:
    """Upper-cased file name after the last slash, without its extension."""
    base = F.substring_index(col_of(file_name), "/", -1)
    ext = F.substring_index(base, ".", -1)
    return F.upper(F.when(base.contains("."), F.left(base, F.length(base) - F.length(ext) - 1))
                   .otherwise(base))


def month_from_filename(file_name: Column | str) -> Column:
    """First month, in calendar order, named in the upper-cased file stem; else SIN_MES.

    Only the name after the last slash is searched, never the folder path.
    """
    return month_from_stem(file_stem(file_name))


def month_from_stem(stem: Column | str) -> Column:
    """``month_from_filename`` over a stem already computed by ``file_stem``.

    Jobs compute the stem in its own projection first, so it is evaluated once per row
    rather than once per month tested.
    """
    stem = col_of(stem)
    expr = F.lit(NO_MONTH)
    for m in reversed(MONTHS):
        expr = F.when(stem.contains(m), F.lit(m)).otherwise(expr)
    return expr


def year_from_filename(file_name: Column | str) -> Column:
    """First four-digit run starting with 20 in the file name, else null."""
    y = F.regexp_extract(col_of(file_name), r"(20[0-9]{2})", 1)
    return F.when(y != "", y.cast("int"))


def hours_in_month(year: int | Column, month: Column | str) -> Column:
    """Calendar hours of a month: days in the month (leap years included) times 24."""
    y = F.lit(year) if isinstance(year, int) else year
    first = F.make_date(y, col_of(month).cast("int"), F.lit(1))
    return (F.dayofmonth(F.last_day(first)) * 24).cast("long")
