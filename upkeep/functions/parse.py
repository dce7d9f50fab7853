"""Parsing raw cells: numbers, quantities, dates and timestamps. Bad input gives null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from upkeep.functions.text import col_of, strip

# A plain decimal: optional minus, digits, optionally a point and more digits.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
# Quantity marker in a part request: pz, pieza or pzas, optional ':' or '=', then digits.
QUANTITY_MARKER = r"(?iU)(pz|pieza|pzas)\s*[:=]?\s*([0-9]+)"
# First "Mon d, yyyy" run in a text, after no-break spaces are read as spaces.
DATE_RUN = r"([A-Za-z]{3}\s+[0-9]{1,2},\s+[0-9]{4})"
NO_BREAK_SPACES = r"[\u00A0\u202F]"


def plain_number(c: Column | str) -> Column:
    """Trimmed text read as a double when it is a plain decimal; otherwise null."""
    t = strip(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def extract_quantity(text: Column | str) -> Column:
    """Digits after the first quantity marker, else 1 (null text included)."""
    digits = F.regexp_extract(F.coalesce(col_of(text), F.lit("")), QUANTITY_MARKER, 2)
    return F.coalesce(F.when(digits != "", digits.try_cast("long")), F.lit(1).cast("long"))


def strip_quantity(text: Column | str) -> Column:
    """Text with every quantity marker and its digits removed, then trimmed; null is ''."""
    return strip(F.regexp_replace(F.coalesce(col_of(text), F.lit("")), QUANTITY_MARKER, ""))


def extract_date(text: Column | str) -> Column:
    """First 'Mon d, yyyy' in the text as a date (English abbreviation, any case).

    No run, a foreign abbreviation or an impossible day (Feb 30) gives null; the time of
    day is dropped.
    """
    spaced = F.regexp_replace(col_of(text), NO_BREAK_SPACES, " ")
    run = F.regexp_extract(spaced, DATE_RUN, 1)
    return F.try_to_date(F.regexp_replace(run, r"\s+", " "), "MMM d, yyyy")


def parse_timestamp(text: Column | str, formats=()) -> Column:
    """Trimmed text as 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' (midnight), or one of the
    extra ``formats`` given in Spark datetime patterns; anything else is null."""
    t = strip(text)
    ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")
    parsed = [F.when(ok, t.try_cast("timestamp_ntz"))]
    parsed += [F.try_to_timestamp(t, F.lit(f)).cast("timestamp_ntz") for f in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def coerce_number(c: Column | str, default=None, integer: bool = False) -> Column:
    """A plain decimal parsed from text, else ``default``; optionally truncated."""
    n = plain_number(c)
    if default is not None:
        n = F.coalesce(n, F.lit(float(default)))
    return n.try_cast("long") if integer else n


def day_from_filename(file_name: Column | str) -> Column:
    """The yyyyMMdd date written in an export file name."""
    digits = F.regexp_extract(col_of(file_name), r"([0-9]{8})", 1)
    return F.try_to_date(digits, "yyyyMMdd")
