"""Text cleaning expressions.

Raw exports carry padding that includes no-break spaces (U+00A0, U+202F), which Spark's
plain ``trim`` leaves in place, so trimming names every Unicode white-space character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode white-space characters: tab to carriage return, space, U+0085, U+00A0,
# U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
UNICODE_SPACES = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
                  + "".join(chr(c) for c in range(0x2000, 0x200B))
                  + "\u2028\u2029\u202f\u205f\u3000")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.trim(col_of(c).cast("string"), F.lit(UNICODE_SPACES))


def norm(c: Column | str) -> Column:
    """Trim Unicode white space and upper-case."""
    return F.upper(strip(c))


def norm_or(c: Column | str, missing: str = "NAN") -> Column:
    """``norm`` with null replaced by a label, so missing values form their own group."""
    return F.coalesce(norm(c), F.lit(missing))


def blank_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def normalize_key(c: Column | str) -> Column:
    """Ticket or order key: trimmed, upper-cased text; empty becomes null."""
    return blank_to_null(norm(c))
