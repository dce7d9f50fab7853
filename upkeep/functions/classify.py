"""Rule-based classification as ordered ``when`` chains (JVM-side, no Python UDF)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from upkeep.functions.rules import AREA_RULES, DEFAULT_AREA, DEFAULT_CATEGORY, DESCRIPTION_RULES
from upkeep.functions.text import col_of


def classify_area(code: Column | str, rules=AREA_RULES, default: str = DEFAULT_AREA) -> Column:
    """Area of a location code by substring; the first rule found wins."""
    up = F.upper(col_of(code))
    expr = F.lit(default)
    for key, label in reversed(rules):
        expr = F.when(F.coalesce(up.contains(key), F.lit(False)), F.lit(label)).otherwise(expr)
    return expr


def _any_of(text: Column, words) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def classify_description(text: Column | str, rules=DESCRIPTION_RULES,
                         default: str = DEFAULT_CATEGORY) -> Column:
    """Part category of free text; null text stays null."""
    return classify_upper(F.upper(col_of(text)), rules, default)


def classify_upper(up: Column | str, rules=DESCRIPTION_RULES, default: str = DEFAULT_CATEGORY) -> Column:
    """``classify_description`` over text already upper-cased.

    Jobs upper-case the text in its own projection first, so long descriptions are
    upper-cased once per row rather than once per keyword tested.
    """
    up = col_of(up)
    expr = F.lit(default)
    for label, groups in reversed(rules):
        cond = reduce(lambda a, b: a & b, [_any_of(up, g) for g in groups])
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return F.when(up.isNotNull(), expr)


def with_description_category(df, text: str, name: str = "category", rules=DESCRIPTION_RULES):
    """Add the part category of column ``text`` as column ``name``."""
    return (df.withColumn("_upper_text", F.upper(F.col(text)))
            .withColumn(name, classify_upper("_upper_text", rules)).drop("_upper_text"))
