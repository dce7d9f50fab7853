"""Misspelt keywords in the free text of requests.

Two words within n edits of each other become equal once up to n letters are deleted from both. The
keywords' shortened forms are therefore kept as an index, in which every word is looked up by its own
shortened forms; only the few that meet there are compared letter by letter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.functions.rules import DESCRIPTION_RULES
from upkeep.plans.history import read_history, request_words


def shortened(word: str, most: int) -> Column:
    """The word and everything that is left of it when up to ``most`` characters are deleted."""
    def one_less(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    forms = [F.array(word)]
    for _ in range(most):
        forms.append(F.array_distinct(F.flatten(F.transform(forms[-1], one_less))))
    return F.array_distinct(F.concat(*forms))


def near_keywords(words: DataFrame, keywords: DataFrame, max_edits: int) -> DataFrame:
    """Rows of ``words`` (word, ...) with each row of ``keywords`` (keyword, ...) 1 to ``max_edits`` edits away.

    An edit inserts, deletes or replaces one character. The keywords come from a list of rules, so
    their index is small enough to be sent to every task.
    """
    lengths = keywords.agg(F.min(F.length("keyword")).alias("least"), F.max(F.length("keyword")).alias("most"))
    least, most = (lengths.select(c).scalar() for c in ("least", "most"))
    index = keywords.withColumn("form", F.explode(shortened("keyword", max_edits)))
    return (words.where(F.length("word").between(least - max_edits, most + max_edits))
            .withColumn("form", F.explode(shortened("word", max_edits)))
            .join(F.broadcast(index), "form").drop("form")
            .withColumn("edits", F.levenshtein("word", "keyword")).where(F.col("edits").between(1, max_edits))
            .dropDuplicates(["word", "keyword"]))


def misspelt_part_words(spark: SparkSession, data_dir: str, max_edits: int = 2, least_letters: int = 6,
                        rules=DESCRIPTION_RULES) -> DataFrame:
    """Words that are probably misspelt keywords of the part categories, and how many orders hold them.

    Words that contain a keyword are left out, since the rules find them as they are.
    """
    categories = {}
    for category, groups in rules:
        for keyword in sum(groups, []):
            categories.setdefault(keyword, category)
    long_ones = [(k, c) for k, c in categories.items() if k.isalpha() and len(k) >= least_letters]
    known = reduce(lambda a, b: a | b, [F.col("word").contains(k) for k in categories])
    words = (read_history(spark, data_dir).select(F.explode(request_words()).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("orders")).where(~known))
    return (near_keywords(words, spark.createDataFrame(long_ones, "keyword string, category string"), max_edits)
            .select("word", "keyword", "edits", "category", "orders"))
