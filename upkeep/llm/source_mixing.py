"""Mixing sources to target weights with a limit on how often a source repeats.

Targets follow capped water-filling: sources share all words by weight, a source stops at the
most epochs it may repeat, and what it leaves is shared again by weight among the others. A
target is met by whole repetitions of the source and one more copy of a seeded sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.llm.shared import read_columns, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are sampled in the order of a seeded hash. Words are first summed by
#: the hash's highest 12 bits, so that only the documents of one such range need sorting.
_LOW_BITS = 52


def sampling_order(seed: int):
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """(source, source_size, target): the words to take from each source.

    Sources weigh ``weights`` in turn, in the order of their names with null last. The level at
    which each source would stop is found in one pass over the sources by rising cap per
    weight; there is one row per source, so ordering them is cheap.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (number - 1) % len(weights) + 1)
    cap = F.col("source_size") * max_epochs
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    remaining = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (totals.withColumn("weight", weight.cast("double")).withColumn("cap", cap.cast("double"))
            .withColumn("level", (F.sum("source_size").over(everything) - before) / remaining)
            .withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
            .withColumn("level", F.max(F.when(~F.col("capped"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("capped"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def source_plan(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """``source_targets`` with how to meet them: ``epochs`` whole copies of every document and
    one more of those whose sampling order is at most ``last_extra``."""
    targets = (source_targets(sizes, weights, max_epochs)
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("extra", F.col("target") - F.col("epochs") * F.col("source_size")))
    in_source = Window.partitionBy("source").orderBy("range")
    ranges = (sizes.groupBy("source", F.shiftright("order", _LOW_BITS).alias("range")).agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(in_source) - F.col("words")))
    same_source = ranges["source"].eqNullSafe(targets["source"])
    cut = (ranges.join(targets, same_source)
           .where((F.col("before") < F.col("extra")) & (F.col("before") + F.col("words") >= F.col("extra")))
           .select(ranges["source"].alias("cut_source"), "range", (F.col("extra") - F.col("before")).alias("missing")))
    in_range = Window.partitionBy("cut_source").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    # A document goes in when at least half of it is still missing.
    last = (sizes.join(cut, sizes["source"].eqNullSafe(cut["cut_source"])
                       & (F.shiftright("order", _LOW_BITS) == cut["range"]))
            .withColumn("taken", F.sum("size").over(in_range) - F.col("size") / 2 <= F.col("missing"))
            .groupBy("cut_source", "range").agg(F.max(F.when(F.col("taken"), F.col("order"))).alias("last"))
            .select("cut_source", F.coalesce("last", F.shiftleft("range", _LOW_BITS)).alias("last_extra")))
    plan = targets.join(last, targets["source"].eqNullSafe(last["cut_source"]), "left")
    # Once stored its size is known, so that the documents need not move where it is small.
    return stored(plan.select("source", "source_size", "target", "epochs", "last_extra"), "mix-plan")


def measure(documents: DataFrame, seed: int) -> DataFrame:
    """(doc_id, source, size, order), stored: the words of every text and its sampling order."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return stored(documents.select("doc_id", "source", words.alias("size"), sampling_order(seed).alias("order")),
                  "mix-sizes")


def with_copies(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``copies``, which replace columns so named."""
    added = ["source_size", "target", "copies"]
    kept = rows.drop(*added)
    extra = F.coalesce(sampling_order(seed) <= F.col("_last_extra"), F.lit(False)).cast("long")
    plan = plan.select(F.col("source").alias("_source"), "source_size", "target", F.col("epochs").alias("_epochs"),
                       F.col("last_extra").alias("_last_extra"))
    return (kept.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("_epochs") + extra).select(*kept.columns, *added))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3,
                seed: int = 17) -> DataFrame:
    """``documents`` with ``copies``, how often the mix holds each, and its source's target.

    0 copies leave a document out, and none appears more than ``max_epochs`` times. A source's
    copies hold its target of words, give or take half a document. A null text has no words; a
    null source is a source of its own. The same rows and seed give the same copies.
    """
    return with_copies(documents, source_plan(measure(documents, seed), weights, max_epochs), seed)


def repeat_by_mix(documents: DataFrame) -> DataFrame:
    """``documents`` with as many rows of each as ``mix_sources`` gives it copies."""
    mixed = mix_sources(documents).where("copies > 0")
    return mixed.withColumn("copies", F.explode(F.expr("sequence(1L, copies)"))).select(documents.columns)


def mix_report(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3,
               seed: int = 17) -> DataFrame:
    """The words that the mix of ``mix_sources`` takes of every document, repeats counted."""
    sizes = measure(documents, seed)
    return with_copies(sizes, source_plan(sizes, weights, max_epochs), seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the standard mix treats every document."""
    return mix_report(read_columns(spark, data_dir, "documents", "doc_id", "source", "text"))
