"""From raw documents to a tokenised training mix.

Every stage takes the documents that the stage before it kept and is stored before the next one
starts, so that a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm import byte_bpe, exact_dedup, language_id, near_duplicates, source_mixing
from upkeep.llm.shared import stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set every document's language and drop those that have none."""
    return language_id.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents with the same text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of similar texts."""
    return near_duplicates.drop_similar(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of words."""
    return source_mixing.repeat_by_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text (little-endian unsigned 32-bit integers), checked by decoding."""
    ranks_file = byte_bpe.read_ranks()
    # Stored in between, so that no executor holds workers that encode and others that decode at once.
    encoded = stored(byte_bpe.encode(docs, ranks_file), "token-ids")
    decoded = byte_bpe.decode(encoded, ranks_file)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", identify_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_by_source),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def source_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(step, stage, source, documents, words): what each stage leaves of every source.

    Step 0 is what was received. A source that a stage drops whole has zeros from there on. Token
    encoding keeps every document and is left out.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(source_mixing.WORD))
    # No stage changes a text or drops a column, so words are counted once and carried along.
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet").withColumn("words", words)
    received = stored(docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("words").alias("words")), "received")
    # One row without documents for each source keeps those that a stage drops.
    sources = received.select("source", F.lit(0).alias("documents"), F.lit(0).alias("words"))

    def left(step: int, stage: str, counted: DataFrame) -> DataFrame:
        return (counted.unionByName(sources).groupBy(F.lit(step).alias("step"), F.lit(stage).alias("stage"), "source")
                .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")))

    report = left(0, "received", received)
    for step, (name, stage) in enumerate(STAGES[:-1], 1):
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        report = report.unionByName(left(step, name, docs.select("source", F.lit(1).alias("documents"), "words")))
    return report
