"""A hash tree over documents, to prove that single documents belong to a data set unchanged.

Documents of a source are leaves in the order of their ids; three neighbouring nodes at a time are
hashed to one until a single one is left, and the sources' roots are hashed to one root in the same
way. Neighbours are kept in blocks of 243 nodes: a block holds each of its levels as one string of
digests, from which fixed-width substrings are hashed to the next level. A node's siblings are the
substrings before and after it. The blocks' top digests are nodes of the next pass, so that no task
ever holds more than a block, whatever the size of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upkeep.llm.shared import stored

LEVELS = 5
BLOCK = 3 ** LEVELS
#: Nodes of a block that one node of each level stands for.
SPANS = f"array({', '.join(str(3 ** level) for level in range(LEVELS))})"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

# A block's levels, each a string of 64 hexadecimal digits a node; the last one is its top digest.
LEVEL_STRINGS = """
aggregate(slice(array(0, 1, 2, 3, 4), 1, height), array(array_join(members.digest, '')), (levels, _) ->
  concat(levels, array(array_join(transform(
    sequence(0, octet_length(element_at(levels, -1)) div 192 - if(octet_length(element_at(levels, -1)) % 192 = 0, 1, 0)),
    run -> sha2(substring(element_at(levels, -1), run * 192 + 1, 192), 256)), ''))))
"""

# The siblings of a block's member ``place``, level by level: the digests before it and after it.
SIBLINGS = f"""
transform(slice({SPANS}, 1, height), (span, level) -> named_struct(
  'before', substring(levels[level], place div (span * 3) * 192 + 1, place div span % 3 * 64),
  'after', substring(levels[level], place div span * 64 + 65, (2 - place div span % 3) * 64)))
"""


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: ``-`` for a null, otherwise the value after its length in bytes."""
    values = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """(tree, place, nodes, digest, record): each node's place in its tree, and the tree's size.

    Rows are sorted in ranges and counted by range, so that a large tree is dealt to many tasks.
    """
    row = F.monotonically_increasing_id()
    keys = ["tree", *[f"record.{c}" for c in order], "digest"]
    rows = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .select("*", row.alias("row"), F.shiftright(row, 33).alias("part")), "ordered-nodes")
    ranges = rows.groupBy(F.col("tree").alias("_tree"), F.col("part").alias("_part")).agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("_tree")
    ranges = ranges.select("_tree", "_part", "first", F.sum("held").over(tree).alias("nodes"),
                           (F.sum("held").over(tree.orderBy("_part")) - F.col("held")).alias("earlier"))
    return (rows.join(ranges, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
            .select("tree", (F.col("row") - F.col("first") + F.col("earlier")).alias("place"), "nodes", "digest", "record"))


def climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks (tree, block, nodes, height, members, levels) of every pass, up to one block a tree."""
    passes = []
    while True:
        member = F.struct(*[c for c in ("place", "digest", "record") if c in nodes.columns])
        blocks = stored(
            nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
            .agg(F.max("nodes").alias("nodes"), F.array_sort(F.collect_list(member), by_place).alias("members"))
            # A tree that fits into one block ends where one node is left.
            .withColumn("height", F.expr(f"size(filter({SPANS}, span -> span < nodes))"))
            .withColumn("levels", F.expr(LEVEL_STRINGS)), "manifest-blocks")
        passes.append(blocks)
        if blocks.where(F.col("nodes") > BLOCK).isEmpty():
            return passes
        nodes = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"),
                              F.element_at("levels", -1).alias("digest"))


def by_place(left: Column, right: Column) -> Column:
    return F.when(left["place"] < right["place"], -1).when(left["place"] > right["place"], 1).otherwise(0)


def descend(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first pass's members with ``tops``' columns and the path up to the root.

    ``tops`` has the path from the top of each tree on, under (tree, place).
    """
    kept = [c for c in tops.columns if c not in ("tree", "place", "path")]
    for blocks in reversed(passes):
        above = tops.withColumnsRenamed({"tree": "_tree", "place": "_block", "path": "_path"})
        inner = F.expr(f"transform(members, (member, place) -> struct(member, {SIBLINGS} AS path))")
        tops = (blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
                .select("tree", *kept, "_path", F.explode(inner).alias("node"))
                .select("tree", "node.member.*", *kept, F.concat("node.path", "_path").alias("path")))
        if blocks is not passes[0]:
            tops = tops.drop("digest")
    return tops


def build_manifest(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` (source, leaf, any others) with subroot, root and path, the siblings up to the root.

    Leaves of a source stand in the order of the columns named, nulls first, then of their digests.
    ``path`` has one (before, after) for each hashing, from the leaf's to the root's.
    """
    records = leaves.select(F.col("source").alias("tree"), F.col("leaf").alias("digest"), F.struct("*").alias("record"))
    sources = climb(in_order(records, *order))
    subroots = sources[-1].select(F.lit(None).cast("string").alias("tree"), F.element_at("levels", -1).alias("digest"),
                                  F.struct(F.col("tree").alias("source")).alias("record"))
    whole = climb(in_order(subroots, "source"))
    no_path = F.expr("cast(array() AS array<struct<before: string, after: string>>)")
    top = whole[-1].select("tree", F.lit(0).alias("place"), F.element_at("levels", -1).alias("root"), no_path.alias("path"))
    tops = descend(whole, top).select(F.col("record.source").alias("tree"), F.lit(0).alias("place"),
                                      F.col("digest").alias("subroot"), "root", "path")
    return descend(sources, tops).select("record.*", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest gives with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def verify_received(documents: DataFrame) -> DataFrame:
    """Check the texts that arrived against the manifest of the original documents.

    ``documents`` has the columns of FIELDS and ``received_text``, the text as it arrived; any others
    are not read. Returns one row per row: doc_id, leaf, subroot, root, proof_sha256 (digest of the
    siblings), folded_root (what the received document gives) and verified (whether that is the root).
    Nulls differ from empty texts. Repeated rows are leaves of their own, and rows under one id stand
    in the order of their digests. An empty table has an empty manifest.
    """
    received = F.when(F.col("received_text").eqNullSafe(F.col("text")), F.lit(None)).otherwise(
        record_digest(*[F.col("received_text" if c == "text" else c) for c in FIELDS]))
    leaves = stored(documents.select("doc_id", "source", record_digest(*map(F.col, FIELDS)).alias("leaf"),
                                     received.alias("received_leaf")), "leaves")
    folded = fold(F.coalesce("received_leaf", "leaf"), F.col("path"))
    return (build_manifest(leaves, "doc_id")
            .select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
