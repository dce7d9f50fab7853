"""Manifests against a plain hash tree, and what verification finds."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from upkeep.llm.merkle_manifest import build_manifest, fold, verify_received

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def up(nodes, members):
    """Root of the nodes; ``members[i]`` gathers the siblings of the leaves below node i as [before, after]."""
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for path in members[i]:
                    path.append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        members = [[path for i in run for path in members[i]] for run in runs]
        nodes = [sha(*[nodes[i] for i in run]) for run in runs]
    return nodes[0]


def expected(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] if row[0] is not None else -1, leaf(*row[:5]), row))
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subroots, paths = [], []
    for source in ordered:
        members = sorted(sources[source], key=lambda r: r[:2])
        own = [[] for _ in members]
        subroots.append(up([r[1] for r in members], [[p] for p in own]))
        paths.append(own)
    root = up(subroots, paths)
    out = []
    for source, subroot, own in zip(ordered, subroots, paths, strict=True):
        for (_, digest, row), path in zip(sorted(sources[source], key=lambda r: r[:2]), own, strict=True):
            folded = leaf(*row[:4], row[5])
            for before, after in path:
                folded = sha(before, folded, after)
            out.append((row[0], digest, subroot, root, sha(*[b + a for b, a in path]), folded, folded == root))
    return out


def order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def check(spark, rows):
    result = verify_received(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA))
    found = order(result.collect())
    assert found == order(expected(rows))
    return found


def test_one_large_source_and_odd_rows(spark):
    rows = [(i, "hot", "en", i, f"text {i}", f"text {i}" if i % 3 else "other") for i in range(800)]
    rows += [(1000 + i, f"s{i % 7}", None, None, None if i % 5 else "", None if i % 2 else "") for i in range(60)]
    rows += [(None, None, None, None, None, None), (5, None, "é", 1, "ñandú\n", "ñandú"), (5, None, "é", 1, "ñandú\n", "ñandú\n")]
    rows += [(7, "twice", "en", 1, "same", "same")] * 2
    found = check(spark, rows)
    assert 0 < sum(r[-1] for r in found) < len(rows)


def test_block_borders(spark):
    for size in (1, 2, 3, 4, 242, 243, 244, 730):
        check(spark, [(i, "s", "en", 1, str(i), str(i)) for i in range(size)])


def test_more_sources_than_a_block_holds(spark):
    check(spark, [(i, f"source {i % 300}", "en", 1, str(i), str(i)) for i in range(700)])


def test_path_leads_from_leaf_to_root(spark):
    leaves = spark.range(1000).select("id", F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    manifest = build_manifest(leaves, "id")
    assert manifest.columns == ["id", "source", "leaf", "subroot", "root", "path"]
    assert manifest.where(fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 1000


def test_empty_table(spark):
    assert verify_received(spark.createDataFrame([], SCHEMA)).collect() == []
