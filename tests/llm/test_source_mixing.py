"""Targets against a step-by-step water-filling, and how closely copies meet them."""

from collections import defaultdict

import pytest

from upkeep.llm.source_mixing import mix_report, mix_sources, mixed_documents


def filled(sizes, weights=(5, 2, 1), most=3):
    """Share everything by weight, clamp, and share the excess again until no source is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, clamped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in clamped]
        left = total - sum(clamped.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not above:
            return clamped | share
        clamped |= above


def made(spark, groups):
    """groups: source, number of documents, words in each."""
    rows = [(source, " ".join(["w"] * words)) for source, n, words in groups for _ in range(n)]
    return spark.createDataFrame([(i, t, s, "x") for i, (s, t) in enumerate(rows)],
                                 "doc_id long, text string, source string, size string")


@pytest.mark.parametrize("groups", [
    [("a", 3, 10), ("b", 400, 20), ("c", 300, 7), (None, 200, 11), ("é", 2, 5), ("Z", 90, 30)],
    [("a", 1, 10), ("b", 1, 1000), ("c", 1, 1), ("d", 1, 2)],
    [("only", 50, 10)],
    [("a", 40, 10), ("empty", 3, 0)],
])
def test_targets_and_copies(spark, groups):
    rows = mix_report(made(spark, groups)).collect()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r["copies"]
        largest[r.source] = max(largest[r.source], r["size"])
        assert 0 <= r["copies"] <= 3
    want = filled(sizes)
    assert len(rows) == sum(n for _, n, _ in groups)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for source, target in want.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6


def test_reruns_agree_and_seeds_differ(spark):
    docs = made(spark, [("a", 300, 3), ("b", 300, 3)])
    copies = lambda **k: {r.doc_id: r["copies"] for r in mix_sources(docs, **k).collect()}
    assert copies() == copies() != copies(seed=4)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, " \x0b ", "a"), (2, " \x0b ", "a")], "doc_id long, text string, source string")
    assert [(r["size"], r.target) for r in mix_report(docs).collect()] == [(0, 0.0)] * 3
    assert mix_sources(docs.limit(0)).collect() == []


def test_documents_meet_targets(spark, sf_dir):
    result = mixed_documents(spark, sf_dir)
    assert result.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert result.where("taken > 3 * size").count() == 0
    assert result.count() == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
