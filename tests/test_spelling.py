"""Misspelt keywords against a comparison of every word with every keyword."""

import re
from collections import Counter

import pytest

from upkeep.functions.rules import DESCRIPTION_RULES
from upkeep.plans import history, spelling


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def write_requests(spark, folder, texts):
    rows = [("1", "CLOSE", None, None, None, t, None, None, None, None) for t in texts]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in history.HISTORY_COLUMNS)).write.parquet(f"{folder}/corrective_history.parquet")


def test_planted_misspellings(spark, tmp_path):
    # Made-up typing mistakes.
    write_requests(spark, tmp_path, ["cambiar lámpara", "LAMPRA, lampra", "valbula lampra", "manguerra", "mangueras", "camara", "snesor",
                                     "cortna wcortna", None, "", "refriejerador", "x" * 50_000])
    found = sorted(map(tuple, spelling.misspelt_part_words(spark, str(tmp_path)).collect()))
    assert found == sorted([
        ("LÁMPARA", "LAMPARA", 1, "LAMPARAS Y FOCOS", 1), ("LAMPRA", "LAMPARA", 1, "LAMPARAS Y FOCOS", 2),
        ("CAMARA", "LAMPARA", 2, "LAMPARAS Y FOCOS", 1), ("VALBULA", "VALVULA", 1, "VALVULAS", 1), ("VALBULA", "VÁLVULA", 2, "VALVULAS", 1),
        ("MANGUERRA", "MANGUERA", 1, "MANGUERAS", 1), ("SNESOR", "SENSOR", 2, "SENSOR O SONDA", 1), ("CORTNA", "CORTINA", 1, "CORTINAS", 1),
        ("REFRIEJERADOR", "REFRIGERADOR", 2, "REFACCIONES PARA REFRIGERADOR", 1)])


@pytest.mark.parametrize("folder", ["odd_dir", "sf_dir"])
def test_equals_every_comparison(spark, request, folder):
    path = request.getfixturevalue(folder)
    texts = [r.description for r in history.read_history(spark, path).select("description").collect()]
    orders = Counter(w for t in texts if t for w in {w for w in re.findall(r"[^\W\d_]+", t.upper())})
    keywords = {k for _, groups in DESCRIPTION_RULES for g in groups for k in g}
    expected = {(w, k): (d, n) for w, n in orders.items() if not any(k in w for k in keywords)
                for k in keywords if k.isalpha() and len(k) >= 6 and 1 <= (d := distance(w, k)) <= 2}
    assert {(r.word, r.keyword): (r.edits, r.orders) for r in spelling.misspelt_part_words(spark, path).collect()} == expected
