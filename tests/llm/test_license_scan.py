"""Licence matching against hand-written texts and a plain search for the names."""

import random
import re

from upkeep.llm.license_scan import scan_licenses, scan_text
from upkeep.llm.license_templates import LICENSE_NAMES, LICENSE_WORDING, MIT_GRANT
from upkeep.llm.shared import words_of

COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def scanned(text):
    return dict(zip(COLUMNS, scan_text(text, tuple(LICENSE_NAMES), tuple(LICENSE_WORDING)), strict=True))


def grant(thing="Software", insert=""):
    """The MIT wording with its replaceable regions filled in."""
    text = re.sub(r"<<optional>>|<<end>>", "", MIT_GRANT)
    return re.sub(r"<<any \d+>>", thing, text).replace("without limitation", f"without {insert} limitation")


def test_names_are_counted_at_every_place():
    row = scanned("The MIT License, or mit-license; CC BY.")
    assert row["n_words"] == 8 and row["n_base"] == 3
    assert (row["first_word"], row["last_word"], row["base_labels"]) == (1, 6, "cc-by,mit")


def test_only_ascii_letters_fold():
    assert words_of("MIT ÉTÉ Kelvin") == ["mit".encode(), "ÉtÉ".encode(), "Kelvin".encode()]
    assert scanned("mıt license")["n_base"] == 0


def test_mandatory_wording_must_match():
    assert scanned(grant())["labels"] == "mit" and scanned(grant())["base_labels"] == ""
    assert scanned(grant("Licensed Work"))["labels"] == "mit"
    assert scanned(grant(insert="any"))["labels"] == ""
    assert scanned(grant())["score"] == 1.0


def test_optional_and_replaceable_regions():
    assert "apache-2.0" in scanned("Apache Software License 2.0")["labels"]
    assert "apache-2.0" in scanned("apache license, version 2.0")["labels"]
    assert scanned("apache license 3")["labels"] == "apache"


def test_names_agree_with_plain_search():
    rng = random.Random(5)
    vocabulary = "gnu general public license apache cc by mit x".split()
    for _ in range(300):
        words = rng.choices(vocabulary, k=rng.randrange(0, 40))
        places = [(i, label) for label, name in LICENSE_NAMES for i in range(len(words))
                  if words[i:i + len(name.split())] == name.split()]
        row = scanned(" ".join(words))
        starts = [i for i, _ in places]
        assert row["n_base"] == len(places)
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "mit license", "a"), (3, "mit license", "a"),
                                  (4, "x " * 200_000 + "cc by", "a")], "doc_id long, text string, labels string")
    rows = sorted(scan_licenses(docs).collect(), key=lambda r: r.doc_id)
    assert [tuple(r)[1:] for r in rows[:2]] == [(0, 0, None, None, "", "", 0.0)] * 2
    assert rows[2] == rows[3] and rows[2].score == 1.0
    assert (rows[4].first_word, rows[4].n_words) == (200_000, 200_002)
    assert scan_licenses(docs.limit(0)).collect() == []
