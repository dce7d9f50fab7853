"""Longest matches against plain substring search, and accuracy on held-out documents."""

import random

from upkeep.llm.language_id import (LanguageModel, count_phrases, document_languages, identify, keep_identified,
                                    suffix_automaton)

VOCABULARIES = (("en", " the and of water house "), ("fr", " le et de maison eau "))


def phrases_by_search(word, text):
    at, phrases = 0, 0
    while at < len(word):
        end = at
        while end < len(word) and word[at:end + 1] in text:
            end += 1
        at, phrases = max(end, at + 1), phrases + 1
    return phrases


def test_phrases_equal_substring_search():
    rng = random.Random(1)
    for letters in ("ab", "abcde "):
        for _ in range(60):
            text = "".join(rng.choices(letters, k=rng.randrange(1, 60)))
            moves = suffix_automaton(text)
            word = "".join(rng.choices(letters + "x", k=30))
            assert count_phrases(word, moves) == phrases_by_search(word, text)


def test_words_parsed_together_equal_single_ones():
    rng = random.Random(2)
    model = LanguageModel({"a": " abcab cba ", "b": " bbé bac "})
    words = {"".join(rng.choices("abcéx", k=rng.randrange(1, 12))) for _ in range(300)}
    model.parse_new([list(words)])
    assert set(model) == words
    assert all(known == LanguageModel.__missing__(model, word) for word, known in list(model.items()))


def test_prediction_and_undetermined():
    model = LanguageModel(dict(VOCABULARIES))
    assert model.predict("The WATER of the house!")[0] == "en"
    assert model.predict("la maison de l'eau")[0] == "fr"
    for text in (None, "", " 12 ½ ² __ !!"):
        assert model.predict(text) == ("und", 0.0, 0.0)
    assert 0 <= model.predict("zzz")[1] <= 1 and model.predict("дом и вода")[2] < 1.5


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "house " * 100_000, "x"), (3, "eau", "x"), (3, "eau", "x")],
                                 "doc_id long, text string, lang_pred string")
    rows = sorted(identify(docs, VOCABULARIES).collect())
    assert [(r.doc_id, r.lang_pred) for r in rows] == [(1, "und"), (2, "en"), (3, "fr"), (3, "fr")]
    assert identify(docs.limit(0), VOCABULARIES).collect() == []
    assert [r.lang_pred for r in identify(docs, ()).collect()] == ["und"] * 4


def test_held_out_accuracy(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf_dir).join(labels, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(found) > 200
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)


def test_only_texts_without_a_language_go(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    gone = docs.join(kept, "doc_id", "left_anti").collect()
    assert all(not any(c.isalpha() for c in r.text or "") for r in gone)
    assert kept.where("lang IS NULL OR lang = 'und'").count() == 0
