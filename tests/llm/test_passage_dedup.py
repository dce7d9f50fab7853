"""Removed passages against a plain pass over all documents in order."""

import random

import pytest

from upkeep.llm.passage_dedup import SEPARATORS, document_passages, remove_repeats, units_of
from upkeep.llm.shared import words_of

PASSAGE = ("The pump was taken apart and cleaned by hand. A new seal was fitted on the outer ring!\n"
           "After that the pressure held for two full days, and the line was put to use again.")


def in_order(rows, unit, least_words):
    """(doc_id, text, removed): keep what has not been seen, cut long enough runs of the rest."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        spans, run = [], None
        for start, end in units_of(text or "", SEPARATORS[unit]):
            words = tuple(words_of(text[start:end]))
            if not words:
                continue
            if words in seen:
                run = (run[0], end, run[2] + len(words)) if run else (start, end, len(words))
            else:
                spans, run = spans + ([run] if run else []), None
            seen.add(words)
        spans = [(a, b) for a, b, n in spans + ([run] if run else []) if n >= least_words]
        kept = text
        for a, b in reversed(spans):
            kept = kept[:a] + kept[b:]
        result.append((doc_id, kept, spans))
    return result


def rows_of(result):
    return sorted((r.doc_id, r.text, [tuple(s)[:2] for s in r.removed]) for r in result.collect())


@pytest.mark.parametrize("unit,least_words", [("sentence", 6), ("line", 1), ("sentence", 20)])
def test_equals_plain_pass(spark, unit, least_words):
    rng = random.Random(7)
    parts = [f"Part {i} has {' '.join(rng.choices('abcdefgh', k=rng.randrange(1, 9)))}{rng.choice('.!?')}" for i in range(60)]
    rows = [(i, "".join(p + rng.choice([" ", "\n", "  \n"]) for p in rng.choices(parts, k=rng.randrange(0, 12))))
            for i in range(80)] + [(100, None), (101, ""), (102, "..."), (103, "x " * 50_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    assert rows_of(remove_repeats(docs, unit, least_words)) == in_order(rows, unit, least_words)


def test_passage_inside_a_line(spark):
    rows = [(5, "Earlier. " + PASSAGE + " More of it."), (3, PASSAGE), (9, "Nothing of the kind in here.")]
    result = {r[0]: r for r in rows_of(remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))}
    assert result[3][1] == PASSAGE and result[9][1] == rows[2][1]
    assert result[5][1] == "Earlier.  More of it."
    (start, stop), = result[5][2]
    assert rows[0][1][start:stop] == PASSAGE


def test_spans_name_the_document_that_keeps_them(spark):
    docs = spark.createDataFrame([(5, PASSAGE), (3, PASSAGE), (4, PASSAGE)], "doc_id long, text string")
    kept = {r.doc_id: [s.first_id for s in r.removed] for r in remove_repeats(docs).collect()}
    assert kept == {3: [], 4: [3], 5: [3]}


def test_a_single_repeated_line_is_removed(spark):
    line = "Please read the safety notes before you start work."
    rows = [(1, f"One pump was out of oil.\n{line}\nIt runs again."), (2, f"The belt had come off.\n{line}\nA new one is on order.")]
    result = rows_of(remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert result[0][1] == rows[0][1]
    assert result[1][1] == "The belt had come off.\n\nA new one is on order."


def test_short_sentences_count_only_together(spark):
    rows = [(1, "Yes. It runs."), (2, "No. Oil is low."), (3, "It runs.\nOil is low.\nYes.\nNo."), (4, "Oil is low. Yes. It runs. No."),
            (5, "Call us. Write to us. Help."), (6, "The belt is new.\nCall us. Write to us. Help.")]
    result = {r[0]: r[1] for r in rows_of(remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))}
    assert result == dict(rows) | {6: "The belt is new.\n"}


def test_lines_without_words_do_not_end_a_run(spark):
    menu = "Spare parts\n-----\nOpen orders\n-----\nContact"
    rows = [(1, menu), (2, f"The belt is new.\n{menu}\nIt runs.")]
    result = rows_of(remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [r[1] for r in result] == [menu, "The belt is new.\n\nIt runs."]


def test_documents(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert rows_of(document_passages(spark, odd_dir)) == in_order(rows, "sentence", 5)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, PASSAGE), (1, PASSAGE)], "doc_id long, text string")
    assert rows_of(remove_repeats(docs)) == [(1, PASSAGE, [])] * 2
    assert remove_repeats(docs.limit(0)).collect() == []
