"""Rows without an id are handled like any other or left as they are, never a failure."""

import pytest

from upkeep.llm import (byte_bpe, exact_dedup, language_id, license_scan, near_duplicates, passage_dedup, source_mixing,
                        suffix_dedup, vector_search, warc_bundles)

TEXT = "The same pump was taken apart and cleaned by hand, then put back in its place on the line. " * 3


@pytest.mark.parametrize("operator", [
    byte_bpe.token_digests, exact_dedup.find_copies, license_scan.scan_licenses, near_duplicates.similar_documents,
    passage_dedup.remove_repeats, source_mixing.mix_report, suffix_dedup.remove_repeated_bytes,
    lambda docs: language_id.identify(docs, (("en", " the pump "), ("fr", " la pompe ")))])
def test_documents(spark, operator):
    docs = spark.createDataFrame([(None, TEXT, None), (None, None, None), (1, TEXT, "a")], "doc_id long, text string, source string")
    assert sorted(str(r.doc_id) for r in operator(docs).collect()) == ["1", "None", "None"]


def test_vectors_and_pages(spark, tmp_out):
    vectors = spark.createDataFrame([(None, [1.0]), (2, [1.0])], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in vector_search.usable_vectors(vectors).collect()] == [2]
    pages = spark.createDataFrame([(None, None, "x"), (2, None, "x")], "page_id long, url string, html string")
    assert warc_bundles.read_bundles(warc_bundles.archive_pages(pages, f"{tmp_out}/w")).count() == 2
