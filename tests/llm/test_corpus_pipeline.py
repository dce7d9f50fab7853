"""Every stage keeps the documents' columns and takes effect; the last one's ids decode."""

import hashlib

import corpus_pipeline


def test_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.8 * counts[1]
    texts = {r.doc_id: r.text for r in docs.collect()}
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).collect()
    assert len(encoded) == counts[4]
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in encoded)


def test_empty_documents(spark, odd_dir, tmp_out):
    spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0).write.parquet(f"{tmp_out}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_out).collect() == []


def test_source_report(spark, tmp_path):
    prose = "The committee of the town met on a cold morning to discuss the new bridge over the river and its cost for everybody."
    other = "A farmer walked along the old road with two dogs while the rain was falling on the fields behind the quiet village."
    rows = [(1, prose, "en", "web", 1), (2, prose, "en", "web", 1), (3, other, "en", None, 1), (4, "12 34", "en", "numbers", 1), (5, None, "en", "numbers", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    found = {(r.step, r.source): (r.documents, r.words) for r in corpus_pipeline.source_report(spark, str(tmp_path)).collect()}
    n, m = len(prose.split()), len(other.split())
    assert [found[0, s] for s in ("web", None, "numbers")] == [(2, 2 * n), (1, m), (2, 2)]
    for step in (1, 2, 3):
        assert [found[step, s] for s in ("web", None, "numbers")] == [(2 if step == 1 else 1, n * (2 if step == 1 else 1)), (1, m), (0, 0)]
    assert len(found) == 15


def test_decoding_reads_stored_ids(spark, odd_dir, capsys):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(5)
    corpus_pipeline.encode_texts(spark, docs, odd_dir).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1  # encoders are gone by then


def test_report_counts_words_once(spark, odd_dir, monkeypatch):
    seen = []

    def stage(spark, docs, sf_dir):
        seen.append(docs.columns)
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("nothing", stage), ("last", stage)])
    corpus_pipeline.source_report(spark, odd_dir)
    assert [columns[-1] for columns in seen] == ["words"]
