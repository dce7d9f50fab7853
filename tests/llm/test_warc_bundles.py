"""Round trips through bundles, frame by frame access and revisit records."""

import base64
import glob
import hashlib

import zstandard

from upkeep.llm.warc_bundles import (BundleReader, archive_pages, archived_pages, parse_records, read_bundles,
                                     write_bundles)

PAGES = [(5, "http://a/", "<p>one</p>"), (3, "http://b/ x\r\ny", "<p>one</p>"), (9, None, None), (1, "http://c/é", ""),
         (7, "http://d/", "é\r\n\r\n" * 5000), (8, "http://d/", "WARC/1.1\r\n\r\n")]


def test_records_come_back(spark, tmp_out):
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, payload int")
    rows = {r.record_id: r for r in read_bundles(archive_pages(pages, f"{tmp_out}/w")).collect()}
    assert len(rows) == len(PAGES)
    refers = {5: "urn:page:3", 9: "urn:page:1"}
    for page_id, _, html in PAGES:
        row, payload = rows[f"urn:page:{page_id}"], (html or "").encode()
        assert row.refers_to == refers.get(page_id)
        assert row.record_type == ("revisit" if page_id in refers else "response")
        assert row.payload is None if page_id in refers else bytes(row.payload) == payload
        assert row.payload_bytes == len(payload)
        assert base64.b32decode(row.payload_digest) == hashlib.sha1(payload).digest()


def test_small_payloads_are_not_revisited(spark, tmp_out):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    records = read_bundles(archive_pages(pages, f"{tmp_out}/w", least_revisit_bytes=1)).where("record_type = 'revisit'")
    assert [r.record_id for r in records.collect()] == ["urn:page:5"]


def test_index_leads_to_each_record(spark, tmp_out):
    rows = spark.range(200).selectExpr("'urn:page:' || id AS record_id", "'http://x/' AS url",
                                       "encode(repeat('ab', cast(id AS int)), 'utf-8') AS payload", "cast(null AS string) AS refers_to")
    index = write_bundles(rows.repartition(2), f"{tmp_out}/w", frame_bytes=2000, bundle_bytes=4000).collect()
    assert len(index) == 200 and len({r.bundle for r in index}) > 2 and max(r.frame for r in index) > 0
    for r in index[::7]:
        record = BundleReader(r.bundle).frame(r.frame)[r.offset:r.offset + r.length]
        (fields, payload), = parse_records(record)
        assert fields["WARC-Record-ID"] == f"<{r.record_id}>"
        assert payload == b"ab" * int(r.record_id.removeprefix("urn:page:"))
    # Plain decompression of a whole bundle skips the seek table.
    path = glob.glob(f"{tmp_out}/w/*.zst")[0]
    with open(path, "rb") as f:
        assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read().startswith(b"WARC/1.1\r\n")


def test_pages_and_odd_rows(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet")
    rows = archived_pages(spark, odd_dir).collect()
    assert sorted(r.page_id for r in rows) == sorted(r.page_id for r in pages.collect())
    first = {}
    for page in sorted(pages.collect(), key=lambda p: p.page_id):
        first.setdefault(page.html or "", page.page_id)
    html = {p.page_id: p.html or "" for p in pages.collect()}
    for r in rows:
        keeper = first[html[r.page_id]]
        assert (r.record_type, r.refers_to) == (("response", None) if keeper == r.page_id else ("revisit", keeper))


def test_empty_table(spark, tmp_out):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_bundles(archive_pages(pages, f"{tmp_out}/w")).collect() == []
