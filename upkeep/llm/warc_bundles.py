"""Web archives in seekable Zstandard bundles.

A bundle holds WARC records in independent Zstandard frames and ends with a seek table, so a
reader can open any frame by itself. Every task writes its own bundles; the index, a table
written when all bundles are complete, maps each record to its bundle, frame and offset. A
bundle left by a lost task is in no index and is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.shared import read_columns, shared_folder, stored

#: Magic numbers of Zstandard's skippable frames and of its seekable format.
SKIPPABLE_FRAME, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
INDEX_SCHEMA = "record_id string, bundle string, frame int, offset long, length long"
RECORD_SCHEMA = ("record_id string, url string, record_type string, refers_to string, payload_bytes long, "
                 "payload_digest string, payload binary")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


class BundleWriter:
    """One bundle: records gather in a frame until it is large enough to be compressed."""

    def __init__(self, path: str, frame_bytes: int):
        store, inner = open_store(path)
        self.path, self.frame_bytes = path, frame_bytes
        self.out = store.open_output_stream(inner, compression=None)
        self.frame, self.frames = bytearray(), []

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Write a record; returns its bundle, frame, offset in the frame and length."""
        if self.frame and len(self.frame) + len(record) > self.frame_bytes:
            self.end_frame()
        place = self.path, len(self.frames), len(self.frame), len(record)
        self.frame += record
        return place

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.frame))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.frame)))
        self.frame = bytearray()

    def size(self) -> int:
        return sum(packed for packed, _ in self.frames)

    def close(self) -> None:
        if self.frame:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE)
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(table)) + table)
        self.out.close()


class BundleReader:
    """Frames of one bundle, found through its seek table."""

    def __init__(self, path: str):
        store, inner = open_store(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEK_TABLE:
            raise ValueError(f"{path} has no seek table")
        table = struct.iter_unpack("<II", self.file.read_at(8 * frames, size - 9 - 8 * frames))
        self.frames, start = [], 0
        for packed, plain in table:
            self.frames.append((start, packed, plain))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=plain)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, written: str) -> bytes:
    """A response record with its payload, or a revisit record that names the response instead."""
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
              "WARC-Date": written, "WARC-Target-URI": quote(url or record_id, safe="%/:=&?~#+!$,;'@()*[]"),
              "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}", "Payload-Length": len(payload),
              "Content-Type": "application/http;msgtype=response"}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
    else:
        block += payload
    fields["Content-Length"] = len(block)
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(frame: bytes):
    """(fields, payload) of every record in a frame; a revisit's payload is None."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        block = frame[end + 4:end + 4 + int(fields["Content-Length"])]
        yield fields, None if fields["WARC-Type"] == "revisit" else block.partition(b"\r\n\r\n")[2]
        at = end + 4 + len(block) + 4


def write_bundles(records: DataFrame, folder: str, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 30) -> DataFrame:
    """Write (record_id, url, payload, refers_to) rows as bundles and return their stored index.

    A null payload is empty. Rows with ``refers_to`` become revisit records. A record longer
    than a frame gets a frame of its own.
    """
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    open_store(folder)[0].create_dir(open_store(folder)[1])

    def write(batches):
        bundle = None
        for batch in batches:
            places = []
            for i in range(batch.num_rows):
                record_id, url, payload, refers_to = (batch.column(c)[i].as_py()
                                                      for c in ("record_id", "url", "payload", "refers_to"))
                if bundle is None:
                    bundle = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst", frame_bytes)
                places.append((record_id, *bundle.add(warc_record(record_id, url, payload or b"", refers_to, written))))
                if bundle.size() >= bundle_bytes:
                    bundle.close()
                    bundle = None
            yield pa.RecordBatch.from_pylist([dict(zip(names, place, strict=True)) for place in places], schema=schema)
        if bundle is not None:
            bundle.close()

    schema = pa.schema([("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()),
                        ("offset", pa.int64()), ("length", pa.int64())])
    names = schema.names
    return stored(records.select("record_id", "url", "payload", "refers_to").mapInArrow(write, INDEX_SCHEMA),
                  "warc-index")


def read_bundles(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of an index's bundles. Revisits have no payload of their own, but the length
    and digest of the one they repeat."""
    bundles = index.select("bundle").distinct()

    def read(batches):
        for batch in batches:
            for path in batch.column("bundle").to_pylist():
                reader = BundleReader(path)
                for number in range(len(reader.frames)):
                    found = [record_row(*record, with_payload) for record in parse_records(reader.frame(number))]
                    yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    # A task for each bundle or so: without a number they would be merged into a few.
    return bundles.repartition(max(1, bundles.count())).mapInArrow(read, RECORD_SCHEMA)


def record_row(fields: dict, payload: bytes | None, with_payload: bool) -> dict:
    return {"record_id": fields["WARC-Record-ID"].strip("<>"), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
            "payload_bytes": int(fields["Payload-Length"]) if payload is None else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if payload is None
            else sha1_base32(payload), "payload": payload if with_payload else None}


def page_urn(column: str) -> Column:
    return F.concat(F.lit(PAGE_URN), F.coalesce(F.col(column).cast("string"), F.lit("none")))


def page_number(column: str) -> Column:
    return F.substring(F.col(column), len(PAGE_URN) + 1, 20).try_cast("long")


def archive_pages(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Archive every page (page_id, url, html) in ``folder`` and return the index.

    Of pages with the same payload of at least ``least_revisit_bytes`` bytes, the smallest
    page_id is stored as a response and the others revisit it. Null html is an empty payload.
    """
    rows = (pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    # Counting by digest first keeps a page with very many copies from gathering in one task.
    first = (rows.where(F.length("payload") >= least_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages")).where("pages > 1"))
    records = rows.join(first, "digest", "left").select(
        page_urn("page_id").alias("record_id"), "url", "payload",
        F.when(F.col("first_id") != F.col("page_id"), page_urn("first_id")).alias("refers_to"))
    return write_bundles(records, folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    pages = read_columns(spark, data_dir, "pages", "page_id", "url", "html")
    index = archive_pages(pages, shared_folder(spark, "warc"))
    return read_bundles(index, with_payload=False).select(
        page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_number("refers_to").alias("refers_to"))
