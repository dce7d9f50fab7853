"""Reading folders of spreadsheet workbooks (.xlsx) as one table.

Spark has no workbook source, so files are loaded with the ``binaryFile`` source and
decoded on the executors with ``mapInArrow``: each task unzips its files and streams the
first sheet's XML, handing rows back in Arrow batches of bounded size. A file cannot be
split, so parallelism is one task per file batch.
Headers come from a first, light pass over the files (header rows only); files are then
unioned by normalised header name, with absent columns left null. Every cell is read as
the text it holds (numbers and day serials as written), so keys never turn into numbers.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def header_name(raw: str) -> str:
    """Trim (byte-order mark included), lower-case and join inner blanks with '_'."""
    return re.sub(r"\s+", "_", raw.replace("\ufeff", "").strip()).lower()


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref.upper()).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{MAIN}sheets/{MAIN}sheet")
    rid = sheet.get(f"{REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("first sheet not found")


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        inline = c.find(f"{MAIN}is")
        if inline is None:
            return None
        if len(inline) == 1 and inline[0].tag == f"{MAIN}t":
            return inline[0].text or ""
        return _text(inline)
    v = c.find(f"{MAIN}v")
    if v is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def _finished_rows(parts):
    """The row elements of a sheet's XML, each handed over once the parser is past it."""
    builder = ET.TreeBuilder()
    # The sheet grows below an element of our own, so that it can be read while it is parsed.
    above = builder.start("above", {})
    parser = ET.XMLParser(target=builder)
    rows = None
    for part in parts:
        parser.feed(part)
        if rows is None and len(above):
            rows = above[0].find(f"{MAIN}sheetData")
        if rows is not None and len(rows) > 1:
            yield from rows[:-1]
            del rows[:-1]
    parser.close()
    if rows is not None:
        yield from rows


def sheet_rows(content: bytes):
    """Rows of the first sheet as lists of cell texts; skipped cells are None.

    The sheet is parsed as a stream and each row is released once read, so memory
    follows the widest row and the shared strings, not the size of the sheet.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as f:
                for _, si in ET.iterparse(f):
                    if si.tag == f"{MAIN}si":
                        shared.append(_text(si))
                        si.clear()
        columns: dict[str, int] = {}
        with z.open(_first_sheet_path(z)) as f:
            for row in _finished_rows(iter(lambda: f.read(1 << 16), b"")):
                cells: dict[int, str | None] = {}
                for pos, c in enumerate(row.iterfind(f"{MAIN}c")):
                    if ref := c.get("r"):
                        letters = ref.rstrip("0123456789")
                        pos = columns.get(letters)
                        if pos is None:
                            pos = columns[letters] = _column_index(letters)
                    cells[pos] = _cell_value(c, shared)
                yield [cells.get(i) for i in range(max(cells) + 1)] if cells else []


def _headers(batches):
    for batch in batches:
        names = []
        for content in batch.column("content").to_pylist():
            first = next(iter(sheet_rows(content)), [])
            names.extend(header_name(h) for h in first if h is not None and h.strip())
        yield pa.RecordBatch.from_pydict({"header": names}, schema=pa.schema([("header", pa.string())]))


def _rows(columns: list[str], batch_rows: int = 10_000):
    def decode(batches):
        schema = pa.schema([("source_file", pa.string())] + [(c, pa.string()) for c in columns])

        def table(lines):
            values = zip(*lines, strict=True) if lines else [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(v, pa.string()) for v in values], schema=schema)

        lines = []
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = sheet_rows(content.as_py())
                header = next(rows, [])
                slots = {header_name(h): i for i, h in enumerate(header) if h is not None and h.strip()}
                # A column that the workbook lacks is read from the null put behind every row.
                places = [slots.get(c, len(header)) for c in columns]
                name = posixpath.basename(path.as_py())
                for r in rows:
                    if not any(r):
                        continue
                    r = r[:len(header)] + [None] * (len(header) + 1 - len(r))
                    lines.append((name, *[r[i] for i in places]))
                    if len(lines) >= batch_rows:
                        yield table(lines)
                        lines = []
        yield table(lines)
    return decode


def read_workbook_folder(spark: SparkSession, folder: str, pattern: str = "*.xlsx",
                         columns: list[str] | None = None) -> DataFrame:
    """Every workbook directly in ``folder`` (not in subfolders) as one table of text.

    Columns are the normalised headers found across the files, sorted, unless
    ``columns`` fixes them; ``source_file`` holds each row's file name.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "false").load(folder))
    if columns is None:
        found = files.select("content").mapInArrow(_headers, "header string").distinct().collect()
        columns = sorted(r["header"] for r in found if r["header"] != "source_file")
    schema = T.StructType([T.StructField("source_file", T.StringType())] +
                          [T.StructField(c, T.StringType()) for c in columns])
    return files.select("path", "content").mapInArrow(_rows(columns), schema)


def stream_workbook_folder(spark: SparkSession, folder: str, columns: list[str],
                           workbooks_per_trigger: int | None = None) -> DataFrame:
    """The workbooks that arrive directly in ``folder`` as a stream of the named columns, all text.

    A workbook counts as new by its name, whatever its date, so one copied in with an old date is read too.
    A trigger takes ``workbooks_per_trigger`` workbooks, or all that have arrived.
    """
    reader = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
              .option("maxFileAge", "36500d").option("pathGlobFilter", "*.xlsx"))
    if workbooks_per_trigger:
        reader = reader.option("maxFilesPerTrigger", workbooks_per_trigger)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["source_file", *columns]])
    return reader.load(f"{folder.rstrip('/')}/*.xlsx").select("path", "content").mapInArrow(_rows(columns), schema)


def read_workbook(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The first sheet of one workbook, first row as header."""
    folder, name = posixpath.split(path)
    return read_workbook_folder(spark, folder, name, columns)
