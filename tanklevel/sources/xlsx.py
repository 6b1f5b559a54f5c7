"""Read landed ``.xlsx`` workbooks into the cell table the workbook jobs use.

``spark.read.format("binaryFile")`` lists the files; ``mapInArrow`` decodes each
workbook on an executor with ``zipfile`` and a streaming XML parser and emits
one row per non-empty cell: sheet, row, column, a cell type (``s`` text,
``n`` number, ``d`` date-styled number, ``e`` error) and the stored text.  A
workbook cannot be split, so parallelism is across files; cells are emitted in
bounded Arrow batches, never collected per file.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = "source_file STRING, sheet_name STRING, row_number BIGINT, col_number INT, cell_type STRING, value STRING"
BOOK_SCHEMA = "source_file STRING, date_system INT, sheet_names ARRAY<STRING>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ids 14-22 and 45-47).
DATE_FORMAT_IDS = frozenset(range(14, 23)) | {45, 46, 47}

_BATCH = 8192


def _col_number(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


def _is_date_code(code: str) -> bool:
    bare = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmyhs]", bare)) and "general" not in bare


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


class _Book:
    def __init__(self, data: bytes) -> None:
        self.zf = zipfile.ZipFile(io.BytesIO(data))
        names = set(self.zf.namelist())
        wb = ElementTree.fromstring(self.zf.read("xl/workbook.xml"))
        pr = wb.find(f"{_MAIN}workbookPr")
        self.date_system = 1904 if pr is not None and pr.get("date1904") in ("1", "true") else 1900
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for r in ElementTree.fromstring(self.zf.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL}Relationship"):
                target = r.get("Target", "")
                rels[r.get("Id")] = target.lstrip("/") if target.startswith("/") else "xl/" + target
        self.sheets = [(s.get("name"), rels.get(s.get(f"{_REL}id"))) for s in wb.iter(f"{_MAIN}sheet")]
        self.shared = []
        if "xl/sharedStrings.xml" in names:
            for _, el in ElementTree.iterparse(self.zf.open("xl/sharedStrings.xml")):
                if el.tag == f"{_MAIN}si":
                    self.shared.append(_text_of(el))
                    el.clear()
        self.date_styles = set()
        if "xl/styles.xml" in names:
            st = ElementTree.fromstring(self.zf.read("xl/styles.xml"))
            custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in st.iter(f"{_MAIN}numFmt")}
            xfs = st.find(f"{_MAIN}cellXfs")
            for i, xf in enumerate(xfs if xfs is not None else []):
                fid = int(xf.get("numFmtId", "0"))
                if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
                    self.date_styles.add(i)

    def cells(self):
        for name, part in self.sheets:
            if not part:
                continue
            row_no = 0
            for _, el in ElementTree.iterparse(self.zf.open(part)):
                if el.tag == f"{_MAIN}row":
                    row_no = int(el.get("r") or row_no + 1)
                    col_no = 0
                    for c in el.iter(f"{_MAIN}c"):
                        ref = c.get("r")
                        col_no = _col_number(ref) if ref else col_no + 1
                        kind = c.get("t", "n")
                        v = c.find(f"{_MAIN}v")
                        if kind == "inlineStr":
                            is_ = c.find(f"{_MAIN}is")
                            if is_ is None:
                                continue
                            yield name, row_no, col_no, "s", _text_of(is_)
                            continue
                        if v is None:
                            continue
                        text = v.text or ""
                        if kind == "s":
                            yield name, row_no, col_no, "s", self.shared[int(text)]
                        elif kind in ("str", "b"):
                            yield name, row_no, col_no, "s", text
                        elif kind == "e":
                            yield name, row_no, col_no, "e", text
                        else:
                            style = int(c.get("s", "0"))
                            yield name, row_no, col_no, "d" if style in self.date_styles else "n", text
                    el.clear()


def _cells_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["source_file", "sheet_name", "row_number", "col_number", "cell_type", "value"]
    cols: list[list] = [[] for _ in names]

    def flush():
        batch = pa.RecordBatch.from_arrays(
            [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.string()), pa.array(cols[2], pa.int64()),
             pa.array(cols[3], pa.int32()), pa.array(cols[4], pa.string()), pa.array(cols[5], pa.string())],
            names=names,
        )
        for c in cols:
            c.clear()
        return batch

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            for sheet, row, col, kind, value in _Book(content).cells():
                for target, item in zip(cols, (path, sheet, row, col, kind, value)):
                    target.append(item)
                if len(cols[0]) >= _BATCH:
                    yield flush()
    if cols[0]:
        yield flush()


def _books_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, systems, sheets = [], [], []
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            book = _Book(content)
            paths.append(path)
            systems.append(book.date_system)
            sheets.append([n for n, _ in book.sheets])
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(systems, pa.int32()), pa.array(sheets, pa.list_(pa.string()))],
            names=["source_file", "date_system", "sheet_names"],
        )


def read_workbook_files(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> tuple[DataFrame, DataFrame]:
    """``(workbooks, sheet_cells)`` for every workbook under ``path``.

    ``file_id`` is a 64-bit hash of the file path; ``device_id`` is left null
    (it comes from the landing metadata, not the file).
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
        .load(path).select("path", "content")
    )
    file_id = F.xxhash64("source_file")
    books = files.mapInArrow(_books_of_files, BOOK_SCHEMA).select(
        file_id.alias("file_id"), "source_file", F.lit(None).cast("string").alias("device_id"),
        F.current_timestamp().alias("landed_at"), "date_system", "sheet_names",
    )
    cells = files.mapInArrow(_cells_of_files, CELL_SCHEMA).select(
        file_id.alias("file_id"), "sheet_name", "row_number", "col_number", "cell_type", "value"
    )
    return books, cells
