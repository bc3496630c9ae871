"""Scan spreadsheet workbooks (.xlsx) into header lists and cell rows.

Workbooks are read with Spark's ``binaryFile`` source and parsed on the executors by a
``mapInPandas`` step with the standard library's ``zipfile`` and ``xml.etree``: each task
parses its own files, and only header lists and cell rows leave it. A workbook is a zip
archive and cannot be split, so parallelism comes from the number of files.

Of each workbook the first sheet is read; its first row holding any cell is the header row and
every later row, up to the last row the sheet lists, is a data row. Cell text is kept as
written: shared and inline strings, numbers as stored, cached results of formulas, booleans as
TRUE/FALSE, error codes as their text and date-formatted numbers as ISO dates.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % NS["m"]

SCAN_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("src_row", IntegerType()),
        StructField("headers", ArrayType(StringType())),
        StructField("cells", ArrayType(StringType())),
        StructField("kinds", ArrayType(StringType())),
        StructField("error", StringType()),
    ]
)

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_DATE_TOKENS = re.compile(r"(?<!\\)[dmyhs]", re.IGNORECASE)
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


# The parsing functions run on executors; ship them by value so executors need not import
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WorkbookError(ValueError):
    """A workbook that cannot be parsed."""


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_M}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    if sheet is None:
        raise WorkbookError("workbook lists no sheet")
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise WorkbookError("first sheet has no part")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", ""))
        custom[int(fmt.get("numFmtId"))] = bool(_DATE_TOKENS.search(code))
    dates = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            dates.add(i)
    return dates


def _cell_value(c, strings: list[str], date_styles: set[int]) -> tuple[str | None, str]:
    kind = c.get("t", "n")
    v = c.find(f"{_M}v")
    raw = v.text if v is not None else None
    if kind == "s":
        return (strings[int(raw)] if raw is not None else None), "s"
    if kind == "inlineStr":
        node = c.find(f"{_M}is")
        return (_text(node) if node is not None else None), "s"
    if kind == "str":
        return raw, "s"
    if kind == "b":
        return (None if raw is None else ("TRUE" if raw.strip() in ("1", "true") else "FALSE")), "b"
    if kind == "e":
        return raw, "e"
    if raw is not None and int(c.get("s", "0")) in date_styles:
        when = _EXCEL_EPOCH + dt.timedelta(days=float(raw))
        text = when.date().isoformat() if when.time() == dt.time(0) else when.isoformat(sep=" ")
        return text, "d"
    return raw, "n"


def parse_workbook(content: bytes, blank_tail: bool = True) -> tuple[list[str | None], list[tuple[int, list, list]]]:
    """Header list and ``(src_row, cells, kinds)`` data rows of a workbook's first sheet.

    Without ``blank_tail`` the rows end with the last one that holds any text.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        strings, date_styles = _shared_strings(z), _date_styles(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    except (zipfile.BadZipFile, KeyError, ET.ParseError, ValueError, IndexError) as exc:
        raise WorkbookError(str(exc)) from exc
    rows: dict[int, dict[int, tuple[str | None, str]]] = {}
    last_row = 0
    for i, row in enumerate(sheet.iter(f"{_M}row"), start=1):
        r = int(row.get("r", i))
        last_row = max(last_row, r)
        cells = {}
        for j, c in enumerate(row.findall(f"{_M}c")):
            ref = c.get("r")
            col = _column_index(ref) if ref else j
            value = _cell_value(c, strings, date_styles)
            if value[0] is not None:
                cells[col] = value
        rows[r] = cells
    filled = [r for r in sorted(rows) if rows[r]]
    if not filled:
        return [], []
    header_row = filled[0]
    width = max(max(cells) + 1 for cells in rows.values() if cells)
    header = [rows[header_row].get(k, (None, ""))[0] for k in range(width)]
    data = []
    for r in range(header_row + 1, last_row + 1):
        cells = rows.get(r, {})
        data.append(
            (r - header_row, [cells.get(k, (None, ""))[0] for k in range(width)], [cells.get(k, (None, "blank"))[1] for k in range(width)])
        )
    while data and not blank_tail and not any(data[-1][1]):
        data.pop()
    return header, data


def _scan_batches(batches: Iterator[pd.DataFrame], blank_tail: bool = True) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                header, data = parse_workbook(bytes(content), blank_tail)
            except WorkbookError as exc:
                out.append((path, None, None, None, None, str(exc) or "unreadable workbook"))
                continue
            if not data:
                out.append((path, 0, header, None, None, None))
            out.extend((path, n, header, cells, kinds, None) for n, cells, kinds in data)
        yield pd.DataFrame(out, columns=[f.name for f in SCAN_SCHEMA.fields])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def scan_workbooks(
    spark: SparkSession, folder: str, glob: str = "*.[xX][lL][sS][xX]", optional: bool = False
) -> DataFrame:
    """One row per data row of every workbook in ``folder``: file, row number, headers, cells, kinds.

    A workbook with a header and no rows gives one row with ``src_row`` 0 and null cells, so
    that it still appears; an unreadable one gives a row whose ``error`` says why. With
    ``optional`` a missing folder gives an empty scan instead of an error.
    """
    if optional and not _exists(spark, folder):
        return spark.createDataFrame([], SCAN_SCHEMA)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    return files.mapInPandas(_scan_batches, SCAN_SCHEMA)


class MissingWorkbookError(FileNotFoundError):
    """Raised when workbooks listed in a manifest are not in the folder."""


def scan_manifest(spark: SparkSession, manifest: DataFrame, folder: str, blank_tail: bool = True) -> DataFrame:
    """Scan the workbooks a manifest lists, tagged with their period and manifest order.

    ``manifest`` has ``file_name`` and ``period``, optionally ``src_ord`` (anything that sorts, else the order of the names) and
    further columns, which are carried along. Listed files missing from ``folder`` stop the scan with an error naming them
    all, before any workbook is opened; files in the folder that the manifest does not list are not read. Without ``blank_tail``
    rows below the last one with text are left out.
    """
    if "src_ord" not in manifest.columns:
        from stockroom.operators.relational import global_rank

        manifest = global_rank(manifest, [F.col("file_name")], "src_ord")
    found = spark.read.format("binaryFile").load(folder).withColumn("file_name", F.regexp_extract("path", r"([^/]+)$", 1))
    missing = manifest.join(found.select("file_name"), "file_name", "left_anti").select("file_name").distinct().collect()
    if missing:
        raise MissingWorkbookError("workbooks not found: " + ", ".join(sorted(r["file_name"] for r in missing)))
    listed = found.join(manifest, "file_name", "left_semi").select("path", "content")
    scan = listed.mapInPandas(lambda batches: _scan_batches(batches, blank_tail), SCAN_SCHEMA)
    named = scan.withColumn("file_name", F.regexp_extract("file", r"([^/]+)$", 1))
    return named.join(manifest, "file_name").drop("file_name")


def check_scanned(scan: DataFrame) -> None:
    """Stop with an error naming the workbooks that could not be read."""
    bad = scan.filter(F.col("error").isNotNull()).select("file", "error").collect()
    if bad:
        raise WorkbookError("; ".join(f"{r['file']}: {r['error']}" for r in bad))


def workbook_tables(scan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a scan into a file table (file_id, file_name, headers) and a row table (file_id, row_no, cells).

    ``file_id`` is a 64-bit hash of the path; the shapes match ``stock_files`` and
    ``sheet_rows``, so the sheet operators apply to scanned workbooks unchanged.
    """
    keyed = scan.withColumn("file_id", F.xxhash64("file").cast(LongType()))
    files = keyed.groupBy("file_id", "file").agg(F.first("headers").alias("headers")).select(
        "file_id", F.regexp_extract("file", r"([^/]+)$", 1).alias("file_name"), "headers"
    )
    rows = keyed.filter(F.col("src_row") > 0).select("file_id", F.col("src_row").alias("row_no"), "cells")
    return files, rows
