"""The workbook scan on small workbooks built in the test with zipfile."""

import io
import os
import tempfile
import zipfile

import pytest

from stockroom.sources.workbooks import WorkbookError, check_scanned, parse_workbook, scan_workbooks, workbook_tables

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def build(sheet_rows_xml: str, shared=(), styles_xml=None, sheet_target="worksheets/sheet1.xml") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            f'<sheet name="First" sheetId="7" r:id="rId3"/><sheet name="Second" sheetId="1" r:id="rId1"/>'
            "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" Target="worksheets/other.xml"/>'
            f'<Relationship Id="rId3" Target="{sheet_target}"/></Relationships>',
        )
        z.writestr("xl/worksheets/other.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        z.writestr("xl/" + sheet_target, f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_rows_xml}</sheetData></worksheet>')
        if shared:
            z.writestr(
                "xl/sharedStrings.xml",
                f'<sst xmlns="{MAIN}">' + "".join(f"<si>{s}</si>" for s in shared) + "</sst>",
            )
        if styles_xml:
            z.writestr("xl/styles.xml", styles_xml)
    return buf.getvalue()


STYLES = (
    f'<styleSheet xmlns="{MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
    '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs></styleSheet>'
)


def sample() -> bytes:
    rows = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="inlineStr"><is><t>Giacenza</t></is></c>'
        '<c r="D2" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3"><v>12.50</v></c><c r="C3" t="b"><v>1</v></c>'
        '<c r="D3" s="1"><v>46023</v></c></row>'
        '<row r="5"><c r="B5" t="str"><f>B3*2</f><v>25</v></c><c r="D5" t="e"><v>#N/A</v></c></row>'
        '<row r="6"/>'
    )
    shared = ["<t>Codice</t>", "<r><t>Data </t></r><r><t>conteggio</t></r>", '<t xml:space="preserve"> sl-01 </t>']
    return build(rows, shared, STYLES)


def test_first_sheet_header_and_rows():
    header, rows = parse_workbook(sample())
    # The header is the first row with cells (row 2); column C has no header cell.
    assert header == ["Codice", "Giacenza", None, "Data conteggio"]
    assert [r[0] for r in rows] == [1, 2, 3, 4]
    assert rows[0][1] == [" sl-01 ", "12.50", "TRUE", "2026-01-01"]
    assert rows[0][2] == ["s", "n", "b", "d"]
    # Row 4 is missing from the sheet: an all-empty row between data rows.
    assert rows[1][1] == [None, None, None, None]
    # Cached formula result and error text are kept as text.
    assert rows[2][1] == [None, "25", None, "#N/A"]
    # A listed row without cells is an empty data row.
    assert rows[3][1] == [None, None, None, None]


def test_header_only_and_empty_sheet():
    header, rows = parse_workbook(build('<row r="1"><c r="A1" t="inlineStr"><is><t>code</t></is></c></row>'))
    assert header == ["code"] and rows == []
    assert parse_workbook(build("")) == ([], [])


def test_broken_archive_is_an_error():
    with pytest.raises(WorkbookError):
        parse_workbook(b"this is not a zip archive")  # made-up bytes for the test


def test_scan_folder(spark):
    folder = tempfile.mkdtemp(prefix="stockroom-wb-")
    with open(os.path.join(folder, "site_a_gen26.xlsx"), "wb") as fh:
        fh.write(sample())
    with open(os.path.join(folder, "site_b_feb26.XLSX"), "wb") as fh:
        fh.write(build('<row r="1"><c r="A1" t="inlineStr"><is><t>code</t></is></c></row>'))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    scan = scan_workbooks(spark, folder)
    rows = scan.collect()
    assert len(rows) == 5
    assert {r["src_row"] for r in rows if r["file"].endswith("site_b_feb26.XLSX")} == {0}
    check_scanned(scan)
    files, cells = workbook_tables(scan)
    assert files.count() == 2
    assert cells.count() == 4

    with open(os.path.join(folder, "broken.xlsx"), "wb") as fh:
        fh.write(b"PK not really")  # a deliberately corrupted workbook, made up for the test
    with pytest.raises(WorkbookError, match="broken.xlsx"):
        check_scanned(scan_workbooks(spark, folder))


def test_manifest_scan_tags_periods_and_stops_on_missing_files(spark):
    from stockroom.sources.workbooks import MissingWorkbookError, scan_manifest

    folder = tempfile.mkdtemp(prefix="stockroom-wb-")
    with open(os.path.join(folder, "a_gen26.xlsx"), "wb") as fh:
        fh.write(sample())
    with open(os.path.join(folder, "b_feb26.xlsx"), "wb") as fh:
        fh.write(build('<row r="1"><c r="A1" t="inlineStr"><is><t>code</t></is></c></row>'))
    manifest = spark.createDataFrame([("a_gen26.xlsx", "GENNAIO", 1)], "file_name string, period string, src_ord int")
    rows = scan_manifest(spark, manifest, folder).collect()
    assert {(r["period"], r["src_ord"]) for r in rows} == {("GENNAIO", 1)} and len(rows) == 4
    listed = spark.createDataFrame([("a_gen26.xlsx", "GENNAIO"), ("c_apr26.xlsx", "APRILE")], "file_name string, period string")
    with pytest.raises(MissingWorkbookError, match="c_apr26.xlsx"):
        scan_manifest(spark, listed, folder)
    assert scan_workbooks(spark, os.path.join(folder, "absent"), optional=True).count() == 0


def cell(text: str) -> str:
    return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def test_folder_to_clean_table(spark, out_dir):
    from stockroom.plans.workbooks import clean_workbook_folder

    # Made-up sheets: missing-value texts, a code with leading zeros, blank rows inside and below the data.
    head = f'<row r="1">{cell("Codice")}{cell("Descrizione")}{cell("Giacenza")}{cell("Codice")}</row>'
    first = f'{head}<row r="2">{cell("007")}{cell("N/A")}{cell("3")}{cell("x")}</row><row r="4">{cell("NULL")}{cell(" ")}{cell("nan")}</row><row r="5">{cell("")}</row>'
    second = f'{head}<row r="2">{cell("0-07")}{cell("")}{cell("9")}</row><row r="3">{cell("B")}{cell("NAN")}{cell("-4")}</row>'
    folder = tempfile.mkdtemp(prefix="stockroom-wb-")
    for name, rows in (("b first.xlsx", first), ("a second.xlsx", second)):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(build(rows))
    with open(os.path.join(folder, "unlisted.xlsx"), "wb") as fh:
        fh.write(b"never opened")  # made-up bytes for the test
    manifest = spark.createDataFrame(
        [(1, "b first.xlsx", "Maggio ", 1), (2, "a second.xlsx", "Maggio ", 2)], "file_id long, file_name string, period string, src_ord int"
    )
    got = clean_workbook_folder(spark, manifest, folder, out_dir).collect()
    assert {(r.file_id, r.row_no, r.code, r.description, r.uom, r.stock, r.mese_rif) for r in got} == {
        (1, 1, "007", None, "KG", 3.0, "Maggio "), (1, 2, None, None, "KG", 0.0, "Maggio "), (1, 3, None, " ", "KG", 0.0, "Maggio "),
        (2, 2, "B", "NAN", "KG", 0.0, "Maggio "),
    }

    with open(os.path.join(folder, "a second.xlsx"), "wb") as fh:
        fh.write(b"PK cut off")  # a deliberately corrupted workbook, made up for the test
    with pytest.raises(WorkbookError, match="a second.xlsx"):
        clean_workbook_folder(spark, manifest, folder, out_dir)
    assert spark.read.parquet(f"{out_dir}/clean_workbooks").count() == 4
