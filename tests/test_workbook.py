"""Reading .xlsx workbooks built by hand in the test (all cell contents are made up)."""

from __future__ import annotations

import datetime as _dt
import io
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T

from rollcall.sources.workbook import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def build(sheet_rows: str, shared: list[str], date1904: bool = False, sheet: str = "Data") -> bytes:
    files = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">'
            + ('<workbookPr date1904="1"/>' if date1904 else "")
            + f'<sheets><sheet name="Other" sheetId="1" r:id="rId2"/><sheet name="{sheet}" sheetId="2" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{PKG}">'
            '<Relationship Id="rId1" Type="x" Target="worksheets/sheet2.xml"/>'
            '<Relationship Id="rId2" Type="x" Target="/xl/worksheets/sheet1.xml"/>'
            "</Relationships>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">'
        + "".join(f"<si>{s}</si>" for s in shared)
        + "</sst>",
        "xl/styles.xml": (
            f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
            '<numFmt numFmtId="165" formatCode="&quot;d&quot;0.00"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("fte", T.DoubleType()),
        T.StructField("start", T.DateType()),
        T.StructField("seen", T.TimestampNTZType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("n", T.LongType()),
    ]
)

SHARED = ["<t>name</t>", "<t>unit</t>", "<r><t>Ada </t></r><r><t>Lin</t></r>", "<t xml:space=\"preserve\"> pad_x000D_ </t>"]
HEADER = (
    '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c>'
    '<c r="C3" t="inlineStr"><is><t>fte</t></is></c><c r="D3" t="inlineStr"><is><t>start</t></is></c>'
    '<c r="E3" t="inlineStr"><is><t>seen</t></is></c><c r="F3" t="inlineStr"><is><t>active</t></is></c>'
    '<c r="G3" t="inlineStr"><is><t>n</t></is></c><c r="H3" t="inlineStr"><is><t>extra</t></is></c></row>'
)
TITLE = '<row r="1"><c r="A1" t="inlineStr"><is><t>Staff</t></is></c></row>'
ROWS = (
    '<row r="4"><c r="A4" t="s"><v>2</v></c><c r="B4"><v>12</v></c><c r="C4"><v>0.5</v></c>'
    '<c r="D4" s="1"><v>44712</v></c><c r="E4" s="2"><v>44712.5</v></c><c r="F4" t="b"><v>1</v></c>'
    '<c r="G4" s="3"><v>7</v></c><c r="H4" t="e"><v>#N/A</v></c></row>'
    '<row r="6"><c r="A6" t="s"><v>3</v></c><c r="B6" t="str"><f>A1</f><v>State</v></c>'
    '<c r="F6" t="b"><v>0</v></c></row>'
)


def _folder(*workbooks: bytes) -> str:
    d = tempfile.mkdtemp(prefix="rollcall-xlsx-")
    for i, content in enumerate(workbooks):
        with open(f"{d}/book{i}.xlsx", "wb") as f:
            f.write(content)
    return d


def test_cells_of_every_kind(spark):
    d = _folder(build(TITLE + HEADER + ROWS, SHARED))
    rows = read_workbooks(spark, f"{d}/*.xlsx", "Data", SCHEMA, header_row=2).collect()
    assert [tuple(r) for r in rows] == [
        ("Ada Lin", "12", 0.5, _dt.date(2022, 5, 31), _dt.datetime(2022, 5, 31, 12, 0), True, 7),
        (None,) * 7,  # row 5 of the sheet is blank
        (" pad\r ", "State", None, None, None, False, None),
    ]


def test_1904_dates_and_many_files(spark):
    d = _folder(build(TITLE + HEADER + ROWS, SHARED, date1904=True), build(TITLE + HEADER + ROWS, SHARED))
    df = read_workbooks(spark, f"{d}/*.xlsx", "Data", SCHEMA, header_row=2, path_column="path")
    starts = sorted(r.start for r in df.collect() if r.start is not None)
    assert starts == [_dt.date(2022, 5, 31), _dt.date(2026, 6, 1)]


def test_missing_column_and_sheet_are_errors(spark):
    d = _folder(build(TITLE + HEADER + ROWS, SHARED))
    wider = T.StructType(SCHEMA.fields + [T.StructField("absent", T.StringType())])
    with pytest.raises(Exception, match="absent"):
        read_workbooks(spark, f"{d}/*.xlsx", "Data", wider, header_row=2).collect()
    with pytest.raises(Exception, match="Nope"):
        read_workbooks(spark, f"{d}/*.xlsx", "Nope", SCHEMA, header_row=2).collect()


def test_blank_rows_between_data_rows_are_rows_of_nulls(spark):
    cell = lambda row, text: f'<row r="{row}"><c r="A{row}" t="inlineStr"><is><t>{text}</t></is></c></row>'
    # Row 3 is blank, row 4 is left out of the file, and row 6 is blank after the last data row.
    d = _folder(build(cell(1, "Name") + cell(2, "a") + '<row r="3"/>' + cell(5, "b") + '<row r="6"/>', SHARED))
    rows = read_workbooks(spark, f"{d}/*.xlsx", "Data", T.StructType([T.StructField("Name", T.StringType())])).collect()
    assert [r.Name for r in rows] == ["a", None, None, "b"]
