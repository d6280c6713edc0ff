"""Spreadsheet workbooks (.xlsx) as typed tables, decoded on the executors.

Staff lists and older exports arrive as workbooks.  ``read_workbooks`` lists
the files with Spark's ``binaryFile`` source and decodes each one inside
``mapInArrow``, so many workbooks are read in parallel, one task per file (a
zip archive cannot be split).  Only the named sheet is parsed, streaming its
XML with ``iterparse``.

Supported: sheets found by name; shared and inline strings; sparse rows and
cells; booleans; cached values of formula cells; error cells as null; dates
and times stored as serial numbers in the 1900 or 1904 date system (detected
from the cell's number format); OOXML ``_xHHHH_`` character escapes.  A
header row may be preceded by title rows (``header_row`` is 0-based).  Cells
are converted to the declared schema; columns the schema does not list are
ignored, and a listed column the sheet lacks is an error.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# The functions of this module run in Python workers; they are shipped by
# value so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % NS["m"]

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = frozenset(range(14, 23)) | frozenset(range(45, 48))

_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_DATE_CODE = re.compile(r"[dmyhs]", re.I)
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


def _unescape(s: str) -> str:
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), s)


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el: ET.Element) -> str:
    """Text of a string item: a plain <t> or the runs' <t> elements joined."""
    return _unescape("".join(t.text or "" for t in el.iter(_M + "t")))


class Workbook:
    """An open .xlsx archive with its sheet index, shared strings and date styles."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        wb = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = wb.find("m:workbookPr", NS)
        self.date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", NS)}
        self.sheets = {}
        for s in wb.findall("m:sheets/m:sheet", NS):
            target = targets[s.get("{%s}id" % NS["r"])].lstrip("/")
            self.sheets[s.get("name")] = target if target.startswith("xl/") else f"xl/{target}"
        self.shared = self._shared_strings()
        self.date_styles = self._date_styles()

    def _shared_strings(self) -> list[str]:
        try:
            root = ET.fromstring(self.zip.read("xl/sharedStrings.xml"))
        except KeyError:
            return []
        return [_text(si) for si in root.findall("m:si", NS)]

    def _date_styles(self) -> set[int]:
        try:
            root = ET.fromstring(self.zip.read("xl/styles.xml"))
        except KeyError:
            return set()
        custom = {}
        for nf in root.findall("m:numFmts/m:numFmt", NS):
            code = _QUOTED.sub("", nf.get("formatCode", ""))
            custom[int(nf.get("numFmtId"))] = bool(_DATE_CODE.search(code))
        out = set()
        for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or custom.get(fid, False):
                out.add(i)
        return out

    def serial_to_datetime(self, serial: float) -> _dt.datetime:
        if self.date1904:
            base = _dt.datetime(1904, 1, 1)
        elif serial < 60:
            base = _dt.datetime(1899, 12, 31)
        else:
            base = _dt.datetime(1899, 12, 30)
        micros = round(serial * 86_400_000_000)
        return base + _dt.timedelta(microseconds=micros)

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, object]]]:
        """(1-based row number, {column index: value}) for each non-empty row."""
        if sheet not in self.sheets:
            raise KeyError(f"sheet {sheet!r} not found; sheets are {sorted(self.sheets)}")
        with self.zip.open(self.sheets[sheet]) as f:
            row_no = 0
            for _, el in ET.iterparse(f, events=("end",)):
                if el.tag != _M + "row":
                    continue
                row_no = int(el.get("r", row_no + 1))
                cells: dict[int, object] = {}
                for pos, c in enumerate(el.findall(_M + "c")):
                    ref = c.get("r")
                    col = _column_index(ref) if ref else pos
                    value = self._cell_value(c)
                    if value is not None:
                        cells[col] = value
                el.clear()
                yield row_no, cells

    def _cell_value(self, c: ET.Element):
        t = c.get("t", "n")
        if t == "inlineStr":
            is_ = c.find(_M + "is")
            return _text(is_) if is_ is not None else None
        v = c.find(_M + "v")
        if v is None or v.text is None:
            return None
        raw = v.text
        if t == "s":
            return self.shared[int(raw)]
        if t in ("str", "d"):
            return _unescape(raw)
        if t == "b":
            return raw.strip() in ("1", "true")
        if t == "e":
            return None
        num = float(raw)
        if int(c.get("s", "0")) in self.date_styles:
            return self.serial_to_datetime(num)
        return num


def _convert(value, dtype: T.DataType, where: str):
    """A decoded cell as a value of ``dtype``."""
    if value is None:
        return None
    try:
        if isinstance(dtype, T.StringType):
            if isinstance(value, float):
                return str(int(value)) if value.is_integer() else repr(value)
            if isinstance(value, bool):
                return "TRUE" if value else "FALSE"
            if isinstance(value, _dt.datetime):
                return value.isoformat(sep=" ")
            return value
        if isinstance(dtype, T.BooleanType):
            if isinstance(value, str):
                return {"true": True, "false": False, "1": True, "0": False}[value.strip().lower()]
            return bool(value)
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            f = float(value) if not isinstance(value, float) else value
            if not f.is_integer():
                raise ValueError(f"{value!r} is not a whole number")
            return int(f)
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            return float(value)
        if isinstance(dtype, T.DateType):
            if isinstance(value, _dt.datetime):
                return value.date()
            if isinstance(value, str):
                return _dt.date.fromisoformat(value.strip()[:10])
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            if isinstance(value, _dt.datetime):
                return value
            if isinstance(value, str):
                return _dt.datetime.fromisoformat(value.strip())
    except (ValueError, KeyError) as e:
        raise ValueError(f"{where}: cannot read {value!r} as {dtype.simpleString()}: {e}") from None
    raise ValueError(f"{where}: cannot read {value!r} as {dtype.simpleString()}")


def decode_sheet(content: bytes, path: str, sheet: str, schema: T.StructType, header_row: int) -> dict[str, list]:
    """Column lists of the declared schema from one workbook's sheet."""
    wb = Workbook(content)
    columns: dict[str, list] = {f.name: [] for f in schema.fields}
    positions: dict[str, int] | None = None
    filled = header_row + 1
    for row_no, cells in wb.rows(sheet):
        if row_no <= header_row:
            continue
        if positions is None:
            if row_no != header_row + 1:
                raise ValueError(f"{path}: header row {header_row + 1} of sheet {sheet!r} is empty")
            header = {str(v).strip() if not isinstance(v, str) else v: i for i, v in cells.items()}
            missing = [f.name for f in schema.fields if f.name not in header]
            if missing:
                raise ValueError(f"{path}: sheet {sheet!r} lacks columns {missing}")
            positions = {f.name: header[f.name] for f in schema.fields}
            continue
        if not cells:
            continue
        # Blank rows between data rows are rows of nulls; the sheet may leave them out.
        for f in schema.fields:
            columns[f.name].extend([None] * (row_no - filled - 1))
        filled = row_no
        for f in schema.fields:
            columns[f.name].append(_convert(cells.get(positions[f.name]), f.dataType, f"{path} row {row_no} {f.name}"))
    if positions is None:
        raise ValueError(f"{path}: sheet {sheet!r} has no header row {header_row + 1}")
    return columns


def read_workbooks(
    spark: SparkSession,
    paths: str,
    sheet: str,
    schema: T.StructType,
    header_row: int = 0,
    path_column: str | None = None,
) -> DataFrame:
    """One typed table from sheet ``sheet`` of every workbook matching ``paths``."""
    out_schema = schema
    if path_column:
        out_schema = T.StructType(schema.fields + [T.StructField(path_column, T.StringType())])
    arrow_schema = to_arrow_schema(out_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths_ = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths_, contents):
                cols = decode_sheet(content, path, sheet, schema, header_row)
                n = len(next(iter(cols.values()))) if cols else 0
                if path_column:
                    cols[path_column] = [path] * n
                arrays = [pa.array(cols[f.name], type=arrow_schema.field(f.name).type) for f in out_schema.fields]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInArrow(decode, out_schema)
