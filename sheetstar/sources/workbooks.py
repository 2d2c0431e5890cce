"""Read XLSX workbooks that arrive as whole files in a binary column.

Each workbook is unpacked by one task and becomes one row per sheet row, with
its cells by column header. What the cells mean is left to the DataFrame side.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from functools import reduce
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame

#: What unpacking a broken, cut off, encrypted or foreign file can end in.
UNREADABLE = (BadZipFile, zlib.error, EOFError, ElementTree.ParseError, LookupError, ValueError, RuntimeError)
#: Built-in number formats that show a date or a time.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_CELL = pa.struct({"data": pa.date32(), "numero": pa.float64(), "texto": pa.string()})
_ROWS = pa.schema({"arquivo": pa.string(), "linha": pa.int32(), "celulas": pa.map_(pa.string(), _CELL)})
_BATCH_ROWS = 5000
_NOT_SHOWN = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.|General')


class _Workbook:
    """The parts of a workbook that its first sheet's cells refer to."""

    def __init__(self, content: bytes):
        self.parts = ZipFile(io.BytesIO(content))
        book = self._part("xl/workbook.xml")
        links = {link.get("Id"): link for link in self._part("xl/_rels/workbook.xml.rels")}
        by_kind = {link.get("Type").rpartition("/")[2]: link for link in links.values()}
        sheet = book.find("{*}sheets/{*}sheet")
        if sheet is None:
            raise ValueError("a workbook without sheets")
        self.sheet = self._part(self._path(links[next(value for name, value in sheet.items() if name.endswith("}id"))]))
        self.texts = []
        if "sharedStrings" in by_kind:
            self.texts = [_text(item) for item in self._part(self._path(by_kind["sharedStrings"]))]
        self.date_styles = set()
        if "styles" in by_kind:
            styles = self._part(self._path(by_kind["styles"]))
            codes = {f.get("numFmtId"): f.get("formatCode", "") for f in styles.iterfind("{*}numFmts/{*}numFmt")}
            dates = {number for number, code in codes.items() if re.search("[dmyhs]", _NOT_SHOWN.sub("", code), re.I)}
            dates |= {str(number) for number in DATE_FORMATS} - set(codes)
            self.date_styles = {str(k) for k, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")) if style.get("numFmtId") in dates}
        settings = book.find("{*}workbookPr")
        self.from_1904 = settings is not None and settings.get("date1904") in ("1", "true")

    def _part(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.parts.read(path))

    @staticmethod
    def _path(link: ElementTree.Element) -> str:
        return posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/")

    def _date(self, number: float) -> dt.date | None:
        # The 1900 system counts a 29 February 1900 that never was.
        start = dt.date(1904, 1, 1) if self.from_1904 else dt.date(1899, 12, 30 if number >= 60 else 31)
        try:
            return start + dt.timedelta(days=int(number))
        except OverflowError:
            return None

    def _value(self, cell: ElementTree.Element) -> dict | None:
        """The cell's date, number or text; null if it is empty."""
        kind, value = cell.get("t", "n"), cell.findtext("{*}v") or ""
        if kind == "inlineStr":
            value = _text(cell.find("{*}is"))
        elif kind == "s" and value:
            value = self.texts[int(value)]
        if not value:
            return None
        if kind == "d":
            return {"data": dt.date.fromisoformat(value[:10])}
        if kind != "n":
            return {"texto": value}
        number = float(value)
        return {"numero": number, "data": self._date(number) if cell.get("s") in self.date_styles else None}

    def rows(self) -> dict[int, dict[int, dict]]:
        """The filled cells by row and column number, both from 1."""
        found, number = {}, 0
        for row in self.sheet.iterfind("{*}sheetData/{*}row"):
            number, column = int(row.get("r", number + 1)), 0
            for cell in row.iterfind("{*}c"):
                column = _column(cell.get("r")) if cell.get("r") else column + 1
                if value := self._value(cell):
                    found.setdefault(number, {})[column] = value
        return found


def _text(item: ElementTree.Element | None) -> str:
    """A text without its formatting and reading aids."""
    return "" if item is None else "".join(t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in item.iterfind(path))


def _column(place: str) -> int:
    """Number of the column in a place such as ``AB12``."""
    return reduce(lambda n, letter: 26 * n + ord(letter) - 64, place.rstrip("0123456789"), 0)


def _sheet_rows(name: str, content: bytes) -> Iterator[dict]:
    try:
        rows = _Workbook(content).rows()
    except UNREADABLE:
        yield {"arquivo": name, "linha": None, "celulas": None}
        return
    headers = {column: cell["texto"].strip() for column, cell in rows.get(1, {}).items() if cell.get("texto")}
    for number in range(2, max(rows, default=0) + 1):
        cells = {headers[column]: cell for column, cell in rows.get(number, {}).items() if column in headers}
        yield {"arquivo": name, "linha": number, "celulas": list(cells.items())}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            rows = []
            for row in _sheet_rows(name, content.as_py()):
                rows.append(row)
                if len(rows) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ROWS)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_ROWS)


def workbook_rows(files: DataFrame) -> DataFrame:
    """The rows of the first sheet of every workbook in ``files`` (``arquivo``, ``conteudo``).

    Returns ``arquivo``, ``linha`` (the sheet's own row number) and ``celulas``, a
    map from column header to the cell's ``data``, ``numero`` or ``texto``. Row 1
    holds the headers; all rows from 2 to the last filled one are there, also
    empty ones. A file that is no readable workbook gives one row without
    ``linha``, and one without content gives none.
    """
    landed = files.filter("conteudo IS NOT NULL").select("arquivo", "conteudo")
    cell = "struct<data: date, numero: double, texto: string>"
    return landed.mapInArrow(_read, f"arquivo string, linha int, celulas map<string, {cell}>")
