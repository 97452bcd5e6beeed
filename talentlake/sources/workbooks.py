"""Employment workbooks (XLSX) to labor-series rows.

Workbooks are parsed on the executors, one after the other, while their sheet is
unpacked: a task holds the packed file, the table of shared texts and a few
thousand rows.  Only the first sheet is read.  Its first row names the columns,
and series_id, year, period and value are taken in any letter case; absent ones
are NULL.  A workbook that cannot be read, or has none of the four columns, gives
one row that says why in ``problem``.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SERIES_COLUMNS = "series_id string, year int, period string, value double, source_file string"
PARSED_SCHEMA = f"{SERIES_COLUMNS}, problem string"
WANTED = ("series_id", "year", "period", "value")
BATCH_ROWS = 5000

_SHEET = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PACKAGE = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_ARROW = pa.schema([("series_id", pa.string()), ("year", pa.int32()), ("period", pa.string()), ("value", pa.float64()), ("source_file", pa.string()), ("problem", pa.string())])


class UnusableWorkbook(Exception):
    """The file is no workbook of employment series."""


def _elements(file, tag: str) -> Iterator[ElementTree.Element]:
    """Each ``tag`` element once it is complete, then dropped from its parent."""
    parents: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(file, events=("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag == tag:
            yield element
            parents[-1].clear()


def _text(element: ElementTree.Element) -> str:
    """The text of a string item, its formatted runs joined."""
    return "".join(t.text or "" for path in (f"{_SHEET}t", f"{_SHEET}r/{_SHEET}t") for t in element.findall(path))


def _first_sheet(book: zipfile.ZipFile) -> str:
    """The part that holds the sheet which the workbook lists first."""
    first = ElementTree.fromstring(book.read("xl/workbook.xml")).find(f"{_SHEET}sheets/{_SHEET}sheet")
    links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")).findall(f"{_PACKAGE}Relationship")
    target = next(link.get("Target") for link in links if link.get("Id") == first.get(f"{_LINK}id"))
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _column(reference: str) -> int:
    """Number of a cell's column from a reference such as AB12."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number - 1


def _cells(row: ElementTree.Element, shared: list[str]) -> dict[int, str]:
    """The texts of a row's filled cells by column."""
    cells: dict[int, str] = {}
    place = -1
    for cell in row.iter(f"{_SHEET}c"):
        place = _column(cell.get("r")) if cell.get("r") else place + 1
        kind, value = cell.get("t"), cell.find(f"{_SHEET}v")
        if kind == "inlineStr":
            inline = cell.find(f"{_SHEET}is")
            text = _text(inline) if inline is not None else ""
        else:
            text = (value.text or "") if value is not None else ""
            if kind == "s" and text:
                text = shared[int(text)]
            elif kind == "b" and text:
                text = "TRUE" if text == "1" else "FALSE"
        if text:
            cells[place] = text
    return cells


def _number(text: str | None) -> float | None:
    text = (text or "").strip()
    return float(text) if _DECIMAL.fullmatch(text) else None


def _year(text: str | None) -> int | None:
    year = _number(text)
    return int(year) if year is not None and year.is_integer() and abs(year) < 2**31 else None


def series_rows(content: bytes) -> Iterator[tuple]:
    """(series_id, year, period, value) of each later row with a filled cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as file:
                shared = [_text(item) for item in _elements(file, f"{_SHEET}si")]
        with book.open(_first_sheet(book)) as file:
            at: list[int | None] = []
            for count, row in enumerate(_elements(file, f"{_SHEET}row"), 1):
                cells = _cells(row, shared)
                if count == 1:
                    names = {text.strip().lower(): i for i, text in cells.items()} if row.get("r", "1") == "1" else {}
                    at = [names.get(name) for name in WANTED]
                    if not any(i is not None for i in at):
                        raise UnusableWorkbook("none of the columns " + ", ".join(WANTED))
                elif cells:
                    series, year, period, value = (cells.get(i) for i in at)
                    yield series, _year(year), period, _number(value)
            if not at:
                raise UnusableWorkbook("the first sheet is empty")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

    for files in batches:
        for path, content in zip(files.column("path"), files.column("content")):
            name = (path.as_py() or "").rsplit("/", 1)[-1]
            # Rows of a file that breaks off half-way must not appear: look first.
            try:
                for _ in series_rows(content.as_py() or b""):
                    pass
            except Exception as problem:  # whatever a damaged package makes the readers raise
                yield batch([(None, None, None, None, name, f"{type(problem).__name__}: {problem}")])
                continue
            rows = []
            for row in series_rows(content.as_py()):
                rows.append((*row, name, None))
                if len(rows) == BATCH_ROWS:
                    yield batch(rows)
                    rows = []
            if rows:
                yield batch(rows)


def parse_workbooks(files: DataFrame) -> DataFrame:
    """The series rows of all ``files`` (path, content), and a row with a
    ``problem`` for each that cannot be used.  Files are dealt over the tasks, so
    a large one holds up no others."""
    return files.select("path", "content").repartition("path").mapInArrow(_parse, PARSED_SCHEMA)


def read_labor_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Series rows of every workbook under ``folder``; unusable ones give none."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(folder)
    return parse_workbooks(files).where("problem is null").drop("problem")
