"""The workbook reader on packages built here; all cells are made up."""

import io
import zipfile

import pytest

from talentlake.sources import workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(rows, shared="", first="data"):
    """A package whose notes sheet comes first in it, and ``first`` in the book."""
    sheets = {"notes": '<row r="1"><c r="A1" t="inlineStr"><is><t>notes only</t></is></c></row>', "data": rows}
    order = sorted(sheets, key=lambda name: name != first)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, body in sheets.items():
            z.writestr(f"xl/worksheets/{name}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
        listed = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="{n}"/>' for i, n in enumerate(order))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="{n}" Type="worksheet" Target="worksheets/{n}.xml"/>' for n in sheets)
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}">{links}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
    return out.getvalue()


def text(reference, value):
    return f'<c r="{reference}" t="inlineStr"><is><t>{value}</t></is></c>'


HEADER = f'<row r="1">{text("B1", "VALUE")}{text("C1", "Year")}{text("AA1", "series_ID")}{text("D1", "footnote")}</row>'


def test_values_by_kind_of_cell():
    shared = "<si><t> S1 </t></si><si><r><t>S</t></r><r><t>2</t></r><rPh><t>x</t></rPh></si><si><t></t></si>"
    rows = HEADER + (
        '<row r="2"><c r="AA2" t="s"><v>0</v></c><c r="C2"><v>2021</v></c><c r="B2"><v>1.5E2</v></c></row>'
        f'<row r="3"><c r="AA3" t="s"><v>1</v></c>{text("C3", " 2022.0 ")}{text("B3", " -7.25 ")}</row>'
        f'<row r="4"/><row r="5"><c r="B5"/><c r="AA5" t="s"><v>2</v></c></row><row r="6">{text("D6", "only a note")}</row>'
        f'<row r="7">{text("C7", "2021.5")}{text("B7", "1,234.5")}</row><row r="8">{text("C8", "N/A")}{text("B8", "-")}</row>'
    )
    assert list(workbooks.series_rows(workbook(rows, shared))) == [
        (" S1 ", 2021, None, 150.0), ("S2", 2022, None, -7.25), (None, None, None, None), (None, None, None, None), (None, None, None, None),
    ]


def test_unusable_workbooks_are_reported_and_do_not_stop_others(spark):
    good = workbook(HEADER + '<row r="2"><c r="C2"><v>2020</v></c></row>')
    files = [("/a/good.xlsx", good), ("/a/cut.xlsx", good[: len(good) // 2]), ("/a/empty.xlsx", b""), ("/a/null.xlsx", None), ("/a/other.xlsx", workbook(HEADER, first="notes"))]
    rows = workbooks.parse_workbooks(spark.createDataFrame(files, "path string, content binary")).collect()
    assert [tuple(r)[:5] for r in rows if r.problem is None] == [(None, 2020, None, None, "good.xlsx")]
    assert sorted(r.source_file for r in rows if r.problem) == ["cut.xlsx", "empty.xlsx", "null.xlsx", "other.xlsx"]


@pytest.mark.parametrize("rows", [1, 12_001])
def test_long_sheets_arrive_in_batches(spark, rows):
    body = HEADER + "".join(f'<row r="{i + 2}"><c r="B{i + 2}"><v>{i}</v></c></row>' for i in range(rows))
    found = workbooks.parse_workbooks(spark.createDataFrame([("x.xlsx", workbook(body))], "path string, content binary"))
    assert sorted(r.value for r in found.collect()) == list(range(rows))
