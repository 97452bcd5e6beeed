"""File readers on small files written by the tests: the gzip JSON archive,
yearly survey CSVs and a folder of CSV datasets."""

import gzip
import json

from talentlake.operators import curate
from talentlake.plans import ingest
from talentlake.sources.archive import read_event_archive
from talentlake.sources.files import read_surveys


def test_json_archive_with_declared_schema(spark, tmp_path):
    # made-up archive records, one of them with an extra field and a nested payload
    day = tmp_path / "2024" / "10"
    day.mkdir(parents=True)
    recs = [
        {"id": "1", "type": "PushEvent", "actor": {"id": 7, "login": "a"}, "repo": {"id": 3, "name": "o/r"},
         "created_at": "2024-10-01T01:02:03Z", "payload": {"language": "Go", "size": 2}, "public": True},
        {"id": "2", "type": "WatchEvent", "actor": {"id": 8, "login": None}, "repo": {"id": 4, "name": "o/s"},
         "created_at": "", "payload": {}},
    ]
    with gzip.open(day / "2024-10-01-1.json.gz", "wt") as fh:
        for r in recs:
            fh.write(json.dumps(r) + "\n")
    raw = read_event_archive(spark, str(tmp_path), fmt="json")
    flat = curate.flatten_events(raw).orderBy("event_id").collect()
    assert [r["source_file"] for r in flat] == ["2024-10-01-1.json.gz"] * 2
    assert json.loads(flat[0]["payload"]) == {"language": "Go", "size": 2}
    assert flat[0]["created_at"].isoformat() == "2024-10-01T01:02:03" and flat[1]["created_at"] is None
    assert flat[1]["user_login"] is None


def test_yearly_surveys_with_their_own_headers(spark, tmp_path):
    # made-up survey answers; the two years have different columns
    (tmp_path / "survey_2019.csv").write_text("ResponseId,Country,LanguageWorkedWith\n1,Norway,Go;SQL\n2,NA,NA\n")
    (tmp_path / "survey_2024.csv").write_text('ResponseId,Country,LanguageHaveWorkedWith,Pay (USD)\n1,"Korea, South",Rust,"1,000"\n')
    (tmp_path / "notes.csv").write_text("x\n1\n")
    stacked = ingest.bronze_surveys(read_surveys(spark, str(tmp_path)))
    rows = {(r["survey_year"], r["ResponseId"]): r.asDict() for r in stacked.collect()}
    assert set(rows) == {(2019, "1"), (2019, "2"), (2024, "1")}
    assert rows[(2019, "2")]["Country"] == "NA" and rows[(2019, "1")]["LanguageHaveWorkedWith"] is None
    assert rows[(2024, "1")]["Pay__USD"] == "1,000" and rows[(2024, "1")]["Country"] == "Korea, South"
    assert "source_file" not in stacked.columns


def test_csv_folder_one_table_per_file(spark, tmp_path):
    # made-up CSV datasets, one of them with a row holding no data
    (tmp_path / "jobs").mkdir()
    (tmp_path / "jobs" / "postings.csv").write_text('job_id,title\n1,"Data, Engineer"\n,\n2,"multi\nline"\n')
    (tmp_path / "salaries.csv").write_text("salary_id,max_salary\n9,100\n")
    out = {r["dataset"]: (r["rows"], r["status"]) for r in ingest.ingest_csv_folder(spark, str(tmp_path)).collect()}
    assert out == {"jobs__postings": (2, "ok"), "salaries": (1, "ok")}


def _xlsx(path, rows, shared=True):
    """Write a minimal one-sheet workbook; made-up cells for the test."""
    import zipfile

    strings = []

    def cell(ref, v):
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r) if v is not None) + "</row>"
        for i, r in enumerate(rows)
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")


def test_labor_workbooks(spark, tmp_path):
    from talentlake.sources.workbooks import read_labor_workbooks

    _xlsx(tmp_path / "national_2023_dl.xlsx", [["SERIES_ID", "Year", "period", "VALUE"], ["S1", 2023, "M01", 10.5], ["S1", 2023, "M13", None], ["S2", None, "M02", 3]])
    _xlsx(tmp_path / "oesm24nat.xlsx", [["series_id", "period"], ["S3", "M01"]], shared=False)
    _xlsx(tmp_path / "other.xlsx", [["a", "b"], [1, 2]])
    (tmp_path / "broken.xlsx").write_bytes(b"not a zip")
    rows = sorted(tuple(r) for r in read_labor_workbooks(spark, str(tmp_path)).collect())
    assert rows == [
        ("S1", 2023, "M01", 10.5, "national_2023_dl.xlsx"),
        ("S1", 2023, "M13", None, "national_2023_dl.xlsx"),
        ("S2", None, "M02", 3.0, "national_2023_dl.xlsx"),
        ("S3", None, "M01", None, "oesm24nat.xlsx"),
    ]


def test_parts_with_different_columns(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "id long, x string").write.parquet(str(tmp_path / "t" / "p1"))
    spark.createDataFrame([(2, 2.5)], "id long, y double").write.parquet(str(tmp_path / "t" / "p2"))
    from talentlake.sources.tables import read_parts

    rows = sorted(tuple(r) for r in read_parts(spark, str(tmp_path / "t" / "*")).select("id", "x", "y").collect())
    assert rows == [(1, "a", None), (2, None, 2.5)]
