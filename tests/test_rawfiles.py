"""The raw-file jobs over the input tables, against Python's CSV reader."""

import csv
import io
from collections import Counter

import pytest

from talentlake.plans import rawfiles
from talentlake.session import table_path


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_raw_csv_files_arrive_whole(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for path, content in spark.read.parquet(f"{folder}/raw_csv_files.parquet").collect():
        rows = [r for r in csv.reader(io.StringIO(content, newline=""), quoting=csv.QUOTE_NOTNULL) if r]
        name = "job_postings" if "/postings/" in path else "job_salaries"
        want.update((name, tuple(r + [None] * (len(rows[0]) - len(r)))) for r in rows[1:])
    assert Counter((r["table_name"], tuple(r["values"])) for r in rawfiles.read_raw_job_csv(spark, folder).collect()) == want
    assert "compensation_type" in spark.read.parquet(table_path(spark, "bronze", "job_salaries")).columns


def test_workbooks_land_in_bronze_and_skipped_ones_are_listed(spark, odd_dir):
    rows = rawfiles.read_labor_workbooks(spark, odd_dir)
    skipped = spark.read.parquet(table_path(spark, "bronze", "skipped_workbooks"))
    files = spark.read.parquet(f"{odd_dir}/lake_workbooks.parquet").count()
    assert rows.count() > 0 and rows.columns == ["series_id", "year", "period", "value", "source_file"]
    assert 0 < skipped.count() and skipped.count() + rows.select("source_file").distinct().count() == files
