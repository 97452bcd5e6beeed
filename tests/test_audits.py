"""Lake audits against their DuckDB statements, and the gates."""

import pytest

from talentlake.operators import audit
from talentlake.plans import audits as a
from tests.oracle import assert_same, duck

CASES = [
    ("validate_archive_files", a.validate_archive_files, a.VALIDATE_ARCHIVE_FILES_SQL),
    ("file_inventory", a.file_inventory, a.FILE_INVENTORY_SQL),
    ("archive_monthly_stats", a.archive_monthly_stats, a.ARCHIVE_MONTHLY_STATS_SQL),
    ("missing_archive_hours", a.missing_archive_hours, a.MISSING_ARCHIVE_HOURS_SQL),
    ("missing_recent_archive_hours", a.missing_recent_archive_hours, a.MISSING_RECENT_ARCHIVE_HOURS_SQL),
    ("archive_coverage", a.archive_coverage, a.ARCHIVE_COVERAGE_SQL),
    ("source_availability", a.source_availability, a.SOURCE_AVAILABILITY_SQL),
    ("layer_presence", a.layer_presence, a.LAYER_PRESENCE_SQL),
    ("catalog_file_years", a.catalog_file_years, a.CATALOG_FILE_YEARS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def test_layer_gate_fails_on_empty_gold(spark, small_dir):
    with pytest.raises(audit.GateError):
        audit.require_all_layers(a.layer_presence(spark, small_dir))


def test_source_gate_fails_only_without_files(spark):
    files = spark.createDataFrame([("/lake/raw/bls/a.xlsx", 0)], "path string, length long")
    with pytest.raises(audit.GateError):
        audit.require_any_source(audit.source_availability(files, ["bls", "jobs"]))
    files = spark.createDataFrame([("/lake/raw/bls/a.xlsx", 5)], "path string, length long")
    audit.require_any_source(audit.source_availability(files, ["bls", "jobs"]))


def test_validation_reads_first_lines_only(spark):
    # made-up listing and archive lines, some deliberately broken
    files = spark.createDataFrame(
        [("/lake/raw/github/2024-10-01-1.json.gz", 10), ("/lake/raw/github/2024-10-01-2.json.gz", 10),
         ("/lake/raw/github/2024-10-01-3.json.gz", 0), ("/lake/raw/github/2024-10-01-4.json.gz", 10)],
        "path string, length long",
    )
    rows = [("/lake/raw/github/2024-10-01-1.json.gz", i, "{}") for i in range(1, 5)]
    rows += [("/lake/raw/github/2024-10-01-1.json.gz", 5, "{bad")]
    rows += [("/lake/raw/github/2024-10-01-2.json.gz", i, "null" if i % 2 else "[1]") for i in range(1, 6)]
    rows += [("/lake/raw/github/2024-10-01-2.json.gz", 6, "{bad")]
    lines = spark.createDataFrame(rows, "file string, line_no long, line string")
    got = {r["file"][-9:]: r["valid"] for r in audit.validate_archive_files(files, lines, ["2024-10-01"]).collect()}
    assert got == {"1.json.gz": False, "2.json.gz": True, "3.json.gz": False, "4.json.gz": False}
