"""Ingestion, the batch job and the market report against DuckDB; CSV round
trips and failure isolation on small tables built here."""

import pytest

from talentlake.plans import ingest as i
from talentlake.plans import reports as r
from talentlake.sources.sinks import write_csv
from talentlake.sources.tables import read_csv
from tests.oracle import assert_same, duck

CASES = [
    ("ingest_job_tables", i.ingest_job_tables, i.INGEST_JOB_TABLES_SQL),
    ("ingest_csv_tree", i.ingest_csv_tree, i.INGEST_CSV_TREE_SQL),
    ("ingest_surveys", i.ingest_surveys, i.INGEST_SURVEYS_SQL),
    ("market_report", r.market_report, r.MARKET_REPORT_SQL),
    ("build_lake", i.build_lake, i.BUILD_LAKE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def test_bronze_tables_keep_every_value(spark, odd_dir):
    i.ingest_job_tables(spark, odd_dir)
    root = spark.conf.get("talentlake.lake.root")
    for name in ("job_postings", "job_salaries"):
        src = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        out = spark.read.parquet(f"{root}/bronze/{name}")
        assert src.exceptAll(out).count() == 0 and out.exceptAll(src).count() == 0


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # made-up text with quotes, separators, line breaks, outer spaces and empties
    rows = [("1", 'say "hi", then\nleave', " padded "), ("2", "", None), ("3", ";,/", "a\r\nb")]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    write_csv(df, str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), "id string, a string, b string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_failed_dataset_does_not_stop_others(spark):
    def bad():
        raise ValueError("unreadable")

    ok = spark.createDataFrame([("a", None), (None, None), ("", "")], "x string, y string")
    out = {row["dataset"]: (row["rows"], row["status"]) for row in
           i.ingest_datasets(spark, {"bad": bad, "good": lambda: ok}, i.AS_OF).collect()}
    assert out == {"bad": (0, "failed"), "good": (1, "ok")}
