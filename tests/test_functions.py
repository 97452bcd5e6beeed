"""Edge cases of the column functions and operators on small rows built here,
odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from talentlake.functions import derive_salary, remote_flag, split_list, title_case, tokenize_skills
from talentlake.functions.text import SKILL_STOP_WORDS
from talentlake.operators import curate, market, salary


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_split_list(spark):
    assert one(spark, split_list, "Python; CI/CD,,R, Machine Learning") == ["python", "ci", "cd", "r", "machine learning"]
    assert one(spark, split_list, None) is None


def test_tokenize_skills(spark):
    assert one(spark, tokenize_skills, "Python; CI/CD,,R, Machine Learning") == ["python", "ci", "cd", "machine", "learning"]
    assert one(spark, tokenize_skills, "C++ C# (Node.js) SQL.") == ["c++", "c#", "node.js", "sql."]
    assert one(spark, lambda c: tokenize_skills(c, SKILL_STOP_WORDS), "and (and) go") == ["and", "go"]
    assert one(spark, tokenize_skills, None) == []


def test_derive_salary(spark):
    df = spark.createDataFrame([("n/a", "120,000", "90000"), (" 85000 ", None, None), ("$95,000", "NaN", "1e3")], "a string, b string, c string")
    got = [r[0] for r in df.select(derive_salary("a", "b", "c")).collect()]
    assert got == [120000.0, 85000.0, 1000.0]


def test_remote_flag(spark):
    df = spark.createDataFrame([("YES",), ("not remote",), ("1.0",), (None,), ("Remote",), (" true",)], "v string")
    assert [r[0] for r in df.select(remote_flag("v")).collect()] == [True, True, False, False, True, False]


def test_title_case(spark):
    assert one(spark, title_case, "ui/ux front-end 3d dev") == "Ui/Ux Front-End 3D Dev"
    assert one(spark, title_case, "ÉCOLE data") == "École Data"


def test_sanitize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Pay (USD)` int, `a;b` int, `a,b` int")
    assert curate.sanitize_columns(df).columns == ["Pay__USD", "a_b", "a_b_1"]


def test_real_titles(spark):
    # made-up titles covering the substring rules
    titles = ["Data Engineer", "Retail Associate", "Product Designer", "QA", "Nurse", None, "  ml  ", "  mlops "]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    assert [r[0] for r in curate.filter_real_titles(df).collect()] == ["Data Engineer", "Retail Associate", "  mlops "]


@pytest.mark.parametrize("recent,expect_all", [(100, True), (101, False)])
def test_recent_or_all(spark, recent, expect_all):
    rows = [("2024-09-20 10:00:00",)] * recent + [("2023-01-01 00:00:00",), ("N/A",), (None,)]
    df = spark.createDataFrame(rows, "listed_time string")
    out = curate.recent_or_all(df, dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc), 30, 100).count()
    assert out == (recent + 3 if expect_all else recent)


def test_clean_salaries_bounds(spark):
    df = spark.createDataFrame([(1000.0,), (1001.0,), (1000000.0,), (float("nan"),), (None,)], "salary_amount double")
    assert [r[0] for r in curate.clean_salaries(df).collect()] == [1001.0]


def test_event_lines(spark):
    # made-up archive lines: an empty object, junk and a JSON array
    df = spark.createDataFrame([("{}",), ("{bad",), ("[1]",), ("  ",), ('{"type": 5, "repo": {"name": "a/b"}, "payload": {"language": ""}}',)], "line string")
    rows = [tuple(r) for r in curate.normalize_event_lines(df).collect()]
    assert sorted(rows, key=str) == sorted([(None, None, None, None), (None, None, "a/b", None)], key=str)


def test_salary_rules_per_row_and_per_table(spark):
    df = spark.createDataFrame([("s", "j", None, "100", "50", "YEARLY", "USD")],
                               "salary_id string, job_id string, med_salary string, max_salary string, min_salary string, pay_period string, currency string")
    assert curate.unify_salaries(df).first()["salary_amount"] == 100.0
    assert curate.unify_salaries_by_schema(df).count() == 0


def test_cooccurrence_counts_repeats(spark):
    df = spark.createDataFrame([("a,a,b",), ("b;c",), (None,)], "skills string")
    got = sorted(tuple(r) for r in market.skill_cooccurrence(df).collect())
    assert got == [("a", "b", 2), ("b", "c", 1)]


def test_health_index_bases(spark):
    a = spark.createDataFrame([(2020, 100.0), (2020, 100.0), (2021, 250.0), (None, 5.0)], "year int, value double")
    assert sorted((r["year"], r["health_index"]) for r in market.employment_health_index(a).collect()) == [(2020, 100.0), (2021, 125.0)]
    b = spark.createDataFrame([(2020, 0.0), (2021, 3.0)], "year int, value double")
    assert sorted((r["year"], r["health_index"]) for r in market.employment_health_index(b).collect()) == [(2020, 0.0), (2021, 300.0)]


def test_exact_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "salary_amount double")
    assert tuple(salary.salary_quartiles(df).first()) == (1.75, 2.5, 3.25)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (5.0,)], "x double")
    rows = market.histogram(df, "x", 4).orderBy("bin").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in rows] == [(1, 1.0, 2.0, 1), (2, 2.0, 3.0, 1), (3, 3.0, 4.0, 0), (4, 4.0, 5.0, 1)]
    flat = market.histogram(spark.createDataFrame([(7.0,), (7.0,)], "x double"), "x", 4).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in flat] == [(1, 7.0, 7.0, 2)]
    assert market.histogram(spark.createDataFrame([(None,)], "x double"), "x", 4).count() == 0


def test_posted_date_falls_back_only_for_the_whole_table(spark):
    cols = "title string, listed_time string, original_listed_time string"
    df = spark.createDataFrame([("Data Engineer", "2024-01-02 03:04:05", "2024-02-01 00:00:00"),
                                ("Data Engineer", "1715954531000.0", "2024-02-01 00:00:00")], cols)
    got = [r["posted_date"] for r in curate.unify_postings(df).collect()]
    assert got == [dt.date(2024, 1, 2), None]
    df2 = spark.createDataFrame([("Data Engineer", "N/A", "2024-02-01T00:00:00Z")], cols)
    assert curate.unify_postings(df2).first()["posted_date"] == dt.date(2024, 2, 1)


def test_trending_titles_groups_in_title_case(spark):
    # made-up titles that differ only in case and padding
    df = spark.createDataFrame([("data engineer",), (" DATA ENGINEER ",), ("ui/ux developer",), ("Nurse",), (None,)], "title string")
    got = [(r["rank"], r["title"], r["count"]) for r in market.trending_titles(df, 15).orderBy("rank").collect()]
    assert got == [(1, "Data Engineer", 2), (2, "Ui/Ux Developer", 1)]


def test_results_survive_repartitioning(spark, small_dir):
    p = spark.read.parquet(f"{small_dir}/job_postings.parquet")
    a = market.monthly_skill_demand(p)
    b = market.monthly_skill_demand(p.repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    by_skill = a.groupBy("skill").agg(F.sum("mentions").alias("n"))
    assert by_skill.exceptAll(market.skills_demand(p).withColumnRenamed("count", "n")).count() == 0


@pytest.mark.parametrize("accuracy", [10, 1000, 100000])
def test_exact_percentiles_match_full_sort(spark, accuracy):
    import random

    random.seed(accuracy)
    # made-up amounts: heavy repeats, tiny groups and one hot group
    rows = [("hot", float(random.choice([random.randint(0, 40), random.random() * 900]))) for _ in range(20000)]
    rows += [("one", 5.0), ("two", 69.4), ("two", 6367.7), ("four", 1.0), ("four", 2.0), ("four", 2.0), ("four", 9.0), ("nul", None)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["k"]: (r["n"], [round(v, 9) for v in r["q"]]) for r in salary.exact_percentiles(df, "x", probs, ["k"], accuracy).collect()}
    want = {}
    for k in {r[0] for r in rows if r[1] is not None}:
        v = sorted(x for kk, x in rows if kk == k and x is not None)
        qs = []
        for p in probs:
            pos = (len(v) - 1) * p
            lo, hi = int(pos // 1), -int(-pos // 1)
            qs.append(round(v[lo] + (pos - lo) * (v[hi] - v[lo]), 9))
        want[k] = (len(v), qs)
    assert got == want
    whole = salary.exact_percentiles(df.where("k = 'two'"), "x", [0.1, 0.9], accuracy=accuracy).first()
    assert [round(v, 9) for v in whole["q"]] == want["two"][1][1:2] + want["two"][1][5:6]


def test_rank_all_is_a_global_row_number(spark):
    from pyspark.sql import Window

    from talentlake.operators.ranking import rank_all

    df = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id").alias("k"))
    order = [F.desc("v"), F.asc("k")]
    got = rank_all(df, order, parts=6).select("k", "rank")
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("k", "rank")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_percentiles_gather_distinct_values_only(spark):
    # half of the made-up amounts are equal
    df = spark.range(20000).select(F.when(F.col("id") % 2 == 0, 100000.0).otherwise(F.col("id").cast("double")).alias("x"))
    assert salary.exact_percentiles(df, "x", [0.25, 0.5, 0.9], accuracy=100).first()["q"] == [10000.5, 59999.5, 100000.0]


@pytest.mark.parametrize(
    ("text", "kind"),
    [
        ('{"a":1}', "OBJECT"), ('{"a":1,"a":2}', "OBJECT"), (' {"a":[1,null]} ', "OBJECT"), ("[1]", "ARRAY"), ("null", "VOID"), ('"x"', "STRING"),
        ('{"a":1} junk', None), ('{"a":1}{"b":2}', None), ('{"a":1}] x', None), ("1,2", None), ("", None), ("  ", None), ("{", None), (None, None),
    ],
)
def test_one_json_value(spark, text, kind):
    from talentlake.functions import jsontext
    from talentlake.session import configure

    row = configure(spark).createDataFrame([(text,)], "t string").select(F.schema_of_variant(jsontext.parse(F.col("t"))).alias("k")).first()
    assert (row["k"] or "").partition("<")[0] == (kind or "")


def test_skill_pairs_count_repeats(spark):
    rows = [("a,a,b",), ("b,c",), (None,), ("a",), (",".join(f"s{i:03}" for i in range(400)),)]
    found = market.skill_cooccurrence(spark.createDataFrame(rows, "skills string"))
    got = {(r["skill_a"], r["skill_b"]): r["cooccurs"] for r in found.collect()}
    assert got[("a", "b")] == 2 and got[("b", "c")] == 1 and len(got) == 2 + 400 * 399 // 2


def test_unseen_category_has_no_indicator(spark):
    from pyspark.ml import Pipeline

    from talentlake.operators.models import one_hot_stages

    fit = Pipeline(stages=one_hot_stages()).fit(spark.createDataFrame([("EUR", "MONTHLY"), ("USD", "YEARLY")], "currency string, period string"))
    row = fit.transform(spark.createDataFrame([("GBP", "YEARLY")], "currency string, period string")).first()
    assert row["features"].toArray().tolist() == [0.0, 0.0, 0.0, 1.0]


def test_replacing_a_day_with_no_rows(spark, tmp_path):
    from talentlake.sources.sinks import replace_partition

    path, days = str(tmp_path / "t"), ("2024-01-01", "2024-01-02")
    rows = spark.createDataFrame([(1, None)], "v int, date date")
    for day in days:
        replace_partition(rows, path, "date", day)
    replace_partition(rows.limit(0), path, "date", days[0])
    assert [str(r["date"]) for r in spark.read.schema(rows.schema).parquet(path).collect()] == [days[1]]
