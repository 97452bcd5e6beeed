"""Career and salary-request jobs against their DuckDB statements, and the
hand-derived examples of the rules."""

import random

import pytest

from talentlake.operators import recommend, salary
from talentlake.plans import careers as c
from tests.oracle import assert_same, duck

CASES = [
    ("role_family", c.role_family, c.ROLE_FAMILY_SQL),
    ("recommend_by_demand", c.recommend_by_demand, c.RECOMMEND_BY_DEMAND_SQL),
    ("candidate_skills", c.candidate_skills, c.CANDIDATE_SKILLS_SQL),
    ("career_recommendations", c.career_recommendations, c.CAREER_RECOMMENDATIONS_SQL),
    ("learning_path", c.learning_path, c.LEARNING_PATH_SQL),
    ("experience_salary", c.experience_salary, c.EXPERIENCE_SALARY_SQL),
    ("skill_premium_salary", c.skill_premium_salary, c.SKILL_PREMIUM_SALARY_SQL),
    ("seniority_salary", c.seniority_salary, c.SENIORITY_SALARY_SQL),
    ("cohort_salary_estimate", c.cohort_salary_estimate, c.COHORT_SALARY_ESTIMATE_SQL),
    ("salary_interval", c.salary_interval, c.SALARY_INTERVAL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def _salary_requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id long, job_title string, years_experience double, skills array<string>, currency string, period string, location string"
    )


def test_rule_estimates(spark):
    # made-up salary requests
    reqs = _salary_requests(
        spark,
        [(1, "Senior Data Scientist", 5.0, ["Python", "Kubernetes", "AWS"], "USD", "YEARLY", "San Francisco"),
         (2, "Senior Data Scientist", 7.0, None, None, None, "San Francisco"),
         (3, None, None, ["python", "python"], None, None, "Seattle ")],
    )
    exp = {r["request_id"]: r for r in salary.experience_salary(reqs).collect()}
    assert (exp[1]["predicted"], exp[1]["lower_bound"], exp[1]["upper_bound"]) == (75000, 60000, 90000)
    assert exp[3]["predicted"] is None
    prem = {r["request_id"]: r for r in salary.skill_premium_salary(reqs).collect()}
    assert (prem[1]["skill_bonus"], prem[1]["predicted"], prem[1]["lower_bound"], prem[1]["upper_bound"]) == (16000, 91000, 72800, 109200)
    assert prem[3]["skill_bonus"] == 10000
    sen = {r["request_id"]: r["predicted"] for r in salary.seniority_salary(reqs).collect()}
    assert sen == {1: 95000, 2: 115000, 3: 50000}


def test_cohort_example(spark):
    reqs = _salary_requests(spark, [(1, "x", 5.0, None, "USD", "YEARLY", None), (2, "x", 5.0, None, None, "YEARLY", None)])
    sal = spark.createDataFrame([("a", "j", "USD", 100.0, "YEARLY"), ("b", "j", "USD", 200.0, "YEARLY")],
                                "salary_id string, job_id string, currency string, salary_amount double, period string")
    got = {r["request_id"]: (r["cohort_size"], r["estimate"]) for r in salary.cohort_salary_estimate(reqs, sal).collect()}
    assert got == {1: (2, 225.0), 2: (0, None)}


def _career(spark, rows):
    return spark.createDataFrame(rows, "request_id long, kind string, target_role string, current_skills array<string>")


def test_scores_by_hand(spark):
    # made-up catalog, priorities, demand and career request
    fam = spark.createDataFrame(
        [("data_science", "programming", "python"), ("data_science", "data", "pandas"), ("data_science", "tools", "jupyter"),
         ("data_science", "data", "sql"), ("data_science", "advanced", "pytorch"), ("data_science", "other", "r"),
         ("web_dev", "frontend", "css")],
        "family string, category string, skill string",
    )
    pri = spark.createDataFrame(
        [("data scientist", 1, "must_learn", "pandas"), ("data scientist", 1, "should_learn", "pytorch")],
        "role string, role_order int, tier string, skill string",
    )
    demand = spark.createDataFrame([("python", 500), ("docker", 300), ("css", 100)], "skill string, count long")
    reqs = _career(spark, [(1, "career", "Data Scientist", ["Python", " SQL "])])
    recs = recommend.career_recommendations(reqs, fam, pri, demand, 20).orderBy("rank").collect()
    assert [(r["skill"], r["score"]) for r in recs] == [
        ("pandas", 2800.0), ("pytorch", 1595.0), ("jupyter", 600.0), ("r", 400.0), ("css", 11.0), ("docker", 3.0)
    ]
    assert {r["candidates"] for r in recs} == {6}
    path = recommend.learning_path(reqs, recommend.career_recommendations(reqs, fam, pri, demand, 20), fam, pri, 15, 5)
    phases = {(r["phase"], r["position"]): r["skill"] for r in path.collect()}
    assert phases == {
        ("immediate_focus", 1): "pandas", ("next_phase", 1): "pytorch", ("next_phase", 2): "jupyter",
        ("next_phase", 3): "r", ("future_goals", 1): "css", ("future_goals", 2): "docker",
    }


def test_grid_pairs_is_the_full_product(spark):
    left = spark.range(37).toDF("a")
    right = spark.range(11).toDF("b")
    pairs = recommend.grid_pairs(left, right, 37, 11, cell_pairs=20)
    assert pairs.count() == 37 * 11
    assert pairs.distinct().count() == 37 * 11


def test_role_family_rules(spark):
    df = _career(spark, [(1, "career", "Backend Engineer", None), (2, "career", "Senior Data Analyst", None),
                         (3, "career", None, None), (4, "career", "", None), (5, "career", "Mobile SRE", None)])
    got = {r["request_id"]: r["family"] for r in df.select("request_id", recommend.role_family(df["target_role"]).alias("family")).collect()}
    assert got == {1: "web_dev", 2: "data_science", 3: "general", 4: "general", 5: "ios"}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_no_held_skill_is_recommended(spark, request, which):
    d = request.getfixturevalue(which)
    lists = {r["request_id"]: [s for s in (r["current_skills"] or []) if s is not None]
             for r in spark.read.parquet(f"{d}/api_requests.parquet").where("kind = 'career'").collect()}
    held = {k: {s.strip().lower() for s in v} for k, v in lists.items()}
    raw = {k: {s.lower() for s in v} for k, v in lists.items()}
    for r in c.career_recommendations(spark, d).collect():
        assert r["skill"] not in held[r["request_id"]]
    for r in c.recommend_by_demand(spark, d).collect():
        assert r["skill"] not in raw[r["request_id"]]


def _plain_recommendations(requests, vocab, k):
    """Scores of all demanded skills, by the rules for skills outside the catalogs."""
    out = set()
    for rid, _, _, held in requests:
        held = [h.strip().lower() for h in held]
        scores = []
        for skill, count in vocab:
            if skill not in held:
                level = 10 if skill in recommend.BEGINNER_SKILLS else -5 if skill in recommend.ADVANCED_SKILLS else 0
                scores.append((-(count / 100 + level + 50 * sum(h in skill or skill in h for h in held)), skill))
        out |= {(rid, i + 1, skill, round(-score, 6), len(scores)) for i, (score, skill) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("depth", [1, 3, 200])
def test_recommendations_do_not_depend_on_the_first_depth(spark, depth):
    # made-up skills of few letters, so that many contain each other
    rng = random.Random(11)
    words = sorted({"".join(rng.choices("abc+", k=rng.randrange(1, 6))) for _ in range(250)} | {"git", "pytorch"})
    vocab = [(w, rng.choice([1, 5, 50, 4000, 9000, 20_000])) for w in words]
    requests = [(i, "career", "x", rng.choices(words + [" A ", "", "zz"], k=rng.randrange(0, 5))) for i in range(25)]
    requests.append((99, "career", "x", [w for w, n in vocab if n > 5]))  # holds the head of every list
    fam = spark.createDataFrame([("web_dev", "frontend", "css")], "family string, category string, skill string")
    pri = spark.createDataFrame([("y", 1, "must_learn", "a")], "role string, role_order int, tier string, skill string")
    got = recommend.career_recommendations(_career(spark, requests), fam, pri, spark.createDataFrame(vocab, "skill string, count long"), 4, depth).collect()
    assert {(*r[:3], round(r[3], 6), r[4]) for r in got} == _plain_recommendations(requests, vocab, 4)


def test_demand_ranks_skip_held_skills(spark):
    # made-up demand; one request holds far more skills than the others
    vocab = [(f"s{i:03}", 1000 - i // 3) for i in range(300)]
    requests = [(1, "career", "x", [s for s, _ in vocab[:290]] * 2), (2, "career", "x", None), (3, "career", "x", ["S001", "s004", " s000", "other"])]
    got = recommend.recommend_by_demand(_career(spark, requests), spark.createDataFrame(vocab, "skill string, count long"), 20).collect()
    want = set()
    for rid, _, _, held in requests:
        left = [(s, c) for s, c in vocab if s not in {h.lower() for h in held or []}]
        want |= {(rid, i + 1, s, c, 300) for i, (s, c) in enumerate(left[:20])}
    assert {tuple(r) for r in got} == want
