"""Forecast jobs against their DuckDB statements, the closed-form fit against
a minimum-norm least-squares solve, and the worked examples."""

import datetime as dt

import numpy as np
import pytest

from talentlake.operators import forecast
from talentlake.plans import forecasts as f
from tests.oracle import assert_same, duck

CASES = [
    ("fill_month_gaps", f.fill_month_gaps, f.FILL_MONTH_GAPS_SQL),
    ("forecast_candidates", f.forecast_candidates, f.FORECAST_CANDIDATES_SQL),
    ("forecast_skill_demand", f.forecast_skill_demand, f.FORECAST_SKILL_DEMAND_SQL),
    ("forecast_lookup", f.forecast_lookup, f.FORECAST_LOOKUP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def _monthly(spark, series):
    rows = []
    for skill, (start_year, start_month, ys) in series.items():
        for i, y in enumerate(ys):
            m = start_month - 1 + i
            rows.append((f"{start_year + m // 12:04d}-{m % 12 + 1:02d}", skill, int(y)))
    return spark.createDataFrame(rows, "year_month string, skill string, mentions long")


def test_gap_filling_example(spark):
    monthly = spark.createDataFrame([("2024-01", "go", 5), ("2024-03", "go", 7), (None, "go", 4)],
                                    "year_month string, skill string, mentions long")
    got = sorted((r["month"], r["mentions"]) for r in forecast.fill_month_gaps(monthly).collect())
    assert got == [(dt.date(2024, 1, 1), 5), (dt.date(2024, 2, 1), 0), (dt.date(2024, 3, 1), 7)]


def test_linear_example(spark):
    monthly = _monthly(spark, {"x": (2022, 1, [2 * t for t in range(24)])})
    got = sorted((r["month"], r["forecast"]) for r in forecast.forecast_skill_demand(monthly).collect())
    assert [round(v, 9) for _, v in got] == [float(v) for v in range(48, 72, 2)]
    assert got[0][0] == dt.date(2024, 1, 1)


def _pinv_forecast(start_month, ys, horizon=12):
    n = len(ys)
    cal = [(start_month - 1 + t) % 12 + 1 for t in range(n)]
    months = sorted(set(cal))[1:]
    x = np.array([[t] + [1.0 if cal[t] == m else 0.0 for m in months] for t in range(n)], dtype=float)
    coef = np.linalg.pinv(x) @ np.array(ys, dtype=float)
    out = []
    for h in range(1, horizon + 1):
        t = n - 1 + h
        c = (start_month - 1 + t) % 12 + 1
        out.append(coef[0] * t + (coef[1 + months.index(c)] if c in months else 0.0))
    return out


def test_closed_form_matches_pseudo_inverse(spark):
    rng = np.random.default_rng(7)
    series = {}
    for i in range(40):
        n = int(rng.integers(1, 40))
        series[f"s{i:02d}"] = (2020, int(rng.integers(1, 13)), list(rng.integers(0, 50, n)))
    monthly = _monthly(spark, series)
    got = {}
    for r in forecast.forecast_skill_demand(monthly).collect():
        got.setdefault(r["skill"], []).append((r["month"], r["forecast"]))
    for skill, (_, start, ys) in series.items():
        want = _pinv_forecast(start, [float(y) for y in ys])
        have = [v for _, v in sorted(got[skill])]
        assert np.allclose(have, want, atol=1e-6), skill
