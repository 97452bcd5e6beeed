"""Monthly skill-demand series and their forecast.

The model of one skill's series is ``y = b*t + a[c]``: t counts months from
the skill's first month, c is the calendar month, and the smallest calendar
month present is the baseline with ``a = 0``; there is no intercept.  Each
point carries at most one month indicator, so the least-squares fit has a
closed form in grouped sums and no solver runs:

* per (skill, c): for the baseline month ``sum(t*y)`` and ``sum(t^2)``, for
  the others the centred ``sum((t - mean t)(y - mean y))`` and
  ``sum((t - mean t)^2)``;
* per skill, ``b`` is the ratio of the summed numerators and denominators; if
  the denominator is 0 the fit is not unique and the minimum-norm solution is
  ``b = sum(t*y) / (1 + sum(t^2))``;
* ``a[c] = mean y - b * mean t`` for the other months.

A skill's series is bounded by the months of history, not by the number of
postings, so each candidate skill's points are gathered into one array and
the fit runs as array expressions; the work is spread over skills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.operators.ranking import top_k


def _month(year_month: F.Column) -> F.Column:
    return F.to_date(F.concat(year_month, F.lit("-01")))


def dated_demand(monthly: DataFrame) -> DataFrame:
    """Monthly demand rows with a month and a skill."""
    return monthly.where(F.col("year_month").isNotNull() & F.col("skill").isNotNull())


def fill_month_gaps(monthly: DataFrame) -> DataFrame:
    """Per skill, every month from its first to its last, both included, with
    the month's mentions or 0."""
    dated = dated_demand(monthly).select("skill", _month(F.col("year_month")).alias("month"), "mentions")
    dated = dated.groupBy("skill", "month").agg(F.sum("mentions").alias("mentions"))
    spans = dated.groupBy("skill").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = spans.select("skill", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return calendar.join(dated, ["skill", "month"], "left").select(
        "skill", "month", F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions")
    )


def forecast_candidates(monthly: DataFrame, k: int = 200) -> DataFrame:
    """The dated monthly rows of the k skills with the most dated mentions
    (ties by skill).  The k chosen skills are a bounded list, broadcast to the
    semi-join."""
    dated = dated_demand(monthly)
    totals = dated.groupBy("skill").agg(F.sum("mentions").alias("total"))
    chosen = top_k(totals, k, [F.desc("total"), F.asc("skill")]).select("skill")
    return dated.join(F.broadcast(chosen), "skill", "left_semi").select("year_month", "skill", "mentions")


def forecast_series(series: DataFrame, horizon: int = 12) -> DataFrame:
    """Fit and forecast every skill of ``series`` (skill, month, mentions;
    months may have gaps, which count 0).

    A skill's points are gathered into one array by a single ``groupBy``; the
    array is bounded by the months of history, not by the postings.  Gap
    filling, the per-month means, the two-pass sums, the slope, the month
    effects and the forecast points are then array expressions evaluated in
    one projection, inside the JVM."""
    per = series.groupBy("skill").agg(F.collect_list(F.struct("month", "mentions")).alias("pts"))
    seen = F.map_from_entries("pts")
    lo = F.array_min(F.transform("pts", lambda p: p["month"]))
    hi = F.array_max(F.transform("pts", lambda p: p["month"]))
    dense = F.transform(
        F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")),
        lambda d, i: F.struct(
            i.cast("double").alias("t"),
            F.month(d).alias("c"),
            F.coalesce(F.element_at(seen, d), F.lit(0)).cast("double").alias("y"),
        ),
    )
    s1 = per.select("skill", dense.alias("d"), hi.alias("hi"))

    def in_month(c):
        return F.filter("d", lambda p: p["c"] == c)

    def total(arr, f):
        return F.aggregate(arr, F.lit(0.0), lambda acc, p: acc + f(p))

    stats = F.transform(
        F.sequence(F.lit(1), F.lit(12)),
        lambda c: F.struct(
            F.size(in_month(c)).alias("n"),
            F.try_divide(total(in_month(c), lambda p: p["t"]), F.size(in_month(c))).alias("mt"),
            F.try_divide(total(in_month(c), lambda p: p["y"]), F.size(in_month(c))).alias("my"),
        ),
    )
    s2 = s1.select("skill", "d", "hi", stats.alias("m"), F.array_min(F.transform("d", lambda p: p["c"])).alias("bc"))

    def centred(p, f_base, f_other):
        m = F.element_at(F.col("m"), p["c"])
        return F.when(p["c"] == F.col("bc"), f_base(p)).otherwise(f_other(p, m))

    num = total("d", lambda p: centred(p, lambda q: q["t"] * q["y"], lambda q, m: (q["t"] - m["mt"]) * (q["y"] - m["my"])))
    den = total("d", lambda p: centred(p, lambda q: q["t"] * q["t"], lambda q, m: (q["t"] - m["mt"]) * (q["t"] - m["mt"])))
    sty_all = total("d", lambda p: p["t"] * p["y"])
    stt_all = total("d", lambda p: p["t"] * p["t"])
    b = F.when(den > 0, num / den).otherwise(sty_all / (F.lit(1.0) + stt_all))
    s3 = s2.select("skill", "hi", "m", "bc", b.alias("b"), (F.size("d") - 1).alias("last_t"))

    def effect(c):
        m = F.element_at(F.col("m"), c)
        return F.when((c == F.col("bc")) | (m["n"] == 0), F.lit(0.0)).otherwise(m["my"] - F.col("b") * m["mt"])

    points = F.transform(
        F.sequence(F.lit(1), F.lit(horizon)),
        lambda h: F.struct(
            F.add_months(F.col("hi"), h).alias("month"),
            (F.col("b") * (F.col("last_t") + h).cast("double") + effect(F.month(F.add_months(F.col("hi"), h)))).alias("forecast"),
        ),
    )
    return s3.select("skill", F.inline(points))


def forecast_skill_demand(monthly: DataFrame, horizon: int = 12, k: int = 200) -> DataFrame:
    """Forecast of the ``horizon`` months after each candidate skill's last
    month: ``b*t + a[c]``, with a = 0 for calendar months absent from history."""
    cands = forecast_candidates(monthly, k)
    series = cands.select("skill", _month(F.col("year_month")).alias("month"), "mentions")
    return forecast_series(series, horizon).select("skill", "month", "forecast")


def forecast_lookup(requests: DataFrame, forecasts: DataFrame, default_horizon: int = 12, suggestions: int = 10) -> DataFrame:
    """Per forecast request, the first ``horizon_months`` points of its skill's
    forecast (case-insensitive match), or else the skills with the most
    forecast rows as suggestions.  The forecast table is bounded by its
    candidate count times the horizon."""
    reqs = requests.where(F.col("kind") == F.lit("forecast")).select(
        "request_id", F.lower(F.col("skill")).alias("key"), F.coalesce("horizon_months", F.lit(default_horizon)).alias("h")
    )
    fc = forecasts.select(F.lower(F.col("skill")).alias("key"), "skill", "month", "forecast")
    matched = reqs.join(fc, "key")
    w = Window.partitionBy("request_id").orderBy("month", "skill")
    points = (
        matched.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= F.col("h"))
        .select("request_id", F.lit("point").alias("kind"), F.col("position").cast("int").alias("position"), "skill", "month", "forecast")
    )
    counts = forecasts.groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, suggestions, [F.desc("n"), F.asc("skill")])
    top_list = top.select(F.array_sort(F.collect_list(F.struct("rank", "skill")))).scalar()
    unmatched = reqs.join(fc.select("key").distinct(), "key", "left_anti").select("request_id", top_list.alias("top"))
    sugg = unmatched.select("request_id", F.explode("top").alias("s")).select(
        "request_id",
        F.lit("suggestion").alias("kind"),
        F.col("s.rank").cast("int").alias("position"),
        F.col("s.skill").alias("skill"),
        F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("double").alias("forecast"),
    )
    return points.unionByName(sugg)
