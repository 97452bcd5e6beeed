"""Salary statistics over the unified salary table (salary_id, job_id,
currency, salary_amount, period).

Exact percentiles (linear interpolation between order statistics) come from
``exact_percentiles``: a mergeable sketch brackets each rank, so no task ever
holds a whole group, however hot.  The ``approx_*`` functions return the
sketch's own answer, within a stated rank error, in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators.ranking import top_k

AMOUNT = "salary_amount"

# Rank error 1 / APPROX_ACCURACY of percentile_approx, far inside 1% of n.
APPROX_ACCURACY = 10000


# Rank resolution of the sketch that brackets exact percentiles: the values
# gathered per group and percentile are about 6 / BRACKET_ACCURACY of its rows.
BRACKET_ACCURACY = 100_000


def _n() -> F.Column:
    return F.count(F.lit(1))


def _value_at(counted: Column, rank: Column) -> Column:
    """The value at a 0-based rank of sorted (x, c) entries, each c times."""
    start = F.struct(rank.cast("long").alias("left"), F.lit(None).cast("double").alias("x"))

    def step(state: Column, v: Column) -> Column:
        found = state["x"].isNull() & (state["left"] < v["c"])
        return F.struct((state["left"] - v["c"]).alias("left"), F.when(found, v["x"]).otherwise(state["x"]).alias("x"))

    return F.aggregate(counted, start, step, lambda state: state["x"])


def exact_percentiles(
    df: DataFrame, col: str, probs: Sequence[float], keys: Sequence[str] = (), accuracy: int = BRACKET_ACCURACY
) -> DataFrame:
    """Exact percentiles of ``col`` (linear interpolation at position
    ``(n - 1) * p``) per group of ``keys``, as ``keys + [n, q]`` with ``q`` an
    array in the order of ``probs``; NULL values are ignored.

    No task holds a whole group: a mergeable ``percentile_approx`` sketch
    brackets each target rank within ``3 n / accuracy`` ranks.  Equal values are
    counted first, so a repeated value is one entry; distributed sums give the
    rows below each bracket, and only the distinct values inside a bracket plus
    its two neighbours are gathered and read at the exact rank."""
    vals = df.where(F.col(col).isNotNull()).select(*keys, F.col(col).cast("double").alias("_x"))
    k = len(probs)
    lo_q = [max(0.0, p - 3.0 / accuracy) for p in probs]
    hi_q = [min(1.0, p + 3.0 / accuracy) for p in probs]
    sketch = [_n().alias("n"), F.percentile_approx("_x", lo_q + hi_q, accuracy).alias("_b")]
    if keys:
        bounds = vals.groupBy(*keys).agg(*sketch)
        joined = vals.groupBy(*keys, "_x").agg(_n().alias("_c")).join(bounds, list(keys))
    else:
        one = vals.agg(*sketch)
        counted = vals.groupBy("_x").agg(_n().alias("_c"))
        joined = counted.select("_x", "_c", one.select("n").scalar().alias("n"), one.select("_b").scalar().alias("_b"))
    x = F.col("_x")
    aggs = [F.first("n").alias("n")]
    for i in range(k):
        lo, hi = F.col("_b")[i], F.col("_b")[k + i]
        aggs.append(F.coalesce(F.sum(F.when(x < lo, F.col("_c"))), F.lit(0)).alias(f"_below{i}"))
        aggs.append(F.array_sort(F.collect_list(F.when((x >= lo) & (x <= hi), F.struct(x.alias("x"), F.col("_c").alias("c"))))).alias(f"_mid{i}"))
        # The sketch ranks at ceil(q * n) while the exact position is (n - 1) * p;
        # they differ by less than one rank, so one neighbour on each side closes the gap.
        aggs.append(F.max(F.when(x < lo, x)).alias(f"_pred{i}"))
        aggs.append(F.min(F.when(x > hi, x)).alias(f"_succ{i}"))
    parts = joined.groupBy(*keys).agg(*aggs) if keys else joined.agg(*aggs)
    qs = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(p))
        r0, r1 = F.floor(pos), F.ceil(pos)
        pred, succ = F.col(f"_pred{i}"), F.col(f"_succ{i}")
        ends = [F.struct(v.alias("x"), F.lit(1).cast("long").alias("c")) for v in (pred, succ)]
        window = F.filter(F.concat(F.array(ends[0]), F.col(f"_mid{i}"), F.array(ends[1])), lambda v: v["x"].isNotNull())
        base = F.col(f"_below{i}") - F.when(pred.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        v0, v1 = _value_at(window, r0 - base), _value_at(window, r1 - base)
        qs.append(F.when(F.col("n") > 0, v0 + (pos - r0) * (v1 - v0)))
    return parts.select(*keys, F.col("n").cast("long").alias("n"), F.array(*qs).alias("q"))


def value_distribution(unified: DataFrame, key: str, k: int | None = None) -> DataFrame:
    """Rows and share of all non-NULL rows per non-NULL value of ``key``; the
    k most frequent when ``k`` is given (ties by value)."""
    kept = unified.where(F.col(key).isNotNull())
    total = kept.select(_n()).scalar()
    counts = kept.groupBy(key).agg(_n().alias("count"))
    counts = counts.withColumn("share", F.col("count") / total)
    return top_k(counts, k, [F.desc("count"), F.asc(key)]).select(
        F.col("rank").cast("int").alias("rank"), key, "count", "share"
    )


def salary_summary(unified: DataFrame) -> DataFrame:
    """Rows, mean, median, extremes and distinct currencies and periods."""
    a = F.col(AMOUNT)
    median = exact_percentiles(unified, AMOUNT, [0.5]).select(F.col("q")[0]).scalar()
    return unified.agg(
        _n().alias("rows"),
        F.avg(a).alias("mean"),
        median.alias("median"),
        F.min(a).alias("min"),
        F.max(a).alias("max"),
        F.count_distinct("currency").alias("currencies"),
        F.count_distinct("period").alias("periods"),
    )


def salary_quartiles(unified: DataFrame) -> DataFrame:
    """Exact 25th, 50th and 75th percentiles with linear interpolation."""
    qs = exact_percentiles(unified, AMOUNT, [0.25, 0.5, 0.75])
    return qs.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))


def approx_salary_quartiles(unified: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """25th, 50th and 75th percentiles, each an input value whose rank is
    within n / accuracy of the exact rank."""
    qs = F.percentile_approx(F.col(AMOUNT), [0.25, 0.5, 0.75], accuracy)
    return unified.agg(qs.alias("q")).select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))


def approx_median_by(unified: DataFrame, key: str, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact rows and an approximate median amount per non-NULL ``key``."""
    return (
        unified.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(_n().alias("rows"), F.percentile_approx(F.col(AMOUNT), 0.5, accuracy).alias("median"))
    )


def salary_range_by(unified: DataFrame, key: str) -> DataFrame:
    """Rows, mean, min and max amount per non-NULL ``key``."""
    a = F.col(AMOUNT)
    return (
        unified.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(_n().alias("rows"), F.avg(a).alias("mean"), F.min(a).alias("min"), F.max(a).alias("max"))
    )


def median_salary_by(unified: DataFrame, key: str, k: int | None = None) -> DataFrame:
    """Rows and exact median per non-NULL ``key``, ranked by median descending
    (ties by key); the first k when ``k`` is given."""
    kept = unified.where(F.col(key).isNotNull() & F.col(AMOUNT).isNotNull())
    meds = exact_percentiles(kept, AMOUNT, [0.5], [key]).select(key, F.col("n").alias("rows"), F.col("q")[0].alias("median"))
    ranked = top_k(meds, k, [F.desc("median"), F.asc(key)])
    return ranked.select(F.col("rank").cast("int").alias("rank"), key, "rows", "median")


def skill_salaries(features: DataFrame, postings: DataFrame) -> DataFrame:
    """Median yearly US-dollar salary and number of salary records per skill.

    ``features`` are salary features, of which rows with one ``salary_id`` are
    copies (the smallest counts); ``postings`` are unified ones, whose reposts and
    repeated skills add nothing.  Every record counts for each skill of its job."""
    paid = features.where("is_usd = 1 and is_yearly = 1").groupBy("salary_id").agg(F.min(F.struct("job_id", "salary")).alias("s")).select("s.*")
    asked = postings.select("job_id", F.explode("skills").alias("skill")).distinct()
    found = exact_percentiles(paid.join(asked, "job_id"), "salary", [0.5], ["skill"])
    return found.select("skill", F.col("n").alias("salaries"), F.col("q")[0].alias("median_salary"))


def top_salaries(unified: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the largest amount, ties by salary_id then job_id."""
    ranked = top_k(unified, k, [F.desc_nulls_last(AMOUNT), F.asc("salary_id"), F.asc("job_id")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "salary_id", "job_id", "currency", AMOUNT, "period")


def top_paying(unified: DataFrame, key: str = "currency", k: int | None = 5) -> DataFrame:
    """Values of ``key`` ranked by mean amount (ties by value)."""
    means = (
        unified.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(AMOUNT).alias("mean_salary"), _n().alias("rows"))
        .where(F.col("mean_salary").isNotNull())
    )
    ranked = top_k(means, k, [F.desc("mean_salary"), F.asc(key)])
    return ranked.select(F.col("rank").cast("int").alias("rank"), key, "mean_salary", "rows")


def _count_map(unified: DataFrame, key: str) -> F.Column:
    counts = unified.where(F.col(key).isNotNull()).groupBy(key).agg(_n().alias("n"))
    return counts.select(
        F.coalesce(
            F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col("n")))),
            F.create_map().cast("map<string,bigint>"),
        )
    ).scalar()


def daily_insights(unified: DataFrame) -> DataFrame:
    """One record: rows, mean, median and row counts by currency and by period.
    The maps hold one entry per distinct code, gathered after grouping."""
    median = exact_percentiles(unified, AMOUNT, [0.5]).select(F.col("q")[0]).scalar()
    head = unified.agg(_n().alias("rows"), F.avg(AMOUNT).alias("mean"), median.alias("median"))
    return head.select(
        "rows",
        "mean",
        "median",
        _count_map(unified, "currency").alias("by_currency"),
        _count_map(unified, "period").alias("by_period"),
    )


def cohort_salary_estimate(requests: DataFrame, unified: DataFrame) -> DataFrame:
    """Per salary request, the mean amount of recorded salaries with the same
    currency and period, scaled by ``1 + 0.1 * years_experience``.

    Salaries are first reduced to one row per (currency, period) cell, so the
    join sees one row per cell whatever the input size; the cell table is small
    and AQE broadcasts it when its measured size allows."""
    cells = unified.where(F.col("currency").isNotNull() & F.col("period").isNotNull()).groupBy("currency", "period").agg(
        _n().alias("cohort_size"), F.avg(AMOUNT).alias("cohort_mean")
    )
    joined = requests.join(cells, ["currency", "period"], "left")
    years = F.col("years_experience")
    return joined.select(
        "request_id",
        F.coalesce("cohort_size", F.lit(0)).cast("long").alias("cohort_size"),
        (F.col("cohort_mean") * (F.lit(1.0) + F.lit(0.1) * years)).alias("estimate"),
    )


def salary_interval(
    requests: DataFrame, unified: DataFrame, lo: float = 0.1, hi: float = 0.9
) -> DataFrame:
    """Per salary request, the ``lo`` and ``hi`` percentiles (linear
    interpolation) of positive amounts in its (currency, period) cell; an
    empty cell falls back to all positive amounts."""
    ref = unified.where(F.col(AMOUNT) > 0)
    keyed = ref.where(F.col("currency").isNotNull() & F.col("period").isNotNull())
    cells = exact_percentiles(keyed, AMOUNT, [lo, hi], ["currency", "period"]).withColumnRenamed("n", "cell_rows")
    overall = exact_percentiles(ref, AMOUNT, [lo, hi]).select("q").scalar()
    joined = requests.join(cells, ["currency", "period"], "left")
    found = F.col("cell_rows").isNotNull()
    q = F.when(found, F.col("q")).otherwise(overall)
    return joined.select(
        "request_id",
        q[0].alias("p10"),
        q[1].alias("p90"),
        F.coalesce("cell_rows", F.lit(0)).cast("long").alias("cell_rows"),
        (~found).alias("fallback"),
    )


def experience_salary(requests: DataFrame, base: float = 50000.0) -> DataFrame:
    """``p = base * (1 + 0.1 * years)`` with 0.8p and 1.2p bounds, each
    truncated toward zero; currency and period echoed."""
    p = F.lit(base) * (F.lit(1.0) + F.lit(0.1) * F.col("years_experience"))
    return requests.select(
        "request_id",
        p.cast("long").alias("predicted"),
        (F.lit(0.8) * p).cast("long").alias("lower_bound"),
        (F.lit(1.2) * p).cast("long").alias("upper_bound"),
        "currency",
        "period",
    )


# Salary bonus per listed skill (lower-cased, untrimmed): 8,000 for these.
PREMIUM_8000 = ("arkit", "kubernetes", "pytorch", "tensorflow")
# 5,000 for these.
PREMIUM_5000 = ("java", "javascript", "python", "swift")
# 3,000 for these.
PREMIUM_3000 = ("aws", "docker", "ios frameworks", "react")


def skill_bonus(skills: F.Column, premiums: Sequence[tuple[Sequence[str], int]] | None = None) -> F.Column:
    """Sum of the bonuses of the listed skills; repeats count again, NULL is 0."""
    premiums = premiums or ((PREMIUM_8000, 8000), (PREMIUM_5000, 5000), (PREMIUM_3000, 3000))

    def value(s: F.Column) -> F.Column:
        out = None
        for names, amount in premiums:
            cond = F.lower(s).isin(list(names))
            out = F.when(cond, F.lit(amount)) if out is None else out.when(cond, F.lit(amount))
        return out.otherwise(F.lit(0)).cast("long")

    return F.coalesce(F.aggregate(skills, F.lit(0).cast("long"), lambda acc, s: acc + value(s)), F.lit(0).cast("long"))


def skill_premium_salary(requests: DataFrame, base: float = 50000.0) -> DataFrame:
    """The experience estimate plus a fixed bonus per valued skill."""
    bonus = skill_bonus(F.col("skills"))
    p = F.lit(base) * (F.lit(1.0) + F.lit(0.1) * F.col("years_experience")) + bonus.cast("double")
    return requests.select(
        "request_id",
        bonus.alias("skill_bonus"),
        p.cast("long").alias("predicted"),
        (F.lit(0.8) * p).cast("long").alias("lower_bound"),
        (F.lit(1.2) * p).cast("long").alias("upper_bound"),
        "currency",
        "period",
    )


# Cities that add the high-cost bonus (lower-cased, untrimmed).
HIGH_COST_CITIES = ("san francisco", "new york", "seattle")


def seniority_salary(requests: DataFrame) -> DataFrame:
    """50,000 plus 30,000 for 'senior' in the title, 20,000 for more than five
    years and 15,000 in a high-cost city."""
    senior = F.coalesce(F.lower(F.col("job_title")).contains("senior"), F.lit(False))
    seasoned = F.coalesce(F.col("years_experience") > F.lit(5), F.lit(False))
    city = F.coalesce(F.lower(F.col("location")).isin(list(HIGH_COST_CITIES)), F.lit(False))
    p = (
        F.lit(50000)
        + F.when(senior, F.lit(30000)).otherwise(F.lit(0))
        + F.when(seasoned, F.lit(20000)).otherwise(F.lit(0))
        + F.when(city, F.lit(15000)).otherwise(F.lit(0))
    )
    return requests.select("request_id", p.cast("long").alias("predicted"))
