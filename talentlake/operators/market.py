"""Gold market tables and dashboard figures: skill demand, locations,
companies, surveys, activity events, employment, postings and rankings.

Counting follows one shape throughout: project the key, ``explode`` list
tokens where needed, then ``groupBy(...).count()``.  Spark's partial
aggregation collapses a hot key inside every map task, so a company or
repository holding a third of the rows costs one row per task in the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import (
    hour_label,
    parse_listing_time,
    split_list,
    strip_ws,
    title_case,
    tokenize_skills,
    year_month,
)
from talentlake.functions.text import SKILL_STOP_WORDS
from talentlake.operators.curate import (
    DEFAULT_AS_OF,
    ROLE_COLUMNS,
    _first_existing,
    filter_real_titles,
    languages_of_payloads,
    recent_or_all,
)
from talentlake.operators.ranking import top_k

# Role words counted in posting titles.
TITLE_WORDS = ("analyst", "developer", "engineer", "junior", "manager", "senior", "specialist")


def _skills_column(postings: DataFrame) -> str:
    col = _first_existing(postings, ROLE_COLUMNS["skills"])
    if col is None:
        raise ValueError("postings have no skills column")
    return col


def _month_of_listing(postings: DataFrame):
    col = _first_existing(postings, ROLE_COLUMNS["posted_date"])
    if col is None:
        return F.lit(None).cast("string")
    return year_month(parse_listing_time(F.col(col)))


# -- skill demand --------------------------------------------------------------------------------


def skills_demand(postings: DataFrame) -> DataFrame:
    """Mentions (not distinct postings) per skill token of the skills list."""
    tokens = postings.select(F.explode(split_list(F.col(_skills_column(postings)))).alias("skill"))
    return tokens.groupBy("skill").agg(F.count(F.lit(1)).alias("count"))


def monthly_skill_demand(postings: DataFrame) -> DataFrame:
    """Mentions per posting month and skill token; the NULL month is a group."""
    tokens = postings.select(
        _month_of_listing(postings).alias("year_month"),
        F.explode(split_list(F.col(_skills_column(postings)))).alias("skill"),
    )
    return tokens.groupBy("year_month", "skill").agg(F.count(F.lit(1)).alias("mentions"))


def skill_cooccurrence(postings: DataFrame) -> DataFrame:
    """Pairs of different skills requested together, counted per occurrence pair.

    Each posting's tokens are reduced inside the row to (skill, occurrences);
    pairs with ``skill_a < skill_b`` then contribute the product of the two
    occurrence counts.  The counted list is built once per posting and its pairs
    are streamed, so neither a self-join nor an array of pairs is needed.
    """
    toks = split_list(F.col(_skills_column(postings)))
    counted = F.transform(
        F.array_sort(F.array_distinct("t")),
        lambda s: F.struct(s.alias("s"), F.size(F.filter("t", lambda x: x == s)).alias("n")),
    )
    lists = postings.select(F.explode(F.array(toks)).alias("t")).select(F.explode(F.array(counted)).alias("all"))
    firsts = lists.select("all", F.posexplode("all").alias("at", "a"))
    later = F.slice("all", F.col("at") + 2, F.size("all"))
    pairs = firsts.select("a", F.explode(later).alias("b"))
    count = (F.col("a.n") * F.col("b.n")).cast("long")
    return pairs.groupBy(F.col("a.s").alias("skill_a"), F.col("b.s").alias("skill_b")).agg(F.sum(count).alias("cooccurs"))


def trending_skills(postings: DataFrame, k: int = 15, stop_words: Sequence[str] = SKILL_STOP_WORDS) -> DataFrame:
    """Most frequent skill words of free-text ``skills_desc``, stop words removed."""
    words = postings.select(F.explode(tokenize_skills(F.col("skills_desc"), stop_words)).alias("skill"))
    counts = words.groupBy("skill").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.desc("count"), F.asc("skill")]).select("rank", "skill", "count")


def top_skills(postings: DataFrame, k: int = 25) -> DataFrame:
    """The k most demanded skills (ties by skill)."""
    return top_k(skills_demand(postings), k, [F.desc("count"), F.asc("skill")]).select("rank", "skill", "count")


def top_skills_recent(
    postings: DataFrame, k: int = 25, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30, min_rows: int = 100
) -> DataFrame:
    """The k most demanded skills among recent postings, or all when the window is thin."""
    return top_skills(recent_or_all(postings, as_of, days, min_rows), k)


def skill_demand_totals(demand: DataFrame) -> DataFrame:
    """Number of skills, total mentions and mean mentions per skill."""
    return demand.agg(
        F.count(F.lit(1)).alias("skills"),
        F.sum("count").cast("long").alias("mentions"),
        F.try_divide(F.sum("count").cast("double"), F.count(F.lit(1))).alias("mean_mentions"),
    )


def skill_category_demand(demand: DataFrame, family_skills: DataFrame) -> DataFrame:
    """Skills and total mentions per catalog category; demand skills without a
    category are left out and each skill counts once per category."""
    cats = family_skills.select("skill", "category").distinct()
    joined = demand.join(cats, "skill")
    return joined.groupBy("category").agg(
        F.count_distinct("skill").alias("skills"), F.sum("count").cast("long").alias("mentions")
    )


def skill_category_shares(demand: DataFrame, family_skills: DataFrame) -> DataFrame:
    """Demanded skills per catalog category, and their percentage of all
    categories' skills."""
    counts = skill_category_demand(demand, family_skills).select("category", "skills")
    total = counts.select(F.sum("skills")).scalar()
    return counts.select("category", "skills", (F.lit(100.0) * F.col("skills") / total).alias("share_pct"))


# -- locations, companies, titles ----------------------------------------------------------------


def location_hotspots(postings: DataFrame) -> DataFrame:
    """Postings per ``lower(trim(location))``; empty and NULL are groups."""
    return postings.groupBy(F.lower(F.trim(F.col("location"))).alias("location")).agg(F.count(F.lit(1)).alias("count"))


def company_hiring_velocity(postings: DataFrame) -> DataFrame:
    """Postings per raw company name and posting month (a count, not a rate)."""
    company = _first_existing(postings, ROLE_COLUMNS["company"])
    return postings.groupBy(F.col(company).alias("company"), _month_of_listing(postings).alias("year_month")).agg(
        F.count(F.lit(1)).alias("postings")
    )


def company_size_distribution(postings: DataFrame) -> DataFrame:
    """Postings per company and company size value, both as given."""
    company = _first_existing(postings, ROLE_COLUMNS["company"])
    size = _first_existing(postings, ROLE_COLUMNS["company_size"])
    return postings.groupBy(F.col(company).alias("company"), F.col(size).alias("size")).agg(
        F.count(F.lit(1)).alias("count")
    )


def top_titles(postings: DataFrame, k: int = 20) -> DataFrame:
    """Most posted titles, compared stripped and lower-cased."""
    key = F.lower(strip_ws(F.col("title")))
    counts = postings.where(key.isNotNull()).groupBy(key.alias("title")).agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.desc("count"), F.asc("title")]).select("rank", "title", "count")


def top_curated_titles(postings: DataFrame, k: int = 15) -> DataFrame:
    """Most posted titles of unified postings, grouped in title case."""
    titles = postings.where(F.col("job_title").isNotNull()).groupBy("job_title").agg(F.count(F.lit(1)).alias("n"))
    counts = titles.groupBy(title_case("job_title").alias("title")).agg(F.sum("n").alias("count"))
    return top_k(counts, k, [F.desc("count"), F.asc("title")]).select("rank", "title", "count")


def real_title_counts(postings: DataFrame) -> DataFrame:
    """Postings per real technology title, grouped in title case."""
    key = title_case(F.lower(strip_ws(F.col("title"))))
    return filter_real_titles(postings).groupBy(key.alias("title")).agg(F.count(F.lit(1)).alias("count"))


def trending_titles(postings: DataFrame, k: int = 15) -> DataFrame:
    """Most posted real technology titles, grouped in title case."""
    return top_k(real_title_counts(postings), k, [F.desc("count"), F.asc("title")]).select("rank", "title", "count")


def location_counts(postings: DataFrame, lower: bool = False, drop_empty: bool = False) -> DataFrame:
    """Postings per stripped location; case kept unless ``lower``."""
    key = strip_ws(F.col("location"))
    if lower:
        key = F.lower(key)
    kept = postings.where(key.isNotNull())
    if drop_empty:
        kept = kept.where(key != F.lit(""))
    return kept.groupBy(key.alias("location")).agg(F.count(F.lit(1)).alias("count"))


def top_locations(postings: DataFrame, k: int = 15, lower: bool = False, drop_empty: bool = False) -> DataFrame:
    """Most frequent stripped locations; case kept unless ``lower``."""
    return top_k(location_counts(postings, lower, drop_empty), k, [F.desc("count"), F.asc("location")]).select("rank", "location", "count")


def company_counts(postings: DataFrame, strip: bool = True) -> DataFrame:
    """Postings per company, names stripped and non-empty, or raw."""
    key = strip_ws(F.col("company_name")) if strip else F.col("company_name")
    kept = postings.where(key.isNotNull() & (key != F.lit(""))) if strip else postings.where(key.isNotNull())
    return kept.groupBy(key.alias("company")).agg(F.count(F.lit(1)).alias("count"))


def top_companies(postings: DataFrame, k: int = 10, strip: bool = True) -> DataFrame:
    """Companies with the most postings: stripped and non-empty, or raw."""
    return top_k(company_counts(postings, strip), k, [F.desc("count"), F.asc("company")]).select("rank", "company", "count")


def title_word_counts(postings: DataFrame, words: Sequence[str] = TITLE_WORDS) -> DataFrame:
    """Occurrences of each listed word among white-space-split, lower-cased
    titles; punctuation stays part of a word.  Every listed word gets a row."""
    wanted = F.array(*[F.lit(w) for w in words])
    split = F.split(F.lower(F.col("title")), r"(?U)[\s\x1c-\x1f]+", -1)
    found = postings.select(F.explode(F.filter(split, lambda x: F.array_contains(wanted, x))).alias("word"))
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    listed = counts.sparkSession.range(1).select(F.explode(wanted).alias("word"))
    return listed.join(counts, "word", "left").select("word", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


# -- posting figures -----------------------------------------------------------------------------


def posting_kpis(unified: DataFrame) -> DataFrame:
    """Postings, distinct locations, remote share in percent and mean salary."""
    n = F.count(F.lit(1))
    return unified.agg(
        n.alias("postings"),
        F.count_distinct("location").alias("locations"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("remote_flag")), n).alias("remote_pct"),
        F.avg("salary_amount").alias("mean_salary"),
    )


def market_alerts(postings: DataFrame) -> DataFrame:
    """Raw-posting alerts: total, strict remote percentage, mean max salary."""
    from talentlake.functions import plain_number, strict_remote_flag

    n = F.count(F.lit(1))
    return postings.agg(
        n.alias("total"),
        F.try_divide(F.lit(100.0) * F.count_if(strict_remote_flag(F.col("remote_allowed"))), n).alias("remote_pct"),
        F.avg(plain_number(F.col("max_salary"))).alias("mean_max_salary"),
    )


def daily_posting_volume(postings: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30, min_rows: int = 100) -> DataFrame:
    """Postings per UTC day over the recent window (or all when it is thin)."""
    rows = recent_or_all(postings, as_of, days, min_rows)
    day = F.to_date(parse_listing_time(F.col("listed_time")))
    return rows.where(day.isNotNull()).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("postings"))


def monthly_posting_trend(unified: DataFrame) -> DataFrame:
    """Curated postings per month of posting date; undated rows are dropped."""
    return (
        unified.where(F.col("posted_date").isNotNull())
        .groupBy(year_month(F.col("posted_date")).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )


# -- surveys -------------------------------------------------------------------------------------


def survey_language_counts(survey: DataFrame) -> DataFrame:
    """Language tokens per survey year."""
    toks = survey.select("year", F.explode(split_list(F.col("languages"))).alias("language"))
    return toks.groupBy("year", "language").agg(F.count(F.lit(1)).alias("count"))


def survey_devtype_distribution(survey: DataFrame) -> DataFrame:
    """Developer-type tokens per survey year and country."""
    toks = survey.select("year", "country", F.explode(split_list(F.col("devtype"))).alias("devtype"))
    return toks.groupBy("year", "country", "devtype").agg(F.count(F.lit(1)).alias("count"))


def top_languages_per_year(counts: DataFrame, k: int = 30) -> DataFrame:
    """The k most used languages of each survey year."""
    ranked = top_k(counts, k, [F.desc("count"), F.asc("language")], partition_by=["year"])
    return ranked.select("year", "rank", "language", "count")


# -- employment ----------------------------------------------------------------------------------


def employment_health_index(series: DataFrame) -> DataFrame:
    """Yearly employment (sum over all series and periods) as a percentage of
    the earliest year; a NULL or zero base counts as 1."""
    yearly = series.where(F.col("year").isNotNull()).groupBy("year").agg(F.sum("value").alias("employment"))
    base_value = yearly.select(F.min_by("employment", "year").alias("b")).scalar()
    base = F.when(base_value.isNull() | (base_value == F.lit(0.0)), F.lit(1.0)).otherwise(base_value)
    return yearly.select(
        F.col("year").cast("int").alias("year"),
        F.col("employment").cast("double").alias("employment"),
        (F.lit(100.0) * F.col("employment") / base).alias("health_index"),
    )


# -- activity events -----------------------------------------------------------------------------


def repo_type_counts(events: DataFrame) -> DataFrame:
    """Events per repository and type over bronze events."""
    return events.groupBy("repo_name", "event_type").agg(F.count(F.lit(1)).alias("count"))


def daily_event_summary(day_events: DataFrame) -> DataFrame:
    """One day's curated events per (repo, type); NULL keys are kept."""
    return day_events.groupBy("repo", "type").agg(F.count(F.lit(1)).alias("count"))


def hourly_event_trends(events: DataFrame) -> DataFrame:
    """Events per creation hour label and type; an unreadable time is the NULL hour."""
    return events.groupBy(hour_label(F.col("created_at")).alias("hour"), "event_type").agg(
        F.count(F.lit(1)).alias("count")
    )


def language_monthly_activity(events: DataFrame) -> DataFrame:
    """Events per month and lower-cased payload language.  Without a payload
    column the lower-cased repository name stands in."""
    lang = F.col("repo_name")
    if "language" in events.columns:
        lang = F.col("language")
    elif "payload" in events.columns:
        events, lang = languages_of_payloads(events.select("created_at", "payload")), F.col("language")
    rows = events.select(year_month(F.col("created_at")).alias("year_month"), F.lower(lang).alias("language"))
    rows = rows.where(F.col("language").isNotNull() & (F.col("language") != F.lit("")))
    return rows.groupBy("year_month", "language").agg(F.count(F.lit(1)).alias("events"))


def tech_job_linkage(activity: DataFrame, demand: DataFrame) -> DataFrame:
    """Monthly code activity per language joined with monthly job demand for the
    same skill (inner equi-join; NULL months never match)."""
    d = demand.select("year_month", F.col("skill").alias("language"), F.col("mentions").alias("job_mentions"))
    return activity.join(d, ["year_month", "language"], "inner").select("year_month", "language", "events", "job_mentions")


def technology_series(linkage: DataFrame, language: str = "python") -> DataFrame:
    """The monthly events and job mentions of one technology (exact match)."""
    return linkage.where(F.col("language") == F.lit(language))


# -- dashboards ----------------------------------------------------------------------------------


def market_summary(postings: DataFrame, unified_salaries: DataFrame, demand: DataFrame) -> DataFrame:
    """One row: jobs, mean salary, distinct companies, skills tracked, top five
    skills and top five raw titles.  Each figure is a scalar subquery, so the
    row is assembled inside one plan."""
    spark = postings.sparkSession
    t5s = top_k(demand, 5, [F.desc("count"), F.asc("skill")])
    titles = postings.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("count"))
    t5t = top_k(titles, 5, [F.desc("count"), F.asc("title")])

    def ranked_list(df: DataFrame, col: str):
        return df.select(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", col))), lambda s: s[col]).alias("v")
        ).scalar()

    head = postings.select(F.struct(F.count(F.lit(1)).alias("jobs"), F.count_distinct("company_name").alias("companies"))).scalar()
    return spark.range(1).select(
        head["jobs"].alias("jobs"),
        unified_salaries.select(F.avg("salary_amount")).scalar().alias("mean_salary"),
        head["companies"].alias("companies"),
        demand.select(F.count(F.lit(1))).scalar().alias("skills_tracked"),
        ranked_list(t5s, "skill").alias("top_skills"),
        ranked_list(t5t, "title").alias("top_titles"),
    )


def dashboard_overview(postings: DataFrame, demand: DataFrame, family_skills: DataFrame) -> DataFrame:
    """The dashboard's ranked panels: (section, rank, label, count, share_pct),
    shares of all labels of the section, those beyond the cut included."""
    categories = skill_category_demand(demand, family_skills).select("category", F.col("skills").alias("count"))
    panels = [
        ("title", real_title_counts(postings), 15), ("location", location_counts(postings, drop_empty=True), 10),
        ("company", company_counts(postings), 10), ("category", categories, family_skills.select(F.count_distinct("category")).first()[0]),
    ]
    parts = []
    for section, counts, k in panels:
        counts = counts.toDF("label", "count").where(F.col("label").isNotNull())
        share = 100.0 * F.col("count") / counts.select(F.sum("count")).scalar()
        ranked = top_k(counts, k, [F.desc("count"), F.asc("label")])
        parts.append(ranked.select(F.lit(section).alias("section"), F.col("rank").cast("int").alias("rank"), "label", "count", share.alias("share_pct")))
    return reduce(DataFrame.unionByName, parts)


def distinct_values(df: DataFrame, col: str, field: str | None = None) -> DataFrame:
    """Distinct non-NULL values of one column as text, tagged with ``field``."""
    return df.select(F.lit(field or col).alias("field"), F.col(col).cast("string").alias("value")).where(
        F.col("value").isNotNull()
    ).distinct()


def filter_value_lists(
    unified_salaries: DataFrame, survey: DataFrame, linkage: DataFrame
) -> DataFrame:
    """Distinct currencies, pay periods, survey years and linked languages offered as filters."""
    return (
        distinct_values(unified_salaries, "currency")
        .unionByName(distinct_values(unified_salaries, "period"))
        .unionByName(distinct_values(survey, "year"))
        .unionByName(distinct_values(linkage, "language"))
    )


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram of the non-NULL values of ``col`` between their
    minimum and maximum: bin b covers [lo + (b-1)w, lo + bw), the maximum goes
    in the last bin, empty bins count 0.  A constant column gives one bin with
    lower = upper = the value; no values give no rows.

    The extremes are scalar subqueries, so the values are scanned twice but
    never leave their tasks; only per-bin partial counts are shuffled.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("x"))
    lo = vals.select(F.min("x")).scalar()
    hi = vals.select(F.max("x")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    flat = hi == lo
    bin_of = F.when(flat, F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - lo) / width).cast("int") + F.lit(1), F.lit(bins))
    )
    counts = vals.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    n_bins = F.when(flat, F.lit(1)).otherwise(F.lit(bins))
    all_bins = spark.range(1).select(F.explode(F.sequence(F.lit(1), n_bins)).alias("bin")).where(lo.isNotNull())
    edges = all_bins.select(
        "bin",
        F.when(flat, lo).otherwise(lo + (F.col("bin") - F.lit(1)) * width).alias("lower"),
        F.when(flat, lo).otherwise(lo + F.col("bin") * width).alias("upper"),
    )
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )
