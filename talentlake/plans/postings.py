"""Jobs over job postings: the silver postings table, the gold skill, company
and location tables, and the posting figures of the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlake.functions.text import SKILL_STOP_WORDS
from talentlake.operators import curate, market
from talentlake.plans import sqltext as q
from talentlake.plans.common import AS_OF, publish, table
from talentlake.operators.curate import TITLE_ALLOW, TITLE_NOISE


def _postings(spark: SparkSession, input_dir: str) -> DataFrame:
    return table(spark, input_dir, "job_postings")


# -- silver ----------------------------------------------------------------------------------


def filter_real_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Postings whose titles look like technology job titles."""
    return curate.filter_real_titles(_postings(spark, input_dir))


REAL_TITLE = q.title_noise_allow("title", TITLE_NOISE, TITLE_ALLOW)

FILTER_REAL_TITLES_SQL = f"SELECT * FROM job_postings WHERE {REAL_TITLE}"


def unify_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write silver ``unified_postings``."""
    return publish(curate.unify_postings(_postings(spark, input_dir)), "silver", "unified_postings")


UNIFIED_POSTINGS_CTE = f"""
unified AS (
  SELECT job_id, title AS job_title, company_name AS company, location,
    CAST(CASE WHEN EXISTS (SELECT 1 FROM job_postings WHERE {q.listing_time('listed_time')} IS NOT NULL)
              THEN {q.listing_time('listed_time')} ELSE {q.listing_time('original_listed_time')} END AS DATE) AS posted_date,
    {q.derive_salary('med_salary', 'max_salary', 'min_salary', 'normalized_salary')} AS salary_amount,
    upper(currency) AS currency, upper(pay_period) AS pay_period,
    {q.remote_flag('remote_allowed')} AS remote_flag,
    {q.tokenize_skills("coalesce(skills, skills_desc, '')")} AS skills
  FROM job_postings WHERE {REAL_TITLE}
)"""

UNIFY_POSTINGS_SQL = f"WITH {UNIFIED_POSTINGS_CTE} SELECT * FROM unified"


def recent_or_all_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Postings of the last 30 days before the report date when more than 100,
    otherwise all postings."""
    return curate.recent_or_all(_postings(spark, input_dir), AS_OF, 30, 100)


RECENT_CTE = f"""
recent_flag AS (
  SELECT *, coalesce({q.listing_time('listed_time')} >= TIMESTAMP '2024-09-01 00:00:00', false) AS is_recent
  FROM job_postings
),
recent AS (
  SELECT * EXCLUDE (is_recent) FROM recent_flag
  WHERE is_recent OR (SELECT count(*) FROM recent_flag WHERE is_recent) <= 100
)"""

RECENT_OR_ALL_POSTINGS_SQL = f"WITH {RECENT_CTE} SELECT * FROM recent"


def adjust_high_salaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Curated postings paying above 100,000, with the amount raised by 10%."""
    return curate.adjust_high_salaries(curate.unify_postings(_postings(spark, input_dir)))


ADJUST_HIGH_SALARIES_SQL = f"""WITH {UNIFIED_POSTINGS_CTE}
SELECT job_id, job_title, company, location, salary_amount, salary_amount * 1.1 AS adjusted_salary
FROM unified WHERE salary_amount > 100000"""


# -- gold tables -----------------------------------------------------------------------------


def skills_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``skills_demand``."""
    return publish(market.skills_demand(_postings(spark, input_dir)), "gold", "skills_demand")


SKILL_TOKENS_CTE = f"""
tokens AS (
  SELECT {q.year_month(q.listing_time('listed_time'))} AS year_month, unnest({q.split_list('skills')}) AS skill
  FROM job_postings
)"""

SKILLS_DEMAND_SQL = f"WITH {SKILL_TOKENS_CTE} SELECT skill, count(*) AS count FROM tokens GROUP BY skill"

DEMAND_CTE = f"{SKILL_TOKENS_CTE}, demand AS (SELECT skill, count(*) AS count FROM tokens GROUP BY skill)"


def monthly_skill_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``monthly_skill_demand``: skill mentions per posting month."""
    return publish(market.monthly_skill_demand(_postings(spark, input_dir)), "gold", "monthly_skill_demand")


MONTHLY_SKILL_DEMAND_SQL = f"""WITH {SKILL_TOKENS_CTE}
SELECT year_month, skill, count(*) AS mentions FROM tokens GROUP BY year_month, skill"""


def skill_cooccurrence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``skill_cooccurrence``."""
    return publish(market.skill_cooccurrence(_postings(spark, input_dir)), "gold", "skill_cooccurrence")


SKILL_COOCCURRENCE_SQL = f"""WITH rows AS (SELECT row_number() OVER () AS r, {q.split_list('skills')} AS toks FROM job_postings),
occ AS (SELECT r, unnest(toks) AS skill FROM rows)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS cooccurs
FROM occ a JOIN occ b ON a.r = b.r AND a.skill < b.skill
GROUP BY a.skill, b.skill"""


def location_hotspots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``location_hotspots``."""
    return publish(market.location_hotspots(_postings(spark, input_dir)), "gold", "location_hotspots")


LOCATION_HOTSPOTS_SQL = """SELECT lower(trim(location, ' ')) AS location, count(*) AS count
FROM job_postings GROUP BY 1"""


def company_hiring_velocity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``company_hiring_velocity``."""
    return publish(market.company_hiring_velocity(_postings(spark, input_dir)), "gold", "company_hiring_velocity")


COMPANY_HIRING_VELOCITY_SQL = f"""SELECT company_name AS company, {q.year_month(q.listing_time('listed_time'))} AS year_month,
count(*) AS postings FROM job_postings GROUP BY 1, 2"""


def company_size_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``company_size_distribution``."""
    return publish(market.company_size_distribution(_postings(spark, input_dir)), "gold", "company_size_distribution")


COMPANY_SIZE_DISTRIBUTION_SQL = """SELECT company_name AS company, company_size AS size, count(*) AS count
FROM job_postings GROUP BY 1, 2"""


# -- dashboard figures -----------------------------------------------------------------------


def posting_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Headline figures of the curated postings."""
    return market.posting_kpis(curate.unify_postings(_postings(spark, input_dir)))


POSTING_KPIS_SQL = f"""WITH {UNIFIED_POSTINGS_CTE}
SELECT count(*) AS postings, count(DISTINCT location) AS locations,
  CASE WHEN count(*) > 0 THEN 100.0 * count_if(remote_flag) / count(*) END AS remote_pct,
  avg(salary_amount) AS mean_salary
FROM unified"""


def market_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Alert figures of the raw postings."""
    return market.market_alerts(_postings(spark, input_dir))


MARKET_ALERTS_SQL = f"""SELECT count(*) AS total,
  CASE WHEN count(*) > 0 THEN 100.0 * count_if({q.strict_remote_flag('remote_allowed')}) / count(*) END AS remote_pct,
  avg({q.plain_number('max_salary')}) AS mean_max_salary
FROM job_postings"""


def daily_posting_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Postings per day of the recent window (or of all postings when it is thin)."""
    return market.daily_posting_volume(_postings(spark, input_dir), AS_OF, 30, 100)


DAILY_POSTING_VOLUME_SQL = f"""WITH {RECENT_CTE}
SELECT CAST({q.listing_time('listed_time')} AS DATE) AS day, count(*) AS postings
FROM recent WHERE {q.listing_time('listed_time')} IS NOT NULL GROUP BY 1"""


def monthly_posting_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Curated postings per month of posting date."""
    return market.monthly_posting_trend(curate.unify_postings(_postings(spark, input_dir)))


MONTHLY_POSTING_TREND_SQL = f"""WITH {UNIFIED_POSTINGS_CTE}
SELECT strftime(posted_date, '%Y-%m') AS year_month, count(*) AS postings
FROM unified WHERE posted_date IS NOT NULL GROUP BY 1"""


def salary_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """60-bin equal-width histogram of curated posting salaries."""
    return market.histogram(curate.unify_postings(_postings(spark, input_dir)), "salary_amount", 60)


SALARY_HISTOGRAM_SQL = f"""WITH {UNIFIED_POSTINGS_CTE},
v AS (SELECT salary_amount AS x FROM unified WHERE salary_amount IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
bins AS (
  SELECT CAST(b AS INTEGER) AS bin FROM s, range(1, 61) t(b) WHERE s.n > 0 AND s.hi > s.lo
  UNION ALL SELECT 1 FROM s WHERE s.n > 0 AND s.hi = s.lo
),
assigned AS (
  SELECT CASE WHEN s.hi = s.lo THEN 1
              ELSE least(CAST(floor((x - s.lo) / ((s.hi - s.lo) / 60)) AS INTEGER) + 1, 60) END AS bin
  FROM v, s
)
SELECT bins.bin,
  CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + (bins.bin - 1) * ((s.hi - s.lo) / 60) END AS lower,
  CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + bins.bin * ((s.hi - s.lo) / 60) END AS upper,
  (SELECT count(*) FROM assigned a WHERE a.bin = bins.bin) AS count
FROM bins, s"""


def skill_demand_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Totals over the skill demand table."""
    return market.skill_demand_totals(market.skills_demand(_postings(spark, input_dir)))


SKILL_DEMAND_TOTALS_SQL = f"""WITH {DEMAND_CTE}
SELECT count(*) AS skills, CAST(sum(count) AS BIGINT) AS mentions,
  CASE WHEN count(*) > 0 THEN sum(count) / count(*) END AS mean_mentions
FROM demand"""


def skill_category_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Skills and demand per category of the recommender catalog."""
    demand = market.skills_demand(_postings(spark, input_dir))
    return market.skill_category_demand(demand, table(spark, input_dir, "family_skills"))


SKILL_CATEGORY_DEMAND_SQL = f"""WITH {DEMAND_CTE},
cats AS (SELECT DISTINCT skill, category FROM family_skills)
SELECT c.category, count(DISTINCT d.skill) AS skills, CAST(sum(d.count) AS BIGINT) AS mentions
FROM demand d JOIN cats c ON d.skill = c.skill GROUP BY c.category"""


def skill_category_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """How the demanded skills divide among the categories of the recommender catalog."""
    demand = market.skills_demand(_postings(spark, input_dir))
    return market.skill_category_shares(demand, table(spark, input_dir, "family_skills"))


SKILL_CATEGORY_SHARES_SQL = f"""WITH d AS ({SKILL_CATEGORY_DEMAND_SQL})
SELECT category, skills, 100.0 * skills / (SELECT sum(skills) FROM d) AS share_pct FROM d"""


def trending_skills(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 15 most frequent skill words of the free-text skill descriptions."""
    return market.trending_skills(_postings(spark, input_dir), 15)


TRENDING_SKILLS_SQL = f"""WITH w AS (SELECT unnest({q.tokenize_skills('skills_desc', SKILL_STOP_WORDS)}) AS skill FROM job_postings),
c AS (SELECT skill, count(*) AS count FROM w GROUP BY skill)
SELECT CAST(row_number() OVER (ORDER BY count DESC, skill) AS INTEGER) AS rank, skill, count
FROM c QUALIFY rank <= 15"""


def title_word_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Occurrences of seven role words in posting titles."""
    return market.title_word_counts(_postings(spark, input_dir))


TITLE_WORD_COUNTS_SQL = f"""WITH words(word) AS (VALUES ('analyst'), ('developer'), ('engineer'), ('junior'), ('manager'), ('senior'), ('specialist')),
w AS (SELECT unnest(string_split_regex(lower(title), '{q.WS}+')) AS word FROM job_postings WHERE title IS NOT NULL)
SELECT words.word, (SELECT count(*) FROM w WHERE w.word = words.word) AS count FROM words"""


def _top_sql(key: str, k: int, where: str = "TRUE", source: str = "job_postings", name: str = "key") -> str:
    return f"""WITH c AS (SELECT {key} AS {name}, count(*) AS count FROM {source} WHERE {where} GROUP BY 1 HAVING {name} IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY count DESC, {name}) AS INTEGER) AS rank, {name}, count FROM c QUALIFY rank <= {k}"""


def top_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 most posted titles, stripped and lower-cased."""
    return market.top_titles(_postings(spark, input_dir), 20)


TOP_TITLES_SQL = _top_sql(f"lower({q.strip('title')})", 20, name="title")


def top_curated_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 15 most posted titles of the unified postings, in title case."""
    return market.top_curated_titles(curate.unify_postings(_postings(spark, input_dir)), 15)


def trending_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 15 most posted real technology titles, in title case."""
    return market.trending_titles(_postings(spark, input_dir), 15)


def top_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 15 most frequent stripped posting locations, case kept."""
    return market.top_locations(_postings(spark, input_dir), 15)


TOP_LOCATIONS_SQL = _top_sql(q.strip("location"), 15, name="location")


def top_named_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 10 most frequent posting locations, without empty ones."""
    return market.top_locations(_postings(spark, input_dir), 10, drop_empty=True)


TOP_NAMED_LOCATIONS_SQL = _top_sql(q.strip("location"), 10, where=f"{q.strip('location')} <> ''", name="location")


def top_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 10 companies with the most postings."""
    return market.top_companies(_postings(spark, input_dir), 10)


TOP_COMPANIES_SQL = _top_sql(q.strip("company_name"), 10, where=f"{q.strip('company_name')} <> ''", name="company")


def top_skills_recent(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 25 most demanded skills of recent postings (or all when the window is thin)."""
    return market.top_skills_recent(_postings(spark, input_dir), 25, AS_OF, 30, 100)


TOP_SKILLS_RECENT_SQL = f"""WITH {RECENT_CTE},
t AS (SELECT unnest({q.split_list('skills')}) AS skill FROM recent),
c AS (SELECT skill, count(*) AS count FROM t GROUP BY skill)
SELECT CAST(row_number() OVER (ORDER BY count DESC, skill) AS INTEGER) AS rank, skill, count FROM c QUALIFY rank <= 25"""


def market_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-row market overview."""
    from talentlake.operators.curate import unify_salaries

    postings = _postings(spark, input_dir)
    salaries = unify_salaries(table(spark, input_dir, "job_salaries"))
    return market.market_summary(postings, salaries, market.skills_demand(postings))
