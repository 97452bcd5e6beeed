"""Bronze and silver transforms: column binding, typing, cleaning, unions.

Each function takes and returns DataFrames and triggers no Spark action;
dates that would otherwise come from the wall clock are ``as_of`` arguments.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from talentlake.functions import (
    derive_salary,
    parse_event_time,
    parse_listing_time,
    plain_number,
    remote_flag,
    strip_ws,
    tokenize_skills,
)

# Candidate source columns for each canonical role, in priority order.
ROLE_COLUMNS: Mapping[str, Sequence[str]] = {
    "title": ("title", "job_title", "position", "role", "posting_title"),
    "skills": ("skills", "key_skills", "skills_mentioned", "tags", "tech_stack", "skills_desc"),
    "location": ("location", "city", "state", "country", "job_location"),
    "posted_date": ("posted_date", "date_posted", "posting_date", "created_at", "created", "post_date", "listed_time"),
    "company": ("company", "company_name", "employer", "org", "organization"),
    "company_size": ("company_size", "employee_count", "employees", "size"),
    "amount": ("med_salary", "max_salary", "min_salary", "salary"),
    "currency": ("currency", "salary_currency"),
    "period": ("pay_period", "salary_period"),
    "survey_compensation": ("CompTotal", "comptotal", "ConvertedCompYearly", "convertedcompyearly"),
    "survey_year": ("survey_year", "Year", "year"),
}

# Title rules for technology postings, matched as substrings of the stripped,
# lower-cased title.  Noise terms reject a title; one allow term is required.
TITLE_NOISE = (
    "401k", "background", "benefit", "benefits", "bonus", "check", "color", "dental",
    "disability", "drug", "eeo", "equal", "gender", "hourly", "insurance", "medical",
    "policies", "policy", "pto", "racial", "religion", "sign", "veteran", "vision",
    "weekly", "yearly",
)
TITLE_ALLOW = (
    "ai", "analyst", "android", "architect", "backend", "bi", "business intelligence",
    "cloud", "consultant", "data", "database", "developer", "devops", "engineer",
    "front end", "frontend", "full stack", "infra", "ios", "lead", "manager", "ml",
    "mobile", "platform", "product", "program", "project", "qa", "scientist", "sdet",
    "security", "site reliability", "specialist", "sre",
)

DEFAULT_AS_OF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def _first_existing(df: DataFrame, candidates: Iterable[str]) -> str | None:
    names = set(df.columns)
    for c in candidates:
        if c in names:
            return c
    return None


def _str_or_null(df: DataFrame, name: str | None) -> Column:
    return F.col(name) if name else F.lit(None).cast(StringType())


def conform_columns(df: DataFrame, roles: Mapping[str, Sequence[str]] | Sequence[str] = ROLE_COLUMNS) -> DataFrame:
    """Select the first existing source column of each role under the role's
    name; a role with no source column is skipped."""
    if not isinstance(roles, Mapping):
        roles = {r: ROLE_COLUMNS[r] for r in roles}
    cols = []
    for role, candidates in roles.items():
        src = _first_existing(df, candidates)
        if src is not None:
            cols.append(F.col(src).alias(role))
    return df.select(*cols)


_SANITIZE_RE = re.compile(r"[ \t\n,;{}()=]")


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Replace space, tab, newline and ``,;{}()=`` in column names with ``_``
    and strip outer ``_``; a name that collides gets a numeric suffix."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        base = _SANITIZE_RE.sub("_", c).strip("_") or "col"
        n = seen.get(base, 0)
        seen[base] = n + 1
        names.append(base if n == 0 else f"{base}_{n}")
    return df.toDF(*names)


def add_lineage(df: DataFrame, source: str, as_of: dt.date | dt.datetime) -> DataFrame:
    """Add ``data_source`` and ``processed_date`` (``yyyy-MM-dd``)."""
    return df.withColumns({"data_source": F.lit(source), "processed_date": F.lit(as_of.strftime("%Y-%m-%d"))})


def drop_empty_rows(df: DataFrame, data_columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows whose data columns are all NULL or empty text."""
    cols = list(data_columns or df.columns)
    if not cols:
        return df
    filled = [F.col(c).isNotNull() & (F.col(c).cast("string") != F.lit("")) for c in cols]
    keep = filled[0]
    for f in filled[1:]:
        keep = keep | f
    return df.where(keep)


# -- events --------------------------------------------------------------------------------------


def flatten_events(raw: DataFrame, payload: bool = True) -> DataFrame:
    """Archive events to bronze rows: event_id, event_type, user_login,
    repo_name, created_at (UTC timestamp of ``yyyy-MM-ddTHH:mm:ssZ``, else
    NULL), payload text, event date, source_file."""
    created = parse_event_time(F.col("created_at"))
    cols = [
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("actor.login").alias("user_login"),
        F.col("repo.name").alias("repo_name"),
        created.alias("created_at"),
    ]
    if payload:
        cols.append(F.col("payload").cast("string").alias("payload"))
    cols.append(F.to_date(created).alias("date"))
    if "source_file" in raw.columns:
        cols.append(F.col("source_file"))
    return raw.select(*cols)


def _may_hold_language(payload: Column) -> Column:
    """A "language" key is written either literally or with \\u escapes, so
    payloads holding neither skip the JSON parse (most of the multi-KB ones)."""
    return payload.contains('"language"') | payload.contains("\\u")


def payload_language(payload: Column | str) -> Column:
    """The payload object's top-level ``language`` when it is JSON text, else NULL."""
    from talentlake.functions import jsontext

    p = F.col(payload) if isinstance(payload, str) else payload
    return F.when(_may_hold_language(p), jsontext.text_field(jsontext.parse(p), "$.language"))


def languages_of_payloads(events: DataFrame) -> DataFrame:
    """Events whose ``payload`` may hold a language, with ``language`` (or NULL)
    in its place; each payload is parsed once."""
    from talentlake.functions import jsontext

    parsed = jsontext.with_parsed(events.where(_may_hold_language(F.col("payload"))), F.col("payload"), "v")
    return parsed.withColumn("language", jsontext.text_field(F.col("v"), "$.language")).drop("payload", "v")


def day_file_pattern(day: str) -> str:
    """Regex of archive file paths of one day: ``.../<day>-<hour>.json.gz``."""
    return rf"(^|/){re.escape(day)}-[0-9]+\.json\.gz$"


def normalize_event_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw archive lines to silver event rows (created_at text, type, repo,
    lang).  Lines that are not one JSON object are dropped; missing or
    non-text fields are NULL and an empty language is NULL."""
    from talentlake.functions import jsontext

    v = jsontext.parse(F.col(line_col))
    objs = lines.select(v.alias("v")).where(jsontext.is_object(F.col("v")))
    lang = jsontext.text_field(F.col("v"), "$.payload.language")
    return objs.select(
        jsontext.text_field(F.col("v"), "$.created_at").alias("created_at"),
        jsontext.text_field(F.col("v"), "$.type").alias("type"),
        jsontext.text_field(F.col("v"), "$.repo.name").alias("repo"),
        F.when(lang != F.lit(""), lang).alias("lang"),
    )


# -- salaries ------------------------------------------------------------------------------------


def unify_salaries(salaries: DataFrame) -> DataFrame:
    """Silver salaries, chosen per row: the first of med, max and min salary
    that is neither NULL nor empty, read as a plain decimal (no fall-through
    when it does not parse); rows without an amount are dropped."""
    present = [c for c in ("med_salary", "max_salary", "min_salary") if c in salaries.columns]
    text = F.coalesce(*[F.when(F.col(c) != F.lit(""), F.col(c)) for c in present]) if present else F.lit(None)
    out = salaries.select(
        _str_or_null(salaries, "salary_id" if "salary_id" in salaries.columns else None).alias("salary_id"),
        _str_or_null(salaries, "job_id" if "job_id" in salaries.columns else None).alias("job_id"),
        _str_or_null(salaries, _first_existing(salaries, ROLE_COLUMNS["currency"])).alias("currency"),
        plain_number(text).alias("salary_amount"),
        _str_or_null(salaries, _first_existing(salaries, ROLE_COLUMNS["period"])).alias("period"),
    )
    return out.where(F.col("salary_amount").isNotNull())


def unify_salaries_by_schema(salaries: DataFrame) -> DataFrame:
    """Silver salaries, columns chosen once per table: the first amount,
    currency and period columns that exist ('USD' and 'YEARLY' when absent)."""
    amount = _first_existing(salaries, ROLE_COLUMNS["amount"])
    currency = _first_existing(salaries, ROLE_COLUMNS["currency"])
    period = _first_existing(salaries, ROLE_COLUMNS["period"])
    out = salaries.select(
        _str_or_null(salaries, "salary_id" if "salary_id" in salaries.columns else None).alias("salary_id"),
        _str_or_null(salaries, "job_id" if "job_id" in salaries.columns else None).alias("job_id"),
        (F.col(currency) if currency else F.lit("USD")).alias("currency"),
        (plain_number(amount) if amount else F.lit(None).cast("double")).alias("salary_amount"),
        (F.col(period) if period else F.lit("YEARLY")).alias("period"),
    )
    return out.where(F.col("salary_amount").isNotNull())


def salary_features(unified: DataFrame) -> DataFrame:
    """Gold model features: positive salaries with exact-match USD and YEARLY flags."""
    return unified.where(F.col("salary_amount") > 0).select(
        "salary_id",
        "job_id",
        F.col("salary_amount").alias("salary"),
        "currency",
        "period",
        F.coalesce((F.col("currency") == F.lit("USD")).cast("int"), F.lit(0)).alias("is_usd"),
        F.coalesce((F.col("period") == F.lit("YEARLY")).cast("int"), F.lit(0)).alias("is_yearly"),
    )


def clean_salaries(unified: DataFrame, lo: float = 1000.0, hi: float = 1000000.0) -> DataFrame:
    """Rows whose amount lies strictly between ``lo`` and ``hi``; NULL and NaN drop."""
    a = F.col("salary_amount")
    return unified.where(~F.isnan(a) & (a > F.lit(lo)) & (a < F.lit(hi)))


def union_salary_sources(
    surveys: DataFrame | None,
    tables: Mapping[str, DataFrame],
    as_of: dt.date | dt.datetime,
    patterns: Sequence[str] = ("salary", "compensation"),
    table_patterns: Sequence[str] = ("salary", "salaries"),
) -> DataFrame | None:
    """Stack every salary-like source as text: survey columns whose lower-cased
    name contains a pattern (with survey_year), and whole tables whose name
    contains a table pattern.  Adds ``source`` and ``processed_date``."""
    parts: list[DataFrame] = []
    if surveys is not None:
        pay_cols = [c for c in surveys.columns if any(p in c.lower() for p in patterns)]
        if pay_cols:
            year = F.regexp_extract(F.col("source_file"), r"([0-9]{4})", 1)
            parts.append(
                surveys.select(
                    *[F.col(c).cast("string").alias(c) for c in pay_cols],
                    year.alias("survey_year"),
                    F.concat(F.lit("survey_"), year).alias("source"),
                )
            )
    for name, table in tables.items():
        if any(p in name.lower() for p in table_patterns):
            parts.append(table.select(*[F.col(c).cast("string").alias(c) for c in table.columns], F.lit(name).alias("source")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.withColumn("processed_date", F.lit(as_of.strftime("%Y-%m-%d")))


# -- surveys and labor series --------------------------------------------------------------------


def survey_year_from_file(c: Column | str) -> Column:
    """The four-digit year in a yearly survey file name."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(col, r"([0-9]{4})", 1).try_cast("int")


def union_surveys(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing in a year are NULL.  Values
    are cast to text first so that differently typed years never clash."""
    out = None
    for f in frames:
        f = f.select(*[F.col(c).cast("string").alias(c) if c != "survey_year" else F.col(c) for c in f.columns])
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    if out is None:
        raise ValueError("no survey frames")
    return out


def normalize_survey(survey: DataFrame) -> DataFrame:
    """Silver survey rows: response_id, year, lower-cased country, devtype and
    languages (the current language column only), compensation text as given."""
    if "survey_year" in survey.columns:
        year = F.col("survey_year").cast("int")
    else:
        year = survey_year_from_file("source_file")
    comp = _first_existing(survey, ROLE_COLUMNS["survey_compensation"])
    return survey.select(
        _str_or_null(survey, "ResponseId" if "ResponseId" in survey.columns else None).alias("response_id"),
        year.alias("year"),
        F.lower(_str_or_null(survey, "Country" if "Country" in survey.columns else None)).alias("country"),
        F.lower(_str_or_null(survey, "DevType" if "DevType" in survey.columns else None)).alias("devtype"),
        F.lower(
            _str_or_null(survey, "LanguageHaveWorkedWith" if "LanguageHaveWorkedWith" in survey.columns else None)
        ).alias("languages"),
        _str_or_null(survey, comp).alias("compensation"),
    )


def _as_int(c: str, dtype: str) -> Column:
    if dtype in ("int", "bigint", "smallint", "tinyint"):
        return F.col(c).cast("int")
    d = F.col(c).cast("string").try_cast("double")
    return F.when(~F.isnan(d), d.try_cast("int"))


def _as_double(c: str, dtype: str) -> Column:
    if dtype in ("double", "float", "int", "bigint", "smallint", "tinyint") or dtype.startswith("decimal"):
        return F.col(c).cast("double")
    return F.col(c).cast("string").try_cast("double")


def normalize_labor_series(series: DataFrame) -> DataFrame:
    """Silver employment rows: year as int, value as double, every row kept."""
    types = dict(series.dtypes)
    cols = [
        _str_or_null(series, "series_id" if "series_id" in types else None).alias("series_id"),
        (_as_int("year", types["year"]) if "year" in types else F.lit(None).cast("int")).alias("year"),
        _str_or_null(series, "period" if "period" in types else None).alias("period"),
        (_as_double("value", types["value"]) if "value" in types else F.lit(None).cast("double")).alias("value"),
    ]
    if "source_file" in types:
        cols.append(F.col("source_file"))
    return series.select(*cols)


# -- postings ------------------------------------------------------------------------------------


def _alternation(terms: Iterable[str]) -> str:
    return "(" + "|".join(re.escape(t) for t in terms) + ")"


def real_title_condition(
    title: Column | str, noise: Sequence[str] = TITLE_NOISE, allow: Sequence[str] = TITLE_ALLOW
) -> Column:
    """True when the stripped, lower-cased title has 3+ characters, contains no
    noise term and contains an allowed term (substring matches); NULL is false."""
    t = F.lower(strip_ws(title))
    cond = (F.length(t) >= 3) & ~t.rlike(_alternation(noise)) & t.rlike(_alternation(allow))
    return F.coalesce(cond, F.lit(False))


def filter_real_titles(
    postings: DataFrame, noise: Sequence[str] = TITLE_NOISE, allow: Sequence[str] = TITLE_ALLOW
) -> DataFrame:
    """Postings whose titles look like technology job titles, rows unchanged."""
    title = _first_existing(postings, ROLE_COLUMNS["title"])
    if title is None:
        return postings.where(F.lit(False))
    return postings.where(real_title_condition(F.col(title), noise, allow))


def posted_date(postings: DataFrame, primary: str = "listed_time", fallback: str = "original_listed_time") -> Column:
    """UTC date of ``primary``; ``fallback`` is used only when no row of the
    whole table has a readable ``primary`` (decided by one EXISTS subquery)."""
    cols = set(postings.columns)
    fb = F.to_date(parse_listing_time(F.col(fallback))) if fallback in cols else F.lit(None).cast("date")
    if primary not in cols:
        return fb
    prim = F.to_date(parse_listing_time(F.col(primary)))
    readable = postings.where(parse_listing_time(F.col(primary)).isNotNull()).select(F.lit(1)).exists()
    return F.when(readable, prim).otherwise(fb)


def unify_postings(postings: DataFrame) -> DataFrame:
    """Silver postings: real tech titles only; typed posting date and salary;
    upper-cased codes; remote flag; skill word list."""
    cols = set(postings.columns)

    def s(name: str) -> Column:
        return F.col(name) if name in cols else F.lit(None).cast(StringType())

    kept = filter_real_titles(postings)
    salary_cols = [s(c) for c in ("med_salary", "max_salary", "min_salary", "normalized_salary")]
    return kept.select(
        s("job_id").alias("job_id"),
        s("title").alias("job_title"),
        s("company_name").alias("company"),
        s("location").alias("location"),
        posted_date(postings).alias("posted_date"),
        derive_salary(*salary_cols).alias("salary_amount"),
        F.upper(s("currency")).alias("currency"),
        F.upper(s("pay_period")).alias("pay_period"),
        remote_flag(s("remote_allowed")).alias("remote_flag"),
        tokenize_skills(F.coalesce(s("skills"), s("skills_desc"), F.lit(""))).alias("skills"),
    )


def recent_or_all(
    postings: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 30,
    min_rows: int = 100,
    time_col: str = "listed_time",
) -> DataFrame:
    """Postings of the last ``days`` before ``as_of`` (no upper bound) when there
    are more than ``min_rows`` of them, otherwise every posting.  The count is a
    scalar subquery inside the plan, not a driver round trip."""
    cutoff = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp")
    is_recent = F.coalesce(parse_listing_time(F.col(time_col)) >= cutoff, F.lit(False))
    enough = postings.where(is_recent).select((F.count(F.lit(1)) > F.lit(min_rows)).alias("enough")).scalar()
    return postings.where(~enough | is_recent)


def adjust_high_salaries(unified: DataFrame, floor: float = 100000.0, factor: float = 1.1) -> DataFrame:
    """Postings paying strictly above ``floor`` with the amount raised by ``factor``."""
    return unified.where(F.col("salary_amount") > F.lit(floor)).select(
        "job_id",
        "job_title",
        "company",
        "location",
        "salary_amount",
        (F.col("salary_amount") * F.lit(factor)).alias("adjusted_salary"),
    )
