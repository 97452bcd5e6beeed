"""Column expressions shared by the jobs.

Every function takes and returns a ``Column`` built from native Spark SQL
expressions, so it runs inside whole-stage code generation (array lambdas are
interpreted, but stay in the JVM).
"""

from talentlake.functions.numbers import derive_salary, plain_number
from talentlake.functions.text import (
    remote_flag,
    split_list,
    strict_remote_flag,
    strip_ws,
    title_case,
    tokenize_skills,
)
from talentlake.functions.times import (
    hour_label,
    parse_event_time,
    parse_listing_time,
    year_month,
)

__all__ = [
    "derive_salary",
    "hour_label",
    "parse_event_time",
    "parse_listing_time",
    "plain_number",
    "remote_flag",
    "split_list",
    "strict_remote_flag",
    "strip_ws",
    "title_case",
    "tokenize_skills",
    "year_month",
]
