"""Timestamp parsing and time-bucket labels.  The session time zone is UTC
(see ``talentlake.session.configure``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_Z_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
SPACE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` as a UTC timestamp; anything else is NULL."""
    s = _col(c)
    return F.when(s.rlike(ISO_Z_RE), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))


def parse_listing_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC timestamp;
    epoch numbers, other text and NULL give NULL."""
    s = _col(c)
    return (
        F.when(s.rlike(SPACE_RE), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(s.rlike(ISO_Z_RE), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
    )


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` label of a timestamp or date."""
    return F.date_format(_col(ts), "yyyy-MM")


def hour_label(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:00`` label of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:00")
