"""Revisit resolution against a search through all records."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from talentlake.llm.revisits import canonical_url, resolve_revisits
from tests.llm.conftest import plan_nodes

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, body string, page string"


@pytest.mark.parametrize(
    ("url", "want"),
    [
        ("HTTP://WWW.Example.com:80/a/?b=2&utm_source=x&a=1#top", "example.com/a?a=1&b=2"),
        ("https://example.com", "example.com"),
        ("example.com/A//?ref=x", "example.com/A"),
        ("", ""),
        (None, None),
    ],
)
def test_canonical_url(spark, url, want):
    row = spark.createDataFrame([(url,)], "url string").select(canonical_url(F.col("url")).alias("u")).first()
    assert row.u == want


def plain(rows):
    out = {}
    for r in rows:
        if r[3] != "revisit":
            continue
        old = [o for o in rows if o[3] == "response" and o[4] == 200 and r[1] and r[2] and o[1] == r[1] and o[2] and o[2] < r[2]]
        if not old:
            out[r[0]] = (None, "missing", None)
            continue
        last = max(old, key=lambda o: (o[2], o[0]))
        tags, times = (r[5] or {}).get("etag"), (last[5] or {}).get("etag")
        outcome = "unchecked" if tags is None or times is None else "resolved" if tags == times else "changed"
        out[r[0]] = (last[0], outcome, last[6] if outcome == "resolved" else None)
    return out


def test_latest_earlier_response(spark):
    rng = random.Random(2)
    start, rows = dt.datetime(2024, 1, 1), []
    for i in range(400):
        revisit = rng.random() < 0.5
        headers = rng.choice([{"etag": "a"}, {"etag": "a"}, {"etag": "b"}, {}, None])
        at = None if i % 90 == 7 else start + dt.timedelta(hours=rng.randrange(200))
        rows.append((i, rng.choice(["x.com/a", "x.com/b", "y.com", None]), at, "revisit" if revisit else "response", 304 if revisit else rng.choice([200, 200, 404]), headers, None if revisit else f"body {i}", "extra"))
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.record_id: (r.response_id, r.outcome, r.body) for r in found} == plain(rows)


def test_headers_are_merged(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [
        (1, "http://x.com/", day, "response", 200, {"etag": 'W/"1"', "date": "old", "content-type": "text/html"}, "b", None),
        (2, "https://www.x.com", day + dt.timedelta(days=9), "revisit", 304, {"etag": '"1"', "date": "new", "content-type": "text/none", "server": "s"}, None, None),
    ]
    row = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.headers == {"etag": '"1"', "date": "new", "content-type": "text/html"} and row.body == "b"
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_null_and_repeated_ids_keep_their_rows(spark):
    first, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (None, "x.com/a", first, "response", 200, {"etag": "1"}, "a", None),
        (7, "x.com/b", first, "response", 200, {"etag": "2"}, "b", None),
        (7, "x.com/c", first, "response", 200, {"etag": "3"}, "c", None),
        *((i, f"x.com/{page}", later, "revisit", 304, {"etag": tag}, None, None) for i, page, tag in ((None, "a", "1"), (None, "b", "2"), (9, "b", "0"), (9, "c", "3"), (9, "c", "3"))),
    ]
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.record_id or 0, r.url, r.outcome, r.body or "") for r in found) == [
        (0, "x.com/a", "resolved", "a"), (0, "x.com/b", "resolved", "b"), (9, "x.com/b", "changed", ""), (9, "x.com/c", "resolved", "c"), (9, "x.com/c", "resolved", "c"),
    ]


def test_bodies_move_once(spark):
    found = resolve_revisits(spark.createDataFrame([], SCHEMA))
    moved = [n for n in plan_nodes(found) if n.getClass().getSimpleName() == "ShuffleExchangeExec" and "body#" in n.output().toString()]
    assert len(moved) == 1
