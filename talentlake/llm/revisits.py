"""Resolving not-modified captures of a web archive.

A revisit record says that a page had not changed since an earlier capture.  It
is joined to the latest earlier full response of the same canonical URL.  If
their validators agree, the record gets that response's body and its headers,
updated by those that a not-modified answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 answer sends to update the stored response (RFC 9110, 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
# Query parameters that do not change the page.
IDLE_PARAMETERS = r"^(utm_[^=]*|ref|fbclid|gclid|sessionid)(=|$)"
# Captures of a URL are searched by spans of this many seconds, so that a URL with
# very many captures is spread over tasks.
SPAN = 86_400


def canonical_url(url: str | Column) -> Column:
    """Host in lower case without www and default port, path without a last
    slash, other parameters in order, no scheme and no fragment."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(F.split(F.regexp_extract(url, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(IDLE_PARAMETERS))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def _bare(tag: str | Column) -> Column:
    """An entity tag for weak comparison."""
    return F.regexp_replace(tag, r"^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit with what it stands for.

    ``records`` has record_id, url, captured_at, kind (response or revisit),
    status, headers (lower-case names) and body.  Returned are record_id, url,
    captured_at, ``response_id`` (the latest earlier response with status 200,
    of equal times the one with the largest id), ``outcome``, and, where that is
    ``resolved``, status, merged headers and body.  Other outcomes: ``changed``
    (an entity tag or, without one, a modification time differs), ``unchecked``
    (no validator on both sides) and ``missing`` (no earlier response, or no URL
    or time).  Every revisit gives one row, also where record_ids are null or
    repeated.  Of responses alike in page, time and record_id one is used.
    """
    tag, modified = F.col("headers")["etag"], F.col("headers")["last-modified"]
    own = [F.when(F.col("kind") == "revisit", F.col(c)).alias(name) for c, name in (("url", "url"), ("captured_at", "captured_at"), ("headers", "new"))]
    slim = records.select("record_id", canonical_url("url").alias("page"), F.unix_micros("captured_at").alias("at"), "kind", "status", tag.alias("tag"), modified.alias("modified"), *own)
    slim = slim.withColumn("span", F.floor(F.col("at") / (SPAN * 1_000_000)))
    full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("at").isNotNull() & F.col("page").isNotNull()
    slim = slim.withColumn("response", F.when(full, F.struct("at", "record_id", "tag", "modified")))

    # The latest response of each span, then of all earlier spans together.
    spans = slim.where("response is not null").groupBy("page", "span").agg(F.max("response").alias("last"))
    revisits = slim.where("kind = 'revisit'")
    asked = revisits.select("page", "span").distinct().withColumn("last", F.lit(None).cast(spans.schema["last"].dataType))
    by_span = spans.union(asked).groupBy("page", "span").agg(F.max("last").alias("last"))
    earlier = F.max("last").over(Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    by_span = by_span.select("page", "span", earlier.alias("earlier"))
    within = F.max("response").over(Window.partitionBy("page", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    found = slim.withColumn("same_span", within).where("kind = 'revisit'").join(by_span, ["page", "span"], "left")
    found = found.withColumn("source", F.coalesce("same_span", "earlier"))

    same_tag, same_time = _bare("tag") == _bare("source.tag"), F.col("modified") == F.col("source.modified")
    agrees = F.coalesce(same_tag, same_time)
    outcome = F.when(F.col("source").isNull(), "missing").when(agrees.isNull(), "unchecked").when(agrees, "resolved").otherwise("changed")
    found = found.select("record_id", "url", "captured_at", "new", F.col("source.record_id").alias("response_id"), outcome.alias("outcome"), "page", F.col("source.at").alias("at"))

    # The whole response is found again by page, time and record_id.  They are one
    # column, so that bodies move once, for the removal of repeats and the join.
    key = F.struct(canonical_url("url").alias("page"), F.unix_micros("captured_at").alias("at"), F.col("record_id").alias("id"))
    stored = records.where("kind = 'response' and status = 200").select(key.alias("key"), "status", F.col("headers").alias("old"), "body")
    stored = stored.repartition("key").dropDuplicates(["key"]).withColumnRenamed("key", "stored")
    found = found.withColumn("source", F.struct("page", "at", F.col("response_id").alias("id")))
    joined = found.join(stored, (F.col("source") == F.col("stored")) & (F.col("outcome") == "resolved"), "left")
    updates = F.map_filter("new", lambda k, v: k.isin(*UPDATED_HEADERS))
    kept = F.map_filter("old", lambda k, v: ~F.coalesce(F.map_contains_key(updates, k), F.lit(False)))
    headers = F.when(F.col("old").isNotNull(), F.map_concat(kept, F.coalesce(updates, F.create_map().cast("map<string,string>"))))
    return joined.select("record_id", "url", "captured_at", "response_id", "outcome", "status", headers.alias("headers"), "body")
