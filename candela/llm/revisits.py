"""Resolution of not-modified captures in web archives.

A crawler that revisits an unchanged page stores only that the server said so.
Such a capture is resolved to the latest earlier full response of the same
canonical URL, if the validators agree, and takes over its headers with those
that a not-modified response may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.url_rules import host_of

# Header fields that a 304 response is allowed to renew.
RENEWED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and default port, path without trailing slash, query without tracking fields, no fragment.

    The scheme is dropped, since archives hold the same page under both.
    """
    rest = F.regexp_replace(F.substring(url, F.instr(url, "://") + 3, F.length(url)), "#.*$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(rest, "\\?(.*)$", 1), "&"), lambda f: (f != "") & ~f.startswith("utm_"))), "&")
    path = F.regexp_replace(F.regexp_extract(rest, "^[^/?]*([^?]*)", 1), "/+$", "")
    host = F.regexp_replace(F.regexp_replace(host_of(url), "^www\\.", ""), ":(80|443)$", "")
    return F.when(F.instr(url, "://") > 0, F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))).otherwise(url)


def resolve_revisits(captures: DataFrame, span: str = "day") -> DataFrame:
    """``record_id, url_key, ts, response_id, outcome, headers`` for every not-modified capture.

    ``captures`` has ``record_id, url, ts, status, headers`` (a map with
    lower-case names). Status 304 marks a revisit, 200 a full response. The
    outcome is ``resolved``, ``changed`` when the entity tags, or without them
    the modification times, differ or are missing, or ``unknown`` when no
    earlier response exists; only resolved captures have an id and merged
    headers. Of responses at the same time the one with the largest id counts,
    and a response at the time of the revisit isn't earlier. Captures without a
    URL or time are unknown.

    Each URL's history is cut into spans of time. The last response of the spans
    before is carried into each span, so a URL with very many captures is
    worked on in many tasks.
    """
    headers = lambda side: F.coalesce(side, F.create_map().cast("map<string,string>"))
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("url_key"), "ts", F.date_trunc(span, "ts").alias("span"), "status", headers(F.col("headers")).alias("headers"))
    response = F.struct("ts", "record_id", F.map_entries("headers").alias("headers"))
    full = F.when((F.col("status") == 200) & F.col("ts").isNotNull() & F.col("url_key").isNotNull(), response)
    rows = rows.withColumn("full", full)

    last = rows.where(F.col("full").isNotNull()).groupBy("url_key", "span").agg(F.max("full").alias("last"))
    spans = rows.where(F.col("status") == 304).select("url_key", "span").distinct().join(last, ["url_key", "span"], "full")
    before = Window.partitionBy("url_key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("url_key", "span", F.last("last", ignorenulls=True).over(before).alias("carried"))

    order = Window.partitionBy("url_key", "span").orderBy("ts", F.col("status").desc(), "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("within", F.last("full", ignorenulls=True).over(order)).where(F.col("status") == 304).join(carried, ["url_key", "span"], "left")
    return _merged(found.withColumn("response", F.coalesce("within", "carried")))


def _merged(found: DataFrame) -> DataFrame:
    """Check the validators of each capture against its ``response`` and merge the headers."""
    own, old = F.col("headers"), F.map_from_entries("response.headers")
    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    tags = F.when(own["etag"].isNotNull() & F.col("old")["etag"].isNotNull(), weak(own["etag"]) == weak(F.col("old")["etag"]))
    agree = F.coalesce(tags, own["last-modified"] == F.col("old")["last-modified"], F.lit(False))
    outcome = F.when(F.col("response").isNull(), "unknown").when(agree, "resolved").otherwise("changed")
    renewed = F.map_filter(own, lambda name, value: name.isin(RENEWED) & value.isNotNull())
    merged = F.map_concat(F.map_filter("old", lambda name, value: ~F.map_contains_key(renewed, name)), renewed)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("old", old).withColumn("outcome", outcome).select(
        "record_id", "url_key", "ts", F.when(resolved, F.col("response.record_id")).alias("response_id"), "outcome", F.when(resolved, merged).alias("headers")
    )
