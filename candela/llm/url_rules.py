"""Allow and block rules for URLs, matched by a sorted sweep over nested key ranges.

A host is written backwards (``net.example.``), so a rule's host and all its
subdomains are one range of keys, and ranges of different rules either nest or
lie apart. Rules and URLs are merged in key order. Each range that opens raises
the height of a stack and each that closes lowers it, so the rule on top of the
stack at a URL is the last one that opened at the URL's height. One sweep finds
the rule hosts around a URL, a second one the longest rule path under each.

The URLs are dealt out evenly by a hash and every part of them is swept against
all rules, so a host with very many URLs doesn't end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAST = "\U0010ffff"  # sorts behind every other character
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    return F.coalesce(F.when(F.instr(url, "://") > 0, F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty without ``://``."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    return F.coalesce(F.when(F.instr(url, "://") > 0, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)), F.lit(""))


def backwards(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


def innermost(points: DataFrame, ranges: DataFrame, parts: int) -> DataFrame:
    """``points`` with ``top``: that of the longest ``prefix`` in ``ranges`` with which their ``key`` starts, else null.

    ``points`` has the columns ``part`` (0 to ``parts`` - 1), ``key`` and
    ``point``; ``ranges`` has ``prefix``, without repeats, and ``top``.
    """
    everywhere = ranges.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    none = lambda df, name: F.lit(None).cast(df.schema[name].dataType)
    event = lambda df, key, order, step, top, point: df.select("part", key.alias("key"), F.lit(order).alias("order"), F.lit(step).alias("step"), top.alias("top"), point.alias("point"))
    events = (
        event(everywhere, F.col("prefix"), 0, 1, F.col("top"), none(points, "point"))
        .union(event(points, F.col("key"), 1, 0, none(ranges, "top"), F.col("point")))
        .union(event(everywhere, F.concat("prefix", F.lit(LAST)), 2, -1, none(ranges, "top"), none(points, "point")))
    )
    so_far = lambda *by: Window.partitionBy(*by).orderBy("key", "order").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("height", F.sum("step").over(so_far("part")))
    swept = swept.withColumn("top", F.last("top", ignorenulls=True).over(so_far("part", "height")))
    return swept.where(F.col("order") == 1).select("part", "point", F.when(F.col("height") > 0, F.col("top")).alias("top"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its
    host and all subdomains if the URL's path starts with the rule's. Of several
    the longest wins (host and path together, then the longer host); repeated
    rules with different verdicts block. URLs that no rule fits get ``default``
    and a null rule. Null URLs and those without ``://`` have an empty host and path.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rules = rules.where(F.col("host") != "").select(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.groupBy("host", "path").agg(F.max(F.struct((F.col("verdict") == "block").alias("b"), "verdict"))["verdict"].alias("verdict"))

    # The rule hosts around each rule host, itself included.
    hosts = rules.select("host", backwards(F.col("host")).alias("key")).distinct()
    labels = F.split(F.col("host"), "\\.")
    outer = hosts.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.array_join(F.slice(F.reverse(labels), 1, i), "."), F.lit(".")))).alias("around"))
    nested = outer.join(hosts.select(F.col("key").alias("around")), "around").groupBy(F.col("key").alias("prefix")).agg(F.collect_set("around").alias("top"))

    urls = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    urls = urls.groupBy("page_id", "host", "path").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    part = F.pmod(F.xxhash64("page_id", "path"), F.lit(parts)).cast("int").alias("part")
    by_host = innermost(urls.select(part, backwards(F.col("host")).alias("key"), F.struct(*urls.columns).alias("point")), nested, parts)

    by_path = by_host.select("part", "point", F.explode_outer("top").alias("around"))
    by_path = by_path.select("part", "point", F.concat(F.coalesce("around", F.lit("")), F.lit(" "), F.col("point.path")).alias("key"))
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("of_host"), F.concat("host", "path").alias("rule"), "verdict")
    paths = rules.select(F.concat(backwards(F.col("host")), F.lit(" "), F.col("path")).alias("prefix"), rule.alias("top"))
    best = innermost(by_path, paths, parts).groupBy("point").agg(F.max("top").alias("top"))
    return best.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("point.copies")))).select(
        "point.page_id", "point.host", "point.path", "top.rule", F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )
