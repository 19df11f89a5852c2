"""Allow and block rules for urls, found by a sorted sweep.

A rule names a host and the start of a path, and fits that host and all of its
subdomains. Written from its last label on (``com.example.www.``), a host that a
rule fits starts with the rule's host, so each rule covers an interval of the
sorted keys. Such intervals nest or lie apart; they never overlap in part. A
sweep over urls and rules in that order therefore finds all rules for a url's
host on the stack that the last rule before it has opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rules of the production run: host, path, verdict.
RULES = (
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host from the last to the first, each with a dot after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def enclosing_hosts(host: Column) -> Column:
    """The host, its parent domain and so on up to the last label."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def with_stacks(rules: DataFrame) -> DataFrame:
    """One row per host that has rules: its key, and all rules for it and the domains around it.

    ``rules`` has host, path and verdict. Of rules with the same host and path
    a block outweighs an allow.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    around = rules.select("host").distinct().select(
        host_key(F.col("host")).alias("key"), F.explode(enclosing_hosts(F.col("host"))).alias("host"))
    return around.join(rules, "host").groupBy("key").agg(F.collect_list(F.struct(
        (F.char_length("host") + F.char_length("path")).alias("length"), F.char_length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"), "verdict", host_key(F.col("host")).alias("key"), "path")).alias("stack"))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Return page_id, host, path, rule and verdict of every page.

    ``pages`` needs page_id and url, ``rules`` host, path and verdict. The
    longest fitting rule decides; of equally long ones that of the longer host.
    Without one, ``rule`` is null and ``default`` holds. A url that is null or
    has no ``://`` has an empty host and path and fits no rule. Repeated rows
    are returned as often as they come, and page ids may be null.

    Urls are dealt over as many sweeps as the session has shuffle partitions,
    by a hash of url and id, so no host gathers in one task. The rules, few
    beside the urls, go into each sweep.
    """
    sweeps = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.pmod(F.xxhash64("url", "page_id"), F.lit(sweeps)).alias("sweep"), F.lit(1).alias("kind"))
    opened = with_stacks(rules).select(
        "key", "stack", F.lit(0).alias("kind"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))).alias("sweep"))
    in_order = Window.partitionBy("sweep").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    met = (urls.withColumn("key", host_key(F.col("host"))).unionByName(opened, allowMissingColumns=True)
           .withColumn("stack", F.last("stack", ignorenulls=True).over(in_order)).where("kind = 1"))
    best = F.array_max(F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"]) & F.startswith(F.col("path"), r["path"])))
    return met.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the production rules on every page."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge(spark.read.parquet(f"{folder}/pages.parquet"), rules)
