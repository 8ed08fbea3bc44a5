"""Allow and block rules on url prefixes, applied as a sort-merge range join.

A rule names a host and a path prefix and covers the host's subdomains too.  Its
canonical key is the host with its labels reversed, a slash, then the path, so
that everything under the rule is one interval of keys.  A url has one key for
each domain it belongs to (``www.example.com``: ``com``, ``com.example``,
``com.example.www``).  Keys of urls and rules are sorted together; the sweep
carries the latest rule seen and the stack of rules that enclose it, and the
innermost one that still covers a key applies.  Of a url's keys, the longest rule
(host and path together) wins, then the longer host.

Defined results: a null url, or one without ``://``, has an empty host and path and
fits no rule; urls that no rule fits get ``default``; repeated rules count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from armwatch.llm.columns import ascii_lower

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with the rules that enclose it, outermost first, itself last."""
    keyed = rules.where("host != ''").select(
        F.concat(_reversed_host(F.split("host", r"\.")), F.lit("/"), "path").alias("key"),
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
    ).dropDuplicates(["key"])
    host_part = F.instr("key", "/")
    prefixes = keyed.select("key", F.explode(F.sequence(host_part, F.length("key"))).alias("n")).select(
        "key", F.expr("left(key, n)").alias("outer_key"))
    outer = keyed.select(F.col("key").alias("outer_key"), F.struct(
        F.length("key").alias("length"), F.col("key").alias("key"), "rule", "host_length", "verdict").alias("outer"))
    return prefixes.join(outer, "outer_key").groupBy("key").agg(F.sort_array(F.collect_list("outer")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule (null if none fits) and verdict appended.

    ``rules`` has host (lower case), path and verdict.  Equal urls are judged
    once.  Urls are spread over as many sweeps per top-level domain as there are
    shuffle partitions, each with that domain's rules, so no domain is one task.
    """
    spark = pages.sparkSession
    sweeps = int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = (pages.select(F.col(url_col).alias("url")).where("url is not null").distinct()
            .select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: _reversed_host(F.slice(labels, i, F.size(labels))))
    url_keys = urls.where("host != ''").select(
        F.explode(domains).alias("domain"), "path", "url").select(
        F.concat("domain", F.lit("/"), "path").alias("key"), "url",
        F.pmod(F.xxhash64("url"), F.lit(sweeps)).cast("int").alias("sweep"))
    stacks = _rule_stacks(rules)
    rule_keys = stacks.select("key", "stack", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("sweep"))
    sorted_keys = Window.partitionBy(F.substring_index(F.substring_index("key", "/", 1), ".", 1), "sweep").orderBy(
        "key", F.col("url").isNotNull())
    swept = (url_keys.unionByName(rule_keys, allowMissingColumns=True)
             .withColumn("stack", F.last("stack", ignorenulls=True).over(sorted_keys)).where("url is not null"))
    covering = F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"]))
    innermost = swept.withColumn("rule", F.try_element_at(covering, F.lit(-1))).where("rule is not null")
    best = innermost.groupBy("url").agg(F.max_by(
        F.struct("rule.rule", "rule.verdict"), F.struct("rule.length", "rule.host_length")).alias("found"))
    found = best.select(F.col("url").alias("_judged_url"), F.col("found.rule").alias("_rule"),
                        F.col("found.verdict").alias("_verdict"))
    return (pages.join(found, pages[url_col] == F.col("_judged_url"), "left")
            .withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col)), "rule": F.col("_rule"),
                          "verdict": F.coalesce("_verdict", F.lit(default))})
            .drop("_judged_url", "_rule", "_verdict"))
