"""URL filters that follow redirects: a blocked address stays blocked under its other names.

Addresses that lead to the same page form one component of a graph whose edges are redirects and canonical
links. A rule for one address of a component decides for all addresses without a rule of their own; if the
component holds both kinds, allow wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import Scratch

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that only say where a visitor came from.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid)"


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, with its port; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """What servers treat as one address: no scheme, default port, tracking parameters, fragment or end slash."""
    rest = F.regexp_replace(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1), rf"(?<=[?&]){TRACKING}=[^&]*&?", "")
    return F.concat(F.regexp_replace(url_host(url), r":(?:80|443)$", ""), F.regexp_replace(rest, r"/?[?&]*$", ""))


def page_links(pages: DataFrame) -> DataFrame:
    """Edges (url, target) from canonical links and refresh redirects in ``pages`` (url, html)."""
    tags = {r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>": r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)",
            r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>": r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"}
    found = F.array(*[F.regexp_extract(F.regexp_extract("html", tag, 0), value, 1) for tag, value in tags.items()])
    root = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(?:/[^?#]*/|/)?", 0)
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return pages.select("url", F.explode(found).alias("target")).where("target <> '' and url is not null").select(
        "url", F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract("url", r"^[^:]*:", 0), target))
        .when(target.startswith("/"), F.concat(root, target))
        .otherwise(F.concat(F.regexp_replace(folder, "/?$", "/"), target)).alias("target"))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each URL: ``urls`` with columns ``rule`` and ``own`` (NULL without a rule).

    ``urls`` has distinct values in ``url``. A rule (host, path, verdict) fits its host and every subdomain
    if the URL's path starts with the rule's. Of equally long rules, allow wins.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fitting = urls.select("url", "path", F.explode(suffixes).alias("rule_host")).join(
        rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"), "rule_host").where(
        F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = fitting.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("size"), (F.col("verdict") == "allow").alias("allow"),
                                                     rule.alias("rule"), "verdict")).alias("best"))
    return urls.join(best, "url", "left").select(urls["*"], F.col("best.rule").alias("rule"), F.col("best.verdict").alias("own"))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Block or allow every row of ``pages`` (page_id, url, html) by ``rules`` (host, path, verdict).

    ``redirects`` (url, target) may add edges to those found in the pages. Returns ``page_id``, ``host``,
    ``path``, ``rule`` and ``verdict``. A URL without a rule takes the decision of its component, where
    allow beats block, and is allowed if there is none. URLs that are NULL or have no ``://`` have an empty
    host and path and are allowed. Rows that repeat a URL get the same verdict.
    """
    scratch = Scratch(pages.sparkSession, "url-rules")
    edges = page_links(pages)
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))
    edges = scratch.keep(edges.distinct())
    urls = pages.select("url").union(edges.select("url")).union(edges.select("target")).where("url like '%://%'").distinct()
    parsed = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                         F.xxhash64(address(F.col("url"))).alias("node"))
    judged = scratch.keep(matched_rules(parsed, rules))
    components = scratch.keep(connected_components(edges.select(
        F.xxhash64(address(F.col("url"))).alias("a"), F.xxhash64(address(F.col("target"))).alias("b"))))
    placed = scratch.keep(judged.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    decided = scratch.keep(placed.where("own is not null").groupBy("component").agg(
        F.max(F.col("own") == "allow").alias("allowed")))
    verdicts = placed.join(decided, "component", "left").select(
        F.col("url").alias("_url"), "rule",
        F.coalesce("own", F.when(~F.col("allowed"), "block"), F.lit("allow")).alias("verdict"))
    found = pages.select("page_id", "url").join(verdicts, F.col("url") == F.col("_url"), "left")
    return found.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
                        F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def pages_judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages under a small set of rules for top-level domains, hosts and language folders."""
    rules = spark.sql("""select * from values ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                         ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') as rules(host, path, verdict)""")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
