"""Allow and block pages by rules for hosts and paths, and by what their hosts are linked with.

Rules decide first. For all other pages the host decides: trust spreads from hosts whose pages are
allowed along links, as in personalised PageRank; distrust spreads from hosts whose pages are
blocked against the links, to those who link there. Subdomains count as linked with the domain
above them, in both directions, unless it is a public suffix such as ``co.uk``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.scratch import stored

# Host, path prefix and verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
LINKED_HOST = r'(?i)\bhref\s*=\s*["\']?[a-z][a-z0-9+.-]*://([^/?#"\'\s>]+)'
# Domains below which anyone can register a name: unrelated sites share them.
PUBLIC_SUFFIX = r"^([^.]*|(ac|co|com|edu|go|gob|gov|gouv|ltd|mil|ne|net|nom|or|org|plc|sch)\.[a-z]{2})$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """The rules as a table (rule_host, rule_path, decision), parsed from one literal however many there are."""
    rows = json.dumps([dict(zip(("rule_host", "rule_path", "decision"), r)) for r in rules])
    parsed = F.from_json(F.lit(rows), "array<struct<rule_host:string,rule_path:string,decision:string>>")
    return spark.range(1).select(F.inline(parsed))


def domains_of(host: Column) -> Column:
    """The host and all domains above it, the longest first."""
    labels = F.split(host, "[.]")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each different (host, path) that a rule fits: the longest one, written as host and path, and its verdict.

    Rules are looked up, not tried: by the domains above a host, then by the starts of the path in
    the lengths that rules for this domain have.
    """
    lengths = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    tried = (urls.select("host", "path").distinct().withColumn("rule_host", F.explode(domains_of(F.col("host"))))
             .join(lengths, "rule_host").withColumn("length", F.explode("lengths")).where("length <= length(path)")
             .withColumn("rule_path", F.expr("left(path, length)")))
    best = F.max(F.struct(F.length(F.concat("rule_host", "rule_path")), "rule_host", "rule_path", "decision"))
    return (tried.join(rules, ["rule_host", "rule_path"]).groupBy("host", "path").agg(best.alias("best"))
            .select("host", "path", F.concat("best.rule_host", "best.rule_path").alias("rule"), F.col("best.decision").alias("ruled")))


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct links (a, b) between the known hosts."""
    linked = (pages.select(F.col("host").alias("a"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)))).alias("b"))
              .withColumn("b", F.translate("b", UPPER, LOWER)).distinct())
    up = (hosts.select(F.col("host").alias("a"), F.regexp_extract("host", r"^[^.]*\.(.+)$", 1).alias("b"))
          .where(~F.col("b").rlike(PUBLIC_SUFFIX)))
    known = hosts.select(F.col("host").alias("b"))
    both = up.unionByName(up.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (linked.unionByName(both).where("a <> b and a <> '' and b <> ''").distinct()
            .join(known, "b").join(known.withColumnRenamed("b", "a"), "a"))


def spread(hosts: DataFrame, links: DataFrame, damping: float, least: float) -> DataFrame:
    """Personalised PageRank from two seeds at once: trust from ``allowed`` along the links, distrust from
    ``blocked`` against them. A host starts with part of its seed. Each round passes what a host got in
    the round before on, in equal shares, to every host that a link leads to, until no score grows by
    ``least`` or more. Returns host, trust and distrust."""
    directed = links.select("a", "b", F.lit("trust").alias("kind")).unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"), F.lit("distrust").alias("kind")))
    shares = stored(directed.join(directed.groupBy("a", "kind").agg(F.count("*").alias("out")), ["a", "kind"]))
    got = stored(hosts.select("host", F.explode(F.create_map(
        F.lit("trust"), "allowed", F.lit("distrust"), "blocked")).alias("kind", "seed"))
        .select("host", "kind", ((1 - damping) * F.col("seed")).alias("score")))
    scores, largest = got, least
    while largest >= least:
        got = stored(shares.join(got.where("score > 0").withColumnRenamed("host", "a"), ["a", "kind"])
                     .groupBy(F.col("b").alias("host"), "kind").agg((damping * F.sum(F.col("score") / F.col("out"))).alias("score")))
        scores, largest = scores.unionByName(got), got.agg(F.max("score")).first()[0] or 0.0
    of_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score"))).alias(kind)
    return scores.groupBy("host").agg(of_kind("trust"), of_kind("distrust"))


def judged_pages(pages: DataFrame, rules: DataFrame | Sequence[tuple[str, str, str]] = RULES, threshold: float = 0.02,
                 damping: float = 0.85) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict, and trust and distrust of its host.

    ``pages`` has page_id, url and html; other columns are ignored. ``rules`` are tuples of host, path
    and verdict, or a table of them (rule_host, rule_path, decision). A rule fits its host and all
    subdomains if the path starts with the rule's; the longest wins. Without a rule, a page is
    blocked when its host's distrust exceeds its trust by more than ``threshold``. A URL that is null
    or has no ``://`` has an empty host, which no link reaches: it is allowed.
    """
    host, path = host_and_path(F.col("url"))
    texts = pages.select(host.alias("host"), "html")
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules if isinstance(rules, DataFrame) else rule_table(pages.sparkSession, rules)
    placed = stored(placed.join(longest_rules(placed, rules), ["host", "path"], "left"))
    share = lambda decision: F.avg(F.when(F.col("ruled") == decision, 1.0).otherwise(0.0))
    hosts = placed.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    # Domains above the hosts pass scores on between their subdomains, with or without pages.
    above = hosts.select(F.explode(F.expr(
        "transform(sequence(1, greatest(size(split(host, '[.]')) - 2, 1)), i -> array_join(slice(split(host, '[.]'), i + 1, 1000), '.'))"
    )).alias("host")).where(~F.col("host").rlike(PUBLIC_SUFFIX)).distinct().join(hosts, "host", "left_anti")
    hosts = stored(hosts.unionByName(above.select("host", F.lit(0.0).alias("allowed"), F.lit(0.0).alias("blocked"))))
    links = stored(host_links(texts, hosts))
    standing = spread(hosts, links, damping, threshold / 100)
    by_host = F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")
    return (placed.join(standing, "host")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "trust", "distrust"))
