"""URL filtering by rules, and by trust that spreads along the links between hosts.

Hosts of allowed pages pass trust on to the hosts that they link to, and
hosts of blocked pages pass distrust back to the hosts that link to them.
Both are personalised PageRank, computed side by side.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import frames


class Rule(NamedTuple):
    """A verdict for pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Chance of following one more link, and the part of all scores that may be missing in the end.
DAMPING, TOLERANCE = 0.85, 1e-3
# Links between hosts for each part of the scores.
PART_LINKS = 1_000_000
# A host is blocked if its distrust less its trust exceeds this multiple of its share of all pages:
# what a host of average standing would have from its own pages alone.
THRESHOLD = 1 - DAMPING

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s>]+)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of ``url``; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between hosts (a, b, n) from ``pages`` (host, html), with their number.

    A subdomain and the domain above it belong to one owner and count as
    linked both ways.  Top-level domains are left out.
    """
    links = pages.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("b"))
    links = links.select("a", F.translate("b", _UPPER, _LOWER).alias("b"))
    hosts = pages.select("host").distinct().select(F.split("host", r"\.").alias("names"))
    # a.b.example.com is below b.example.com, and that below example.com.
    level = F.explode(F.expr("sequence(1, greatest(size(names) - 2, 1))"))
    owned = hosts.where(F.size("names") > 2).select("names", level.alias("level"))
    domain = lambda start: F.array_join(F.slice("names", start, F.size("names")), ".")
    owned = owned.select(domain(F.col("level")).alias("a"), domain(F.col("level") + 1).alias("b")).distinct()
    both = links.union(owned).union(owned.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.where("a <> b and a <> '' and b <> ''").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def spread(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust of every reached ``host``, from ``seeds`` (kind, host, score).

    Trust follows ``edges`` (a, b, n) and distrust runs against them, until
    less than ``tolerance`` of all scores is missing.  The scores of each
    kind add up to 1 at most.
    """
    ways = F.explode(
        F.array(
            F.struct(F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("to")),
            F.struct(F.lit("distrust").alias("kind"), F.col("b").alias("host"), F.col("a").alias("to")),
        )
    )
    flows = edges.select(ways.alias("way"), "n").select("way.*", "n")
    total = flows.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    flows = frames.checkpointed(flows.join(total, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("total")).alias("share")))
    # Many small steps follow: without this each would write as many files as the first one has tasks.
    parts = 1 + flows.count() // PART_LINKS
    start = seeds.select("kind", "host", (F.col("score") * (1 - DAMPING)).alias("score"))
    start = frames.checkpointed(start.coalesce(parts))
    scores, before = start, 0.0
    while True:
        passed = scores.join(flows, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score")
        )
        scores = passed.union(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = frames.checkpointed(scores.coalesce(parts))
        total = scores.agg(F.sum("score")).first()[0] or 0.0
        # Scores only grow, and each time by DAMPING of the last growth at most.
        if (total - before) * DAMPING / (1 - DAMPING) < tolerance:
            break
        before = total
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict for the url of every row of ``pages`` (page_id, url, html).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``.  A rule decides where one fits; elsewhere the host's trust
    and distrust do.  A null url has no host, and a host that no seed reaches
    is allowed.  Null pages have no links, and an empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    ruled = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = ruled.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "html", "found.rule", "found.verdict"
    )
    of = lambda verdict: F.count(F.when(F.col("verdict") == verdict, 1)).alias(verdict)
    counts = frames.checkpointed(ruled.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), of("allow"), of("block")))
    totals = counts.agg(*(F.sum(c).alias(c) for c in ("pages", "allow", "block"))).first()
    share = lambda c: F.col(c) / F.lit(totals[c] or 1)
    kinds = F.explode(
        F.array(
            F.struct(F.lit("trust").alias("kind"), share("allow").alias("score")),
            F.struct(F.lit("distrust").alias("kind"), share("block").alias("score")),
        )
    )
    seeds = counts.select("host", kinds.alias("seed")).select("seed.kind", "host", "seed.score").where("score > 0")
    scores = spread(host_edges(ruled), seeds)
    excess = F.col("distrust") - F.col("trust") > THRESHOLD * share("pages")
    verdicts = counts.join(scores, "host").select("host", F.when(excess, "block").otherwise("allow").alias("of_host"))
    return ruled.drop("html").join(verdicts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "of_host", F.lit("allow")).alias("verdict")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    return judge_urls(frames.read(spark, folder, "pages"))
