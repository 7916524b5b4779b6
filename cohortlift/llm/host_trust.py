"""URL filtering by rules and by trust that spreads over links between hosts.

Rules judge the urls they fit.  The rest is judged by host.  Trust starts at hosts whose pages
rules allow and follows links forward (whom trusted hosts link to is trusted); distrust starts at
hosts whose pages rules block and follows links backward (who links to blocked hosts is
distrusted).  Both are personalised PageRank scores, computed by joins and sums over the edges.
Each is judged as a share of what the host would get if all hosts were seeds, which does not
shrink as the graph grows or as more hosts share a neighbour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import cut_lineage

# How often a random walk follows a link instead of starting again at a seed.
DAMPING = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# An absolute link in an anchor, up to the end of its host.
_LINK_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``site`` is a host, a slash and the start of a path, like ``example.com/en/``."""

    verdict: str
    site: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.site.partition("/")[2]


SITE_RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    A rule fits its host and all subdomains, on paths that begin with its own.  Of equally
    long rules the one with the longer host wins, then the one that blocks.
    """
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.site), len(r.host), r.verdict == "block")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        best = F.when(fits, F.struct(F.lit(rule.site).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(best)
    return best


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (``source``, ``target``, ``weight``) in pages' html.

    ``pages`` has host and html.  A host is also linked both ways with the domain that it
    belongs to, if that domain has pages too.
    """
    anchors = (
        pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK_HOST), 1)).alias("target"))
        .select(F.col("host").alias("source"), F.translate("target", _UPPER, _LOWER).alias("target"))
    )
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    hosts = pages.select("host").distinct()
    family = hosts.select("host", parent.alias("parent")).join(hosts.select(F.col("host").alias("parent")), "parent", "left_semi").where("parent != ''")
    family = family.select(F.explode(F.array(
        F.struct(F.col("host").alias("source"), F.col("parent").alias("target")),
        F.struct(F.col("parent").alias("source"), F.col("host").alias("target")),
    )).alias("edge")).select("edge.*")
    return (
        anchors.unionByName(family)
        .where("source != target and source != '' and target != ''")
        .groupBy("source", "target")
        .agg(F.count("*").cast("double").alias("weight"))
    )


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, steps: int = 8, cut_every: int = 4) -> DataFrame:
    """PageRank of every host from seeds: ``host, trust, distrust``, and ``trust_of_all`` and
    ``distrust_of_all``, which it would have if every host were a full seed.

    ``seeds`` has host, trusted and blocked, each from 0 to 1; null counts as 0.  A host divides what
    it passes on among its links: trust among those that it links to, distrust among those that link
    to it.  What is still to come after ``steps`` steps is under ``damping ** steps`` of the whole.
    """
    total = lambda by: links.groupBy(by).agg(F.sum("weight").alias("total"))
    flow = lambda kind, start, end: links.join(total(start), start).select(
        F.lit(kind).alias("kind"), F.col(start).alias("host"), F.col(end).alias("to"), (damping * F.col("weight") / F.col("total")).alias("share")
    )
    flows = cut_lineage(flow("trust", "source", "target").unionByName(flow("distrust", "target", "source")))
    linked = links.select(F.explode(F.array("source", "target")).alias("host"), F.lit(0.0).alias("trusted"), F.lit(0.0).alias("blocked"))
    hosts = seeds.select("host", "trusted", "blocked").unionByName(linked).groupBy("host").agg(F.max("trusted").alias("trusted"), F.max("blocked").alias("blocked"))
    start = cut_lineage(hosts.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trusted"), F.lit("distrust"), F.col("blocked"))).alias("kind", "seed")).select(
        "host", "kind", ((1 - damping) * F.coalesce("seed", F.lit(0.0))).alias("score"), F.lit(1 - damping).alias("of_all")
    ))
    scores = start
    for step in range(1, steps + 1):
        moved = scores.join(flows, ["host", "kind"]).select(F.col("to").alias("host"), "kind", *[(F.col(c) * F.col("share")).alias(c) for c in ("score", "of_all")])
        scores = start.unionByName(moved).groupBy("host", "kind").agg(F.sum("score").alias("score"), F.sum("of_all").alias("of_all"))
        if step % cut_every == 0 and step < steps:
            scores = cut_lineage(scores)
    of = lambda kind, c: F.sum(F.when(F.col("kind") == kind, F.col(c)))
    return scores.groupBy("host").agg(
        of("trust", "score").alias("trust"), of("distrust", "score").alias("distrust"), of("trust", "of_all").alias("trust_of_all"), of("distrust", "of_all").alias("distrust_of_all")
    )


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES, threshold: float = 0.5) -> DataFrame:
    """Judge every page: page_id, host, path, rule, verdict, trust, distrust.

    A rule decides where one fits.  Elsewhere a host is blocked when its share of distrust exceeds
    its share of trust by ``threshold``.  A host with pages that rules fit is a seed as far as they
    make up its pages, and counts in its own shares; any other is judged by its links alone.
    A null url, or one without ``://``, has an empty host and path, which no rule fits, and is
    allowed.
    """
    judged = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.coalesce((F.col("match.verdict") == verdict).cast("double"), F.lit(0.0)))
    seeds = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked"))
    own = F.when(F.col("trusted") + F.col("blocked") > 0, 0.0).otherwise(1 - DAMPING)
    # Rounding clears what sums in another order would leave of nothing.
    part = lambda kind: F.coalesce(F.try_divide(F.round(kind, 9), F.round(F.col(f"{kind}_of_all") - own, 9)), F.lit(0.0)).alias(kind)
    hosts = spread(seeds, host_links(judged)).join(seeds, "host").select("host", part("trust"), part("distrust"))
    by_host = F.when(F.col("distrust") - F.col("trust") >= threshold, "block").otherwise("allow")
    return judged.drop("html").join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the url of every row of ``<sf_dir>/pages.parquet``."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
