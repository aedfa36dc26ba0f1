"""Judging urls by rules and, where no rule fits, by trust that spreads over links between hosts.

Hosts of allowed pages are trusted seeds and hosts of blocked pages are distrusted ones.  Two
personalised PageRanks run together: trust follows the links, distrust goes against them, since a
host that links to a bad one is suspect.  Everything is a DataFrame operation."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyrank.llm.common import join_checked
from lobbyrank.session import cut_lineage, store_step


@dataclass(frozen=True)
class UrlRule:
    """A rule for a domain with all its subdomains and the paths that start with ``path``."""
    domain: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.domain + self.path


RULES = (UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
         UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"))
STEPS_AT_ONCE = 3  # before the plan is cut
FEW_WAYS = 2_000_000  # ways over two links that are joined to longer links
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty without ``://``."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.domain) | host.endswith("." + r.domain)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links (src, dst, n) between different hosts: links in the html that name a host, and one each way
    between a host and the domain above it (not a top-level one), as both have one owner."""
    targets = F.array_distinct(F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(r"(?i)href\s*=\s*[\"']?((?:[a-z][a-z0-9+.-]*:)?//[^\"'\s>]+)"), 1))
    linked = pages.select(F.col("host").alias("src"), F.explode(targets).alias("url")).select(
        "src", host_of(F.regexp_replace("url", "^//", "http://")).alias("dst"))
    above = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    family = pages.select("host").distinct().select("host", above.alias("up"))
    family = family.select(F.explode(F.array(F.struct(F.col("host").alias("src"), F.col("up").alias("dst")),
                                             F.struct(F.col("up").alias("src"), F.col("host").alias("dst")))
                                     ).alias("l")).select("l.*")
    return linked.union(family).where("src <> dst and src <> '' and dst <> ''").groupBy(
        "src", "dst").agg(F.count("*").cast("double").alias("n"))


def spread(links: DataFrame, seeds: DataFrame, damping: float, unsettled: float = 1e-6) -> DataFrame:
    """Personalised PageRank of several kinds at once: ``links`` (kind, src, dst, share) with shares
    that sum to 1 over a source, ``seeds`` (kind, host, seed) that sum to 1 over a kind.  Returns
    (kind, host, score).

    What arrives over one more link shrinks by ``damping``, so the number of links to follow results from
    ``unsettled``, the most that may be missing from the sum of a kind's scores.  Hosts more links away
    from every seed have no row.

    While there are few ways over two links, they are joined to links twice as long.  The scores then hold
    what arrives over twice as many links, and a few passes suffice.  In larger graphs the rest is followed
    link by link."""
    length = 1 + math.ceil(math.log(unsettled) / math.log(damping))
    scores = store_step(seeds.select("kind", "host", (F.col("seed") * (1 - damping)).alias("score")))
    links = store_step(links.select("kind", F.col("src").alias("host"), "dst",
                                    (damping * F.col("share")).alias("share")))

    def moved(scores: DataFrame) -> DataFrame:
        # Both sides grow with the number of hosts, so neither is ever broadcast.
        return scores.join(links.hint("merge"), ["kind", "host"]).select(
            "kind", F.col("dst").alias("host"), (F.col("score") * F.col("share")).alias("score"))

    def added(scores: DataFrame, more: DataFrame) -> DataFrame:
        return scores.union(more).groupBy("kind", "host").agg(F.sum("score").alias("score"))

    reached = 1
    while reached < length and ways_over_two(links) <= FEW_WAYS:
        scores = store_step(added(scores, moved(scores)))
        reached *= 2
        if reached < length:
            onward = links.select("kind", F.col("host").alias("dst"), F.col("dst").alias("end"),
                                  F.col("share").alias("next"))
            links = store_step(links.join(onward.hint("merge"), ["kind", "dst"]).groupBy(
                "kind", "host", F.col("end").alias("dst")).agg(F.sum(F.col("share") * F.col("next")).alias("share")))
    first = scores
    for step in range(1, math.ceil(length / reached)):
        scores = added(first, moved(scores))
        if step % STEPS_AT_ONCE == 0:
            scores = store_step(scores)
    return scores


def ways_over_two(links: DataFrame) -> float:
    """How many ways over two of the ``links`` (kind, host, dst) there are."""
    ends = links.select("kind", F.explode(F.array(
        F.struct("host", F.lit(1).alias("out"), F.lit(0).alias("into")),
        F.struct(F.col("dst").alias("host"), F.lit(0).alias("out"), F.lit(1).alias("into")))).alias("end"))
    counts = ends.groupBy("kind", "end.host").agg(F.sum("end.out").alias("out"), F.sum("end.into").alias("into"))
    # Real numbers, as the product can pass what a long holds.
    return counts.agg(F.sum(F.col("out").cast("double") * F.col("into"))).first()[0] or 0


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES,
               damping: float = 0.85, tolerance: float = 1.0) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, html).  Returns ``page_id``, ``host``, ``path``,
    ``rule`` (the longest that fits, else null), ``verdict`` (the rule's, else by the host's scores),
    ``trust`` and ``distrust`` (of the host; 0 when nothing reaches it).

    Without a rule, a page is blocked if its host's distrust is over ``tolerance`` times its trust.
    Hosts that neither reaches are allowed, as are null urls and urls without ``://``, whose host
    and path are empty.  A null html has no links.  Repeated rows are each judged."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                         F.col("html").cast("string"))
    ruled = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))

    edges = host_links(ruled)
    edges = edges.select(F.lit("allow").alias("kind"), "src", "dst", "n").union(
        edges.select(F.lit("block"), F.col("dst"), F.col("src"), "n"))
    out = edges.groupBy("kind", "src").agg(F.sum("n").alias("all"))
    shares = cut_lineage(edges.join(out, ["kind", "src"]).select(
        "kind", "src", "dst", (F.col("n") / F.col("all")).alias("share")))
    seeds = ruled.where("fit is not null and host <> ''").groupBy(
        F.col("fit.verdict").alias("kind"), "host").agg(F.count("*").alias("n"))
    total = seeds.groupBy("kind").agg(F.sum("n").alias("all"))
    seeds = cut_lineage(seeds.join(total, "kind").select(
        "kind", "host", (F.col("n") / F.col("all")).alias("seed")))

    part = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0))
    scores = cut_lineage(spread(shares, seeds, damping).groupBy("host").agg(
        part("allow").alias("trust"), part("block").alias("distrust")))
    judged = join_checked(ruled.drop("html"), scores, "host", "left").fillna(
        0.0, ["trust", "distrust"])
    by_links = F.when(F.col("distrust") > tolerance * F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", by_links).alias("verdict"), "trust", "distrust")
