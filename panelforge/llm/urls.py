"""URL filter: address rules, and trust that spreads over links between hosts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.text import stored

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class AddressRule:
    """``pattern`` is a host and a path, like ``example.net/en/``; ``verdict`` is allow or block."""

    verdict: str
    pattern: str


@dataclass(frozen=True)
class TrustSettings:
    """``damping`` is the share of trust passed on over links in each round.

    Rounds end once all ranks together change by less than ``tolerance``, which takes
    about 115 at these settings, however long the chains of links are; more than ``most_rounds`` are an error.
    A host is blocked when its distrust exceeds ``threshold`` times its trust and
    is at least ``least`` of what a blocked host starts each round with, on
    average.  Distrust that comes from far away, or spread over many hosts, is less.
    """

    damping: float = 0.85
    tolerance: float = 1e-8
    most_rounds: int = 1000
    threshold: float = 1.0
    least: float = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path of an address; both empty without ``://``."""
    part = lambda group: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), _CAPITALS, _SMALL), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[AddressRule]) -> Column:
    """The longest rule that fits, as a struct; NULL if none does.

    ``whole_host`` tells rules for all paths of a host from those for some.

    A rule fits its host and all subdomains where the path starts with the
    rule's path.
    """
    out = None
    for rule in sorted(rules, key=lambda r: -len(r.pattern)):
        site, slash, rest = rule.pattern.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        found = F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"), F.lit(rest == "").alias("whole_host"))
        out = F.when(fits, found) if out is None else out.when(fits, found)
    return out if out is not None else F.lit(None).cast("struct<rule:string,verdict:string,whole_host:boolean>")


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and ``links``, their number."""
    found = F.regexp_extract_all(F.col(html_col), F.lit(r"(?i)\bhref\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s>]+)"), F.lit(1))
    source, _ = host_and_path(F.col(url_col))
    links = pages.select(source.alias("source"), F.explode(found).alias("to"))
    links = links.select("source", F.translate("to", _CAPITALS, _SMALL).alias("target"))
    return links.where("source <> '' AND source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(links: DataFrame, seeds: DataFrame, settings: TrustSettings = TrustSettings()) -> DataFrame:
    """Personalised PageRank from ``seeds`` (``host``, ``weight``) along ``links``.

    Returns ``host`` and ``rank``.  Each round passes a host's rank to its
    targets in proportion to its links and returns the rest to the seeds, and
    is written to the shared work folder.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("all"))
    shares = stored(links.join(out, "source").select("source", "target", (F.col("links") / F.col("all")).alias("share")), "link-shares")
    total = seeds.agg(F.sum("weight")).first()[0] or 0
    start = stored(seeds.select("host", (F.col("weight") / max(total, 1)).alias("rank")), "seeds")
    rank = start
    if total == 0 or shares.isEmpty():
        return start
    restart = start.select("host", ((1 - settings.damping) * F.col("rank")).alias("rank"))
    for _ in range(settings.most_rounds):
        passed = shares.join(rank.withColumnRenamed("host", "source"), "source").select(
            F.col("target").alias("host"), (settings.damping * F.col("share") * F.col("rank")).alias("rank")
        )
        before = rank.select("host", F.lit(0.0).alias("rank"), F.col("rank").alias("before"))
        both = passed.unionByName(restart).withColumn("before", F.lit(0.0)).unionByName(before)
        both = stored(both.groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")), "ranks")
        change = both.agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0]
        rank = both.select("host", "rank")
        if change < settings.tolerance:
            return rank
    raise RuntimeError(f"ranks did not settle in {settings.most_rounds} rounds")


def judge_urls(
    pages: DataFrame, rules: Sequence[AddressRule], settings: TrustSettings = TrustSettings(), id_col: str = "page_id",
    url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Allow or block every page by its address and its host's standing.

    The longest fitting rule decides.  For other pages, trust spreads from
    hosts with allowed pages along links, and distrust from blocked hosts
    against them: a host that links to blocked hosts is distrusted.  A rule that
    blocks some paths only says nothing about its host.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``
    and ``distrust``.  Without an address or ``://``, host and path are empty and no rule fits;
    a host that no seed reaches is allowed.  Repeated rows are judged alike,
    each once.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("_found", longest_rule(F.col("host"), F.col("path"), rules))
    links = stored(host_links(pages, url_col, html_col), "links")
    seeds = judged.where("host <> '' AND (_found.whole_host OR _found.verdict = 'allow')").groupBy("host", F.col("_found.verdict").alias("verdict")).agg(F.count("*").alias("weight"))
    seeds = stored(seeds, "seed-pages")
    trust = spread(links, seeds.where("verdict = 'allow'"), settings).withColumnRenamed("rank", "trust")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    blocked = seeds.where("verdict = 'block'")
    least = settings.least * (1 - settings.damping) / max(blocked.count(), 1)
    distrust = spread(back, blocked, settings).withColumnRenamed("rank", "distrust")
    standing = trust.join(distrust, "host", "full").na.fill(0.0, ["trust", "distrust"])
    suspect = F.coalesce((F.col("distrust") > settings.threshold * F.col("trust")) & (F.col("distrust") >= least), F.lit(False))
    return judged.join(standing, "host", "left").select(
        "page_id", "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce(F.col("_found.verdict"), F.when(suspect, "block").otherwise("allow")).alias("verdict"), "trust", "distrust",
    )
