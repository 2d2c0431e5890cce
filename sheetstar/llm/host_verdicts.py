"""Allow or block web pages by host rules, and by trust that spreads over links.

Rules decide where they fit. For all other pages the host decides, by two
personalised PageRanks over the links between hosts: trust restarts at hosts with
allowed pages and follows links, distrust restarts at hosts that are mostly
blocked and follows links backwards. A host is blocked if it has more distrust
than trust. Links to neutral hosts take nothing away from either, and it makes no
difference to an untrusted host how many others link to the same blocked one.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetstar.sources.scratch import written

DAMPING = 0.8
#: What is still on its way after so many steps is under a hundredth of a seed.
STEPS = 21
STEPS_PER_TABLE = 7
#: A host of which more than this share is blocked is distrusted. Below, the rules only mean a part of it.
MOSTLY = 0.5

_LINK = r"""(?i)<a\s[^<>]*?href\s*=\s*["']?\s*(?:https?:)?(//[^/?#"'\s<>][^"'\s<>]*)"""


@dataclass(frozen=True)
class HostRule:
    """Fits the host and its subdomains where the path starts as given."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    HostRule("block", "net"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _by_rule(pages: DataFrame, rules: tuple[HostRule, ...]) -> DataFrame:
    """``pages`` with ``host``, ``path``, and ``rule`` and ``ruled`` of the longest rule that fits."""
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    parts = pages.withColumns(
        {
            "host": F.coalesce(_lower(F.regexp_extract("url", address, 1)), F.lit("")),
            "path": F.coalesce(F.regexp_extract("url", address, 2), F.lit("")),
        }
    )
    path = F.when(F.col("path") == "", "/").otherwise(F.col("path"))
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.text)):
        on_host = (F.col("host") == r.host) | F.endswith(F.col("host"), F.lit(f".{r.host}"))
        fits = on_host & F.startswith(path, F.lit(r.path))
        rule, ruled = F.when(fits, r.text).otherwise(rule), F.when(fits, r.verdict).otherwise(ruled)
    return parts.withColumns({"rule": rule, "ruled": ruled})


def _seeds(addresses: DataFrame) -> DataFrame:
    """Where trust and distrust restart: the share of each host's rows that the rules allow, or block if most are."""

    def share(verdict: str) -> Column:
        return F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))

    shares = addresses.filter("host <> ''").groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked"))
    distrusted = F.when(F.col("blocked") > MOSTLY, F.col("blocked")).otherwise(0.0)
    return shares.select("host", "trusted", distrusted.alias("distrusted"))


def host_links(pages: DataFrame, rules: tuple[HostRule, ...]) -> DataFrame:
    """Links in the pages' html: ``src`` (host of the page), ``host`` linked to, and ``ruled``."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    links = pages.select(F.col("host").alias("src"), F.explode(targets).alias("url"))
    links = _by_rule(links.withColumn("url", F.concat(F.lit("http:"), "url")), rules)
    return links.select("src", "host", "ruled").distinct()


def host_edges(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct edges ``src`` to ``dst`` between the ``hosts``.

    An edge is a link. A host and the next host above it in its name are one
    site, so both vouch for each other.
    """
    above = hosts.select(F.col("host").alias("src"), F.regexp_replace("host", r"^[^.]*\.", "").alias("dst"))
    above = above.join(hosts.select(F.col("host").alias("dst")), "dst", "left_semi").select("src", "dst")
    below = above.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    edges = links.select("src", F.col("host").alias("dst")).unionByName(above).unionByName(below)
    return edges.filter("src <> dst").distinct()


def spread(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Trust and distrust of every host by personalised PageRank.

    ``seeds`` has ``host``, ``trusted`` and ``distrusted`` (restart weights
    between 0 and 1). A host passes ``DAMPING`` of its trust on in equal parts
    to the hosts that it links to, and of its distrust to those that link to it;
    what has nowhere to go is lost. Both scores advance in one loop: a row of the
    walk says which score it carries.
    """
    walks = edges.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to")).unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to"))
    )
    ways = walks.groupBy("kind", "host").agg(F.count("*").alias("ways"))
    scores = seeds.select(
        "host",
        F.explode(F.create_map(F.lit("trust"), "trusted", F.lit("distrust"), "distrusted")).alias("kind", "seed"),
    )
    walks = written(walks, "walks")
    scores = written(scores.join(ways, ["kind", "host"], "left").withColumn("score", F.col("seed")), "scores")
    for step in range(1, STEPS + 1):
        passed = walks.join(scores.filter("score > 0"), ["kind", "host"]).groupBy("kind", F.col("to").alias("host"))
        passed = passed.agg(F.sum(F.col("score") / F.col("ways")).alias("passed"))
        reached = (1 - DAMPING) * F.col("seed") + DAMPING * F.coalesce("passed", F.lit(0.0))
        scores = scores.join(passed, ["kind", "host"], "left").select("kind", "host", "seed", "ways", reached.alias("score"))
        if step % STEPS_PER_TABLE == 0:
            scores = written(scores, "scores")
    return scores.groupBy("host").agg(
        *[F.max(F.when(F.col("kind") == kind, F.col("score"))).alias(kind) for kind in ("trust", "distrust")]
    )


def judge_pages(pages: DataFrame, rules: tuple[HostRule, ...] = RULES) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits,
    else null), ``verdict`` (allow or block: the rule's, else the host's),
    ``trust`` and ``distrust`` of the host. A host is blocked where its
    distrust exceeds its trust. A page without a host has nothing against it and
    is allowed. An address that ends with its host, without a path, counts as
    that host's front page for the rules. Repeated rows are judged alike.
    """
    judged = _by_rule(pages.select("page_id", "url", "html"), rules)
    links = written(host_links(judged.filter("html IS NOT NULL AND host <> ''"), rules), "links")
    crawled = _seeds(judged)
    # A host without pages is known by the addresses that others link to.
    linked = _seeds(links).join(crawled, "host", "left_anti")
    seeds = written(crawled.unionByName(linked), "hosts")
    scores = spread(seeds, host_edges(links, seeds))
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "trust", "distrust"
    )
