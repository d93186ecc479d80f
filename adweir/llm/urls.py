"""URL classification using allow/block rules, falling back to link-based host reputation.

Trust propagates from trusted hosts along outlinks, as personalised PageRank (Gyöngyi, Garcia-Molina
and Pedersen, "Combating Web Spam with TrustRank", VLDB 2004). Distrust propagates from blocked
hosts along reversed links, since a host is responsible for its outlinks but not its inlinks.

Implemented entirely with DataFrame operations, so no rows are serialized to Python.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweir.errors import ConfigError
from adweir.functions.typed import ascii_lower
from adweir.llm.staging import stored
from adweir.operators.lookup import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'<>\s]+)"""
)


class Rule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation and the blocking threshold.

    Attributes:
        damping: Fraction of incoming mass that a host propagates. The rest is added to its score.
        tolerance: Propagation stops once at most this fraction of any seed's mass is left.
        margin: A host is blocked if its distrust exceeds its trust by at least this amount.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    margin: float = 0.05

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ConfigError(
                "damping must be at least 0 and below 1, and tolerance positive"
            )

    @property
    def hops(self) -> int:
        """Number of hops needed to reach `tolerance`, regardless of graph size or topology.

        Per-host mass is not a safe stopping criterion, because small amounts on many hosts can
        accumulate again on one.
        """
        return math.ceil(math.log(self.tolerance, self.damping)) if self.damping else 0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Collection[str] = (),
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page as allowed or blocked, given its `page_id`, `url` and `html`.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for every row.

    The longest matching rule sets the verdict, and `block` wins ties. If no rule matches, the
    host's `trust` and `distrust` scores are used. These are seeded with the fractions of its pages
    that the rules allow and block. A host with a name part in `blocked_words` is seeded with full
    distrust and stays blocked regardless of any trust it receives.

    A URL that is null or has no `://` gets an empty host and path, is excluded from the graph and
    is allowed. Null `html` yields no links. Rows with null or duplicate ids are classified as usual.
    """
    url_parts = [
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    ]
    parsed = pages.select(
        "page_id",
        ascii_lower(url_parts[0]).alias("host"),
        url_parts[1].alias("path"),
        "html",
    )
    with_rules = parsed.withColumn("fit", _match_longest_rule(rules)).select(
        "page_id", "host", "path", "fit.*"
    )
    has_blocked_word = _host_contains_any(blocked_words)
    scores = stored(
        propagate_trust_scores(
            extract_host_links(parsed),
            _compute_seed_scores(with_rules, has_blocked_word),
            propagation,
        )
    )

    with_scores = join_lookup(with_rules, scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_host_blocked = has_blocked_word | (
        F.col("distrust") - F.col("trust") >= propagation.margin
    )
    verdict = F.coalesce(
        "verdict", F.when(is_host_blocked, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    return with_scores.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (`host`, `linked`) edges from each page's `html`, excluding self-links."""
    linked_hosts = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
    )
    links = pages.select(
        "host", F.explode(F.transform(linked_hosts, ascii_lower)).alias("linked")
    )
    return links.filter("host NOT IN ('', linked)").distinct()


def propagate_trust_scores(
    links: DataFrame, seeds: DataFrame, propagation: PropagationConfig
) -> DataFrame:
    """Propagate each `host`'s seed `trust` and `distrust`, and return scores for all hosts reached.

    Each iteration propagates only the residual mass. Mass that reaches a dangling host is not
    redistributed. The joins tolerate skew from hosts with a large fraction of all links.
    """
    edges = links.select(
        F.stack(
            F.lit(2),
            F.lit("trust"),
            "host",
            "linked",
            F.lit("distrust"),
            "linked",
            "host",
        )
    )
    edges = stored(edges.toDF("kind", "host", "next"))
    out_degrees = stored(
        edges.groupBy("kind", "host").agg(F.count("*").alias("fan_out"))
    )
    seed_masses = seeds.unpivot("host", ["trust", "distrust"], "kind", "mass")
    frontiers = [stored(seed_masses.filter("mass > 0"))]
    while len(frontiers) <= propagation.hops and not frontiers[-1].isEmpty():
        mass_per_edge = propagation.damping * F.col("mass") / F.col("fan_out")
        outgoing = (
            frontiers[-1]
            .join(out_degrees, ["kind", "host"])
            .withColumn("mass", mass_per_edge)
        )
        contributions = join_lookup(
            edges, stored(outgoing.drop("fan_out")), ["kind", "host"]
        )
        by_target = contributions.groupBy("kind", F.col("next").alias("host"))
        frontiers.append(stored(by_target.agg(F.sum("mass").alias("mass"))))
    retained_mass = (1 - propagation.damping) * F.col("mass")
    totals = [
        F.sum(F.when(F.col("kind") == kind, retained_mass)).alias(kind)
        for kind in ("trust", "distrust")
    ]
    return (
        reduce(DataFrame.unionByName, frontiers)
        .groupBy("host")
        .agg(*totals)
        .fillna(0.0)
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ConfigError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _host_contains_any(words: Collection[str]) -> Column:
    pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, words))})(?![a-z])"
    return F.col("host").rlike(pattern) if words else F.lit(False)


def _compute_seed_scores(pages: DataFrame, has_blocked_word: Column) -> DataFrame:
    def verdict_fraction(verdict: str) -> Column:
        return F.count_if(F.col("verdict") == verdict) / F.count("*")

    return (
        pages.filter("host != ''")
        .groupBy("host")
        .agg(
            F.when(has_blocked_word, 0.0)
            .otherwise(verdict_fraction(ALLOW))
            .alias("trust"),
            F.when(has_blocked_word, 1.0)
            .otherwise(verdict_fraction(BLOCK))
            .alias("distrust"),
        )
    )
