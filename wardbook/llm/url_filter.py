"""Allow or block web pages by rules and by the reputation of their hosts, with built-in functions only.

A host's rate of bad pages has a beta prior centred on the rate of its registered domain, whose own prior is centred on
the rate of its suffix, and that on the rate of all pages. How many pages each prior is worth is estimated from how much
the rates at its level really differ. A host is blocked only when the lower bound of its posterior is too high, so a
few bad pages do not condemn a small host, and an unseen host is judged by its relatives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import lookup_join
from wardbook.operators.reshape import with_column_evaluated_once
from wardbook.storage.scratch import SizedDataFrame, stash, materialize_with_size

LEVELS = ("suffix", "domain", "host")

# Second-level labels under which country codes commonly register names, as in example.co.uk.
SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "gov", "ne", "net", "or", "org")
# Words in an address that point to gambling, pharmacy spam, adult content or advertising.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1_000.0


class UrlRule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


class ReputationLevel(NamedTuple):
    """The labelled and the bad pages per suffix, domain or host, and how many pages the level's prior is worth."""

    name: str
    counts: SizedDataFrame
    prior_strength: float


class ReputationModel(NamedTuple):
    """The overall rate of bad pages, and the levels that refine it from the widest to the narrowest."""

    overall_rate: float
    levels: tuple[ReputationLevel, ...]

    def posterior(self, places: DataFrame) -> DataFrame:
        """Add the mean ``bad_rate`` and the ``evidence`` (alpha plus beta) at the narrowest level."""
        places = places.withColumn("bad_rate", F.lit(self.overall_rate))
        for name, counts, strength in self.levels:
            evidence = F.coalesce("n", F.lit(0)) + strength
            bad_rate = (
                F.coalesce("bad", F.lit(0)) + strength * F.col("bad_rate")
            ) / evidence
            places = lookup_join(places, counts, [name]).withColumns(
                {"evidence": evidence, "bad_rate": bad_rate}
            )
            places = places.drop("n", "bad")
        return places


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def generate_weak_labels(
    pages: DataFrame, min_letter_share: float = 0.7, min_distinct_share: float = 0.1
) -> DataFrame:
    """Label pages (``url``, ``html``) where no person has: ``url`` and ``is_bad``.

    A page is bad when its address holds a spam word, when too few of its visible characters are small or caseless
    letters, or when too few of its words are distinct. Any other page without visible text gets a null label.
    """
    markup = r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*>|&#?\w+;"
    words = F.regexp_extract_all(
        F.regexp_replace("html", markup, " "), F.lit(r"\S+"), 0
    )
    characters = F.array_join("words", "")
    letter_share = F.try_divide(
        F.length(F.regexp_replace(characters, r"[^\p{Ll}\p{Lo}]+", "")),
        F.length(characters),
    )
    distinct_share = F.try_divide(F.size(F.array_distinct("words")), F.size("words"))
    is_spam = F.coalesce(
        F.col("url").rlike(rf"(?i)\b({'|'.join(SPAM_WORDS)})\b"), F.lit(False)
    )
    is_bad = (
        is_spam
        | (letter_share < min_letter_share)
        | (distinct_share < min_distinct_share)
    )
    return with_column_evaluated_once(
        pages.select("url", "html"), "words", words
    ).select("url", is_bad.alias("is_bad"))


def fit_reputation_model(outcomes: DataFrame) -> ReputationModel:
    """Count all labelled pages (``url``, boolean ``is_bad``) and fit the priors. Null labels are ignored."""
    per_host = outcomes.filter("is_bad IS NOT NULL").groupBy(
        extract_host(F.col("url")).alias("host")
    )
    hosts = stash(
        _with_suffix_and_domain(
            per_host.agg(F.count("*").alias("n"), F.count_if("is_bad").alias("bad"))
        )
    )
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    reputation = ReputationModel(((bad or 0) + 1) / ((n or 0) + 2), ())
    for depth, name in enumerate(LEVELS, 1):
        counts = hosts.groupBy(*LEVELS[:depth]).agg(
            F.sum("n").alias("own_n"), F.sum("bad").alias("own_bad")
        )
        counts = materialize_with_size(counts)
        strength = _estimate_prior_strength(reputation.posterior(counts.rows))
        table = counts._replace(
            rows=counts.rows.selectExpr(name, "own_n AS n", "own_bad AS bad")
        )
        reputation = reputation._replace(
            levels=(*reputation.levels, ReputationLevel(name, table, strength))
        )
    return reputation


def classify_urls(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """For each row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's posterior.

    The longest rule that fits decides, and of two as long the one that blocks. Without one, a page is blocked when its
    host's rate of bad pages exceeds ``max_bad_rate`` with that ``confidence``. A null or malformed URL has the empty
    host, which is judged like any other. Repeated rows and null ids pass through.
    """
    located = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    hosts = reputation.posterior(
        stash(_with_suffix_and_domain(located.select("host").distinct()))
    )
    alpha = F.expr("evidence * bad_rate")
    beta = F.expr("evidence * (1 - bad_rate)")
    bounds = hosts.select(
        "host",
        "bad_rate",
        beta_lower_bound(alpha, beta, confidence).alias("bad_rate_bound"),
    )

    decision = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict == "block")
    ):
        on_host = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        ruling = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        decision = F.when(
            on_host & F.col("path").startswith(rule.path), ruling
        ).otherwise(decision)
    by_reputation = F.when(F.col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("decision.verdict", by_reputation).alias("verdict")
    judged = lookup_join(located, bounds, ["host"]).withColumn("decision", decision)
    return judged.select(
        "page_id",
        "host",
        "path",
        "decision.rule",
        verdict,
        "bad_rate",
        "bad_rate_bound",
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """The rate that a beta distribution exceeds with this confidence, by the Cornish-Fisher expansion."""
    z = NormalDist().inv_cdf(1 - confidence)
    total = alpha + beta
    deviation = F.sqrt(alpha * beta / (total + 1)) / total
    deviation_times_skewness = 2 * (beta - alpha) / (total * (total + 2))
    shift = z * deviation + (z * z - 1) / 6 * deviation_times_skewness
    return F.greatest(alpha / total + F.least(shift, F.lit(0.0)), F.lit(0.0))


def _with_suffix_and_domain(hosts: DataFrame) -> DataFrame:
    """Add each host's public ``suffix`` and registered ``domain``. An IP address is a domain without suffix."""
    name = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    suffix = rf"(?:(?:{'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}|[^.]+)$"
    is_address = name.rlike(r"^([\d.]+|\[.*\])$")
    domain = F.regexp_extract(name, rf"(?<![^.])(?:[^.]+\.)?{suffix}", 0)
    return hosts.withColumns(
        {
            "suffix": F.when(is_address, "").otherwise(
                F.regexp_extract(name, rf"(?<![^.]){suffix}", 0)
            ),
            "domain": F.when(is_address, name).otherwise(domain),
        }
    )


def _estimate_prior_strength(counts: DataFrame) -> float:
    """The beta-binomial's method of moments: how far counts scatter around their parent's rate beyond chance."""
    expected = F.expr("own_n * bad_rate")
    variance = F.expr("own_n * bad_rate * (1 - bad_rate)")
    excess = (F.pow(F.col("own_bad") - expected, 2) - variance) / F.pow("own_n", 2)
    possible = variance * (F.col("own_n") - 1) / F.pow("own_n", 2)
    correlation = (
        counts.filter("own_n > 1")
        .agg(F.try_divide(F.sum(excess), F.sum(possible)))
        .first()[0]
    )
    if correlation is None or correlation <= 0:
        return _STRONGEST_PRIOR
    return min(max(round(1 / correlation - 1, 6), _WEAKEST_PRIOR), _STRONGEST_PRIOR)
