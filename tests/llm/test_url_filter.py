"""Tests for URL rules against SQL and host reputation against the beta-binomial model. All URLs are synthetic."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.llm.plans import no_python_on_executors
from wardbook import plain_sql
from wardbook.llm import queries, url_filter
from wardbook.operators.reshape import create_local_table
from wardbook.sources.tables import table_path


def create_outcomes_df(spark, counts_by_host: dict[str, tuple[int, int]]):
    """Create labeled pages from ``{host: (total pages, bad pages)}``, plus one unlabeled page."""
    rows = [
        (f"http://{host}/{n}", n < n_bad)
        for host, (n_pages, n_bad) in counts_by_host.items()
        for n in range(n_pages)
    ]
    return create_local_table(
        spark, [*rows, ("http://unlabelled.com/", None)], "url string, is_bad boolean"
    )


def collect_url_decisions(spark, urls, reputation, rules=()):
    pages_df = with_conflicting_columns(
        create_local_table(spark, enumerate(urls), "page_id bigint, url string")
    )
    return sorted(url_filter.classify_urls(pages_df, reputation, rules).collect())


def test_rules_match_sql_on_sample_data(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW pages AS FROM '{table_path(sample_dir, 'pages')}'")
    with no_python_on_executors():
        actual = queries.url_verdicts(spark, sample_dir).collect()
    assert {row.verdict for row in actual} == {"allow", "block"}
    expected = connection.sql(plain_sql.load_statement("url_rule_verdicts")).fetchall()
    assert sorted((*row[:4], row.rule and row.verdict) for row in actual) == sorted(
        expected
    )


def test_classifies_edge_case_urls_without_labels(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://example.net?next=http://a.org/fr/": ("example.net", "", None, "allow"),
        "x://É.net/EN/": ("É.net", "/EN/", "net/", "block"),
        "https://planet/": ("planet", "/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    reputation = url_filter.fit_reputation_model(create_outcomes_df(spark, {}))
    assert [
        row[1:5]
        for row in collect_url_decisions(spark, expected, reputation, queries.URL_RULES)
    ] == list(expected.values())
    assert collect_url_decisions(spark, [], reputation) == []


def test_sparse_and_unseen_hosts_back_off_to_parent_domain_reputation(
    spark, as_if_large
):
    counts_by_host = {f"h{n}.good{n % 4}.co.uk": (40, n % 5) for n in range(20)}
    counts_by_host |= {f"h{n}.farm.co.uk": (30, 29) for n in range(5)} | {
        "a.good0.co.uk": (1, 1),
        "b.good0.co.uk": (99, 95),
    }
    reputation = url_filter.fit_reputation_model(
        create_outcomes_df(spark, counts_by_host)
    )
    expected = {
        "a.good0.co.uk": "allow",
        "b.good0.co.uk": "block",
        "new.farm.co.uk:80": "block",
        "new.co.uk": "allow",
    }
    assert [
        row.verdict
        for row in collect_url_decisions(
            spark, (f"http://{host}" for host in expected), reputation
        )
    ] == [*expected.values()]


def test_fit_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(30, rng.beta(3, 9, 600)).tolist()
    reputation = url_filter.fit_reputation_model(
        create_outcomes_df(
            spark, {f"h{n}.site.com": (30, k) for n, k in enumerate(bad_counts)}
        )
    )
    strength = reputation.levels[-1].prior_strength
    assert strength == pytest.approx(12, rel=0.2)
    (page,) = collect_url_decisions(spark, ["http://h0.site.com/"], reputation)
    assert page.bad_rate == pytest.approx(
        (bad_counts[0] + strength * np.mean(bad_counts) / 30) / (30 + strength),
        abs=1e-4,
    )


@pytest.mark.parametrize(("alpha", "beta"), [(2, 8), (30, 10), (200, 300)])
def test_beta_lower_bound_approximates_quantile(spark, alpha, beta):
    bound = (
        spark.range(1)
        .select(url_filter.beta_lower_bound(F.lit(alpha), F.lit(beta), 0.95))
        .first()[0]
    )
    assert bound == pytest.approx(
        np.quantile(np.random.default_rng(0).beta(alpha, beta, 100_000), 0.05),
        abs=0.015,
    )


def test_weak_labels_ignore_non_visible_text(spark):
    pages = [
        (
            "http://a.com/",
            f"<script>{'$$$ ' * 500}</script><p>{generate_text(0, 50)}</p>",
            False,
        ),
        ("http://a.com/", f"<p>{generate_text(0, 50).upper()}</p>", True),
        ("http://a.com/", "word " * 50, True),
        ("http://free-casino.com/", None, True),
        (None, "<p></p>", None),
    ]
    labeled_df = url_filter.generate_weak_labels(
        create_local_table(spark, pages, "url string, html string, words boolean")
    )
    assert [row.is_bad for row in labeled_df.collect()] == [
        is_bad for *_, is_bad in pages
    ]
