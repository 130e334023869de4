"""Test URL rules and host reputation scoring on simulated data. All hosts are fictitious."""

import numpy as np
import pytest

from lotwise.llm.corpus import URL_RULES
from lotwise.llm.url_filter import UrlRule, filter_urls, compute_host_reputation
from lotwise.sources.tables import literal_table
from tests.llm import samples

OUTCOMES_SCHEMA = "url string, bad boolean"


def make_pages(spark, urls):
    return literal_table(spark, [(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/a?x=/fr/": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.net/es/a\nb://c": ("É.net", "/es/a\nb://c", "net/es/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://tie.test/"
        + "p" * 100_000: ("tie.test", "/" + "p" * 100_000, "tie.test/", "block"),
        **dict.fromkeys([None, "", "example.com/en/"], ("", "", None, "allow")),
    }
    rules = [*URL_RULES, UrlRule("allow", "tie.test"), UrlRule("block", "tie.test")]
    pages_df = samples.with_conflicting_columns(
        make_pages(spark, [*expected, *expected])
    )
    result_df = filter_urls(
        pages_df,
        literal_table(spark, [(None, True), ("", None)], OUTCOMES_SCHEMA),
        rules,
    )
    assert len(rows := result_df.collect()) == 2 * len(
        expected
    ) and not samples.uses_python_udf(result_df)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    samples.assert_conflicting_columns_preserved(rows)


def test_reputation_uses_host_and_parent_domain_history(spark):
    host_counts = {
        f"{name}.site{i}.co.uk": (i % 3, 30) for name in ("a", "b") for i in range(12)
    }
    host_counts |= {f"{name}.spam.co.uk": (28, 30) for name in "abc"}
    host_counts |= {"unlucky.site0.co.uk": (1, 1), "flood.co.uk": (5_000, 5_000)}
    outcomes = [
        (f"http://{host}/", page < bad_count)
        for host, (bad_count, total_count) in host_counts.items()
        for page in range(total_count)
    ]
    expected = {
        "http://a.spam.co.uk/": "block",
        "http://user@new.spam.co.uk:8080/": "block",
        "http://a.spam.co.uk/legal/terms": "allow",
        "http://flood.co.uk/": "block",
        "http://unlucky.site0.co.uk/": "allow",
        "http://unknown.co.uk/": "allow",
        "http://192.0.2.7/": "allow",
    }
    rules = [UrlRule("allow", "spam.co.uk", "/legal/")]
    actual = filter_urls(
        make_pages(spark, expected),
        literal_table(spark, outcomes, OUTCOMES_SCHEMA),
        rules,
    ).collect()
    assert {row.url: row.verdict for row in actual} == expected


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rate_by_host = {}
    rows = []
    for domain, mean in enumerate(rng.beta(2, 5, 120)):
        for host, bad_rate in enumerate(rng.beta(30 * mean, 30 * (1 - mean), 5)):
            true_rate_by_host[hostname := f"h{host}.d{domain}.s{domain % 3}"] = bad_rate
            rows += [
                (hostname, bool(is_bad))
                for is_bad in rng.random(rng.integers(1, 25)) < bad_rate
            ]
    hosts_pdf = compute_host_reputation(
        literal_table(spark, rows, "host string, bad boolean")
    ).toPandas()
    true_rates = hosts_pdf.host.map(true_rate_by_host)
    assert ((hosts_pdf.bad_share - true_rates) ** 2).mean() < 0.4 * (
        (hosts_pdf.bad / hosts_pdf.labelled - true_rates) ** 2
    ).mean()
    assert 0.91 <= (true_rates > hosts_pdf.bad_share_bound).mean() <= 0.99
    posterior_samples = rng.beta(hosts_pdf.alpha[0], hosts_pdf.beta[0], 400_000)
    assert hosts_pdf.bad_share_bound[0] == pytest.approx(
        np.quantile(posterior_samples, 0.05), abs=0.002
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            make_pages(spark, []), literal_table(spark, [], OUTCOMES_SCHEMA)
        ).collect()
        == []
    )
