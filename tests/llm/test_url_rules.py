"""Tests for URL rule mining and classification. All URLs are synthetic."""

import random
from itertools import combinations, product
from urllib.parse import urlsplit

from pyspark.sql.functions import lit

from spendlens.llm import jobs
from spendlens.llm.url_rules import MiningConfig, classify_urls, mine_rules
from tests.support import assert_same_rows, read_rows, collect_rows

HOSTS = ["free", "news", "shop", "wiki"]
TOPICS = ["bets", "cars", "food", "pills", "win"]


def make_labelled_urls_df(spark, rows):
    return spark.createDataFrame(rows, "url string, is_bad boolean")


def make_site_list_df(spark, rows=jobs.SITES):
    return spark.createDataFrame(list(rows), "host string, path string, verdict string")


def generate_examples(seed: int, count: int) -> list[tuple[str, set, bool]]:
    """Generate (url, tokens, is_bad) examples with noisy labels.

    A URL is bad if its path contains "pills" on any host, or "bets" on the "free" host.
    Each label is flipped with probability 1/30.
    """
    rng, rows = random.Random(seed), []
    for i in range(count):
        host, topics = rng.choice(HOSTS), rng.sample(TOPICS, 2)
        tokens = {f"host:{host}", "host:test", *(f"path:{topic}" for topic in topics)}
        is_bad = "pills" in topics or host == "free" and "bets" in topics
        url = f"https://{host.title()}.test/{'-'.join(topics)}/{i}"
        rows.append((url, tokens, is_bad != (rng.random() < 1 / 30)))
    return rows


def test_mined_rules_match_reference_and_generalize_to_held_out_urls(spark):
    training = generate_examples(1, 600)
    held_out = generate_examples(2, 300)
    rows = [(url, is_bad) for url, _, is_bad in training] + [
        (None, True),
        ("x://free/", None),
    ]
    rules_df = mine_rules(
        make_labelled_urls_df(spark, rows),
        MiningConfig(min_count=8, min_confidence=0.85),
    )

    strong_rules = {}
    for antecedent in {
        c
        for _, t, _ in training
        for n in range(1, 4)
        for c in combinations(sorted(t), n)
    }:
        labels = [is_bad for _, tokens, is_bad in training if tokens >= set(antecedent)]
        if sum(labels) >= 8 and sum(labels) / len(labels) >= 0.85:
            strong_rules[antecedent] = sum(labels), sum(labels) / len(labels)
    minimal_rules = [
        (list(a), *strong_rules[a])
        for a in strong_rules
        if not any(set(b) < set(a) for b in strong_rules)
    ]
    assert_same_rows(
        collect_rows(rules_df, "antecedent", "support", "confidence"), minimal_rules
    )
    assert sorted(rule[0] for rule in minimal_rules) == [
        ["host:free", "path:bets"],
        ["path:pills"],
    ]

    pages_df = make_labelled_urls_df(
        spark, [(url, is_bad) for url, _, is_bad in held_out]
    )
    classified_df = classify_urls(
        pages_df, make_site_list_df(spark, [("wiki.test", "/", "allow")]), rules_df
    )
    verdicts = collect_rows(classified_df, "host", "is_bad", "verdict")
    assert {verdict for host, _, verdict in verdicts if host == "wiki.test"} == {
        "allow"
    }
    is_correct = [
        is_bad == (verdict == "block")
        for host, is_bad, verdict in verdicts
        if host != "wiki.test"
    ]
    assert sum(is_correct) / len(is_correct) > 0.93


def test_mining_is_exhaustive_for_frequent_url_with_many_tokens(spark):
    words = [a + b for a in "abcdef" for b in "abcdef"]

    def build_url(*excluded_words: str) -> str:
        return "http://" + ".".join(
            word for word in words if word not in excluded_words
        )

    rows = [(build_url(), True)] + [
        (build_url(word), False) for word in ("aa", "cd", "ff")
    ]
    rules_df = mine_rules(make_labelled_urls_df(spark, rows * 50))
    assert collect_rows(rules_df, "antecedent", "support") == [
        (["host:aa", "host:cd", "host:ff"], 50)
    ]


def test_mining_prunes_supersets_of_single_token_rules(spark):
    words = list(map("".join, product("abcdefghijkl", repeat=3)))
    rows = [("http://a.test/" + "/".join(words), True), ("http://a.test/", False)]
    rules_df = mine_rules(make_labelled_urls_df(spark, rows * 6))
    assert_same_rows(
        collect_rows(rules_df, "antecedent", "support"),
        [([f"path:{w}"], 6) for w in words],
    )


def test_longest_site_list_match_takes_precedence(spark):
    expected = [
        ("http://a.net/x", "a.net", "/x", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://magnet/", "magnet", "/", None, "allow"),
        (
            "https://W.Example.NET/en/1?q=/#f",
            "w.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://example.net:80/en/", "example.net:80", "/en/", None, "allow"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("x://É.org/fr/\n://b.net/", "É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
        ("http://a.net?to=/x", "a.net", "", None, "allow"),
        (f"http://{'a.' * 50_000}net/", f"{'a.' * 50_000}net", "/", "net/", "block"),
        ("a.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = spark.createDataFrame(
        [row[:1] for row in expected], "url string"
    ).withColumns(
        dict.fromkeys(["host", "verdict", "token", "listed", "page"], lit("extra"))
    )
    sites_df = make_site_list_df(
        spark, [*jobs.SITES, (None, "/", "block"), ("org", None, "block")]
    )
    classified_df = classify_urls(
        pages_df, sites_df, mine_rules(make_labelled_urls_df(spark, []))
    )
    actual = collect_rows(
        classified_df, "url", "host", "path", "rule", "verdict", "listed"
    )
    assert_same_rows(actual, [(*row, "extra") for row in expected])


def test_empty_input_produces_no_verdicts(spark):
    empty_df = make_labelled_urls_df(spark, [])
    assert (
        classify_urls(
            empty_df, make_site_list_df(spark, []), mine_rules(empty_df)
        ).count()
        == 0
    )


def test_url_report_applies_site_list_before_mined_rules(spark, sample):
    actual = {
        row[0]: row[1:] for row in collect_rows(jobs.url_verdicts(spark, str(sample)))
    }
    pages = read_rows(sample, "pages")
    assert len(actual) == len(pages)
    for page in pages:
        _, host, path, _, _ = urlsplit(page["url"])
        site_matches = [
            (site_host + site_path, verdict)
            for site_host, site_path, verdict in jobs.SITES
            if f".{host}".endswith(f".{site_host}") and path.startswith(site_path)
        ]
        mined_fallback = None, "block" if actual[page["page_id"]][4] else "allow"
        expected = max(
            site_matches, key=lambda entry: len(entry[0]), default=mined_fallback
        )
        assert actual[page["page_id"]][:4] == (host, path, *expected)
