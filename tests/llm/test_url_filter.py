"""Tests for URL filtering. All URLs are synthetic."""

import numpy as np
import pytest

from tests.llm.made_up import with_extra_columns, make_df, words
from tunehouse.llm.queries import URL_RULES
from tunehouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_seed_labels,
    train_url_model,
    with_url_verdict,
)

LABELS_SCHEMA = "url string, verdict string"


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(build_seed_labels(spark))


def classify_urls(spark, urls, model, rules=()):
    pages_df = with_extra_columns(
        make_df(spark, [(url,) for url in urls], "url string"), "host", "verdict", "won"
    )
    return with_url_verdict(pages_df, model, rules).collect()


def test_uses_only_rules_when_labels_are_empty(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/y#z": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "x://net/EN/\n://b": ("net", "/EN/\n://b", "net/", BLOCK),
        "://example.com/de/": ("example.com", "/de/", "example.com/de/", BLOCK),
        "http://example.net?q=/": ("example.net", "", None, ALLOW),
        "http://Éxample.org:80/fr/": ("Éxample.org:80", "/fr/", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    results = classify_urls(
        spark,
        [*cases, *cases],
        train_url_model(make_df(spark, [], LABELS_SCHEMA)),
        URL_RULES,
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in results] == [
        *cases.values()
    ] * 2


def test_block_rule_takes_precedence_on_tie(spark, model):
    assert (
        classify_urls(
            spark, ["http://a.b/"], model, [Rule(ALLOW, "a.b"), Rule(BLOCK, "a.b")]
        )[0].verdict
        == BLOCK
    )


def test_seed_model_generalizes_to_unseen_hosts(spark, model):
    blocked = [
        "grand-casino-bonus",
        "pills4cheap",
        "xxx-adult",
        "tracker-ads",
        "poker-bets",
    ]
    allowed = [
        "village-library",
        "birdwatching",
        "qzvtl",
        "evening-news",
        "cycling-club",
    ]
    results = classify_urls(
        spark,
        [f"https://www.{name}.example.com/en/12" for name in blocked + allowed],
        model,
    )
    assert [row.verdict for row in results] == [BLOCK] * len(blocked) + [ALLOW] * len(
        allowed
    )
    assert (
        classify_urls(
            spark,
            [f"http://{blocked[0]}.example.com/" + "/".join(words(1, 50_000))],
            model,
        )[0].verdict
        == BLOCK
    )


def test_holdout_accuracy_with_host_and_path_features(spark):
    def make_labeled_url(seed):
        host, page = words(seed, 2)
        urls = [
            f"{host}-lure.test/{page}",
            f"{host}.test/trap/{page}",
            f"{host}.test/{page}",
            f"{host}.test/lure",
        ]
        return f"http://{urls[seed % 4]}", BLOCK if seed % 4 < 2 else ALLOW

    labels = list(map(make_labeled_url, range(200)))
    labels += [
        (None, BLOCK),
        ("", ALLOW),
        ("http://a.test", None),
        ("http://b.test", "maybe"),
    ]
    urls, expected = zip(*map(make_labeled_url, range(200, 400)), strict=True)
    results = classify_urls(
        spark,
        urls,
        train_url_model(
            with_extra_columns(make_df(spark, labels, LABELS_SCHEMA), "label")
        ),
    )
    assert (
        np.mean(
            [
                row.verdict == verdict
                for row, verdict in zip(results, expected, strict=True)
            ]
        )
        > 0.97
    )
