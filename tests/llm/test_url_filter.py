"""Tests for URL canonicalisation and filtering. All URLs are synthetic test data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted, with_conflicting_columns
from tillroll.llm.bloom import BlockedBloomFilter
from tillroll.llm.url_filter import ALLOW, BLOCK, Rule, canonical_url, classify_urls
from tillroll.runtime import create_local_df

RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(ALLOW, "a.org", "/"),
    Rule(BLOCK, "org", "/ab"),
]


def create_pages_df(spark, rows):
    return create_local_df(spark, list(rows), "page_id long, url string")


def generate_pages_df(spark, end: int, step: int = 1):
    return spark.range(0, end, step).select(
        F.col("id").alias("page_id"), F.expr("'http://a.example/' || id AS url")
    )


def test_canonical_urls(spark):
    expected = {
        "HTTPS://user:pw@WWW.Shop.Example.:443//A/./b/index.html?z=1&utm_source=x&a=2#top": "shop.example/A/b?a=2&z=1",
        "http://m.shop.example/a/?ref=x": "shop.example/a",
        "http://m.example:8080?&refer=1": "m.example:8080?refer=1",
        "http://shop.example/#?a=1": "shop.example",
        "shop.example/a": "",
    }
    assert (
        dict(
            create_pages_df(spark, enumerate(expected))
            .select("url", canonical_url(F.col("url")))
            .collect()
        )
        == expected
    )


def test_rules_take_precedence_over_blocklist_and_malformed_urls_are_allowed(spark):
    long_path = "/" + "x" * 100_000
    expected = {
        "http://Example.NET/en/a?b#c": (
            "example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://m.example.net/EN/": ("m.example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://a.org/abc": ("a.org", "/abc", "org/ab", BLOCK),
        "x://É.com/\n://net/": ("É.com", "/\n://net/", None, ALLOW),
        "https://www.spam.example/x/#top": ("www.spam.example", "/x/", None, BLOCK),
        f"http://spam.example{long_path}": ("spam.example", long_path, None, ALLOW),
        "example.net/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [
        *enumerate(expected),
        (None, None),
        *[(7, "https://www.spam.example/x/#top")] * 150,
    ]
    blocklist = [
        "http://spam.example/x",
        "http://spam.example/x",
        "http://example.net/en/a?b",
        "",
        None,
    ]
    classified_df = classify_urls(
        with_conflicting_columns(create_pages_df(spark, rows)),
        create_pages_df(spark, enumerate(blocklist)),
        RULES,
    )
    assert collect_sorted(row[:5] for row in classified_df.collect()) == collect_sorted(
        (page_id, *expected[url]) for page_id, url in rows
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = BlockedBloomFilter.of(
        generate_pages_df(spark, 50_000, 5), "url"
    ).split(generate_pages_df(spark, 50_000), "url")
    assert unmatched_df.where("page_id % 5 = 0").isEmpty()
    assert 10_000 < candidates_df.count() == 50_000 - unmatched_df.count() < 10_200


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, configured, capsys
):
    configured({"spark.sql.autoBroadcastJoinThreshold": -1})
    classified_df = classify_urls(
        generate_pages_df(spark, 5_000),
        generate_pages_df(spark, 5_000, 5),
        bits_per_key=1,
    )
    classified_df.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plan
    )
    assert dict(classified_df.select("page_id", "listed").collect()) == {
        page_id: page_id % 5 == 0 for page_id in range(5_000)
    }


@pytest.mark.parametrize(("page_count", "listed_count"), [(0, 3), (3, 0)])
def test_empty_tables(spark, page_count, listed_count):
    classified_df = classify_urls(
        generate_pages_df(spark, page_count), generate_pages_df(spark, listed_count)
    )
    assert [row.verdict for row in classified_df.collect()] == [ALLOW] * page_count
