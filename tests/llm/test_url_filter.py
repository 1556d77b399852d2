import random

import pytest
from pyspark.sql import functions as F

from studydock import sqltext
from studydock.llm import jobs, url_filter
from studydock.llm.bloom import BloomFilterCascade
from studydock.llm.url_filter import evaluate_urls
from tests.compare import assert_matches_sql
from tests.llm import plain
from tests.llm.build import collect_by_id, make_text_df, with_clashing_columns
from tests.test_plans import get_query_plan

RESULT_COLUMNS = ("host", "path", "rule", "verdict")


def run_url_filter(spark, urls, rules):
    pages_df = with_clashing_columns(
        make_text_df(spark, enumerate(urls), ("page_id", "url"))
    )
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    return [
        row
        for _, row in sorted(
            collect_by_id(evaluate_urls(pages_df, rules_df), *RESULT_COLUMNS).items()
        )
    ]


def test_job_matches_reference_sql_without_python_udf_join_or_shuffle(
    spark, medium_data
):
    result_df = jobs.url_verdicts(spark, medium_data)
    assert_matches_sql(result_df, medium_data, sqltext.build_statement("url_verdicts"))
    assert not any(
        node in get_query_plan(result_df)
        for node in ("Python", "Arrow", "Join", "Exchange")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.com?/de/": ("example.com", "", None, "allow"),
        "x://É.example.com/de/://org/fr/": (
            "É.example.com",
            "/de/://org/fr/",
            "example.com/de/",
            "block",
        ),
        "ftp://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, [*cases, *cases], jobs.URL_RULES) == 2 * list(
        cases.values()
    )


@pytest.mark.parametrize("rules_per_pass", [1000, 60])
def test_large_rule_set_matches_brute_force(spark, monkeypatch, rules_per_pass):
    monkeypatch.setattr(url_filter, "RULES_PER_PASS", rules_per_pass)
    rng = random.Random(1)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "cc", "d"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path()) for _ in range(120)
    ]
    urls = ["http://" + "".join(make_host_and_path()) for _ in range(3000)] + [
        "http://" + "a." * 50_000 + "b/x"
    ]
    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "b", "/"),
        ("block", None, "/"),
        ("block", "", ""),
    ]
    assert run_url_filter(spark, urls, rules + invalid_rules) == [
        plain.evaluate_url(url, rules) for url in urls
    ]


def test_empty_rules_and_empty_pages(spark):
    assert run_url_filter(spark, ["http://a.net/"], []) == [
        ("a.net", "/", None, "allow")
    ]
    assert run_url_filter(spark, [], jobs.URL_RULES) == []


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    is_member = F.col("id") % 30 == 0
    cascade = BloomFilterCascade.of(
        universe_df.filter(is_member).select("key"), universe_df.select("key"), 60_000
    )
    assert len(cascade.levels) > 3
    assert sum(8 * len(level.words) for level in cascade.levels) < 3 * 2000
    assert (
        universe_df.filter(
            cascade.levels[0].may_contain(F.col("key")) & ~is_member
        ).count()
        > 100
    )
    assert universe_df.filter(cascade.contains(F.col("key")) != is_member).isEmpty()
