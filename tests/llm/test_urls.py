import random
import re
from collections import Counter

import pytest

from tests.llm.support import documents, run_pages_sql, create_pages_df
from tests.support import assert_same_rows
from tillroll.llm import definitions, queries
from tillroll.llm.urls import apply_url_rules

RULES_SCHEMA = "host string, path string, verdict string"


def create_rules_df(spark, rules):
    return spark.createDataFrame(rules, RULES_SCHEMA)


def reference_verdict(url, rules):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.fixture
def many_parts(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def test_nested_rules_apply_across_sorted_partitions(spark, many_parts):
    rng = random.Random(3)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(
                ["a", "ab", "a-b", "é", "🙂", "\uffee"], k=rng.randint(1, max_labels)
            )
        )

    def generate_path(max_chars):
        return (
            "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_chars)))
            if rng.random() < 0.9
            else ""
        )

    rules = [
        (generate_host(3), generate_path(4), rng.choice(["allow", "block"]))
        for _ in range(400)
    ] + [("a", "", "block")]
    urls = [f"http://{generate_host(4)}{generate_path(6)}" for _ in range(2000)] + [
        "http://ab.ab.a/xy"
    ] * 1500

    result_df = apply_url_rules(
        create_pages_df(
            spark, ((page_id, url, "") for page_id, url in enumerate(urls))
        ),
        create_rules_df(spark, rules),
    )

    assert sorted(result_df.collect()) == [
        (page_id, *reference_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_handles_edge_case_urls_and_duplicate_rows(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "HTTPS://WWW.Example.ORG/es/Seite?x=/en/1#top",
        "https://example.org/ES/",
        "https://example.org",
        "https://example.org?next=/es/",
        "https://example.org:8080/es/",
        "https://notexample.org/en/15",
        "https://example.org.evil.net/es/",
        "https://É.com/de/\nhttp://x.org/",
        "http://" + "a." * 20_000 + "example.org/en/1" + "0" * 100_000,
    ]
    rows = [
        *enumerate(urls),
        (4, urls[4]),
        (4, urls[5]),
        (None, urls[4]),
        (None, urls[4]),
    ]

    result_df = apply_url_rules(
        documents(spark, rows, "page_id long, url string"),
        create_rules_df(spark, queries.SITE_RULES),
    )

    expected = Counter(
        (page_id, *reference_verdict(url, queries.SITE_RULES)) for page_id, url in rows
    )
    assert Counter(map(tuple, result_df.collect())) == expected


def test_handles_incomplete_conflicting_and_invalid_rules(spark):
    pages_df = create_pages_df(
        spark,
        [(1, "http://a.net", ""), (2, "http://b.org/x", ""), (3, "http://c.com/", "")],
    )
    rules = [
        ("NET", None, "allow"),
        ("org", "/", "allow"),
        ("org", "/", "block"),
        (None, "/", "allow"),
    ]

    result_df = apply_url_rules(
        pages_df, create_rules_df(spark, [*rules, ("com", "/", None)]), default="block"
    )

    assert [row[3:] for row in sorted(result_df.collect())] == [
        ("net", "allow"),
        ("org/", "block"),
        (None, "block"),
    ]
    with pytest.raises(Exception, match="must be allow or block"):
        apply_url_rules(
            pages_df, create_rules_df(spark, [("org", "/", "deny")])
        ).collect()


def test_handles_empty_tables(spark):
    empty_rules_df = create_rules_df(spark, [])

    assert apply_url_rules(create_pages_df(spark, []), empty_rules_df).collect() == []
    assert (
        apply_url_rules(
            create_pages_df(spark, []), create_rules_df(spark, queries.SITE_RULES)
        ).collect()
        == []
    )
    assert apply_url_rules(
        create_pages_df(spark, [(1, "a://b/c", "")]), empty_rules_df
    ).collect() == [(1, "b", "/c", None, "allow")]


def test_url_verdicts_query_matches_sql_definition(spark, medium_data):
    actual = queries.url_verdicts(spark, medium_data).toArrow()

    assert_same_rows(actual, run_pages_sql(definitions.URL_VERDICTS_SQL, medium_data))
