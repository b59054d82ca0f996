import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from nightrate.errors import InputError
from nightrate.llm import queries, sql
from nightrate.llm.key_ranges import sample_range_boundaries, range_partition_id
from nightrate.llm.url_filter import apply_url_rules
from nightrate.plans.limits import create_small_dataframe
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import assert_preserves_edge_case_rows, edge_case_documents

RULES_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules, **options):
    pages = create_small_dataframe(spark, [(url,) for url in urls], "url string")
    return apply_url_rules(
        pages, create_small_dataframe(spark, rules, RULES_SCHEMA), **options
    ).select("url", "rule", "verdict")


def brute_force_rule_match(url, rules):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url))
        else ("", "")
    )
    matching_rules = [
        (
            len(rule_host + rule_path),
            rule_host.count("."),
            verdict,
            rule_host + rule_path,
        )
        for rule_host, rule_path, verdict in rules
        if f".{host.lower()}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        (url, max(matching_rules)[3], max(matching_rules)[2])
        if matching_rules
        else (url, None, "allow")
    )


def test_url_filter_matches_brute_force(spark, either_method):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(("a", "ab", "a-b", "é", "b"), k=rng.randint(1, 4)))

    def random_path():
        return "".join(
            rng.choices(
                ("/", "/x", "/x.y", "/\U0010ffff", "/￿", "/ "), k=rng.randint(0, 3)
            )
        )

    rules = [
        (random_host(), random_path(), rng.choice(("allow", "block")))
        for _ in range(300)
    ] + [("a", "", "block")]
    urls = [
        f"http://{random_host().replace('a', 'A', 1)}{random_path()}{rng.choice(('', '?q=/x', '#/x'))}"
        for _ in range(3000)
    ]
    assert_same_rows(
        run_url_filter(spark, urls, rules),
        [brute_force_rule_match(url, rules) for url in urls],
    )


def test_edge_cases(spark):
    rules = [
        ("Example.ORG", None, "block"),
        ("example.org", "/open", "allow"),
        ("tie.net", "/", "allow"),
        ("tie.net", "/", "block"),
        ("tie.net", "/", "block"),
        (None, "/", "block"),
        ("net", "/a#", "block"),
    ]
    expected = [
        ("https://example.org", "example.org", "block"),
        ("https://a.b.example.org/open/1", "example.org/open", "allow"),
        ("https://example.org/OPEN", "example.org", "block"),
        ("https://example.org?x=/open", "example.org", "block"),
        ("https://user@example.org.:8080/x", "example.org", "block"),
        ("https://notexample.org/", None, "allow"),
        ("https://example.org.other.net/a#b", None, "allow"),
        ("https://tie.net/", "tie.net/", "block"),
        ("https://tie.net/", "tie.net/", "block"),
        ("https://tie.net", None, "allow"),
        ("example.org/x", None, "allow"),
        ("https://example.org/" + "x" * 100_000, "example.org", "block"),
        ("", None, "allow"),
        (None, None, "allow"),
    ]
    assert_same_rows(
        run_url_filter(spark, [url for url, _, _ in expected], rules), expected
    )


def test_literal_hosts_with_custom_default_verdict(spark):
    result = run_url_filter(
        spark,
        ["http://a.org:80/"],
        [("org", "", "allow")],
        literal_hosts=True,
        default="block",
    )
    assert_same_rows(result, [("http://a.org:80/", None, "block")])


def test_column_name_collisions_and_empty_tables(spark):
    result = apply_url_rules(
        edge_case_documents(spark),
        create_small_dataframe(spark, [], RULES_SCHEMA),
        url="text",
    )
    assert_preserves_edge_case_rows(result, ["host", "path", "rule", "verdict"])
    assert run_url_filter(spark, [], queries.URL_RULES).collect() == []


def test_rejects_unknown_verdicts(spark):
    with pytest.raises(InputError, match="deny"):
        run_url_filter(spark, [], [("org", "/", "deny")])


def test_range_partitions_are_balanced_and_ordered(spark):
    df = spark.range(20_000).select((col("id") * col("id")).alias("key"))
    partition_id = range_partition_id(
        col("key"), sample_range_boundaries(df, "key", 10), "bigint"
    ).alias("number")
    ranges = (
        df.groupBy(partition_id)
        .agg(F.min("key"), F.max("key"), count("*"))
        .orderBy("number")
        .collect()
    )
    assert len(ranges) == 10 and max(row[3] for row in ranges) < 4000
    assert all(
        prev[2] < curr[1] for prev, curr in zip(ranges, ranges[1:], strict=False)
    )


def test_url_verdicts_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), sample_dir, sql.URL_VERDICTS_SQL
    )
