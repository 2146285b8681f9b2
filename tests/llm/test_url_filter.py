"""Tests that the indexed URL filter matches brute-force rule evaluation. All URLs are synthetic."""

import random
import re
from fnmatch import fnmatchcase

import pytest

from shelfwise import scaling
from shelfwise.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from shelfwise.llm.url_filter import classify_urls, build_rule_index, create_url_rules
from tests.comparing import assert_rows_equal
from tests.llm.corpora import assert_query_matches_sql, with_conflicting_columns
from tests.running import get_final_plan

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "x://NET",
        "x://net/",
        "x://internet/",
        "x://net:80/",
    ),
    *(
        "x://É.Example.NET/en/",
        "x://a.net?/en/",
        "x://a.org/fr#/",
        "a?b=x://net/://org/fr/",
    ),
    *("x://a\n.net/\n", "x://org/.net/", "x://example.net/EN/", "x://a+b.io/(x"),
    "x://a.io/x.exe\n",
    "x://" + "a." * 20_000 + "net/" + "b/" * 20_000,
]


def reference_verdict(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(host_pattern + path_pattern), verdict, host_pattern + path_pattern)
        for verdict, host_pattern, path_pattern in rules
        if (fnmatchcase(host, host_pattern) or fnmatchcase(host, f"*.{host_pattern}"))
        and fnmatchcase(
            path,
            path_pattern[:-1] if path_pattern.endswith("$") else f"{path_pattern}*",
        )
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_query_matches_sql_without_python_udfs(spark, sample_shop):
    result_df = url_verdicts(spark, sample_shop)
    assert_query_matches_sql(result_df, URL_VERDICTS_SQL, sample_shop, "pages")
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian|html", get_final_plan(result_df)
    )


@pytest.mark.parametrize("rules_size", ["small", "too large to broadcast"])
def test_verdicts_match_brute_force(table, monkeypatch, configure, rules_size):
    if rules_size != "small":
        monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(10)

    def join_random_segments(separator, *extra_segments):
        segments = ["ad", "ads", "shop", "com", "a-b", *extra_segments]
        return separator.join(rng.choices(segments, k=rng.randint(1, 3)))

    rules = [
        *URL_RULES,
        ("block", "a+b.io", "/("),
        ("block", "*", "*.exe$"),
        ("block", "*s", ""),
    ]
    rules += [
        (
            rng.choice(["allow", "block"]),
            join_random_segments(".", "a*"),
            "/" + join_random_segments("/", "*", "s*p", ""),
        )
        for _ in range(150)
    ]
    urls = [
        *EDGE_CASE_URLS,
        "x://a.io/x.exe",
        *(
            f"http://{join_random_segments('.')}/{join_random_segments('/')}"
            for _ in range(400)
        ),
    ]
    pages = [*enumerate(urls), (None, "x://net/")]
    edge_case_rules = [
        rules[0],
        ("block", None, "/"),
        (None, "com", "/"),
        ("block", "*S", None),
    ]
    result_df = classify_urls(
        with_conflicting_columns(
            table(pages + pages[:9], PAGES_SCHEMA), "host", "token", "verdict"
        ),
        with_conflicting_columns(
            table(rules + edge_case_rules, RULES_SCHEMA), "token", "regex"
        ),
    )
    assert_rows_equal(
        result_df, [(page_id, *reference_verdict(url, rules)) for page_id, url in pages]
    )


def test_rules_are_indexed_by_rarest_required_token(spark, table):
    rules_df = create_url_rules(
        spark, [("block", "shop.com", "/cart/it"), ("block", "a*", "/b")]
    )
    tokens_df = table(
        [(t,) for t in "com com com shop shop cart".split()], "token string"
    )
    index_df = build_rule_index(rules_df, tokens_df).select("ruling.rule", "token")
    assert_rows_equal(index_df, [("shop.com/cart/it", "cart"), ("a*/b", "")])


def test_empty_tables(spark, table):
    assert (
        classify_urls(
            table([], PAGES_SCHEMA), create_url_rules(spark, URL_RULES)
        ).collect()
        == []
    )
    unmatched_df = classify_urls(
        table([(1, "x://a/b")], PAGES_SCHEMA),
        create_url_rules(spark, []),
        default="block",
    )
    assert_rows_equal(unmatched_df, [(1, "a", "/b", None, "block")])
