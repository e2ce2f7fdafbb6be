"""Tests for URL filtering with rules and learned templates. All URLs and pages are synthetic."""

import random

from pyspark.sql.functions import col, lit

from tests.llm.support import generate_words
from tests.support import create_df, in_order, collect_sorted_rows
from tidemark.llm import queries, sql
from tidemark.llm.url_filter import TemplateSettings, classify_urls, looks_like_spam


def _classify_urls(spark, rows, *args):
    pages_df = create_df(
        spark, rows, "page_id bigint, url string, bad boolean"
    ).coalesce(2)
    conflicting_columns = dict.fromkeys(
        ["host", "path", "shape", "template", "is_bad"], lit("extra")
    )
    return classify_urls(pages_df.withColumns(conflicting_columns), col("bad"), *args)


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    deep_path = "/en" + "/x" * 5000
    cases = [
        (
            "http://A.Example.NET/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("x://É.org/fr/a://b\n#c", "É.org", "/fr/a://b\n", "org/fr/", "allow"),
        (f"://net{deep_path}", "net", deep_path, "net/", "block"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(None, case[0], None) for case in cases]
    result_df = _classify_urls(
        spark, rows, queries.URL_RULES, TemplateSettings(max_depth=2)
    )
    assert collect_sorted_rows(
        result_df, "host", "path", "rule", "verdict"
    ) == in_order(c[1:] for c in cases)


def test_templates_generalise_paths_and_aggregate_labels_per_host(spark):
    slugs = sorted(set(generate_words(1, 20)))
    groups = {
        ("a.test", "/{blog|...}/*", "allow"): [
            (f"/{section}/{slug}", slug == slugs[0])
            for section in ("blog", "news")
            for slug in slugs
        ],
        ("a.test", "/{ads|...}/{n}.html", "block"): [
            (f"/{section}/{n}.html", n < 6 or None)
            for section in ("ads", "promo")
            for n in range(9)
        ],
        ("a.test", "/files/{id}", "allow"): [
            (f"/files/{n:032x}", None) for n in range(250, 259)
        ],
        ("b.test", "/ads/{n}.html", "allow"): [
            (f"/ads/{n}.html", False) for n in range(9)
        ],
        ("b.test", "/once", "allow"): [("/once", True)],
    }
    rows = [
        (group_id, f"http://{host}{path}", is_bad)
        for group_id, ((host, _, _), pages) in enumerate(groups.items())
        for path, is_bad in pages
    ]
    actual = collect_sorted_rows(
        _classify_urls(spark, rows), "page_id", "host", "template", "verdict"
    )
    assert len(actual) == len(rows)
    assert set(actual) == {
        (group_id, *expected) for group_id, expected in enumerate(groups)
    }


def test_paths_diverging_after_long_prefix_get_separate_verdicts(spark):
    prefixes = [("a.test", "/x" * 7), ("b.test", "/x" * 300)]
    branches = [
        (host, f"{prefix}/{section}")
        for host, prefix in prefixes
        for section in ("ads", "news")
    ]
    rows = [
        (branch_id, f"http://{host}{path}/{slug}", path.endswith("ads"))
        for branch_id, (host, path) in enumerate(branches)
        for slug in set(generate_words(1, 20))
    ]
    actual = collect_sorted_rows(
        _classify_urls(spark, rows), "page_id", "template", "verdict"
    )
    assert len(actual) == len(rows)
    assert set(actual) == {
        (branch_id, f"{path}/*", "block" if path.endswith("ads") else "allow")
        for branch_id, (_, path) in enumerate(branches)
    }


def test_max_depth_does_not_affect_results(spark):
    rng = random.Random(4)
    levels = [
        ["a", "b"],
        ["c"],
        ["ads", "news", "blog", ""],
        generate_words(1, 30),
        ["d", "e"],
    ]
    paths = ["/".join(map(rng.choice, levels[: rng.randint(0, 5)])) for _ in range(400)]
    rows = [(n, f"http://a.test/{path}", "ads" in path) for n, path in enumerate(paths)]
    shallow_df = _classify_urls(spark, rows, (), TemplateSettings(max_depth=1))
    assert collect_sorted_rows(shallow_df) == collect_sorted_rows(
        _classify_urls(spark, rows)
    )


def test_empty_input_returns_no_verdicts(spark):
    assert collect_sorted_rows(_classify_urls(spark, [])) == []


def test_spam_detection_uses_only_visible_text(spark):
    pages = [
        "<p>Best CASINO</p>",
        '<a href="casino">alphabets</a>',
        "win$$$ now!!!",
        "",
        None,
    ]
    pages_df = create_df(spark, list(enumerate(pages)), "n int, html string")
    actual = collect_sorted_rows(pages_df.select("n", looks_like_spam("html")))
    assert [label for _, label in actual] == [True, False, True, False, None]


def test_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    columns, expected = corpus_sql(sql.URL_RULE_MATCHES)
    result_df = queries.url_verdicts(spark, corpus_dir)
    assert collect_sorted_rows(result_df, *columns) == expected
    rule_verdicts = {
        (rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES
    }
    assert set(collect_sorted_rows(result_df, "rule", "verdict")) == rule_verdicts | {
        (None, "allow"),
        (None, "block"),
    }
