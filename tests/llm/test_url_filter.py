"""Test the URL automaton against a reference that matches each rule with regular expressions."""

import random
import re

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import create_df, write_parquet
from tradepanel.llm import queries, url_filter
from tradepanel.llm.url_filter import Rule

PAGES_SCHEMA = "page_id long, url string"


def matches_rule(rule, host, path):
    def glob_to_regex(glob):
        return (
            re.escape(glob).replace(r"\*", ".*").replace(r"\?", ".").replace(r"\$", "$")
        )

    return re.fullmatch(rf"(.*\.)?{glob_to_regex(rule.host)}", host) and re.match(
        glob_to_regex(rule.path), path
    )


def test_many_glob_rules_match_regex_reference(spark):
    rng = random.Random(0)

    def random_string(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    rules = [
        Rule(
            rng.choice(["allow", "block"]),
            random_string("aab.é*?", 3, 5),
            random_string("/aBé*?", 0, 6) + random_string("$", 0, 1),
        )
        for _ in range(300)
    ]
    rules.append(Rule("block", "ab" * 70, "/", priority=1))
    urls = [
        f"s://{random_string('ab.é', 0, 6)}{random_string('/', 0, 1) and '/' + random_string('/aBé', 0, 6)}"
        for _ in range(500)
    ]
    pages_df = create_df(spark, enumerate([*urls, f"s://{'ab' * 70}/"]), PAGES_SCHEMA)
    rows = url_filter.apply_url_rules(pages_df, rules, default="block").collect()
    for row in rows:
        matching_rules = [
            rule for rule in rules if matches_rule(rule, row.host, row.path)
        ]
        matching_rules.sort(
            key=lambda r: (-r.priority, -len(r.name), r.verdict == "allow", r.name)
        )
        assert (row.rule, row.verdict) == (
            (matching_rules[0].name, matching_rules[0].verdict)
            if matching_rules
            else (None, "block")
        )
    assert len({row.rule for row in rows}) > 40


def test_url_verdicts_query_matches_known_cases(spark, tmp_path):
    long_path = "/" + "x" * 20_000 + ".zip"
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?q=/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://net/": ("net", "/", "net/", "block"),
        "http://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://a.org/fr/app.js": ("a.org", "/fr/app.js", "org/fr/", "allow"),
        "http://a.org/to/http://b.net/": ("a.org", "/to/http://b.net/", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        f"http://a.org{long_path}": ("a.org", long_path, None, "block"),
    }
    write_parquet(
        tmp_path / "pages.parquet",
        enumerate(cases),
        create_df(spark, [], PAGES_SCHEMA).schema,
    )
    rows = queries.url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row[1:5] for row in rows] == list(cases.values())


def test_handles_empty_inputs_duplicate_rows_and_conflicting_columns(spark):
    result_df = url_filter.apply_url_rules(
        add_conflicting_columns(
            create_df(spark, [(None, "a://b/c")] * 2, PAGES_SCHEMA)
        ),
        [],
    )
    assert [row.verdict for row in result_df.collect()] == ["allow"] * 2
    assert_conflicting_columns_preserved(result_df, "host", "rule")
    assert (
        url_filter.apply_url_rules(
            create_df(spark, [], PAGES_SCHEMA), queries.SITE_RULES
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "net")
