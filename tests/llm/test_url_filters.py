"""Tests for site and pattern rules indexed by their rarest token. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from centwise.llm import queries
from centwise.llm.url_filters import (
    index_rules,
    evaluate_urls,
    filter_allowed_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from centwise.sources.catalog import load_table
from tests.comparison import collect_multiset, collect_rows
from tests.frames import create_df
from tests.llm.brute_force import lower_ascii
from tests.llm.conftest import stored
from tests.llm.made_up import SCHEMAS

SITES_SCHEMA = "host STRING, path STRING, verdict STRING"
PATTERNS_SCHEMA = "part STRING, pattern STRING, verdict STRING"


def matches_pattern(pattern: str, text: str) -> bool:
    wildcard_regexes = {"*": ".*", "^": r"(\A|[^a-z0-9]|\Z)"}
    regex = "".join(
        wildcard_regexes.get(char, re.escape(char)) for char in pattern.strip("|")
    )
    anchored_regex = (
        r"\A" * pattern.startswith("|") + regex + r"\Z" * pattern.endswith("|")
    )
    return bool(re.search(anchored_regex, lower_ascii(text), re.DOTALL))


def match_rules_brute_force(url: str | None, site_rules, pattern_rules) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower_ascii(host)
    url_parts = {"host": host, "path": path, "url": url}
    matches = [
        (True, len(site + path_prefix), verdict, site + path_prefix)
        for site, path_prefix, verdict in site_rules
        if f".{host}".endswith(f".{site}") and path.startswith(path_prefix)
    ]
    matches += [
        (False, len(pattern), verdict, f"{part}:{pattern}")
        for part, pattern, verdict in pattern_rules
        if matches_pattern(pattern, url_parts[part])
    ]
    is_site_rule, _, verdict, rule_name = max(
        matches, default=(False, 0, "allow", None)
    )
    return (
        host,
        path,
        rule_name if is_site_rule else None,
        verdict,
        None if is_site_rule else rule_name,
    )


def test_verdicts_match_brute_force(spark, corpus_dir):
    expected = Counter(
        (
            page_id,
            *match_rules_brute_force(url, queries.SITE_RULES, queries.PATTERN_RULES),
        )
        for page_id, url in stored(corpus_dir, "pages", "page_id", "url")
    )
    assert collect_multiset(queries.url_verdicts(spark, corpus_dir)) == expected


def test_index_matches_brute_force_for_random_patterns(spark):
    rng = random.Random(0)

    def generate_string(fragments: str, min_count: int, max_count: int) -> str:
        return "".join(
            rng.choices(fragments.split(), k=rng.randint(min_count, max_count))
        )

    urls = [f"http://{generate_string('ad s Ab . - / ? 1', 2, 9)}" for _ in range(600)]
    pattern_rules = [
        (
            rng.choice(["host", "path", "url"]),
            generate_string("|", 0, 1)
            + generate_string("ad s ab . / * ^ ^ ? 1", 2, 5)
            + generate_string("|", 0, 1),
            rng.choice(["allow", "block"]),
        )
        for _ in range(300)
    ]
    pages = create_df(spark, enumerate(urls), SCHEMAS["pages"])
    verdicts = evaluate_urls(
        pages, compile_pattern_rules(create_df(spark, pattern_rules, PATTERNS_SCHEMA))
    )
    actual = sorted(collect_rows(verdicts.select("page_id", "verdict", "pattern_rule")))
    assert [row[1:] for row in actual] == [
        match_rules_brute_force(url, [], pattern_rules)[3:] for url in urls
    ]
    assert len({row[2] for row in actual}) > 20


def test_rule_is_indexed_by_rarest_complete_token(spark):
    urls = ["http://shop.example.com/a", "http://shop.example.org/", "http://shop.com/"]
    rules = compile_site_rules(
        create_df(spark, [("shop.example.org", "/par", "block")], SITES_SCHEMA)
    )
    rules = rules.union(
        compile_pattern_rules(
            create_df(spark, [("url", "ad*s", "block")], PATTERNS_SCHEMA)
        )
    )
    index = index_rules(create_df(spark, enumerate(urls), SCHEMAS["pages"]), rules)
    token_by_rule = dict(collect_rows(index.select("rule.name", "token")))
    assert token_by_rule == {"shop.example.org/par": "org", "url:ad*s": ""}


def test_filter_allowed_urls_preserves_columns(spark, odd_corpus_dir):
    pages = load_table(spark, odd_corpus_dir, "pages")
    rules = compile_site_rules(
        create_df(spark, [("NotExample.com", None, "allow")], SITES_SCHEMA)
    )
    allowed_pages = filter_allowed_urls(pages, rules, default="block")
    assert (allowed_pages.columns, collect_multiset(allowed_pages)) == (
        pages.columns,
        collect_multiset(pages.where("url LIKE '%notexample%'")),
    )
    assert filter_allowed_urls(pages, rules.limit(0)).count() == pages.count()


@pytest.mark.parametrize("rule", [(None, "/", "block"), ("example.com", "/", "deny")])
def test_invalid_rule_raises_descriptive_error(spark, rule):
    with pytest.raises(SparkRuntimeException, match="not a valid URL rule"):
        compile_site_rules(create_df(spark, [rule], SITES_SCHEMA)).collect()
