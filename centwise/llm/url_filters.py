"""URL allow and block rules, matched through an inverted index to avoid a cross join.

A token is a run of ASCII letters and digits. Each rule is indexed by one token that every matching
URL must contain, choosing the least frequent among the input URLs. Joining on a URL's tokens then
yields a few candidate rules, and only their regular expressions are evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    when,
    zeroifnull,
)

from centwise.llm.tables import KEY, exclude_keys, join_lookup, row_key
from centwise.llm.text import lower_ascii, null_to_empty, extract_words
from centwise.operators.skew import skew_aware_join

ALLOW, BLOCK = "allow", "block"
URL_PARTS = ("host", "path", "url")

_TOKEN_PATTERN = "[a-z0-9]+"
# A rule token next to a wildcard or an unanchored end may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
# Added to every URL, and used as the index key for rules that have no whole token.
_CATCH_ALL_TOKEN = ""
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SITE = "site"


def compile_site_rules(raw_rules: DataFrame) -> DataFrame:
    """Compile rules of ``host``, ``path`` and ``verdict``, each named by its host and path.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. A null path is
    treated as empty. A missing host, or a verdict other than allow or block, raises an error.
    """
    host = lower_ascii("host")
    path = null_to_empty("path")
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    literal = concat(lit("|"), host, lit("|"), lower_ascii(path))
    return _compile_rules(
        raw_rules, concat(host, path), lit(_SITE), regex, literal, host != ""
    )


def compile_pattern_rules(raw_rules: DataFrame) -> DataFrame:
    """Compile rules of ``part`` (host, path or url), ``pattern`` and ``verdict``.

    A pattern matches anywhere in its part, ignoring ASCII case. ``*`` matches any text, ``^``
    matches either end of the part or any character except an ASCII letter or digit, and a leading
    or trailing ``|`` anchors the pattern. A missing field or unknown value raises an error.
    """
    pattern = lower_ascii("pattern")
    part = col("part")
    body = _escape_regex(regexp_replace(pattern, r"\A\||\|\z", ""))
    # Atomic groups commit each segment between wildcards to its first match, avoiding backtracking.
    body = replace(body, lit(r"\*"), lit(")(?>.*?"))
    body = replace(body, lit(r"\^"), lit(r"(?:\A|[^a-z0-9]|\z)"))
    start = when(pattern.startswith("|"), r"(?s)\A(?>").otherwise(r"(?s)\A(?>.*?")
    end = when(pattern.endswith("|"), r"\z)").otherwise(")")
    name = concat(part, lit(":"), "pattern")
    is_valid = part.isin(*URL_PARTS) & (pattern != "")
    return _compile_rules(
        raw_rules, name, part, concat(start, body, end), pattern, is_valid
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each ``page_id`` with the ``host``, ``path`` and ``verdict`` for its ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII lower-cased. The
    path continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    Site rules take precedence over pattern rules, then longer over shorter, then block over allow.
    The selected rule is named in ``site_rule`` or ``pattern_rule``. If none matches, ``default``
    applies. URLs are never truncated. Duplicate rows are preserved, ids may be null, and either
    table may be empty.

    Args:
        rules: output of :func:`compile_site_rules` or :func:`compile_pattern_rules`, or a union.
    """
    return _apply_rules(pages, rules, default).drop(KEY)


def filter_allowed_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows that :func:`evaluate_urls` allows, preserving all columns."""
    blocked = _apply_rules(pages, rules, default).where(col("verdict") == BLOCK)
    return exclude_keys(pages, _page_key(), blocked)


def index_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Index each ``rule`` by its rarest ``token``, ranked by URL count and then by rule count."""
    token = col("token")
    rule_tokens = rules.distinct().select("rule", explode("tokens").alias("token"))
    counts = rule_tokens.groupBy(token).agg(count("*").alias("n_rules"))
    url_tokens = join_lookup(
        pages.select(_url_tokens()), counts.select(token), "token", "semi"
    )
    counts = counts.join(
        url_tokens.groupBy(token).agg(count("*").alias("n_urls")), "token", "left"
    )
    sort_key = struct(zeroifnull("n_urls"), "n_rules", token)
    candidates = skew_aware_join(rule_tokens, counts, ["token"])
    return candidates.groupBy("rule").agg(F.min(sort_key)["token"].alias("token"))


def _apply_rules(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}, not {default!r}")
    url, rule = null_to_empty("url"), col("rule")
    urls = pages.select(
        _page_key(),
        url.alias("url"),
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    candidates = join_lookup(
        urls.select("*", _url_tokens()), index_rules(pages, rules), "token"
    )
    is_site = rule["part"] == _SITE
    match_target = (
        when(is_site, concat("host", "path"))
        .when(rule["part"] == "host", col("host"))
        .when(rule["part"] == "path", lower_ascii("path"))
        .otherwise(lower_ascii("url"))
    )
    precedence = struct(is_site, rule["length"], rule["verdict"] == BLOCK, rule)
    matches = candidates.where(regexp_like(match_target, rule["regex"]))
    best_matches = matches.groupBy(KEY).agg(F.max(precedence)["rule"].alias("rule"))
    return urls.join(best_matches, KEY, "left").select(
        KEY,
        col(KEY)["id"].alias("page_id"),
        "host",
        "path",
        when(is_site, rule["name"]).alias("site_rule"),
        when(~is_site, rule["name"]).alias("pattern_rule"),
        coalesce(rule["verdict"], lit(default)).alias("verdict"),
    )


def _compile_rules(
    raw_rules: DataFrame,
    name: Column,
    part: Column,
    regex: Column,
    literal: Column,
    is_valid: Column,
) -> DataFrame:
    error_message = concat(lit("not a valid URL rule: "), to_json(struct("*")))
    verdict = when(is_valid & col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    rule = struct(
        name.alias("name"),
        length(literal).alias("length"),
        part.alias("part"),
        regex.alias("regex"),
        verdict.otherwise(raise_error(error_message)).alias("verdict"),
    )
    tokens = array_distinct(extract_words(literal, _WHOLE_TOKEN_PATTERN))
    tokens = when(size(tokens) > 0, tokens).otherwise(array(lit(_CATCH_ALL_TOKEN)))
    return raw_rules.select(rule.alias("rule"), tokens.alias("tokens"))


def _page_key() -> Column:
    return row_key("page_id", ["url"])


def _url_tokens() -> Column:
    tokens = array_distinct(extract_words(lower_ascii("url"), _TOKEN_PATTERN))
    return explode(array_append(tokens, _CATCH_ALL_TOKEN)).alias("token")


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
