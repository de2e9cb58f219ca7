"""Tests for detecting license names and notices by diagonal voting."""

import re
from collections import Counter

import pytest

from centwise.llm import queries
from centwise.llm.license_texts import NOTICES, Template
from centwise.llm.licenses import scan_licenses
from tests.comparison import collect_rows
from tests.frames import create_df
from tests.llm.brute_force import lower_ascii

PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
NOTICE = [f"w{index}" for index in range(40)]


def collect_spans(
    spark, tokenized_texts: list[list[str]], template: list[str] = NOTICE
) -> list[list[tuple]]:
    """Return the first word index, last word index and similarity of each span, per text."""
    docs_df = create_df(
        spark, enumerate(map(" ".join, tokenized_texts)), "doc_id LONG, text STRING"
    )
    findings_df = scan_licenses(
        docs_df, [Template("notice", "label", " ".join(template))]
    )
    return [
        [(span[0], span[1], span[4]) for span in row[2]]
        for row in sorted(collect_rows(findings_df))
    ]


def test_named_licenses_match_brute_force(spark, corpus_dir, texts):
    expected = Counter()
    for doc_id, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        matches = [
            (start, label)
            for label, phrase in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected[doc_id, len(words), len(matches), *start_bounds, ",".join(labels)] += 1
    findings = collect_rows(queries.license_findings(spark, corpus_dir))
    assert Counter(row[:6] for row in findings) == expected
    for *_, base_labels, labels, score in findings:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0.8 <= score <= 1 if labels else score == 0


def test_matches_edited_notices_as_one_span_and_ignores_fragments(spark):
    texts = [
        ["x", *NOTICE, "x"],
        [*NOTICE[:10], "two", "more", *NOTICE[10:25], *NOTICE[27:]],
        [*NOTICE[:20], "other", *NOTICE[21:]],
        [*NOTICE, *NOTICE],
        NOTICE[:31],
        [*NOTICE[20:], *NOTICE[:20]],
        [*NOTICE[:20], *["x"] * 9, *NOTICE[20:]],
    ]
    assert collect_spans(spark, texts) == [
        [(1, 40, 1.0)],
        [(0, 39, 38 / 40)],
        [(0, 39, 39 / 40)],
        [(0, 39, 1.0), (40, 79, 1.0)],
        [],
        [],
        [],
    ]


def test_license_name_matches_are_exact_and_may_overlap(spark):
    texts = ["a b a b a".split(), "a b x b a".split()]
    assert collect_spans(spark, texts, ["a", "b", "a"]) == [
        [(0, 2, 1.0), (2, 4, 1.0)],
        [],
    ]


def test_detects_every_built_in_notice_inside_a_comment(spark):
    commented_notices = [
        text.upper().replace("\n", "\n *") for text in NOTICES.values()
    ]
    findings_df = scan_licenses(
        create_df(spark, enumerate(commented_notices), "doc_id LONG, text STRING")
    )
    sorted_rows = sorted(collect_rows(findings_df.select("doc_id", "spans.template")))
    for label, (_, templates) in zip(NOTICES, sorted_rows, strict=True):
        assert f"{label} notice" in templates


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="has no word"):
        collect_spans(spark, [], ["..."])
