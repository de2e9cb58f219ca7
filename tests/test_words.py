"""Tests for tokenization rules and the batch word count jobs that use them."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from centwise.functions.words import ascii_words, document_words, unicode_words
from centwise.jobs.word_count import count_text_files
from centwise.operators import word_counts
from centwise.plans.words import word_count_unicode
from tests.comparison import collect_rows
from tests.frames import create_df, write_text_file

KELVIN_SIGN = "\N{KELVIN SIGN}"


@pytest.mark.parametrize(
    ("rule", "line", "words"),
    [
        (ascii_words, "  Hello,   WORLD 42! ", ("hello", "world", "42")),
        (ascii_words, "well-known a\tb c\nd", ("wellknown", "ab", "cd")),
        (ascii_words, f"naïve {KELVIN_SIGN}elvin 漢字", ("nave", "elvin")),
        (ascii_words, "?! ...", ()),
        (ascii_words, None, None),
        (document_words, "one\r\ntwo\nthree\tfour", ("one", "two", "threefour")),
        (
            unicode_words,
            "Naïve\N{NO-BREAK SPACE}Straße\t漢字!",
            ("naïve", "straße", "漢字"),
        ),
        (unicode_words, "ΟΔΟΣ Σ İ", ("οδος", "σ", "i\N{COMBINING DOT ABOVE}")),
    ],
)
def test_tokenization_rules(spark, rule, line, words):
    assert collect_rows(
        create_df(spark, [(line,)], "value STRING").select(rule("value"))
    ) == [(words,)]


@pytest.mark.parametrize("tables", ["larger_data_dir", "awkward_dir", "empty_dir"])
def test_unicode_counts_equal_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = (
        pq.read_table(f"{data_dir}/text_lines.parquet")["value"].drop_null().to_pylist()
    )
    tokens = (
        token for line in lines for token in regex.split(r"\p{White_Space}", line)
    )
    normalized_tokens = (
        regex.sub(r"[^\p{L}\p{M}\p{Nd}]", "", token).lower() for token in tokens
    )
    assert dict(collect_rows(word_count_unicode(spark, data_dir))) == Counter(
        filter(None, normalized_tokens)
    )


def test_document_frequency_counts_word_once_per_document(spark):
    documents = create_df(
        spark, [("a a\nb",), ("a a\nb",), ("B",), ("",), (None,)], "text STRING"
    )
    counts = word_counts.count_document_words(documents)
    assert sorted(collect_rows(counts)) == [("a", 4, 2), ("b", 3, 3)]


@pytest.mark.usefixtures("many_slices")
def test_count_text_files_writes_counts_in_rank_order(spark, tmp_path):
    write_text_file(tmp_path / "archive" / "one.txt", "b c c", "d a")
    write_text_file(tmp_path / "archive" / "older" / "two.txt", "C\rD")
    count_text_files(spark, f"{tmp_path}/archive", f"{tmp_path}/counts")
    files = sorted((tmp_path / "counts").glob("*.parquet"))
    written_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert written_rows == [("c", 3, 1), ("d", 2, 2), ("a", 1, 3), ("b", 1, 4)]
