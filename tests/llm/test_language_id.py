"""Tests for suffix automata and language identification by cross parsing."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from centwise.errors import DataQualityError
from centwise.llm import queries
from centwise.llm.language_id import LanguageIdentifier
from centwise.llm.suffix_automaton import SuffixAutomaton
from centwise.sources.catalog import load_table
from tests.comparison import collect_multiset, collect_rows
from tests.frames import create_df
from tests.llm import brute_force
from tests.llm.conftest import stored
from tests.llm.made_up import SCHEMAS, generate_prose


def create_documents_df(spark, *labelled_texts: tuple):
    rows = [
        (doc_id, text, lang, None) for doc_id, (text, lang) in enumerate(labelled_texts)
    ]
    return create_df(spark, rows, SCHEMAS["documents"])


def predict_languages(spark, identifier, *texts) -> list[tuple]:
    texts_df = create_df(spark, zip(texts), "text STRING")
    return [
        row[0] for row in collect_rows(texts_df.select(identifier.predict(col("text"))))
    ]


@settings(deadline=None, max_examples=300)
@given(st.text("abcé ", max_size=80), st.text("abcdé ", max_size=60))
def test_phrase_counts_match_brute_force(reference, text):
    byte_matrix = np.frombuffer(text.encode(), np.uint8)[:, None]
    phrase_counts = SuffixAutomaton.of(reference.encode()).count_phrases(byte_matrix)
    assert phrase_counts.tolist() == [
        brute_force.count_phrases(text.encode(), reference.encode())
    ]


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus_dir, texts):
    predictions = collect_rows(queries.language_predictions(spark, corpus_dir))
    expected = Counter(
        (
            doc_id,
            doc_id is None or zlib.crc32(str(doc_id).encode()) % 4 == 2,
            not any(map(str.isalpha, text or "")),
        )
        for doc_id, text in texts
    )
    assert (
        Counter(
            (doc_id, held_out, lang == "und")
            for doc_id, held_out, lang, _ in predictions
        )
        == expected
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_data_dir, tmp_path
):
    predictions = collect_rows(queries.language_predictions(spark, larger_data_dir))
    labels = dict(stored(larger_data_dir, "documents", "doc_id", "lang"))
    is_correct = {
        doc_id: lang == labels[doc_id]
        for doc_id, held_out, lang, _ in predictions
        if held_out
    }
    assert np.mean(list(is_correct.values())) > 0.99

    corrupted_label = when(col("doc_id").isin(*is_correct), "xx").otherwise(col("lang"))
    relabelled_df = load_table(spark, larger_data_dir, "documents").withColumn(
        "lang", corrupted_label
    )
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_multiset(
        queries.language_predictions(spark, str(tmp_path))
    ) == Counter(predictions)


def test_prediction_uses_full_text_and_handles_imbalanced_references(spark):
    training_df = create_documents_df(
        spark,
        (generate_prose(1, 20_000), "north"),
        (generate_prose(2, 200, "south"), "south"),
    )
    mixed_language_text = (
        f"{generate_prose(3, 3_000)} {generate_prose(4, 30_000, 'south')}"
    )
    predictions = predict_languages(
        spark,
        LanguageIdentifier.fit(training_df),
        generate_prose(5, 8),
        mixed_language_text,
    )
    assert [lang for lang, _ in predictions] == ["north", "south"]


def test_duplicate_training_documents_do_not_change_predictions(spark):
    unique_docs = [
        (generate_prose(n, 60, lang), lang)
        for n in range(30)
        for lang in ("north", "south")
    ]
    eval_texts = [
        generate_prose(100 + n, 20, lang)
        for n, lang in enumerate(["north", "south"] * 3)
    ]

    def predict_with_duplicates(n_copies: int) -> list[tuple]:
        docs_df = create_documents_df(
            spark, *unique_docs, *[("subscribe now", "south")] * n_copies
        )
        return predict_languages(
            spark, LanguageIdentifier.fit(docs_df.repartition(4), 8), *eval_texts
        )

    predictions = predict_with_duplicates(5_000)
    assert [lang for lang, _ in predictions] == ["north", "south"] * 3
    assert predictions == predict_with_duplicates(1)


def test_breaks_ties_by_language_name(spark):
    identifier = LanguageIdentifier.fit(
        create_documents_df(spark, ("same text", "b"), ("same text", "a"))
    )
    assert predict_languages(spark, identifier, "same") == [("a", 0.0)]


def test_filters_out_texts_in_unknown_languages(spark):
    known_language_docs = [
        (generate_prose(1, 500), "north"),
        (generate_prose(2, 500, "south"), "south"),
        (generate_prose(3, 50), None),
    ]
    docs_df = create_documents_df(
        spark,
        *known_language_docs,
        (generate_prose(4, 50, "east"), None),
        ("1 + 1", "north"),
        (None, None),
    )
    assert sorted(
        LanguageIdentifier.fit(docs_df).keep_identified(docs_df).toPandas().doc_id
    ) == [0, 1, 2]


def test_predicts_undetermined_and_keeps_all_prose_without_labels(spark):
    docs_df = create_documents_df(spark, ("some words", None), ("123", None))
    identifier = LanguageIdentifier.fit(docs_df)
    assert predict_languages(spark, identifier, "some words") == [("und", 0.0)]
    assert collect_rows(identifier.keep_identified(docs_df).select("text")) == [
        ("some words",)
    ]


def test_fit_rejects_too_many_languages_to_broadcast(spark):
    with pytest.raises(DataQualityError, match="over 2 languages"):
        LanguageIdentifier.fit(
            create_documents_df(spark, *zip("abc", "abc")), max_languages=2
        )
