"""Tests for quality metrics and adaptive thresholds per language and source, using synthetic text."""

from collections import Counter

import numpy as np
import pytest

from centwise.llm import quality, queries
from tests.comparison import collect_multiset, collect_rows
from tests.frames import create_df
from tests.llm import brute_force
from tests.llm.conftest import stored
from tests.llm.made_up import SCHEMAS, generate_prose


def generate_symbol_heavy_text(seed: int) -> str:
    return generate_prose(seed, 100).replace(" ", "| ")


def count_failed_signals(spark, *doc_groups: tuple) -> Counter:
    """Count rejected documents by source and failed signals, given (texts, language, source) tuples."""
    rows = [
        (text, lang, source) for texts, lang, source in doc_groups for text in texts
    ]
    docs = create_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMAS["documents"]
    )
    rejected = quality.evaluate_quality(docs).where("NOT kept")
    return collect_multiset(rejected.select("group.source", "failed_signals"))


def test_counts_match_brute_force(spark, corpus_dir, texts):
    actual = collect_rows(queries.quality_verdicts(spark, corpus_dir))
    expected = Counter(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in texts
    )
    assert Counter(row[:7] for row in actual) == expected
    assert all(
        is_kept is (not failed_rules and not failed_signals)
        for *_, failed_rules, is_kept, failed_signals in actual
    )


def test_verdicts_agree_with_held_out_labels(spark, larger_data_dir):
    verdicts = queries.quality_verdicts(spark, larger_data_dir).where("n_words >= 50")
    predictions = dict(collect_rows(verdicts.select("doc_id", "kept")))
    labels = stored(larger_data_dir, "labels", "doc_id", "quality")
    for label in (0, 1):
        matches = [
            predictions[doc_id] == label
            for doc_id, true_label in labels
            if true_label == label and doc_id in predictions
        ]
        assert np.mean(matches) > 0.97


@pytest.mark.usefixtures("large_scale_plans")
def test_thresholds_adapt_to_language_and_source(spark):
    clean_texts = [generate_prose(seed, 100) for seed in range(300)]
    outlier = generate_symbol_heavy_text(0)
    failure_counts = count_failed_signals(
        spark,
        ([*clean_texts, outlier], "north", "news"),
        ([generate_symbol_heavy_text(seed) for seed in range(60)], "north", "tables"),
        ([clean_texts[0], outlier], "north", "too small, so judged by its language"),
        ([clean_texts[0], outlier], "rare", "too small even as a language"),
        ([*clean_texts[:60], outlier], None, None),
    )
    assert {source for source, _ in failure_counts} == {
        "news",
        "too small, so judged by its language",
        None,
    }
    assert failure_counts.total() == 3 and all(
        "symbols_per_word" in signals for _, signals in failure_counts
    )


def test_duplicates_do_not_skew_thresholds(spark):
    texts = [generate_prose(seed, 100) for seed in range(60)] + [
        generate_prose(0, 100).upper()
    ] * 500
    assert count_failed_signals(spark, (texts, "north", "news")) == {
        ("news", ("capital_share",)): 500
    }


def test_merged_sketches_give_same_thresholds_as_full_dataset(spark):
    rows = [(seed, generate_prose(seed, 60), "north", "news") for seed in range(80)]
    features = quality.count_features(create_df(spark, rows, SCHEMAS["documents"]))
    even_sketches, odd_sketches = (
        quality.sketch_signals(features.where(f"doc_id % 2 = {n}")) for n in (0, 1)
    )
    merged_thresholds = collect_rows(
        quality.learn_thresholds(even_sketches.union(odd_sketches))
    )
    assert merged_thresholds == collect_rows(
        quality.learn_thresholds(quality.sketch_signals(features))
    )
    assert merged_thresholds[0][1] is not None
