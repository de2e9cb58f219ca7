"""Quality filters with thresholds learned per language and source. No Python runs on executors.

Typical values vary by group: German words are long, and programming forums are full of symbols.
Each signal is therefore summarized in a mergeable KLL quantile sketch per language and source, and
a document fails if it is an extreme outlier within its group. Unlike fixed percentile cutoffs,
this removes nothing from a source that is entirely clean.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from centwise.llm.text import (
    NON_WHITESPACE_PATTERN,
    bind,
    null_to_empty,
    shifted_slices,
    extract_words,
)
from centwise.operators.skew import skew_aware_join
from centwise.sources.scratch import materialize

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
MIN_GROUP_DOCUMENTS = 50
IQR_MULTIPLIER = 3.0

_REPEAT_WINDOW = 3
# Sketches are exact up to this many values and retain at most about three times as many.
_SKETCH_SIZE = 4096
_SKETCHES_PER_GROUP = 64


class QualitySignal(NamedTuple):
    """A ratio of two :func:`count_features` counts, and whether to reject low or high outliers.

    Attributes:
        least_spread: lower bound on the interquartile range (IQR). Without it, a signal that is
            zero in most documents would reject any nonzero value.
    """

    name: str
    count: str
    per: str
    least_spread: float
    rejects_low: bool = False
    rejects_high: bool = True

    @property
    def value(self) -> Column:
        """The ratio, or zero if it is undefined."""
        return coalesce(try_divide(self.count, self.per), lit(0.0))


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, rejects_low=True),
    QualitySignal("non_letter_share", "n_non_letters", "word_chars", 0.05),
    QualitySignal("capital_share", "n_capitals", "word_chars", 0.05),
    QualitySignal("symbols_per_word", "n_symbols", "n_words", 0.03),
    QualitySignal("duplicate_line_share", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeated_word_share", "n_repeat_words", "n_words", 0.1),
)


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the :func:`count_features` counts with ``failed_signals`` and a ``kept`` flag.

    A document is kept unless it is ``base_failed`` or a signal is outside the thresholds for its
    language and source (see :func:`learn_thresholds`); a value equal to a threshold passes. Null
    and empty texts have no words, so they fail. A null language or source is a regular group key.
    Duplicate rows are preserved, ids may be null, and empty input produces an empty result.
    """
    return _apply_thresholds(
        count_features(docs).drop("row"), signals, iqr_multiplier, min_documents
    )


def filter_by_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their original columns.

    Rows are materialized with their counts and joined only to the thresholds, so no text is
    shuffled unless there are too many sources to broadcast the thresholds.
    """
    evaluated = _apply_thresholds(
        count_features(docs), signals, iqr_multiplier, min_documents
    )
    return evaluated.where("kept").select("row.*")


def _apply_thresholds(
    features: DataFrame,
    signals: Sequence[QualitySignal],
    iqr_multiplier: float,
    min_documents: int,
) -> DataFrame:
    features = materialize(features, "quality-features")
    sketches = sketch_signals(features, signals)
    thresholds = learn_thresholds(sketches, signals, iqr_multiplier, min_documents)
    joined = skew_aware_join(
        features, materialize(thresholds, "thresholds"), ["group"], "left"
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        fence = col("fences")[signal.name]
        return when(
            (signal.value < fence["low"]) | (signal.value > fence["high"]), signal.name
        )

    failed = array_compact(array(*map(flag_outlier, signals)))
    passed = ~col("base_failed") & (size(failed) == 0)
    return joined.select(
        *features.columns, failed.alias("failed_signals"), passed.alias("kept")
    )


def count_features(docs: DataFrame) -> DataFrame:
    """Compute feature counts over each full ``text``, alongside its ``row`` and ``group``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in any trigram that occurs more than once.
    A document is ``base_failed`` if it has under 50 words or over half are in repeated trigrams.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    all_lines = split(null_to_empty(text), "\n")
    tokenized = docs.select(
        struct("*").alias("row"),
        struct("lang", "source").alias("group"),
        null_to_empty(text).alias("text"),
        extract_words(text).alias("words"),
        F.filter(all_lines, lambda line: line.rlike(NON_WHITESPACE_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    features = tokenized.select(
        "row",
        "row.doc_id",
        "group",
        xxhash64(text).alias("content"),
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    return features.withColumn("base_failed", base_failed)


def sketch_signals(
    features: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Build quantile sketches of each signal per ``group``, excluding ``base_failed`` documents.

    Texts are deduplicated so that duplicates do not dominate the distribution. Each group is salted
    into several rows so that no single task merges all partial sketches of a large group. The
    result can be persisted and unioned with sketches from other batches.
    """
    values = [signal.value.alias(signal.name) for signal in signals]
    eligible = features.where(~col("base_failed")).select("group", "content", *values)
    sketches = [
        kll_sketch_agg_double(s.name, _SKETCH_SIZE).alias(s.name) for s in signals
    ]
    salted = eligible.distinct().withColumn(
        "salt", spark_partition_id() % _SKETCHES_PER_GROUP
    )
    return salted.groupBy("group", "salt").agg(
        F.count("*").alias("n_documents"), *sketches
    )


def learn_thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute ``fences`` per ``group``: a ``low`` and ``high`` per signal, null where unbounded.

    These are Tukey fences, ``iqr_multiplier`` times the IQR below Q1 and above Q3. A group with
    fewer than ``min_documents`` falls back to the fences for its language, computed from the merged
    sketches of all that language's sources. If the language is also too small, ``fences`` is null.
    """
    sketches = materialize(sketches, "quality-sketches")
    sketches = sketches.withColumn("language", struct("group.lang"))

    def get_fence(signal: QualitySignal) -> Column:
        quartiles = kll_sketch_get_quantile_double(signal.name, lit([0.25, 0.75]))
        q1, q3 = quartiles[0], quartiles[1]
        margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
        low = when(lit(signal.rejects_low), q1 - margin)
        high = when(lit(signal.rejects_high), q3 + margin)
        return struct(low.alias("low"), high.alias("high")).alias(signal.name)

    def compute_fences_by(key: str) -> DataFrame:
        merge_aggs = [
            kll_merge_agg_double(s.name, _SKETCH_SIZE).alias(s.name) for s in signals
        ]
        merged = sketches.groupBy(key).agg(
            F.sum("n_documents").alias("n_documents"), *merge_aggs
        )
        fences = when(
            col("n_documents") >= min_documents, struct(*map(get_fence, signals))
        )
        return merged.select(key, fences.alias(f"{key}_fences"))

    groups = compute_fences_by("group").withColumn("language", struct("group.lang"))
    languages = materialize(
        compute_fences_by("language").hint("rebalance"), "language-thresholds"
    )
    joined = skew_aware_join(groups, languages, ["language"])
    fences = coalesce("group_fences", "language_fences").alias("fences")
    return joined.select("group", fences).hint("rebalance")


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def equals_next(ngram: Column, i: Column) -> Column:
            next_ngram = get(sorted_ngrams, i + 1)
            fields = map(str, reversed(range(_REPEAT_WINDOW)))
            return reduce(and_, [ngram[field] == next_ngram[field] for field in fields])

        def get_word_positions(i: Column) -> Column:
            starts = [sorted_ngrams[i + step][str(_REPEAT_WINDOW)] for step in (0, 1)]
            return array(
                *[start + step for start in starts for step in range(_REPEAT_WINDOW)]
            )

        indices = sequence(lit(0), size(sorted_ngrams))
        dup_indices = F.filter(indices, lambda i: equals_next(get(sorted_ngrams, i), i))
        return size(array_distinct(flatten(transform(dup_indices, get_word_positions))))

    # Trailing n-grams are padded with nulls, so they never match another n-gram.
    positions = sequence(lit(0), size(words))
    ngrams = arrays_zip(*shifted_slices(words, _REPEAT_WINDOW), positions)
    return bind(sort_array(ngrams), count_covered_words)
