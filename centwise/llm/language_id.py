"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a reference text. A document is parsed into the longest phrases that occur in a
reference, which yields few phrases for its own language. Longer references produce more chance
matches, so phrase counts are normalised by the number of bits needed to encode a phrase.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    spark_partition_id,
    when,
    xxhash64,
)

from centwise.errors import DataQualityError
from centwise.llm.batches import batch_udf, lengths_to_offsets, prepare_workers
from centwise.llm.suffix_automaton import SuffixAutomaton
from centwise.llm.text import extract_words
from centwise.operators.ordering import POSITION, get_top_n_rows

UNDETERMINED = "und"
SAMPLE_PIECES, PIECE_CHARS = 256, 512
MAX_LANGUAGES = 200
MIN_SCORE = 0.02

# Texts are parsed in parallel lanes of this many bytes. Phrases never cross a lane boundary.
_LANE_BYTES = 256
_SAMPLE_SALTS = 256
_MODEL_FIELDS = "lang string, n_bytes bigint, labels binary, targets binary"


class _LanguageProfile(NamedTuple):
    name: str
    phrase_bits: float
    automaton: SuffixAutomaton


class LanguageIdentifier:
    """Language classifier backed by suffix automata, broadcast once. Create it with :meth:`fit`."""

    def __init__(self, spark: SparkSession, languages: list[_LanguageProfile]):
        prepare_workers(spark)
        self.languages = [language.name for language in languages]
        self._model = spark.sparkContext.broadcast(languages)

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        chunks_per_language: int = SAMPLE_PIECES,
        max_languages: int = MAX_LANGUAGES,
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, ignoring rows with no label or no letters.

        Args:
            chunks_per_language: maximum number of distinct 512-character chunks to sample per
                language. Chunks are sampled by hash, so duplicate texts carry no extra weight.
                The default produces an automaton of about 3 MB.
            max_languages: maximum number of distinct labels, which bounds the broadcast size.
                Exceeding it raises an error.
        """
        sample = _sample_chunks(labelled_docs, chunks_per_language)
        normalized = sample.select(
            "lang", POSITION, _normalize_text(col("piece")).alias("letters")
        )
        automata = normalized.groupBy("lang").applyInArrow(
            _build_automaton, _MODEL_FIELDS
        )
        rows = automata.orderBy("lang").take(max_languages + 1)
        if len(rows) > max_languages:
            raise DataQualityError(
                f"the documents are labelled with over {max_languages} languages"
            )
        return cls(
            labelled_docs.sparkSession, [_load_language_profile(*row) for row in rows]
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for the full, untruncated text.

        The score is the fraction of bits the best language saves over the second best. It is at
        most 1, and near 0 for a text that fits several languages or none. Ties resolve to the
        first language by name, with score 0. Texts that are null or have no letters get ``und``
        with score 0, as do all texts if the model has no languages.
        """
        model = self._model

        def predict_batch(texts: pa.Array) -> pa.Array:
            return _predict(texts.to_pylist(), model.value)

        normalized = when(_has_letter(text), _normalize_text(text)).otherwise(lit(b""))
        return batch_udf(predict_batch, "lang_pred string, score double")(normalized)

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the rows whose ``text`` is in a known language and scores at least ``min_score``.

        Rows are evaluated independently, including duplicates. If the model has no languages, only
        texts with no letters are dropped.
        """
        if not self.languages:
            return docs.where(_has_letter(col("text")))
        prediction = self.predict(col("text"))
        return docs.where(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )


def _sample_chunks(labelled_docs: DataFrame, n_chunks: int) -> DataFrame:
    """Return each language's distinct chunks with the lowest hashes, ranked in ``position``."""
    chunk = explode(extract_words("text", f"(?s).{{1,{PIECE_CHARS}}}")).alias("piece")
    chunks = labelled_docs.where(isnotnull("lang")).select("lang", chunk)
    hashed = chunks.where(_has_letter(col("piece"))).withColumn(
        "lot", xxhash64("piece")
    )
    # Use a salted two-stage top-N so no single task receives every task's top rows for a language.
    salted = hashed.withColumn("salt", spark_partition_id() % _SAMPLE_SALTS)
    rank = dense_rank().over(Window.partitionBy("lang", "salt").orderBy("lot"))
    candidates = salted.withColumn("rank", rank).where(col("rank") <= n_chunks)
    return get_top_n_rows(
        candidates.select(*hashed.columns).distinct(),
        ["lot", "piece"],
        n_chunks,
        ["lang"],
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, replace each run of non-letters with a space, and encode as UTF-8."""
    return regexp_replace(lower(text), r"[^\p{L}\p{M}]+", " ").cast("binary")


def _build_automaton(sample: pa.Table) -> pa.Table:
    unique_chunks = dict.fromkeys(sample.sort_by(POSITION)["letters"].to_pylist())
    reference = b"\n".join(unique_chunks)
    labels, targets = SuffixAutomaton.of(reference)
    row = {"lang": sample["lang"][0].as_py(), "n_bytes": len(reference)}
    return pa.Table.from_pylist(
        [row | {"labels": labels.tobytes(), "targets": targets.tobytes()}]
    )


def _load_language_profile(
    name: str, n_bytes: int, labels: bytes, targets: bytes
) -> _LanguageProfile:
    automaton = SuffixAutomaton(
        np.frombuffer(labels, np.uint8), np.frombuffer(targets, np.int32)
    )
    # A phrase is encoded as an offset into the reference and a length.
    return _LanguageProfile(name, math.log2(n_bytes * _LANE_BYTES), automaton)


def _predict(texts: list[bytes], languages: list[_LanguageProfile]) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    non_empty_idx = np.flatnonzero([bool(text) for text in texts])
    if languages:
        bits = _cross_entropies([texts[i] for i in non_empty_idx], languages)
        best, second_best = np.sort(bits, axis=0)[:2]
        predictions[non_empty_idx] = [
            languages[best_idx].name for best_idx in bits[:-1].argmin(axis=0)
        ]
        scores[non_empty_idx] = 1 - best / second_best
    fields = [pa.array(predictions, pa.string()), scores]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def _cross_entropies(
    texts: list[bytes], languages: list[_LanguageProfile]
) -> np.ndarray:
    """Return each text's cost in bits, with one row per language and a final no-match baseline."""
    lengths = np.array([len(text) for text in texts], np.int64)
    padding = -lengths % _LANE_BYTES
    padded = b"".join(text + bytes(n) for text, n in zip(texts, padding.tolist()))
    lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
    lane_offsets = lengths_to_offsets((lengths + padding) // _LANE_BYTES)
    bits = []
    for language in languages:
        cumulative_phrases = lengths_to_offsets(language.automaton.count_phrases(lanes))
        # References contain no zero bytes, so each padding byte was counted as one phrase.
        bits.append(
            (np.diff(cumulative_phrases[lane_offsets]) - padding) * language.phrase_bits
        )
    return np.array(
        [*bits, lengths * max(language.phrase_bits for language in languages)]
    )
