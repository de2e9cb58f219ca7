"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform estimate and the maximum-likelihood estimates of
every order. Frequent contexts give more reliable estimates than rare ones, so the weights are
bucketed by the longest context seen in training and the bit length of its count.

The weights must be fitted on held-out text. Each training document is therefore held out in turn
by subtracting its counts from the corpus totals, and expectation-maximisation (EM) fits each
bucket's weights to the held-out tokens of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from centwise.llm.ngram_counts import TokenBlock, NgramCounts, materialize_and_clean

ORDER = 3
MAX_ORDER = 7

_COUNT_CLASSES = 64
# Held-out tokens are counted in histogram cells, keyed by bucket and by each estimate's log2 rounded
# to the nearest half (seven bits each). The histogram stays small for any corpus and is all EM needs.
_STEP_BITS = 7
_STEPS_PER_HALVING = 2
_ZERO_STEP = 127
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-7
_TOKENS_PER_CHUNK = 2**16
_SCORE_FIELDS = (
    "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, "
    "unigram_score double, score double"
)


class InterpolatedModel:
    """An n-gram model trained on the rows of ``docs`` where ``is_training`` is true (null is false).

    Text is split on ASCII whitespace, A to Z are lowercased, and one end-of-text token is appended.
    To score one corpus against another, union them and flag the reference corpus as training data.

    Attributes:
        counts: the n-gram counts and training set sizes.
        weights: interpolation weights for the uniform estimate and orders 1, 2, ..., indexed by
            the longest order seen and the bit length of that context's count.
    """

    def __init__(self, docs: DataFrame, is_training: Column, order: int = ORDER):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {MAX_ORDER}, not {order}")
        self.counts = NgramCounts(docs, is_training, order)
        self._sizes = {
            "n_documents": self.counts.n_documents,
            "n_tokens": self.counts.n_tokens,
        }
        self.weights = self._fit_weights()

    def scores(self) -> DataFrame:
        """Return one row per input row, with the log10 probability of its text as ``score``.

        ``n_known`` is how many of its ``n_tokens`` were seen in training, and ``unigram_score`` is
        a unigram baseline with add-one smoothing. Null or empty text is scored as just the
        end-of-text token, and long text is not truncated. Duplicate rows are counted and scored
        separately, and ids may be null. All scores are zero if there is no training data, and
        empty input produces an empty result.
        """
        n_outcomes = self.counts.n_distinct_tokens + 1
        score_block = partial(
            _score_block, weights=self.weights, n_outcomes=n_outcomes, **self._sizes
        )
        scored = self.counts.map_blocks(score_block, _SCORE_FIELDS)
        return scored.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _fit_weights(self) -> np.ndarray:
        order = self.counts.order
        n_outcomes = self.counts.n_distinct_tokens + 1

        def fit_bucket(bucket_cells: pa.Table) -> pa.Table:
            return _fit_interpolation_weights(bucket_cells, order, n_outcomes)

        count_cells = partial(_count_held_out_cells, **self._sizes)
        cells = self.counts.map_blocks(count_cells, "cell bigint, tokens bigint")
        cells = cells.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
        buckets = cells.withColumn("bucket", shiftright("cell", order * _STEP_BITS))
        fitted = buckets.groupBy("bucket").applyInArrow(
            fit_bucket, "bucket bigint, weights array<double>"
        )

        # Buckets with no held-out tokens fall back to uniform weights.
        uniform_weights = (
            np.tril(np.ones((order + 1, order + 1))) / np.arange(1, order + 2)[:, None]
        )
        weights = np.repeat(uniform_weights[:, None, :], _COUNT_CLASSES, axis=1)
        for bucket, bucket_weights in materialize_and_clean(
            fitted, "mixture-weights"
        ).collect():
            weights[divmod(bucket, _COUNT_CLASSES)][
                : len(bucket_weights)
            ] = bucket_weights
        return weights


def _iter_token_estimates(
    block: TokenBlock,
    counts: list[np.ndarray],
    n_documents: int,
    n_tokens: int | np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
    """Yield buckets and estimates in chunks, from the counts of n-grams ending at each token."""
    block_size = len(block.is_training)
    # Each n-gram is the context for the next token. All texts share the same start context.
    contexts = [
        block.previous(ngram_counts, n_documents) for ngram_counts in counts[:-1]
    ]
    contexts.insert(0, np.broadcast_to(n_tokens, block_size))
    for start in range(0, block_size, _TOKENS_PER_CHUNK):
        chunk = slice(start, start + _TOKENS_PER_CHUNK)
        buckets = 0
        estimates = []
        for n, (ngram_counts, context_counts) in enumerate(
            zip(counts, contexts), start=1
        ):
            estimates.append(ngram_counts[chunk] / np.maximum(context_counts[chunk], 1))
            buckets = np.where(
                context_counts[chunk] > 0,
                n * _COUNT_CLASSES + np.frexp(context_counts[chunk])[1],
                buckets,
            )
        yield chunk, buckets, estimates


def _count_held_out_cells(
    block: TokenBlock, totals: list[np.ndarray], n_documents: int, n_tokens: int
) -> pa.Table:
    counts = [
        _leave_one_out_counts(block, n, total)
        for n, total in enumerate(totals, start=1)
    ]
    n_other_tokens = np.repeat(n_tokens - block.lengths, block.lengths)
    all_cells = []
    for chunk, buckets, estimates in _iter_token_estimates(
        block, counts, n_documents - 1, n_other_tokens
    ):
        is_training = block.is_training[chunk]
        cells = buckets[is_training].astype(np.int64)
        for estimate in estimates:
            with np.errstate(divide="ignore"):
                steps = np.rint(-_STEPS_PER_HALVING * np.log2(estimate[is_training]))
            cells = cells << _STEP_BITS | np.minimum(steps, _ZERO_STEP).astype(np.int64)
        all_cells.append(cells)
    cells, token_counts = np.unique(np.concatenate(all_cells), return_counts=True)
    return pa.table({"cell": cells, "tokens": token_counts})


def _leave_one_out_counts(block: TokenBlock, n: int, totals: np.ndarray) -> np.ndarray:
    """Return the n-gram count at each token, excluding occurrences in the token's own document."""
    ngram_ids = block.ngrams(n)[1]
    counts = totals[ngram_ids]
    doc_counts = np.zeros(len(totals), np.int64)
    for start, end in zip(block.starts, block.starts + block.lengths):
        doc_ngram_ids = ngram_ids[start:end]
        np.add.at(doc_counts, doc_ngram_ids, 1)
        counts[start:end] -= doc_counts[doc_ngram_ids]
        doc_counts[doc_ngram_ids] = 0
    return counts


def _fit_interpolation_weights(
    cells: pa.Table, order: int, n_outcomes: int
) -> pa.Table:
    """Fit one bucket's weights with EM to maximise the likelihood of its held-out tokens."""
    cells, bucket = cells.sort_by("cell"), cells["bucket"][0].as_py()
    shifts = _STEP_BITS * (order - np.arange(1, bucket // _COUNT_CLASSES + 1))
    steps = cells["cell"].to_numpy()[:, None] >> shifts & _ZERO_STEP
    estimates = np.where(steps == _ZERO_STEP, 0, 0.5 ** (steps / _STEPS_PER_HALVING))
    estimates = np.insert(estimates, 0, 1 / n_outcomes, axis=1)
    token_counts = cells["tokens"].to_numpy()
    weights = np.full(len(shifts) + 1, 1 / (len(shifts) + 1))
    for _ in range(_MAX_ITERATIONS):
        # A pseudocount of one per estimate keeps all weights, and thus all probabilities, positive.
        expected_counts = (
            weights * (token_counts / (estimates @ weights) @ estimates) + 1
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_block(
    block: TokenBlock,
    totals: list[np.ndarray],
    weights: np.ndarray,
    n_outcomes: int,
    n_documents: int,
    n_tokens: int,
) -> pa.Table:
    counts = [total[block.ngrams(n)[1]] for n, total in enumerate(totals, start=1)]
    token_probs = np.zeros(len(block.is_training))
    for chunk, buckets, estimates in _iter_token_estimates(
        block, counts, n_documents, n_tokens
    ):
        for n, estimate in enumerate([1 / n_outcomes, *estimates]):
            token_probs[chunk] += weights[:, :, n].ravel()[buckets] * estimate
    sum_by_document = partial(np.add.reduceat, indices=block.starts)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": block.lengths,
            "n_known": sum_by_document(counts[0] > 0, dtype=np.int64),
            "unigram_score": sum_by_document(
                np.log10((counts[0] + 1) / (n_tokens + n_outcomes))
            ),
            "score": sum_by_document(np.log10(token_probs)),
        }
    )
