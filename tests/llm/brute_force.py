"""Brute-force reference implementations of the text operators."""

import math
import re
from collections import Counter
from itertools import combinations

from xxhash import xxh64_intdigest


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def shingles(items: list, length: int) -> list[tuple]:
    return sliding_windows(items, min(length, len(items))) if items else []


def simhash(text: str | None) -> int:
    word_shingles = shingles(split_words(lower_ascii(text)), 3)
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in word_shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * votes.count("1") > len(hash_bits)] for votes in zip(*hash_bits)
        ),
        2,
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return {node: min(component) for node, component in components.items()}


def hamming_groups(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return connected_components(fingerprints, edges)


def quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    n_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        failed,
    )


def count_phrases(text: bytes, reference: bytes) -> int:
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


class NgramCounts:
    """Counts of all n-grams and their contexts in a corpus, up to a maximum order."""

    def __init__(self, texts, order: int):
        self.order = order
        ngrams = [
            ngram[-n:]
            for text in texts
            for ngram in self.of(text)
            for n in range(1, order + 1)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.n_outcomes = sum(len(ngram) == 1 for ngram in self.counts) + 1

    def of(self, text: str | None) -> list[tuple]:
        padded_tokens = (
            [" start"] * (self.order - 1) + split_words(lower_ascii(text)) + [" end"]
        )
        return sliding_windows(padded_tokens, self.order)

    def estimates(self, text: str | None, *, deleted: bool = False):
        """Yield each token's bucket and probabilities for all orders with an observed context."""
        held_out = NgramCounts([text] if deleted else [], self.order)
        for ngram in self.of(text):
            bucket = (0, 0)
            probabilities = [1 / self.n_outcomes]
            for n in range(1, self.order + 1):
                if (
                    context_count := self.contexts[ngram[-n:-1]]
                    - held_out.contexts[ngram[-n:-1]]
                ):
                    bucket = (n, context_count.bit_length())
                    probabilities.append(
                        (self.counts[ngram[-n:]] - held_out.counts[ngram[-n:]])
                        / context_count
                    )
            yield bucket, probabilities

    def score(self, text: str | None, weights, *, deleted: bool = False) -> float:
        return math.fsum(
            math.log10(
                sum(
                    weight * probability
                    for weight, probability in zip(weights[bucket], probabilities)
                )
            )
            for bucket, probabilities in self.estimates(text, deleted=deleted)
        )
