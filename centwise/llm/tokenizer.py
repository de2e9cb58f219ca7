"""Serializable wrapper for running a ``tokenizers`` tokenizer on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from centwise.llm.batches import WordEncoder, to_list_array, split_words

_WORDS_PER_CALL = 256
# Latin and Cyrillic letters that stay letters when normalised, with optional trailing punctuation.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]+[[:punct:]]*$"
_WHITESPACE_PROBE = " Some words,\tspaced  in\nseveral ways. "


class TextTokenizer:
    """Encodes batches of texts as token ids, without special tokens. Null is treated as empty.

    Args:
        path: path to the tokenizer's JSON file on the driver.
        by_word: encode each distinct word once, which is several times faster. The ids are the same
            only if the tokenizer drops whitespace; one that fails a probe for this is rejected.
    """

    def __init__(self, path: str, *, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        if by_word and not _drops_whitespace(_load_tokenizer(self._definition)):
            raise ValueError(
                f"{path} keeps white space, so it cannot encode word by word"
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word:
            return self._word_encoder(*split_words(texts))
        ids = [
            np.array(_ids(self._tokenizer, text or ""), np.int32)
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self._definition)

    @cached_property
    def _word_encoder(self) -> WordEncoder:
        return WordEncoder(self._encode_words)

    @cached_property
    def _ends_a_piece(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that have the end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        end_ids = [
            token_id
            for token, token_id in vocab.items()
            if suffix and token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocab.values()) + 1), end_ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        parts = [
            self._encode_plain(words.filter(is_plain)),
            self._traced(words.filter(~is_plain)),
        ]
        positions = np.where(
            is_plain, np.cumsum(is_plain), len(parts[0]) + np.cumsum(~is_plain)
        )
        return pa.concat_arrays(parts).take(positions - 1)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode words as space-joined text, then split the ids at end-of-word tokens.

        A word's letters form one pre-token, and its punctuation another. This is over twice as fast
        as ``_traced``, the fallback when the number of end-of-word tokens does not match.
        """
        ids = _flatten_to_numpy(
            _ids(self._tokenizer, " ".join(chunk)) for chunk in _iter_word_chunks(words)
        )
        n_pretokens = 2 - pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        end_offsets = np.flatnonzero(self._ends_a_piece[ids]) + 1
        if len(end_offsets) != n_pretokens.sum():
            return self._traced(words)
        return to_list_array(
            ids, np.diff(end_offsets[np.cumsum(n_pretokens) - 1], prepend=0)
        )

    def _traced(self, words: pa.Array) -> pa.ListArray:
        """Encode arbitrary words, using the encoding's ``word_ids`` to align tokens to words."""
        ids, lengths = [], []
        for chunk in _iter_word_chunks(words):
            encoded = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            lengths += np.bincount(
                np.array(encoded.word_ids, np.intp), minlength=len(chunk)
            ).tolist()
        return to_list_array(_flatten_to_numpy(ids), lengths)


def _iter_word_chunks(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield words[start : start + _WORDS_PER_CALL].to_numpy(
            zero_copy_only=False
        ).tolist()


def _flatten_to_numpy(id_lists: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(id_lists), np.int32)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    by_word = chain.from_iterable(
        _ids(tokenizer, word) for word in _WHITESPACE_PROBE.split()
    )
    return _ids(tokenizer, _WHITESPACE_PROBE) == list(by_word)
