"""Tests that byte-level BPE by merge replay produces the same token IDs as tiktoken."""

import sys
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from centwise.llm import queries
from centwise.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, read_ranks
from centwise.llm.inputs import BYTE_VOCABULARY, load_byte_bpe, vocabulary_path
from tests.comparison import collect_multiset, collect_rows
from tests.frames import create_df

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_matches_reference_encoder(ranks, texts: list[str]) -> None:
    vocabulary = Vocabulary(ranks)
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == list(map(build_reference_encoder(ranks), texts))
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_digests_match_tiktoken(spark, corpus_dir, texts):
    encode = build_reference_encoder(read_ranks(vocabulary_path(BYTE_VOCABULARY)))
    expected = Counter()
    for doc_id, text in texts:
        token_ids = np.array(encode(text or ""), "<u4")
        text_bytes = (text or "").encode()
        expected[
            doc_id,
            len(token_ids),
            sha256(token_ids).hexdigest(),
            sha256(text_bytes).hexdigest(),
        ] += 1
    assert collect_multiset(queries.byte_bpe_digests(spark, corpus_dir)) == expected


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, "byte_bpe_multi_50k.tiktoken"])
def test_matches_tiktoken_on_unicode_scripts_and_long_runs(name):
    code_points = [*range(0x5000), *range(0xFB00, 0x10200), *range(0x1F600, 0x1F640)]
    texts = [f"a{char}'s {char}{char} 1{char}\n" for char in map(chr, code_points)]
    runs = [unit * 20_001 for unit in ("a", "the", " ", "-", "0", "\n", "é")]
    assert_matches_reference_encoder(read_ranks(vocabulary_path(name)), [*texts, *runs])


def test_pretokenization_matches_tiktoken_for_every_code_point():
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    # These merge only within a pre-token, so the IDs show whether a character is a letter or digit.
    probe_tokens = [prefix + byte for prefix in (b"a", b"1") for byte in SINGLE_BYTES]
    ranks = {token: rank for rank, token in enumerate([*SINGLE_BYTES, *probe_tokens])}
    snippets = [f"a{char}\n1{char}\n" for char in characters]
    texts = [
        "".join(snippets[start : start + 1000])
        for start in range(0, len(snippets), 1000)
    ]
    assert_matches_reference_encoder(ranks, texts)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=40),
    st.lists(st.text("aabc ", max_size=40), max_size=8),
)
def test_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    assert_matches_reference_encoder(ranks, texts)


def test_newly_formed_lower_rank_pair_merges_first():
    tokens = [*SINGLE_BYTES, b"aba", b"ab"]
    assert_matches_reference_encoder(
        {token: rank for rank, token in enumerate(tokens)}, ["ababab abab"]
    )


def test_invalid_token_ids_decode_to_null(spark):
    token_ids_df = create_df(
        spark, zip([[64, 65], [], None, [64, None], [-1], [50_256]]), "ids ARRAY<INT>"
    )
    decoded = collect_rows(token_ids_df.select(load_byte_bpe(spark).decode("ids")))
    assert decoded == [(b"ab",), (b"",), *[(None,)] * 4]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
