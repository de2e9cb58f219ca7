"""Tests for directly addressable codes and the token files encoded with them."""

import zlib
from collections import Counter
from itertools import accumulate, chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, models, pre_tokenizers

from centwise.errors import OutputExistsError, TableNotReadyError
from centwise.llm import addressable_codes, queries, token_files
from centwise.llm.batches import WordEncoder, split_words
from centwise.llm.inputs import WORD_VOCABULARY, load_word_tokenizer, vocabulary_path
from centwise.llm.tokenizer import TextTokenizer
from tests.comparison import collect_rows
from tests.frames import create_df
from tests.llm.made_up import generate_prose

WHITESPACE_PRESERVING_VOCABULARY = "byte_bpe_50k.json"
TRICKY_CHARACTERS = " \n\x0b\x1c\xa0'sΣ\u0301a1."


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_tokenizer():
    return load_word_tokenizer()


@settings(deadline=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_encoded_values_round_trip_with_random_access(values):
    levels = addressable_codes.encode(np.array(values, np.uint32))
    assert (
        addressable_codes.read(levels, np.arange(len(values))[::-1]).tolist()
        == values[::-1]
    )


def test_skewed_values_compress_into_multiple_levels():
    rng = np.random.default_rng(0)
    values = rng.zipf(1.3, 400_000) % 50_000
    levels = addressable_codes.encode(values)
    positions = rng.integers(0, len(values), 50_000)
    assert np.array_equal(addressable_codes.read(levels, positions), values[positions])
    assert len(levels) > 2 and len(levels[1].block_ranks) > 1
    assert sum(array.nbytes for level in levels for array in level[1:]) < 1.2 * len(
        values
    )


@settings(deadline=None)
@given(
    st.lists(st.text(st.sampled_from(TRICKY_CHARACTERS) | st.characters(codec="utf-8")))
)
def test_per_word_encoding_matches_full_text_encoding(
    word_tokenizer, library_ids, texts
):
    assert word_tokenizer(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_letter_and_punctuation_encoding_matches_reference_tokenizer(
    word_tokenizer, library_ids
):
    letters = map(chr, range(0x41, 0x500))
    suffixes = ["", "...", "'s", "<|endoftext|>", *punctuation]
    texts = [f"{letter}{letter}{suffix}" for letter in letters for suffix in suffixes]
    assert word_tokenizer(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_per_word_encoding_supports_vocabulary_without_end_of_word_suffix(tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "tea": 1, "time": 2, ",": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "words.json"))
    tokenize = TextTokenizer(str(tmp_path / "words.json"), by_word=True)
    assert tokenize(pa.array(["tea, 5 time", None, "tea"])).to_pylist() == [
        [1, 3, 0, 2],
        [],
        [1],
    ]


def test_encoder_handles_more_words_than_cache_capacity():
    def encode_as_bytes(words):
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    encoder = WordEncoder(encode_as_bytes, capacity=2)
    for text in ("a b c d", "d a e", "c b"):
        assert encoder(*split_words(pa.array([text]))).to_pylist() == [
            list(text.encode()[::2])
        ]


def test_encoder_cache_evicts_least_recently_used_words():
    cache_misses = []

    def record_cache_misses(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([[0]] * len(words), pa.list_(pa.int32()))

    encoder = WordEncoder(record_cache_misses, capacity=3)
    for text in ("a b c", "x y", "y x a", "x y", "c"):
        encoder(*split_words(pa.array([text])))
    assert cache_misses == list("abcxyc")


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="keeps white space"):
        TextTokenizer(vocabulary_path(WHITESPACE_PRESERVING_VOCABULARY), by_word=True)


def test_token_files_match_reference_ids_in_document_order(
    spark, corpus_dir, texts, library_ids
):
    digests = sorted(
        collect_rows(queries.token_file_digests(spark, corpus_dir)),
        key=lambda row: row[1],
    )
    tokenized_docs = [
        (doc_id, np.array([*library_ids(text), 2], "<u4")) for doc_id, text in texts
    ]
    expected = Counter(
        (doc_id, len(tokens), zlib.crc32(tokens)) for doc_id, tokens in tokenized_docs
    )
    assert (
        Counter(
            (doc_id, n_tokens, checksum) for doc_id, _, n_tokens, checksum in digests
        )
        == expected
    )
    assert [row[1] for row in digests] == [0, *accumulate(row[2] for row in digests)][
        :-1
    ]
    sort_keys = [(row[0] is not None, row[0] or 0) for row in digests]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.usefixtures("small_batches", "many_slices")
def test_looks_up_tokens_by_position_across_shards(spark, tmp_path):
    tokenizer_path = vocabulary_path(WHITESPACE_PRESERVING_VOCABULARY)
    output_dir = tmp_path / "token files"
    texts = [generate_prose(seed, 500) for seed in range(40)]
    docs = create_df(spark, list(enumerate(texts))[::-1], "doc_id INT, text STRING")
    manifest = token_files.write_tokens(
        docs, str(output_dir), TextTokenizer(tokenizer_path), 50_256, 1
    )
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    token_ids = list(
        chain.from_iterable([*encoding.ids, 50_256] for encoding in encodings)
    )

    valid_positions = [0, 0, *range(5, len(token_ids), 97), len(token_ids) - 1]
    positions = create_df(
        spark, zip([*valid_positions, None, -1, len(token_ids)]), "position LONG"
    )
    actual = token_files.look_up_tokens(positions, str(output_dir))
    assert sorted(collect_rows(actual)) == [
        (position, token_ids[position]) for position in valid_positions
    ]

    first_shard_path = output_dir / manifest.where("start = 0").first().file
    shard = token_files.TokenShard(str(first_shard_path))
    assert manifest.count() > 4 and shard.tokens_at([7, 3]).tolist() == [
        token_ids[7],
        token_ids[3],
    ]
    with pytest.raises(IndexError):
        shard.tokens_at([len(shard)])


@pytest.mark.usefixtures("small_batches")
def test_read_ignores_shards_from_failed_task_attempt(spark, tmp_path):
    def flaky_tokenize(texts):
        if "last" in texts.to_pylist() and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return pa.array(
            [[len(text)] for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    docs = create_df(
        spark, enumerate(["x" * 9_000] * 9 + ["last"]), "doc_id LONG, text STRING"
    )
    manifest = token_files.write_tokens(docs, f"{tmp_path}/out", flaky_tokenize, 0, 1)
    assert len(list(tmp_path.glob("out/*.arrow"))) > manifest.count()
    expected = [(doc_id, 2 * doc_id, (9_000, 0)) for doc_id in range(9)] + [
        (9, 18, (4, 0))
    ]
    assert (
        sorted(collect_rows(token_files.read_tokens(spark, f"{tmp_path}/out")))
        == expected
    )


def test_rejects_overwriting_existing_output_and_reading_incomplete_output(
    spark, tmp_path
):
    with pytest.raises(OutputExistsError):
        token_files.write_tokens(
            spark.range(1), str(tmp_path), load_word_tokenizer(), 2
        )
    with pytest.raises(TableNotReadyError):
        token_files.read_tokens(spark, str(tmp_path))
