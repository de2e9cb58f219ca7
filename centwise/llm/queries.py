"""Queries that run each operator on a data directory and return a summary row per document."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    isnotnull,
    lit,
    lower,
    lpad,
    size,
    sort_array,
)

from centwise.llm import url_filters
from centwise.llm.batches import to_numpy_views
from centwise.llm.conversations import format_conversations
from centwise.llm.decontamination import ContaminationDetector
from centwise.llm.inputs import load_byte_bpe, load_corpus_table, load_word_tokenizer
from centwise.llm.language_id import LanguageIdentifier
from centwise.llm.language_model import InterpolatedModel
from centwise.llm.licenses import scan_licenses
from centwise.llm.quality import evaluate_quality
from centwise.llm.simhash import near_duplicate_groups
from centwise.llm.token_files import read_tokens, write_tokens
from centwise.sources.catalog import load_table
from centwise.sources.scratch import create_scratch_path

END_OF_DOCUMENT_ID = 2

# Site policy rules as (host, path, verdict).
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Fallback when no site rule matches: gambling, adult, drug, spam and ad hosts, and non-prose pages.
PATTERN_RULES = (
    ("host", "^casino^", "block"),
    ("host", "^bets^", "block"),
    ("host", "^poker^", "block"),
    ("host", "^adult^", "block"),
    ("host", "^porn^", "block"),
    ("host", "^cheap-pills^", "block"),
    ("host", "^spam^", "block"),
    ("host", "^ads^", "block"),
    ("host", "^adult-education^", "allow"),
    ("path", "/wp-login.php|", "block"),
    ("path", "/*.exe|", "block"),
    ("url", "?*^sessionid=", "block"),
)

# License names whose occurrences are counted in the license report.
COUNTED_LICENSES = ("mit license", "apache license", "general public license")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(load_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    path = create_scratch_path(spark, "token-files")
    docs = load_table(spark, data_dir, "documents")
    write_tokens(docs, path, load_word_tokenizer(), END_OF_DOCUMENT_ID)
    checksum = arrow_udf(_crc32_of_ids, "bigint")("ids")
    tokens = read_tokens(spark, path)
    return tokens.select("doc_id", "start", _n_tokens(), checksum.alias("ids_crc32"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversations as reply-ordered transcripts with quoted text removed."""
    return transcript_report(load_corpus_table(spark, data_dir, "conversations"))


def transcript_report(turns: DataFrame) -> DataFrame:
    """Return each transcript with the turns it contains and the turn it replies to."""
    return format_conversations(turns).select(
        "conv_id",
        "thread",
        "part",
        col("messages")[0]["quoted_turn"].alias("answers_turn"),
        array_join(col("messages.turn").cast("array<string>"), ",", "null").alias(
            "turns"
        ),
        size("messages").cast("bigint").alias("n_messages"),
        "n_linked",
        "text",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and max containment."""
    docs = load_corpus_table(spark, data_dir)
    items = load_table(spark, data_dir, "benchmark")
    item_ids = sort_array(collect_set("item_id")).cast("array<string>")
    leaks = ContaminationDetector().find_leaks(docs, items).groupBy("doc_id")
    leaks = leaks.agg(
        F.max("containment").alias("containment"), item_ids.alias("items")
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("containment").alias("contaminated"),
            coalesce("containment", lit(0.0)).alias("containment"),
            concat_ws(",", "items").alias("items"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching site rule and allow/block verdict."""
    sites = _create_rules_df(spark, SITE_RULES, "host", "path", "verdict")
    patterns = _create_rules_df(spark, PATTERN_RULES, "part", "pattern", "verdict")
    rules = url_filters.compile_site_rules(sites).union(
        url_filters.compile_pattern_rules(patterns)
    )
    evaluated = url_filters.evaluate_urls(load_table(spark, data_dir, "pages"), rules)
    rule = col("site_rule").alias("rule")
    return evaluated.select("page_id", "host", "path", rule, "verdict", "pattern_rule")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = load_corpus_table(spark, data_dir)
    held_out = _is_held_out(4)
    prediction = LanguageIdentifier.fit(docs.where(~held_out)).predict(col("text"))
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predicted.select("doc_id", "held_out", "found.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, ``kept`` flag and failed quality signals."""
    return evaluate_quality(load_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_signals", ",").alias("failed_signals"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a seventh of them from training."""
    model = InterpolatedModel(load_corpus_table(spark, data_dir), ~_is_held_out(7))
    return model.scores().select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.counts.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and where it names the three most common licenses."""
    mentions = F.filter("spans", lambda span: span["template"].isin(*COUNTED_LICENSES))
    return scan_licenses(load_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["first_word"]).alias("first_word"),
        array_max(mentions["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(mentions["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    bpe = load_byte_bpe(spark)
    docs = load_corpus_table(spark, data_dir)
    digest_udf = arrow_udf(
        _compute_digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    # Nest the two UDFs directly so that they run in the same Python worker.
    digests = docs.select("doc_id", digest_udf(bpe.round_trip("text")).alias("digests"))
    return digests.select("doc_id", "digests.*")


def _is_held_out(n_folds: int) -> Column:
    """Flag one holdout fold using the CRC32 of ``doc_id``. Null ids are always held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return coalesce(fold == 2, lit(True))


def _create_rules_df(
    spark: SparkSession, rules: tuple[tuple[str, ...], ...], *names: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, rule)) for rule in rules])
    )


def _n_tokens() -> Column:
    return size("ids").cast("bigint").alias("n_tokens")


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(ids.astype("<u4")) for ids in to_numpy_views(lists)], pa.int64()
    )


def _compute_digests(round_trips: pa.Array) -> pa.Array:
    id_arrays = to_numpy_views(round_trips.field("ids"))
    fields = {
        "n_tokens": pa.array(map(len, id_arrays), pa.int64()),
        "ids_sha256": _sha256(ids.astype("<u4").tobytes() for ids in id_arrays),
        "decoded_sha256": _sha256(round_trips.field("decoded").to_pylist()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _sha256(contents: Iterable[bytes]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )
