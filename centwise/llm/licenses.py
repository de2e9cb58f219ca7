"""Detect license names and notices in documents using diagonal voting.

Each word n-gram in a document is hashed and joined to the template n-grams with the same hash. An
exact copy of a template has all its hits on one diagonal: the document position minus the template
offset. Inserting or deleting a word shifts later hits to a nearby diagonal, so neighbouring
diagonals are merged before the span they cover is verified.

Only the hits are shuffled, never the document text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from centwise.llm.license_texts import TEMPLATES, Template
from centwise.llm.tables import KEY, join_lookup, row_key
from centwise.llm.text import lower_ascii, null_to_empty, shifted_slices, extract_words

# Applied after ASCII lowercasing: matches digits, a-z and all non-ASCII characters.
WORD_PATTERN = r"[0-9a-z[^\x00-\x7F]]+"
MIN_SIMILARITY = 0.8
MAX_DRIFT = 8

# Templates with at least this many words are notices and allow edits. Names must match exactly.
_MIN_NOTICE_WORDS = 10
_NAME_GRAM, _NOTICE_GRAM = 2, 4
_MIXED_CASE_WORD_PATTERN = r"[a-z0-9A-Z[^\x00-\x7F]]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return ``n_words`` and the ``spans`` that match a template for each ``doc_id``.

    Each span has zero-based ``first_word`` and ``last_word`` indices, a ``template``, a ``label``
    and a ``similarity``: the number of words matched in order, divided by the larger of the span
    and template lengths. Spans are sorted, and overlapping or tied spans are all reported.
    ``labels`` holds their sorted distinct labels, and ``score`` is their maximum similarity or 0.

    Texts are scanned in full; null and empty texts have no words or spans. Duplicate rows are
    preserved, ids may be null, and empty input produces an empty result.

    Args:
        templates: templates to match, each with a unique name and at least one word.
        min_similarity: match threshold for notices. Templates under ten words must score 1.
        max_drift: maximum number of words a single edit may insert into or delete from a notice.
    """
    bands = _merge_diagonals(_find_ngram_hits(docs, templates), max_drift)
    spans = (
        _chain_and_filter_spans(bands, min_similarity)
        .groupBy(KEY)
        .agg(collect_list("span").alias("found"))
    )
    n_words = regexp_count(null_to_empty("text"), lit(_MIXED_CASE_WORD_PATTERN)).cast(
        "bigint"
    )
    matches = coalesce("found", array())
    return (
        docs.select(row_key(), n_words.alias("n_words"))
        .join(spans, KEY, "left")
        .select(
            col(KEY)["id"].alias("doc_id"),
            "n_words",
            sort_array(matches).alias("spans"),
            sort_array(array_distinct(matches["label"])).alias("labels"),
            coalesce(array_max(matches["similarity"]), lit(0.0)).alias("score"),
        )
    )


def _build_template_ngrams(templates: Sequence[Template]) -> list[dict[str, object]]:
    if not templates or len({template.name for template in templates}) < len(templates):
        raise ValueError("there must be templates, and each needs a name of its own")
    ngrams = []
    for name, label, text in templates:
        words = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", text.encode().lower().decode())
        if not words:
            raise ValueError(f"the template {name!r} has no word")
        k = (
            _NOTICE_GRAM
            if len(words) >= _MIN_NOTICE_WORDS
            else min(_NAME_GRAM, len(words))
        )
        template = {"name": name, "label": label, "length": len(words), "k": k}
        offsets = range(len(words) - k + 1)
        ngrams += [
            {"template": template, "offset": i, "gram": words[i : i + k]}
            for i in offsets
        ]
    return ngrams


def _find_ngram_hits(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return each n-gram match with its document position (``place``) and template ``offset``."""
    ngrams = _build_template_ngrams(templates)
    widths = sorted({len(entry["gram"]) for entry in ngrams})
    index = docs.sparkSession.createDataFrame(pa.Table.from_pylist(ngrams))

    tokenized = docs.select(
        row_key(), extract_words(lower_ascii("text"), WORD_PATTERN).alias("words")
    )
    zipped = arrays_zip(*shifted_slices(col("words"), widths[-1]))
    windows = tokenized.select(KEY, posexplode(zipped).alias("place", "window"))
    window = [col("window")[str(offset)] for offset in range(widths[-1])]
    # Spark hashes an array the same way as an argument list: each word's hash seeds the next.
    hashes = array(*[xxhash64(*window[:width]) for width in widths])
    hashed = windows.withColumn("hash", explode(hashes))
    joined = join_lookup(hashed, index.withColumn("hash", xxhash64("gram")), "hash")
    return joined.where(F.slice(array(*window), 1, size("gram")) == col("gram"))


def _merge_diagonals(hits: DataFrame, max_drift: int) -> DataFrame:
    """Group ``hits`` into bands of neighbouring diagonals, each sorted by document position."""
    diagonal = col("diagonal")
    votes = (
        hits.withColumn("diagonal", col("place") - col("offset"))
        .groupBy(KEY, "template", diagonal)
        .agg(collect_set(struct("place", "offset")).alias("hits"))
    )
    # Consecutive copies are one template length apart and must not be merged.
    length = col("template.length")
    max_gap = when(_is_notice(), least(lit(max_drift), length / 2)).otherwise(0)
    window = Window.partitionBy(KEY, "template").orderBy(diagonal)
    flagged = votes.withColumn(
        "opens_band", diagonal - lag(diagonal).over(window) > max_gap
    )
    banded = flagged.withColumn("band", count_if("opens_band").over(window))
    all_hits = sort_array(flatten(collect_list("hits")))
    return banded.groupBy(KEY, "template", "band").agg(all_hits.alias("hits"))


def _chain_and_filter_spans(bands: DataFrame, min_similarity: float) -> DataFrame:
    """Chain each band's hits that advance in both texts, then filter the spans by similarity."""
    k = col("template.k")
    hits = col("hits")
    chain = col("chain")

    def with_coverage(hit: Column, covered: Column) -> Column:
        return hit.withField("covered", covered)

    def extend_chain(acc: Column, hit: Column) -> Column:
        gain = least(k, hit["place"] - acc["place"], hit["offset"] - acc["offset"])
        return when(gain > 0, with_coverage(hit, acc["covered"] + gain)).otherwise(acc)

    first_word = hits[0]["place"].cast("bigint")
    last_word = chain["place"] + k - 1
    similarity = chain["covered"] / greatest(
        "template.length", last_word - first_word + 1
    )
    span = struct(
        first_word.alias("first_word"),
        last_word.alias("last_word"),
        col("template.name").alias("template"),
        col("template.label").alias("label"),
        similarity.alias("similarity"),
    )
    chained = bands.withColumn(
        "chain", aggregate(hits, with_coverage(hits[0], k), extend_chain)
    )
    is_match = similarity >= when(_is_notice(), min_similarity).otherwise(1.0)
    return chained.where(is_match).select(KEY, span.alias("span"))


def _is_notice() -> Column:
    return col("template.length") >= _MIN_NOTICE_WORDS
