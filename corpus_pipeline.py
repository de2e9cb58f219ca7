"""From raw documents to token ids that are fit for training.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the
cluster's shared folder, so losing an executor never causes an earlier stage to be recomputed.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

All stages accept null ids, labels and sources, texts of any length, and empty tables. The filter
stages preserve every input column, regardless of its name.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from centwise.llm.decontamination import ContaminationDetector
from centwise.llm.inputs import repartition_for_parallelism, load_byte_bpe
from centwise.llm.language_id import LanguageIdentifier
from centwise.llm.quality import filter_by_quality
from centwise.llm.simhash import drop_near_duplicates
from centwise.llm.text import null_to_empty
from centwise.session import build_session
from centwise.sources import storage
from centwise.sources.catalog import load_table
from centwise.sources.parquet_files import write_parquet
from centwise.sources.scratch import create_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts in no known language.

    Null and empty texts are dropped. Unlabelled documents and duplicate rows are classified as usual.
    """
    return LanguageIdentifier.fit(docs).keep_identified(
        repartition_for_parallelism(docs)
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers within their group.

    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(repartition_for_parallelism(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    Null and empty texts form a single duplicate group.
    """
    return drop_near_duplicates(
        repartition_for_parallelism(docs), shingle_words=3, max_distance=3
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return ContaminationDetector().drop_leaks(
        repartition_for_parallelism(docs), load_table(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into byte-level BPE ``ids`` and flag whether they decode to the original.

    Null and empty texts produce no token ids.
    """
    bpe = load_byte_bpe(spark)
    encoded_df = repartition_for_parallelism(docs).select(
        "doc_id", "text", bpe.round_trip("text").alias("bpe")
    )
    return encoded_df.select(
        "doc_id",
        size("bpe.ids").cast("bigint").alias("n_tokens"),
        "bpe.ids",
        (col("bpe.decoded") == null_to_empty("text").cast("binary")).alias(
            "decodes_exactly"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which also contains ``benchmark``."""
    return _materialize_stages(len(STAGES), spark, sf_dir)


def _materialize_stages(n_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first ``n_stages`` stages, deleting each scratch table once the next is written."""
    if not n_stages:
        return load_table(spark, sf_dir, "documents")
    stage_name, stage_fn = STAGES[n_stages - 1]
    path = create_scratch_path(spark, stage_name)
    with scratch_scope():
        docs = _materialize_stages(n_stages - 1, spark, sf_dir)
        return write_parquet(stage_fn(spark, docs, sf_dir), path)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        storage.require_paths_absent(spark, args.output)
        write_parquet(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
