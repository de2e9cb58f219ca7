"""Per-stage and end-to-end tests for the corpus pipeline."""

import re

import pytest

import corpus_pipeline
from centwise.llm import queries
from centwise.sources.catalog import load_table
from tests.comparison import collect_multiset, collect_rows
from tests.frames import write_parquet_file
from tests.llm.made_up import SCHEMAS, generate_prose

*FILTERS, (_, ENCODE) = corpus_pipeline.STAGES


@pytest.mark.parametrize("stage", dict(FILTERS).values(), ids=dict(FILTERS))
@pytest.mark.usefixtures("large_scale_plans")
def test_filter_drops_some_edge_case_rows_and_preserves_schema(
    spark, odd_corpus_dir, stage
):
    docs_df = load_table(spark, odd_corpus_dir, "documents")
    filtered_df = stage(spark, docs_df, odd_corpus_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert (
        collect_multiset(docs_df.where("source = 'clean'").distinct())
        <= collect_multiset(filtered_df)
        < collect_multiset(docs_df)
    )


def test_encoding_round_trips_every_edge_case_row(spark, odd_corpus_dir):
    docs_df = load_table(spark, odd_corpus_dir, "documents")
    encoded_df = ENCODE(spark, docs_df, odd_corpus_dir).select(
        "doc_id", "decodes_exactly"
    )
    assert collect_multiset(encoded_df) == collect_multiset(
        docs_df.selectExpr("doc_id", "true")
    )


def test_empty_corpus_returns_empty_result(spark, empty_corpus_dir):
    result_df = corpus_pipeline.run(spark, empty_corpus_dir)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_tokens", "ids", "decodes_exactly"],
        0,
    )


def test_pipeline_drops_invalid_documents_and_keeps_clean_ones(spark, tmp_path):
    benchmark_text = generate_prose(999, 20)
    clean_texts = [generate_prose(seed, 1500) for seed in range(60)]
    # One synthetic violation per filter rule.
    invalid_texts = [
        generate_prose(70, 200, "east"),
        "too short",
        generate_prose(71, 200).upper(),
        clean_texts[3],
    ]
    invalid_texts += [
        f"{clean_texts[4]} the end",
        f"{generate_prose(72, 200)} {benchmark_text}",
    ]
    rows = [
        (doc_id, text, "north" if doc_id < 60 else None, "web")
        for doc_id, text in enumerate(clean_texts + invalid_texts)
    ]
    rows[62] = (62, invalid_texts[2], "north", "web")
    write_parquet_file(tmp_path / "documents.parquet", rows, SCHEMAS["documents"])
    write_parquet_file(
        tmp_path / "benchmark.parquet", [(1, benchmark_text)], SCHEMAS["benchmark"]
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decodes_exactly"
    )
    assert sorted(collect_rows(result_df)) == [(doc_id, True) for doc_id in range(60)]


def test_only_final_checkpoint_remains_in_shared_dir(spark, data_dir, shared_dir):
    existing_checkpoints = set(shared_dir.glob("*/rows"))
    result_df = corpus_pipeline.run(spark, data_dir)
    new_checkpoints = set(shared_dir.glob("*/rows")) - existing_checkpoints
    assert [path.parent.name.split("-")[0] for path in new_checkpoints] == ["byte_bpe"]
    assert 0 < result_df.count() < load_table(spark, data_dir, "documents").count()


@pytest.fixture
def plans_of(spark, data_dir, monkeypatch, capsys):
    """Return a function that captures the physical plans of a query and its intermediate writes."""
    writer_cls = type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def explain_and_write(self, *args, **kwargs):
        self._df.explain()
        original_parquet(self, *args, **kwargs)

    def capture_plans(query) -> str:
        monkeypatch.setattr(writer_cls, "parquet", explain_and_write)
        query(spark, data_dir).explain()
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        queries.chat_transcripts,
        queries.quality_verdicts,
        queries.url_verdicts,
        queries.license_findings,
    ],
    ids=lambda query: query.__name__,
)
def test_native_operators_use_no_python_udfs_and_only_equi_joins(plans_of, query):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", plans_of(query)
    )


def test_texts_are_encoded_once_and_without_a_shuffle(plans_of):
    plan = plans_of(queries.byte_bpe_digests)
    assert (plan.count("there_and_back("), plan.count("Exchange")) == (1, 0)
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("stage", "functions"),
    [
        (corpus_pipeline.keep_known_languages, ["predicted"]),
        (corpus_pipeline.keep_one_of_each, ["_majority_bits"]),
        (
            corpus_pipeline.drop_benchmark_leaks,
            ["minima", "signatures", "containments"],
        ),
        (corpus_pipeline.encode_documents, ["there_and_back"]),
    ],
)
def test_each_python_udf_appears_once_in_plans(plans_of, stage, functions):
    def run_stage(spark, input_dir):
        return stage(spark, load_table(spark, input_dir, "documents"), input_dir)

    assert re.findall(r"ArrowEvalPython \[(\w+)", plans_of(run_stage)) == functions
