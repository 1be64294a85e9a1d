"""Tests for the corpus pipeline on synthetic documents with known outcomes."""

import pytest

import corpus_pipeline
from curbcast.llm import staging
from curbcast.session import create_small_dataframe
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_toxic_text,
    make_low_quality_text,
    make_clean_text,
    table,
)
from tests.support import rows

BENCHMARK_PASSAGE = make_clean_text(30, 9000)
CLEAN_DOCS = {n: make_clean_text(80, n) for n in range(200)}
TOXIC_DOCS = {n: make_toxic_text(80, n) for n in range(200, 260)}
LOW_QUALITY_DOCS = {n: make_low_quality_text(80, n) for n in range(300, 360)}
DUPLICATE_DOCS = {400: CLEAN_DOCS[0], 401: CLEAN_DOCS[1] + " One more sentence."}
CONTAMINATED_DOCS = {500: f"{make_clean_text(80, 500)} {BENCHMARK_PASSAGE}"}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("planted")
    labels = [
        (n, int(n not in LOW_QUALITY_DOCS), int(n in TOXIC_DOCS))
        for n in CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS
    ]
    tables = {
        "documents": (
            list(
                (
                    CLEAN_DOCS
                    | TOXIC_DOCS
                    | LOW_QUALITY_DOCS
                    | DUPLICATE_DOCS
                    | CONTAMINATED_DOCS
                ).items()
            ),
            DOCUMENT_SCHEMA,
        ),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": ([(0, BENCHMARK_PASSAGE)], "item_id long, text string"),
    }
    for name, table_spec in tables.items():
        create_small_dataframe(spark, *table_spec).write.parquet(
            str(input_dir / f"{name}.parquet")
        )
    return str(input_dir)


def test_packs_clean_documents_despite_executor_loss(
    spark, planted, tmp_path, monkeypatch
):
    spark_env = spark.sparkContext._jsc.sc().env()
    original_write = staging._written

    def write_after_shuffle_loss(df, path):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_write(df, path)

    monkeypatch.setattr(staging, "_written", write_after_shuffle_loss)
    corpus_pipeline.main([planted, str(tmp_path / "out")])
    pieces = spark.read.parquet(str(tmp_path / "out")).selectExpr("inline(pieces)")
    assert sorted(rows(pieces.filter("start = 0"), "doc_id")) == [
        (n,) for n in CLEAN_DOCS
    ]


@pytest.mark.parametrize("is_empty", [False, True])
def test_every_stage_handles_edge_case_rows_and_empty_tables(spark, planted, is_empty):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, CLEAN_DOCS[1]),
        (50, CLEAN_DOCS[2]),
        (50, CLEAN_DOCS[2]),
    ]
    docs = table(spark, [] if is_empty else records)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, planted)
        assert name == "packing" or result.columns == docs.columns
        output_ids = {doc_id for (doc_id,) in rows(result, "doc_id")}
        assert not output_ids if is_empty else output_ids >= {None, 50}
