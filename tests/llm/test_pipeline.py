"""End-to-end tests for the corpus pipeline: stage outputs, edge-case rows, and resuming after an interruption."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from adloom.llm.corpus import read_corpus_table
from adloom.sinks.table_store import TableStore
from adloom.workspace import materialize
from tests.llm.corpora import (
    assert_preserves_input_columns,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import stopping_at, collect_row_multiset

FOOTER = "kalori munetan sévozu lolotan"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write 60 clean documents plus synthetic cases for each stage; return the directory and the clean texts."""
    rng = Random(12)
    clean_texts = {
        doc_id: generate_text(rng, 300).replace("\n", " ") for doc_id in range(60)
    }
    benchmark_text = generate_text(rng, 25).replace("\n", " ")
    texts = clean_texts | {
        doc_id: f"{clean_texts[doc_id]}\n{FOOTER}" for doc_id in (3, 4)
    }
    texts |= {
        100: " | ".join(generate_text(rng, 300).split()),
        101: clean_texts[5].replace(" ", "  "),
    }
    texts |= {102: f"{generate_text(rng, 100)} {benchmark_text}".replace("\n", " ")}
    rows = [(doc_id, text, f"source{doc_id % 3}") for doc_id, text in texts.items()]
    labels = [(doc_id, 1, 0) for doc_id in range(0, 60, 2)]
    return (
        write_corpus(
            tmp_path_factory.mktemp("planted"),
            rows,
            labels=labels,
            benchmark=[(1, benchmark_text)],
        ),
        clean_texts,
    )


def test_pipeline_applies_each_stage_and_resumes_after_interruption(
    spark, planted, tmp_path, monkeypatch
):
    data_dir, clean_texts = planted
    with stopping_at(corpus_pipeline, "remove_contaminated"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    monkeypatch.delattr(corpus_pipeline, "keep_resampled")
    mixed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))

    stage_dfs = [
        TableStore(spark, str(tmp_path)).read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {df.schema for df in stage_dfs} == {
        read_corpus_table(spark, data_dir, "documents").schema
    }
    quality_filtered, line_deduped, near_deduped, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )
    assert quality_filtered.keys() == line_deduped.keys() == {*clean_texts, 101, 102}
    assert near_deduped.keys() == {*clean_texts, 102}
    assert decontaminated == clean_texts | {3: f"{clean_texts[3]}\n{FOOTER}"}
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()

    source_counts = Counter(source for (source,) in mixed_df.select("source").collect())
    assert source_counts == pytest.approx(
        {"source0": 37.5, "source1": 15, "source2": 7.5}, abs=0.6
    )
    assert set(collect_row_multiset(mixed_df, "doc_id", "text")) <= set(
        decontaminated.items()
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, planted, name, stage
):
    docs_df = create_documents_df(spark, make_edge_case_documents(), clashing=True)
    result_df = materialize(stage(spark, docs_df, planted[0]))
    assert result_df.columns == docs_df.columns + ["repetition"] * (
        name == "source_mixing"
    )
    assert result_df.count() > 20
    assert_preserves_input_columns(result_df)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
