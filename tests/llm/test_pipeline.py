"""Tests that each corpus pipeline stage correctly processes the output of the previous stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricecrate.llm.queries import read_corpus
from pricecrate.session import staged
from pricecrate.sources.table import Table
from tests.llm.corpora import generate_text, write_corpus
from tests.llm.test_packing import validate_packing_plan


def test_each_stage_filters_expected_documents(spark, tmp_path, library_ids):
    story = generate_text("story", 200)
    benchmark_item = generate_text("item", 30)
    footer = "Subscribe to our newsletter"
    texts = {
        0: f"Too short\n{footer}",
        1: f"{story}\n{footer}",
        2: f"{generate_text(2, 60)}\n{footer}",
        3: f"{story} indeed",
        4: f"{generate_text(4, 100)} {benchmark_item}",
        5: f"{generate_text(5, 900)} {benchmark_item}",
        6: None,
        7: f"{footer}\n\n{story}\n",
        8: f"{story}\nOf.",
        9: f"{story}\n{'on and ' * 20}",
    }
    corpus = write_corpus(
        tmp_path,
        documents=[*texts.items(), (1, texts[1])],
        benchmark=[(1, benchmark_item)],
    )
    extra_columns = dict.fromkeys(
        ["kept", "n_words", "n_lines", "spans", "contaminated", "label", "_3", "a.b"],
        F.lit("mine"),
    )
    documents_df = read_corpus(spark, corpus.folder).withColumns(extra_columns)

    input_dtypes = documents_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = staged(stage(spark, documents_df, corpus.folder))
        assert documents_df.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in documents_df.collect()))
    assert doc_ids_by_stage == [
        [1, 1, 2, 3, 4, 5, 7, 8, 9],
        [1, 1, 2, 3, 4, 5],
        [1, 2, 4, 5],
        [1, 2, 5],
    ]

    expected_texts = {1: texts[1], 2: generate_text(2, 60), 5: texts[5]}
    assert sorted(documents_df.collect()) == [
        (doc_id, text, None, None, len(text), *["mine"] * 8)
        for doc_id, text in expected_texts.items()
    ]
    ids = {doc_id: [*library_ids(text), 2] for doc_id, text in expected_texts.items()}
    assert validate_packing_plan(
        corpus_pipeline.run(spark, corpus.folder).collect(), ids
    )


def test_pipeline_runs_end_to_end(spark, corpus):
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, corpus.folder).collect()
    }
    assert packed_doc_ids <= set(corpus.texts) and bool(packed_doc_ids) == bool(
        corpus.texts
    )


def test_resumes_from_saved_output_of_previous_stage(spark, tmp_path_factory):
    old_dir, new_dir, output_dir = map(tmp_path_factory.mktemp, ("old", "new", "out"))
    texts = [(0, "Too short"), (1, generate_text(1, 60)), (2, generate_text(2, 60))]
    counts_df = corpus_pipeline.prepare_corpus(
        spark, write_corpus(old_dir, documents=texts).folder, output_dir
    )
    assert [row.n_rows for row in counts_df.collect()] == [2, 2, 2, 2, 2]

    benchmark_only_corpus = write_corpus(new_dir, benchmark=[(1, generate_text(1, 60))])
    counts_df = corpus_pipeline.prepare_corpus(
        spark, benchmark_only_corpus.folder, output_dir, first_stage="decontamination"
    )
    assert [row.n_rows for row in counts_df.collect()] == [2, 2, 2, 1, 1]
    assert Table(spark, output_dir / "packing").read().first().doc_id == 2


@pytest.mark.parametrize(
    ("stage", "error"), [("packing", FileNotFoundError), ("sorting", ValueError)]
)
def test_unknown_stage_or_missing_input_raises(spark, tmp_path, stage, error):
    with pytest.raises(error):
        corpus_pipeline.prepare_corpus(
            spark, write_corpus(tmp_path).folder, tmp_path, first_stage=stage
        )
