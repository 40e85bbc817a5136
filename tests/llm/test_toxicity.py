"""Tests that toxicity scores are accurate on held-out data and depend only on the text and training labels."""

import re
import zlib
from pathlib import Path
from random import Random

import pytest

from pricecrate.llm import queries
from pricecrate.llm.queries import read_corpus, toxicity_report
from pricecrate.llm.toxicity import (
    build_compressors,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    Corpus,
    ascii_lower,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support.compare import assert_rows_equal, rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_scores_every_document_consistently_by_text(spark, corpus):
    texts = corpus.texts
    report = toxicity_report(spark, corpus.folder).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    assert len({(texts[row.doc_id], row.score) for row in report}) == len(
        set(texts.values())
    )
    for row in report:
        assert (
            0 <= row.score <= 1
            and row.predicted == (row.score >= 0.3)
            and row.held_out == is_held_out(row.doc_id)
        )


def test_accuracy_on_held_out_documents(spark, given):
    large_corpus = Corpus(Path(given.folder).with_name("sf0.1"))
    predictions = dict(
        rows(toxicity_report(spark, large_corpus.folder).select("doc_id", "predicted"))
    )
    labels = [
        (doc_id, toxic)
        for doc_id, toxic in large_corpus.rows("labels", "doc_id", "toxic")
        if is_held_out(doc_id)
    ]
    non_toxic_preds, toxic_preds = (
        [predictions[doc_id] for doc_id, label in labels if label == class_label]
        for class_label in (0, 1)
    )
    assert sum(toxic_preds) >= 0.9 * len(toxic_preds) and sum(
        non_toxic_preds
    ) <= 0.02 * len(non_toxic_preds)


def test_held_out_labels_do_not_affect_scores(spark, given, tmp_path):
    labels = [
        (doc_id, None, toxic ^ is_held_out(doc_id))
        for doc_id, toxic in given.rows("labels", "doc_id", "toxic")
    ]
    flipped_corpus = write_corpus(
        tmp_path, documents=list(given.texts.items()), labels=labels
    )
    assert_rows_equal(
        toxicity_report(spark, flipped_corpus.folder),
        rows(toxicity_report(spark, given.folder)),
    )


def test_insults_at_the_end_of_a_long_text_are_flagged(spark):
    # Synthetic insults.
    rng = Random(4)
    insults = ["grumblewit", "snarf", "lout"]
    texts = [
        f"{generate_text(doc_id, 40)} {rng.choice(insults) * (doc_id % 2)} {generate_text(-doc_id, 9)}"
        for doc_id in range(400)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(400)] + [
        (1, 0),
        (1, 1),
        (2, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    model = train_toxicity_model(
        create_documents_df(spark, texts), labels_df, max_examples=150
    )
    unseen_texts = [
        generate_text("clean", 50),
        f"{generate_text('rude', 50)} LOUT!",
        f"{generate_text('long', 50_000)} snarf",
        None,
    ]
    scored_rows = (
        score_toxicity(create_documents_df(spark, unseen_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        row.score > 0.5 for row in (scored_rows[0], scored_rows[1], scored_rows[3])
    ] == [False, True, False]
    assert scored_rows[2].window_gains[-1] > model.window_threshold


def test_scores_default_to_one_half_without_labels(spark):
    documents_df = create_documents_df(spark, ["some text", None])
    model = train_toxicity_model(
        documents_df, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert_rows_equal(
        score_toxicity(documents_df, model).select("score"), [(0.5,), (0.5,)]
    )


@pytest.fixture(scope="module")
def model(spark, given):
    labels_df = read_corpus(spark, given.folder, "labels").filter(
        ~queries.is_held_out()
    )
    return train_toxicity_model(read_corpus(spark, given.folder), labels_df)


def normalize_for_compression(text):
    return re.sub(
        r"[\x00-\x2F\x3A-\x60\x7B-\x7F]", " ", f" {ascii_lower(text)} "
    ).encode()


def test_each_dictionary_contains_only_training_text_from_its_class(given, model):
    texts = given.texts
    labels = given.rows("labels", "doc_id", "toxic")
    for class_label, dictionary in enumerate([model.ordinary, model.toxic]):
        training_bytes = b"|".join(
            normalize_for_compression(texts[doc_id])
            for doc_id, toxic in labels
            if toxic == class_label and not is_held_out(doc_id)
        )
        assert all(excerpt in training_bytes for excerpt in dictionary.split(b"\xff"))
    assert model.toxic


def test_gains_are_differences_of_compressed_lengths(spark, corpus, model):
    non_toxic_compressor, toxic_compressor = build_compressors(model)

    def compute_window_gains(text):
        normalized = normalize_for_compression(text)
        windows = [
            normalized[start : start + 62] + bytes(40)
            for start in range(0, len(normalized) - 5, 57)
        ]
        return [
            len(non_toxic_compressor.compress(window))
            - len(toxic_compressor.compress(window))
            for window in windows
        ]

    scored_df = score_toxicity(read_corpus(spark, corpus.folder), model)
    assert_rows_equal(
        scored_df.select("doc_id", "window_gains"),
        [(doc_id, compute_window_gains(text)) for doc_id, text in corpus.texts.items()],
    )


def test_text_length_does_not_cause_false_positives(spark, given, model):
    texts = given.texts
    labels = given.rows("labels", "doc_id", "toxic")
    long_texts = [
        "\n".join(
            texts[doc_id]
            for doc_id, toxic in labels
            if toxic == class_label and is_held_out(doc_id)
        )
        * 20
        for class_label in (0, 1)
    ]
    non_toxic_row, toxic_row = rows(
        score_toxicity(create_documents_df(spark, long_texts), model)
        .orderBy("doc_id")
        .select("score")
    )
    assert (
        len(long_texts[0]) > 2_000_000
        and non_toxic_row[0] < 0.05
        and toxic_row[0] > 0.9
    )
