import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tastemill.llm import queries
from tastemill.llm.quality import (
    TrainingConfig,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import data_dir, sort_rows, read_records, rows

LABELS_SCHEMA = "doc_id bigint, label int"


def test_classifies_held_out_sample_documents(spark):
    folder = data_dir("sf0.01")
    labels = {row["doc_id"]: row["quality"] for row in read_records(folder, "labels")}
    scored_rows = queries.quality_scores(spark, folder).collect()
    assert len(scored_rows) == len(read_records(folder, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    folder = data_dir("sf0.001")
    labels = read_records(folder, "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert rows(queries.quality_scores(spark, str(tmp_path))) == rows(
        queries.quality_scores(spark, folder)
    )


def test_training_with_multiple_learners_captures_word_order(spark):
    rng = random.Random(3)
    docs = [
        (
            n,
            f"{random_text(rng, 9)} {'red fox' if n % 2 else 'fox red'} {random_text(rng, 9)}",
            None,
        )
        for n in range(900)
    ]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(700)], LABELS_SCHEMA)
    model = fit_quality(
        make_documents_df(spark, docs),
        labels_df,
        TrainingConfig(max_examples=600, learner_examples=200),
    )
    assert all(
        (score > 0.5) == n % 2
        for n, score in rows(score_quality(make_documents_df(spark, docs[700:]), model))
    )


def test_strong_l1_penalty_produces_sparse_weights(spark):
    rng = random.Random(4)
    docs_df = make_documents_df(
        spark,
        [(n, random_text(rng, 20) + " spam" * 5 * (n % 2), None) for n in range(200)],
    )
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    sparse_nnz, dense_nnz = (
        np.count_nonzero(fit_quality(docs_df, labels_df, TrainingConfig(l1=l1)).weights)
        for l1 in (1.0, 0.0)
    )
    assert 0 < sparse_nnz < dense_nnz / 100


def test_edge_case_scores_depend_only_on_full_text(spark):
    rng = random.Random(5)
    clean_text = random_text(rng, 2000)
    # The uppercase text with exclamation marks is synthetic low-quality data.
    texts = [
        (
            random_text(rng, 40)
            if n % 2
            else random_text(rng, 40).upper().replace(" ", "!! ")
        )
        for n in range(60)
    ]
    docs = with_edge_case_rows(
        [*texts, clean_text, clean_text + " BUY!! NOW!!" * 50_000]
    )
    edge_case_labels = [(None, 1), (1, None), (5, 7), (7, 1), (4000, 0)]
    model = fit_quality(
        make_documents_df(spark, docs),
        spark.createDataFrame(
            [(n, n % 2) for n in range(60)] + edge_case_labels, LABELS_SCHEMA
        ),
    )

    scores = [
        row.score
        for row in score_quality(make_documents_df(spark, docs), model).collect()
    ]
    score_by_text = {
        text or "": score for (_, text, _), score in zip(docs, scores, strict=True)
    }
    assert scores == [score_by_text[text or ""] for _, text, _ in docs] and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[60] > 0.7 and scores[61] < 0.3
    expected_docs = [doc for doc, score in zip(docs, scores) if score >= 0.3]
    assert rows(
        filter_by_quality(make_documents_df(spark, docs), model, 0.3)
    ) == sort_rows(with_conflicting_columns(expected_docs))


def test_handles_empty_labels_and_documents(spark):
    model = fit_quality(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert rows(score_quality(make_documents_df(spark, []), model)) == []
    assert rows(
        score_quality(
            make_documents_df(spark, [(1, "text", None), (2, None, None)]), model
        )
    ) == [(1, 0.5), (2, 0.5)]
