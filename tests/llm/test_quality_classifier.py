import zlib

import numpy as np
import pyarrow as pa
import pytest

from roadtally.llm.quality_classifier import SHARPNESS, classify, fit, filter_by_quality
from roadtally.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
    split_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_document(doc_id):
    """Generate a document. Every third ID gets low-quality text: all caps or repeated words."""
    text = generate_text(doc_id, 60 + doc_id % 90)
    if doc_id % 3:
        return text
    return (
        text.upper().replace(" ", "!! ")
        if doc_id % 2
        else " ".join(w for w in split_words(text) for _ in range(6))
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (None, 1),
        (1, 1),
        (2, None),
        (4, 7),
        (10**6, 0),
    ]
    docs_df = create_documents_df(
        spark,
        [(n, generate_document(n)) for n in [*range(150), 1, 1]],
        clashing=["label", "quality", "counts"],
    )
    return fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=120)


def test_caps_training_sample_and_classifies_unseen_documents(spark, model):
    unseen_df = create_documents_df(
        spark,
        [(n, generate_document(n)) for n in range(1000, 1100)],
        clashing=["score"],
    )
    assert len(model.examples) == 120
    assert all(
        row.predicted == (row.doc_id % 3 > 0)
        for row in classify(unseen_df, model).collect()
    )
    assert collect_row_counts(
        filter_by_quality(unseen_df, model)
    ) == collect_row_counts(unseen_df.filter("doc_id % 3 > 0"))


def test_scores_match_brute_force_weighted_knn(spark, model):
    rows = EDGE_CASE_ROWS + [
        (n, generate_document(n) + generate_document(n + 1)) for n in range(200, 240)
    ]
    scored_rows = classify(
        create_documents_df(spark, rows), model, neighbours=50
    ).collect()
    assert (
        len(scored_rows) == len(rows) and len({row.score for row in scored_rows}) > 10
    )
    for row in scored_rows:
        similarities = model.examples.astype(float) @ model.embed(
            pa.array([row.text or ""])
        )[0].astype(float)
        neighbour_mask = (similarities >= np.sort(similarities)[-50]) & (
            similarities > 0
        )
        expected = (
            np.average(
                model.labels[neighbour_mask],
                weights=similarities[neighbour_mask] ** SHARPNESS,
            )
            if neighbour_mask.any()
            else 0.5
        )
        assert row.score == pytest.approx(expected, abs=1e-12) and row.predicted == (
            row.score >= 0.7
        )


def test_scores_are_neutral_without_valid_training_examples(spark, model):
    docs_df = create_documents_df(spark, [(1, None), (2, "some text")])
    for labels in ([], [(1, 1)]):
        empty_model = fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
        assert set(
            collect_row_counts(classify(docs_df, empty_model), "score", "predicted")
        ) == {(0.5, 0)}
    assert classify(create_documents_df(spark, []), model).collect() == []


def test_query_is_accurate_on_holdout_without_label_leakage(spark, data_dir, out):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scores = collect_row_counts(quality_scores(spark, data_dir))
    true_labels = dict(labels_df.select("doc_id", "quality").dropna().collect())
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in scores
    )
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in true_labels
    ]
    assert len(scores) == docs_df.count() and np.mean(is_correct) >= 0.9

    docs_df.write.parquet(f"{out}/documents.parquet")
    flip_holdout_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flip_holdout_expr).write.parquet(
        f"{out}/labels.parquet"
    )
    assert collect_row_counts(quality_scores(spark, out)) == scores
