"""The quality model on documents held out from training and on made-up features."""

from __future__ import annotations

import zlib

import numpy as np

from crashlens.llm.quality_model import AdditiveModel, document_scores, score_texts, train
from tests.conftest import data_dir


def auc(scores, labels):
    order = np.argsort(np.argsort(scores, kind="stable")) + 1
    ones = labels.sum()
    return (order[labels == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(labels) - ones))


def test_held_out_documents(spark):
    folder = data_dir("sf0.1")
    rows = {r.doc_id: r for r in document_scores(spark, folder).collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for i, r in rows.items())
    labels = [(rows[r.doc_id], r.quality) for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if rows[r.doc_id].held_out]
    quality = np.array([q for _, q in labels])
    predicted = np.array([r.predicted for r, _ in labels])
    print(auc(np.array([r.score for r, _ in labels]), quality), (predicted == quality).mean(), predicted[quality == 0].mean())
    assert auc(np.array([r.score for r, _ in labels]), quality) > 0.9
    assert (predicted == quality).mean() > 0.95


def test_learns_single_features_and_pairs():
    rng = np.random.default_rng(1)
    x = rng.random((6000, 4))
    y = ((np.abs(x[:, 0] - 0.5) < 0.2) | ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.5))).astype(float)
    model = AdditiveModel().fit(x[:4000], y[:4000])
    assert auc(model.scores(x[4000:]), y[4000:]) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 1), (3, "A b " * 30_000, 2), (3, "x", 3), (None, "y", 4)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (3, None), (99, 0)], "doc_id long, label int")
    for some in (labels, labels.limit(0)):
        assert all(0 < r.score < 1 for r in score_texts(docs, train(docs, some)).collect())
    assert score_texts(docs.limit(0), train(docs, labels)).collect() == []
