"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from crashlens.llm.token_counts import MODEL_FILE, count_tokens, document_token_counts
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def test_every_document_matches_the_library(spark, model):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = document_token_counts(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        n = len(model.encode(texts[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 4096)


def test_odd_texts(spark, model):
    """Blanks in runs, the model's own blank sign, unknown characters, special strings, NULL, repeats and long words."""
    rng = random.Random(5)
    parts = ["a", "the", "in", " ", "   ", "\n", "é", "梦", "🎉", "▁", ".", "\r", "}", "</s>", "<0x0A>", "\x00", "er", "0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(800)]
    texts += ["", None, " ", "x" * 50_000, "ab ab ab", "ab ab ab"]
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("n_tokens", T.StringType())])
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], schema)
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs, limit=3).collect()}
    assert found == {(i if i else None): len(model.encode(t or "")) for i, t in enumerate(texts)}


def test_no_rows(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []
