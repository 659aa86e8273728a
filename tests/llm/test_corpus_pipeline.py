"""The whole corpus pipeline on the test tables, and its stages on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crashlens.llm.decontamination import contaminated_words
from crashlens.llm.near_duplicates import near_duplicate_classes
from crashlens.llm.quality_rules import judge
from tests.conftest import data_dir


def test_each_stage_does_its_work(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    good = corpus_pipeline.good_documents(spark, docs, folder).checkpoint()
    assert ids(good) == ids(judge(docs).where("kept"))
    single = corpus_pipeline.one_of_each(spark, good, folder).checkpoint()
    assert ids(single) == {r.class_id for r in near_duplicate_classes(good).collect()}
    clean = corpus_pipeline.unseen_by_benchmarks(spark, single, folder).checkpoint()
    assert ids(clean) == ids(contaminated_words(single, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit = 0"))
    masked = corpus_pipeline.without_secrets(spark, clean, folder).checkpoint()
    assert ids(masked) == ids(clean) and masked.where("text like '%[SECRET]%' and n_chars = char_length(text)").count() > 0
    assert [x.columns for x in (good, single, clean, masked)] == [columns] * 4
    assert ids(corpus_pipeline.run(spark, folder)) == ids(clean)


def test_boilerplate_is_not_passed_on(spark):
    line = "Subscribe to our letter for more"
    rows = [(i, " ".join(chr(97 + i % 26) * (1 + i // 26) + chr(97 + k % 26) * (1 + k // 26) for k in range(60)) + "\n" + line, "en", "a", 0) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    good = corpus_pipeline.good_documents(spark, docs, "").collect()
    assert len(good) == 30 and all(line not in r.text and r.n_chars == len(r.text) for r in good)


def test_rows_are_judged_by_themselves(spark, scratch):
    """Ids that repeat or are missing neither save a row nor lose one. Texts are made up for the test."""
    text = {k: " ".join(k + chr(97 + i % 26) * (1 + i // 26) for i in range(60)) for k in "abcde"}
    rows = [(1, text["a"]), (1, text["a"]), (1, text["b"]), (None, text["b"]), (None, text["c"]), (None, text["c"]), (2, text["d"]), (2, text["e"]), (None, text["e"]), (2, "short"), (None, "short")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([("x", text["e"])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = []
    for stage in (corpus_pipeline.good_documents, corpus_pipeline.one_of_each, corpus_pipeline.unseen_by_benchmarks):
        docs = stage(spark, docs, scratch).checkpoint()
        kept.append(sorted((r.text[0], r.doc_id or 0) for r in docs.collect() if r.text != text["c"]))
        assert docs.where(F.col("text") == text["c"]).count() == (2 if len(kept) == 1 else 1)
    assert len(kept[0]) == 7
    assert kept[1:] == [[("a", 1), ("b", 1), ("d", 2), ("e", 2)], [("a", 1), ("b", 1), ("d", 2)]]


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_rows_pass_every_stage(spark, rows):
    folder = data_dir("sf0.001")
    odd = [(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0), (2, "x " * 50_000, None, "a", 1), (None, "some text", "en", "a", 9)]
    docs = spark.createDataFrame(odd if rows == "odd" else [], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).collect()
