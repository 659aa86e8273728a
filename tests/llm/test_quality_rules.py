"""Quality rules against a plain Python version, and boilerplate against copies."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import types as T

from crashlens.llm.quality_rules import document_quality, judge
from tests.conftest import data_dir

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("source", T.StringType()), T.StructField("line", T.StringType())])


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), failed


def counts(r):
    return r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed


def sentence(rng, n):
    return " ".join("".join(rng.choices("aeioubcdfgklmnprst", k=rng.randint(3, 8))) for _ in range(n))


def test_documents(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_quality(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert counts(r) == plain(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_odd_texts(spark):
    rng = random.Random(4)
    parts = ["a", "b", "c", " ", " ", " ", "\n", "\t", "\x0b", "\r", "é", "🎉", " ", "#", "<", "\x1c"]
    texts = [None, "", " \n ", "a b c", "a b c a b c", "x " * 5000] + ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)] + [(1, "", None, "clash")] * 2, SCHEMA)
    rows = judge(docs).collect()
    assert len(rows) == len(texts) + 2
    assert all(counts(r) == plain(texts[r.doc_id]) for r in rows)


def test_boilerplate_goes_and_copies_stay(spark):
    """Three boilerplate lines stand in many articles of a source. A page of nothing else is rejected; articles, exact
    copies and near copies of one article are kept."""
    rng = random.Random(1)
    lines = [sentence(rng, 25) for _ in range(3)]
    articles = [(i, "\n".join([lines[i % 3], *(sentence(rng, 20) for _ in range(5)), lines[(i + 1) % 3]]), "a") for i in range(200)]
    original = [sentence(rng, 15) for _ in range(10)]
    copies = [(1000 + i, "\n".join(original), "a") for i in range(100)]
    near = [(2000 + i, "\n".join(sentence(rng, 15) if k == i % 10 else x for k, x in enumerate(original)), "a") for i in range(100)]
    empty_pages = [(3000, "\n".join(lines), "a"), (3001, "\n".join(x.upper() + "  " for x in lines), "a")]
    elsewhere = [(4000, "\n".join(lines), "b")]
    rows = judge(spark.createDataFrame([(*x, None) for x in articles + copies + near + empty_pages + elsewhere], SCHEMA)).collect()
    assert {r.doc_id for r in rows if not r.kept} == {3000, 3001}


def test_boilerplate_lines_leave_the_text(spark):
    """A line that many articles of a source carry is taken out, however it is spaced or numbered; the rest stays as it is."""
    rng = random.Random(2)
    own = [[sentence(rng, 30), "", "  " + sentence(rng, 30)] for _ in range(30)]
    docs = [(i, "\n".join([x[0], f"Page {10 + i} of  90\t, all rights reserved", *x[1:]]), "a", None) for i, x in enumerate(own)]
    rows = judge(spark.createDataFrame([*docs, (30, docs[0][1], "b", None)], SCHEMA)).collect()
    texts = {r.doc_id: r.text for r in rows}
    assert all(r.kept for r in rows) and texts[30] == docs[0][1]
    assert [texts[i] for i in range(30)] == ["\n".join(x) for x in own]


def test_template_pages_go_and_edited_copies_stay(spark):
    """Pages that are 60 to 95 % template are rejected though no article carries their lines, if too little is left;
    copies of an article with a word changed anywhere are kept whole."""
    rng = random.Random(5)
    template = [sentence(rng, 20) for _ in range(6)]
    pages = [(i, "\n".join([*template[:3], sentence(rng, 6 + i % 70), *template[3:]]), "a", None) for i in range(300)]
    article = [sentence(rng, 30).split(" ") for _ in range(3)]
    copies = []
    for i in range(300):
        edited = [list(x) for x in article]
        edited[i % 3][rng.randrange(30)] = sentence(rng, 1)
        copies.append((1000 + i, "\n".join(" ".join(x) for x in edited), "a", None))
    rows = {r.doc_id: r for r in judge(spark.createDataFrame(pages + copies, SCHEMA)).collect()}
    for i, text, _, _ in pages:
        assert rows[i].text == text.split("\n")[3]
        assert rows[i].kept == (len(text) - 6 - len(rows[i].text) <= 0.7 * (len(text) - 6))
    assert sum(not rows[i].kept for i in range(300)) > 150
    assert all(rows[i].kept and rows[i].text == text for i, text, _, _ in copies)


def test_no_rows(spark):
    assert judge(spark.createDataFrame([], SCHEMA)).collect() == []
