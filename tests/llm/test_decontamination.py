"""Benchmark passages in documents against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from crashlens.llm.decontamination import contaminated_words, document_contamination
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def search(texts, items, length=10):
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - length + 1) if w else 0):
            windows[tuple(w[i : i + length])].add(str(item))
    lengths = {len(x) for x in windows}
    for text in texts:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    found |= ids
                    hit.update(range(i, i + n))
        yield len(w), len(hit), sorted(found)


def test_documents(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    expected = {d.doc_id: x for d, x in zip(docs, search([d.text for d in docs], items), strict=True)}
    rows = document_contamination(spark, folder).collect()
    assert len(rows) == len(docs) and any(r.contaminated for r in rows)
    for r in rows:
        n_words, n_hit, found = expected[r.doc_id]
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n_words, n_hit, len(found), digest, n_hit > 0)


def test_random_texts(spark):
    """Few different words, so that windows overlap, repeat and are shared; short, empty, equal and NULL items and texts."""
    rng = random.Random(6)

    def text(n):
        return "".join(rng.choice(["a", "B", "é", "É", "c1", "d"]) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(50, None), (51, ""), (52, "--"), (53, "zz"), (54, "ZZ")]
    texts = [text(rng.randint(0, 60)) for _ in range(300)] + [None, "", "zz zz", "a " * 3000]
    docs = spark.createDataFrame([(i or None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = contaminated_words(docs, spark.createDataFrame(items, "item_id int, text string"), 4).collect()
    expected = dict(enumerate(search(texts, items, 4)))
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == expected[r.doc_id or 0]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (1, "x")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b c")], "item_id int, text string")
    assert sorted((r.n_words, r.n_hit) for r in contaminated_words(docs, items).collect()) == [(1, 0), (4, 2), (4, 2)]
    assert contaminated_words(docs.limit(0), items).collect() == []
    assert [r.n_hit for r in contaminated_words(docs, items.limit(0)).collect()] == [0, 0, 0]
