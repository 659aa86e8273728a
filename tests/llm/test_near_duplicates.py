"""Signatures against exact weighted similarity, and classes against comparing every pair."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from crashlens.llm import linking
from crashlens.llm.near_duplicates import document_classes, near_duplicate_classes, signatures
from crashlens.llm.shingles import AROUND_WORDS, shingle_counts
from tests.conftest import data_dir


def bag(text):
    words = [w for x in (text or "").split() if (w := x.lower().strip(AROUND_WORDS))]
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def alike(a, b):
    shared, total = sum((a & b).values()), sum((a | b).values())
    return shared / total if total else 1.0


def exact_classes(texts, least=0.8):
    """doc_id -> smallest doc_id linked to it, from the similarity of every pair that shares a shingle."""
    bags, holders, parent = {i: bag(t) for i, t in texts.items()}, defaultdict(list), {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, b in bags.items():
        for s in b or [()]:
            holders[s].append(i)
    for pair in {(x, y) for ids in holders.values() for k, x in enumerate(ids) for y in ids[:k]}:
        a, b = map(root, pair)
        if a != b and alike(bags[pair[0]], bags[pair[1]]) >= least:
            parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in texts}


def test_documents(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r.doc_id: r.class_id for r in document_classes(spark, folder).collect()}
    expected = exact_classes(texts)
    assert found.keys() == texts.keys() and len(set(expected.values())) < len(texts)
    assert sum(found[i] != expected[i] for i in texts) <= len(texts) // 500


def test_any_white_space_parts_words():
    spaces = [c for c in map(chr, range(0x110000)) if c.isspace()]
    words = [f"é{i}本" for i in range(len(spaces) + 1)]
    texts = pa.array(["".join(w + c for w, c in zip(words, [*spaces, ""], strict=True)), " ".join(words), "\u00a0", "à\u3000"])
    text, shingle, _ = shingle_counts(texts)
    assert len(words) - 4 == (text == 0).sum() and (shingle[text == 0] == shingle[text == 1]).all()
    assert (text == 2).sum() == 0 and (text == 3).sum() == 1


def test_slots_agree_as_often_as_texts_are_alike():
    rng = random.Random(3)
    base = [rng.choice("abcdefghijklmnop") for _ in range(60)] + ["x"] * 40
    for changes in (1, 5, 12):
        other = [rng.choice("qrstu") if i % (100 // changes) == 7 else w for i, w in enumerate(base)]
        texts = pa.array([" ".join(base), " ".join(other), ""])
        a, b, empty = signatures(*shingle_counts(texts), 3, 4096)
        assert abs((a == b).mean() - alike(bag(texts[0].as_py()), bag(texts[1].as_py()))) < 0.04
        assert np.isinf(empty).all() and np.isfinite(a).all()


def test_large_family_in_blocks(spark, monkeypatch):
    """Near copies of one text in many small blocks, exact copies, short, empty, NULL and unrelated texts."""
    monkeypatch.setattr(linking, "BLOCK_BYTES", 20_000)
    rng = random.Random(8)

    def word():
        return "".join(rng.choices("abcdefghij", k=5))

    base = [word() for _ in range(120)]
    texts = []
    for _ in range(150):
        edited = list(base)
        for _ in range(rng.randint(0, 3)):
            edited[rng.randrange(120)] = word()
        texts.append(" ".join(edited))
    texts += [" ".join(word() for _ in range(80)) for _ in range(50)] + ["a b", "A, b!", "", None, "same text"] + ["same text"] * 40 + [" ".join(["x"] * 400), " ".join(["x"] * 390)]
    rows = dict(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows.items()], "doc_id long, text string, family string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == exact_classes(rows)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(2, "a b c"), (2, "a b c"), (1, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id, r.class_id) for r in near_duplicate_classes(docs).collect()) == [(1, 1), (2, 1), (2, 1)]
    assert near_duplicate_classes(docs.limit(0)).collect() == []


def test_texts_that_share_an_id_keep_their_links(spark):
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(5, "another text altogether, with words of its own"), (5, base), (3, base + " more"), (9, base + " end")]
    found = sorted(tuple(r) for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(3, 3), (5, 3), (5, 5), (9, 3)]
