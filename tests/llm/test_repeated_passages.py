"""Removed passages against a plain search for every string of 50 bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from crashlens.llm import repeated_passages
from crashlens.llm.repeated_passages import document_repeats, folded, remove_repeats
from tests.conftest import data_dir


def search(texts):
    """doc_id -> (bytes, removed, runs, kept), looking at documents from the smallest id on."""
    seen, found = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = [False] * (len(data) + 1)
        end = 0
        for i, s in enumerate(own):
            if s in seen:
                for k in range(max(end, i), i + 50):
                    gone[k] = True
                end = i + 50
        seen.update(own)
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(data)))
        found[doc] = len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=False) if not g)
    return found


def test_documents(spark):
    folder = data_dir("sf0.01")
    expected = search({r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()})
    rows = document_repeats(spark, folder).collect()
    assert len(rows) == len(expected) and any(0 < r.n_removed < r.n_bytes for r in rows)
    for r in rows:
        n, removed, runs, kept = expected[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (n, removed, runs, hashlib.sha256(kept).hexdigest())


def test_odd_texts(spark):
    """Passages around 50 bytes, shifted, overlapping, periodic and cut within characters; copies, empty and NULL texts."""
    rng = random.Random(9)
    pool = ["".join(rng.choices("abcé梦 ", k=rng.choice([20, 40, 49, 50, 51, 90, 300]))) for _ in range(25)] + ["ab" * 80, "x" * 200]
    texts = ["".join(x[rng.randint(0, 5) :] for x in rng.choices(pool, k=rng.randint(0, 5))) for _ in range(250)]
    texts += [None, "", "x" * 49, "x" * 50, "x" * 49, "y" * 50, "y" * 50, texts[3], texts[3]]
    rows = {i * 7 % 1009: t for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows.items()], "doc_id int, text string, bucket string")
    found = {r.doc_id: (r.n_bytes, sum(x.end - x.start for x in r.spans), len(r.spans), bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert found == search(rows)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(2, "a" * 60), (2, "a" * 60), (1, "b"), (None, "a" * 60)], "doc_id long, text string")
    assert sorted((r.doc_id, len(r.spans)) for r in remove_repeats(docs).collect()) == [(1, 0), (2, 0), (2, 0)]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_shared_ids_and_ids_in_steps(spark):
    """Of two rows with one id, one a copy, the other stays; ids in steps of 100 are spread over the buckets."""
    passage = "a passage that both documents have, which is longer than fifty bytes"
    rows = [(100 * i, f"{i} {passage} {i}") for i in range(1, 60)] + [(200, passage), (200, "something else"), (300, passage)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {bytes(r.kept) for r in found if r.doc_id == 200} >= {b"something else"}
    assert all(len(r.kept) < 6 for r in found if r.doc_id == 300)
    buckets = folded(np.arange(0, 100_000, 100)) % 200
    assert len(np.unique(buckets)) > 150


def test_more_buckets_than_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 300)
    rng = random.Random(4)
    pool = ["".join(rng.choices("abcdefgh ", k=80)) for _ in range(20)]
    rows = {i: "".join(rng.choices(pool, k=2)) for i in range(100)}
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    assert found == {doc: kept for doc, (*_, kept) in search(rows).items()}
