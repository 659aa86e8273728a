"""Packing against the tokenizer library, an exact round trip and the least number of sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm.pack_plan import plan_packing
from crashlens.llm.packing import document_packing, pack_documents, packed_sequences, tokenised_pieces
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check(rows, texts, tokenizer, capacity):
    """Every document is there whole, sequences have no gap or overlap; returns how many sequences there are."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == texts.keys()
    for doc, pieces in by_doc.items():
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for n, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and (r.length == capacity or n == 0)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_documents(spark, tokenizer):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_packing(spark, folder).collect()
    used = check(rows, texts, tokenizer, 2048)
    assert used <= 1.01 * -(-sum(r.length for r in rows) // 2048) + 1


def test_odd_texts_and_round_trip(spark, tokenizer):
    rng = random.Random(2)
    parts = [" ", "  ", "\n", " \n ", " ", "　", "the", "é", " ñ", "梦", "'s", "12", "<|endoftext|>", "...", "\t", "🎉", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(500)] + [None, "", "", "word " * 500]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    placed = pack_documents(docs, 64)
    check(placed.collect(), dict(enumerate(texts)), tokenizer, 64)
    found = Counter(i for r in packed_sequences(placed, tokenised_pieces(docs, 64)).collect() for i in np.frombuffer(r.ids, "<u4").tolist())
    assert found == Counter(i for t in texts for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])


def test_repeated_rows_get_their_own_places(spark):
    docs = spark.createDataFrame([(1, "same")] * 5 + [(None, "none")], "doc_id long, text string")
    rows = pack_documents(docs, 16).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 6


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("seed", range(8))
def test_plan_places_every_length_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([16, 100, 512])
    histogram = dict(Counter(rng.randint(1, capacity) for _ in range(rng.choice([1, 20, 3000]))))
    histogram[rng.randint(1, capacity)] = 5000
    filled, numbered = defaultdict(list), defaultdict(list)
    for length, first, count, sequence, offset in plan_packing(histogram, capacity).tolist():
        numbered[length] += range(first, first + count)
        for s in range(sequence, sequence + count):
            filled[s].append((offset, length))
    assert {length: len(x) for length, x in numbered.items()} == histogram
    assert all(sorted(x) == list(range(len(x))) for x in numbered.values())
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


def test_never_more_sequences_than_best_fit():
    rng = random.Random(6)
    for _ in range(15):
        histogram = {rng.randint(1, 100): rng.randint(1, 60) for _ in range(25)}
        plan, plain = (plan_packing(histogram, 100, grain=4, **kind) for kind in ({}, {"shares": (0.0,)}))
        assert (plan[:, 3] + plan[:, 2]).max() <= (plain[:, 3] + plain[:, 2]).max()
