"""Resharding: equal sizes, copies together, and no more bytes moved than needed."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.resharding import assign_blocks, cheapest_flow, document_shards, reshard, write_affected
from tests.conftest import data_dir


def test_documents(spark):
    folder = data_dir("sf0.1")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_shards(spark, folder).collect()
    assert {r.doc_id for r in rows} == texts.keys() and len(rows) == len(texts)
    sizes, slots, shard_of = defaultdict(int), defaultdict(list), {}
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        assert shard_of.setdefault(texts[r.doc_id], r.shard) == r.shard
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) <= 1.01 * min(sizes.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    # Six equal shards become eight: a quarter has to move.
    moved = sum(r.size for r in rows if r.shard != r.old_shard)
    assert moved <= 0.27 * sum(sizes.values())


@pytest.mark.parametrize("seed", range(20))
def test_flow_is_the_cheapest(seed):
    rng = random.Random(seed)
    supply, room = [rng.randint(0, 3) for _ in range(2)], [rng.randint(0, 4) for _ in range(3)]
    room[0] += max(0, sum(supply) - sum(room))
    cost = np.array([[rng.randint(0, 5) for _ in room] for _ in supply], float)
    flow = cheapest_flow(supply, room, cost)
    assert flow.sum(1).tolist() == supply and (flow.sum(0) <= room).all() and (flow >= 0).all()
    ways = itertools.product(*([x for x in itertools.product(range(4), repeat=3) if sum(x) == s] for s in supply))
    assert (flow * cost).sum() == min((np.array(x) * cost).sum() for x in ways if (np.array(x).sum(0) <= room).all())


def test_large_blocks_leave_room_for_the_rest():
    blocks = [(0, 0, 700), *((k % 3, k, 10) for k in range(1, 300))]
    sizes = np.bincount(assign_blocks(blocks, [925] * 4), [x[2] for x in blocks], 4)
    assert sizes.max() - sizes.min() <= 30


def test_copies_that_exceed_a_shard_are_split(spark, scratch):
    """Half of all rows are one text. NULLs, repeated ids and a clashing column come along."""
    rows = [(i, "same" if i % 2 else f"t{i}", None if i % 50 == 0 else i % 3) for i in range(4000)] + [(1, "same", 1), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old_shard int").withColumns({"size": F.lit(5).cast("long"), "text_hash": F.xxhash64("text"), "slot": F.lit(0)})
    placed = reshard(docs, [1, 1, 1, 2])
    sizes = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    assert sum(sizes.values()) == len(rows)
    assert all(abs(sizes[k] - len(rows) * x / 5) < 60 for k, x in enumerate([1, 1, 1, 2]))
    write_affected(placed, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == len(rows)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, size long, old_shard int, text_hash long")
    assert reshard(docs, [1, 1]).collect() == []


def test_equal_texts_stay_together_beside_a_text_larger_than_a_shard(spark, tmp_path):
    rows = [(i, "copied" * 20) for i in range(900)] + [(1000 + i, f"text {i % 150}") for i in range(600)] + [(2000 + i, None if i % 2 else "") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    shards: dict[str, set[int]] = {}
    texts = dict(rows)
    for r in document_shards(spark, str(tmp_path)).collect():
        shards.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert len(shards.pop("copied" * 20)) > 1
    assert len(shards) == 151 and all(len(found) == 1 for found in shards.values())
