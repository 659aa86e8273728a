"""Moves documents between shards so that sizes match new capacities and the fewest bytes move.

Documents are handled in blocks: those of an old shard whose texts hash alike, so copies of a text stay together.
How many bytes go from which old shard to which new one is a minimum-cost flow between the two sets of shards,
where staying is free. Blocks then fill those flows, and only shards that gain or lose a block are written anew.

The driver sees the size of each block, and their number is bounded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import checkpointed, number_within, read_table

#: Blocks for each old shard, and for all of them together.
BLOCKS, MOST_BLOCKS = 2048, 1 << 17
#: Parts of a block that is larger than a shard and so can't stay whole.
PARTS = 256


def cheapest_flow(supply: list[int], room: list[int], cost: np.ndarray) -> np.ndarray:
    """Amounts from each source to each target that use up the supply within the room at the least total cost.

    Each step sends as much as it can along the cheapest path, which may take back what earlier steps sent. The
    room must suffice.
    """
    left, free = np.array(supply, np.int64), np.array(room, np.int64)
    flow = np.zeros(cost.shape, np.int64)
    while left.any():
        # Distances from all sources with supply, first to the targets and then back over flow that can return.
        source, target = np.where(left > 0, 0.0, np.inf), np.full(len(free), np.inf)
        came, via = np.full(len(left), -1), np.full(len(free), -1)
        for _ in range(len(left) + len(free)):
            there = source[:, None] + cost
            best = there.argmin(0)
            nearer = there.min(0) < target - 1e-9
            target[nearer], via[nearer] = there.min(0)[nearer], best[nearer]
            back = np.where(flow > 0, target[None, :] - cost, np.inf)
            closer = back.min(1) < source - 1e-9
            if not closer.any():
                break
            source[closer], came[closer] = back.min(1)[closer], back.argmin(1)[closer]
        end = int(np.where(free > 0, target, np.inf).argmin())
        path, at = [], end
        while True:
            start = int(via[at])
            path.append((start, at, 1))
            if came[start] < 0:
                break
            at = int(came[start])
            path.append((start, at, -1))
        amount = min([left[start], free[end], *(flow[i, j] for i, j, sign in path if sign < 0)])
        for i, j, sign in path:
            flow[i, j] += sign * amount
        left[start] -= amount
        free[end] -= amount
    return flow


def assign_blocks(blocks: list[tuple[int | None, int, int]], capacities: list[int]) -> list[int]:
    """The new shard of each block (old shard or None, key, size). Old shard k is new shard k, if there is one.

    Blocks too large to fit in anywhere later are placed first, at home if there is room.
    """
    large = min(capacities) / 50
    free, found = list(capacities), [0] * len(blocks)
    order = sorted(range(len(blocks)), key=lambda b: (-blocks[b][2], str(blocks[b][0]), blocks[b][1]))
    for b in (b for b in order if blocks[b][2] > large):
        old, _, size = blocks[b]
        home = old is not None and 0 <= old < len(free) and free[old] >= size
        found[b] = old if home else max(range(len(free)), key=free.__getitem__)
        free[found[b]] -= size
    rest = defaultdict(list)
    for b in (b for b in order if blocks[b][2] <= large):
        rest[blocks[b][0]].append(b)
    olds = list(rest)
    supply = [sum(blocks[b][2] for b in rest[old]) for old in olds]
    room = [max(0, x) for x in free]
    room = [x + max(0, sum(supply) - sum(room)) // len(room) + 1 for x in room]
    moving = np.array([[0.0 if old == new else 1.0 for new in range(len(room))] for old in olds]).reshape(len(olds), len(room))
    for old, flow in zip(olds, cheapest_flow(supply, room, moving), strict=True):
        for b in rest[old]:
            found[b] = int(flow.argmax())
            flow[found[b]] -= blocks[b][2]
    return found


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def reshard(docs: DataFrame, shares: list[float]) -> DataFrame:
    """Add `shard`: where each document belongs once shard k holds the share `shares[k]` of all bytes.

    `docs` needs doc_id, size, old_shard (NULL: not in any yet) and text_hash. Documents with equal hashes in one
    old shard stay together; only a text whose copies are more than a shard holds is dealt by doc_id. No rows give no rows.
    """

    def sizes_by(rows: DataFrame, key: str) -> dict[tuple[int | None, int], int]:
        return {(r["old_shard"], r[key]): r["n"] for r in rows.groupBy("old_shard", key).agg(F.sum("size").alias("n")).collect()}

    def among(keys: Iterable[tuple[int | None, int]], column: str) -> Column:
        return reduce(or_, (F.col("old_shard").eqNullSafe(F.lit(old)) & (F.col(column) == key) for old, key in keys), F.lit(False))

    blocks = max(1, min(BLOCKS, MOST_BLOCKS // max(1, docs.select("old_shard").distinct().count())))
    keyed = docs.withColumn("_block", F.pmod("text_hash", F.lit(blocks)).cast("int"))
    sizes = sizes_by(keyed, "_block")
    capacities = [int(sum(sizes.values()) * x / sum(shares)) + 1 for x in shares]
    # Of blocks and texts larger than a shard there are fewer than shards.
    large = [key for key, n in sizes.items() if n > min(capacities)]
    if large:
        texts = keyed.where(among(large, "_block")).groupBy("old_shard", "text_hash").agg(F.sum("size").alias("n"))
        copied = [(r["old_shard"], r["text_hash"]) for r in texts.where(F.col("n") > min(capacities)).collect()]
        by_text = blocks + F.col("_block") * PARTS + F.pmod(F.shiftright("text_hash", 16), F.lit(PARTS))
        by_id = -1 - F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
        dealt = F.when(among(copied, "text_hash"), by_id).when(among(large, "_block"), by_text).otherwise(F.col("_block"))
        keyed = keyed.withColumn("_block", dealt.cast("int"))
        sizes = sizes_by(keyed, "_block")
    found = assign_blocks([(old, key, n) for (old, key), n in sizes.items()], capacities)
    places = docs.sparkSession.createDataFrame([(*key, shard) for key, shard in zip(sizes, found, strict=True)], "_old int, _key int, shard int")
    same = F.col("old_shard").eqNullSafe(F.col("_old")) & (F.col("_block") == F.col("_key"))
    return keyed.join(F.broadcast(places), same).drop("_old", "_key", "_block")


def write_affected(docs: DataFrame, folder: str) -> None:
    """Write every shard that gained or lost documents, as Parquet in `folder`/shard=k. `docs` has old_shard and shard."""
    moved = docs.filter(~F.col("old_shard").eqNullSafe(F.col("shard")))
    affected = moved.select("shard").union(moved.select("old_shard")).distinct()
    docs.join(affected, "shard", "left_semi").drop("old_shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str, old_shards: int = 6, new_shards: int = 8) -> DataFrame:
    """Where documents go when 6 shards, filled by a hash of the text, become 8 of equal size. NULL is an empty text."""
    text, key = F.coalesce("text", F.lit("")), F.xxhash64(F.coalesce("text", F.lit("")))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        text_size(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(key, F.lit(old_shards)).cast("int").alias("old_shard"),
        F.shiftright(key, 20).alias("text_hash"),
    )
    placed = number_within(reshard(checkpointed(docs), [1.0] * new_shards), ["shard"], ["doc_id"], "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "old_shard"
    )
