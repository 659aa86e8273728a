"""From keys that similar texts share to classes of texts that really are similar.

Texts that share a key are candidates, and chains of candidates form families. Nothing is linked before two texts of a
family have been compared exactly, and no link that changes a class is left out, yet few pairs are compared:

* Texts that are linked already, over whatever others, need no comparison. In a family of near copies the first text
  finds most others, and only the texts outside the largest class have to look for links of their own.
* Small families go together into blocks of bounded size. A large one is dealt over many blocks, each of which holds a few
  of its texts beside its own share. Those still outside the largest class then meet every other text of the family.
  So the work on a family grows with its size times what stays unlike the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.shingles import mix
from crashlens.llm.tables import checkpointed, is_small
from crashlens.operators.components import connected_components

#: Bytes of text that one block holds, beside texts longer than that.
BLOCK_BYTES = 1 << 20
#: One in so many texts of a large family meets all others first.
PIVOTS = 100

#: Names are marked in so many bits, which take 8 MB.
MARKS = 1 << 26

#: Links that one task joins up by itself.
LINKS_PER_TASK = 1 << 20

#: From an array of texts: the number of the text and the element, for each element of each text, in text order.
Elements = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def text_name() -> Column:
    """A 64-bit name of the column `text`, NULL being empty. Among a billion texts two share one with a chance of 3%."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def thinned(keys: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and texts that connect what the given ones connect, where each given key comes once.

    Texts that share a key here share a key of their own with the first of them, so that a key held by many texts does not
    reach Spark's shuffle once for each.
    """
    order = np.lexsort((names, keys))
    keys, names = keys[order], names[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    hubs = names[new][np.cumsum(new) - 1]
    pairs = np.unique(np.column_stack((hubs, names))[hubs != names], axis=0)
    hubs = np.unique(pairs[:, 0])
    own = [mix(x.view(np.uint64) ^ np.uint64(0x632BE59BD9B4E019)).view(np.int64) for x in (pairs[:, 0].copy(), hubs)]
    return np.concatenate((keys[new], *own)), np.concatenate((names[new], pairs[:, 1], hubs))


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect what the given ones connect, each node once, with the smallest node it is connected to."""
    ends = [np.column_stack([c.to_numpy() for c in batch.columns]) for batch in batches]
    if ends:
        nodes, at = np.unique(np.concatenate(ends), return_inverse=True)
        at, least = at.reshape(-1, 2), np.arange(len(nodes))
        while (least[at[:, 0]] != least[at[:, 1]]).any():
            both = least[at]
            for side in (0, 1):
                np.minimum.at(least, both[:, side], both.min(1))
            while (least[least] != least).any():
                least = least[least]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[least])], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) for all ends of the links (a, b). Most links are joined up within tasks before Spark connects those."""
    links = checkpointed(links)
    tasks = 1 + links.count() // LINKS_PER_TASK
    return connected_components(links.coalesce(tasks).mapInArrow(_stars, "a long, b long"))


def connecting_links(own: list[np.ndarray], asks: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links between sets of which one asks, as many as it takes to connect each class.

    Two sets are linked if the elements they share are `least` of all they have. Each step takes a set that asks and
    compares it with all others at once; sets in the largest class wait until only they are left to find a link.
    """
    sizes = np.array([len(x) for x in own])
    holder, element = np.repeat(np.arange(len(own)), sizes), np.unique(np.concatenate(own), return_inverse=True)[1]
    holders, starts = holder[np.argsort(element, kind="stable")], np.concatenate(([0], np.cumsum(np.bincount(element))))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    group, members, waits, links = np.arange(len(own)), np.ones(len(own), np.int64), asks & (sizes > 0), []
    while (outside := group != members.argmax()).any():
        chosen = waits if (outside & ~asks).any() and not (waits & outside).any() else waits & outside
        if not chosen.any():
            break
        x = int(chosen.argmax())
        waits[x] = False
        elements = element[bounds[x] : bounds[x + 1]]
        lengths = starts[elements + 1] - starts[elements]
        at = np.repeat(starts[elements] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[at], minlength=len(own))
        near = np.flatnonzero((shared > 0) & (shared >= least * (sizes[x] + sizes - shared) - 1e-9) & (group != group[x]))
        for other, first in zip(*np.unique(group[near], return_index=True), strict=True):
            links.append((x, int(near[first])))
            members[group[x]] += members[other]
            members[other] = 0
            group[group == other] = group[x]
    return links


def probably_named(texts: DataFrame, names: DataFrame) -> DataFrame:
    """The texts whose `name` is among `names`, and a few others, without a shuffle of texts."""
    place = F.pmod("name", F.lit(MARKS)) + 1
    bits = names.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for row in bits.collect():
        marks[row.row - 1] = np.frombuffer(row.bits, np.uint8)
    marks = marks.reshape(-1)

    @F.pandas_udf("boolean")
    def marked(name: pd.Series) -> pd.Series:
        at = name.to_numpy() % MARKS
        return pd.Series((marks[at >> 3] >> (at & 7) & 1).astype(bool))

    return texts.where(marked("name"))


def _links(texts: DataFrame, places: DataFrame, elements: Elements, least: float) -> DataFrame:
    """Links (a, b) found in the blocks named by `places`: name, first, family, asks and the block x, y, z."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by([("family", "ascending"), ("name", "ascending"), ("asks", "descending")])
        names, families = block.column("name").to_numpy(), block.column("family").to_numpy()
        text, element = elements(block.column("text").combine_chunks())
        bounds = np.searchsorted(text, np.arange(len(names) + 1))
        own = [element[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        asks = block.column("asks").to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(families)) + 1).tolist(), len(names)]
        found = [(a + x, a + y) for a, b in zip(edges[:-1], edges[1:], strict=True) for x, y in connecting_links(own[a:b], asks[a:b], least)]
        return pa.table({k: pa.array(names[[pair[n] for pair in found]] if found else [], pa.int64()) for n, k in enumerate("ab")})

    places = checkpointed(places)
    # Only texts that have a place are worth a shuffle.
    placed = texts.join(F.broadcast(places), "name") if is_small(places) else probably_named(texts, places).join(places, "name")
    placed = placed.where("doc_id = first")
    return placed.select("name", "text", "family", "asks", "x", "y", "z").groupBy("x", "y", "z").applyInArrow(compare, "a long, b long")


def _part(count: Column) -> Column:
    return F.pmod(F.xxhash64("name", F.lit(1)), count).cast("int")


def _numbers(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count.cast("int") - 1))


def linked_classes(docs: DataFrame, sized: DataFrame, keys: DataFrame, elements: Elements, least: float) -> DataFrame:
    """(name, class) for every text that is linked to another; class is the smallest doc_id among all that are linked.

    `docs` has doc_id and text, `sized` (doc_id, name, n_bytes) with names from `text_name`, and `keys` (key, name)
    such that two texts to be linked share a key.
    """
    hub = F.min("name").over(Window.partitionBy("key"))
    candidates = keys.withColumn("hub", hub).where("hub < name").select(F.col("name").alias("a"), F.col("hub").alias("b")).distinct()
    families = components(candidates).toDF("name", "family")
    firsts = sized.groupBy("name").agg(F.min("doc_id").alias("first"), F.max("n_bytes").alias("n_bytes"))
    members = checkpointed(families.join(firsts, "name"))
    total = members.groupBy("family").agg((1 + F.floor(F.sum("n_bytes") / BLOCK_BYTES)).alias("parts"))
    members = checkpointed(members.join(total, "family"))
    texts = docs.select("doc_id", text_name().alias("name"), "text")

    together = 1 + (members.where("parts = 1").agg(F.sum("n_bytes")).first()[0] or 0) // BLOCK_BYTES
    bucket, none = F.pmod(F.xxhash64("family"), F.lit(together)), F.lit(-1)
    small = members.where("parts = 1").select("name", "first", "family", F.lit(True).alias("asks"), bucket.alias("x"), none.alias("y"), none.alias("z"))
    large = members.where("parts > 1").withColumn("pivot", (F.col("name") == F.col("family")) | (F.pmod(F.xxhash64("name", F.lit(2)), F.col("parts") * PIVOTS) == 0))
    shares = large.where("not pivot").select("name", "first", "family", F.lit(False), "family", F.lit(0), _part(F.col("parts")))
    pivots = large.where("pivot").select("name", "first", "family", F.lit(True), "family", F.lit(0), _numbers(F.col("parts")))
    links = checkpointed(_links(texts, small.union(shares).union(pivots), elements, least))

    if not large.isEmpty():
        classes = large.join(components(links).toDF("name", "class"), "name", "left").withColumn("class", F.coalesce("class", "name"))
        classes = checkpointed(classes)
        counts = classes.groupBy("family", "class").count()
        largest = counts.groupBy("family").agg(F.max(F.struct("count", "class"))["class"].alias("largest"))
        outside = checkpointed(classes.join(largest, "family").where("class != largest and not pivot"))
        rows = outside.groupBy("family").agg((1 + F.floor(F.sum("n_bytes") / BLOCK_BYTES)).alias("rows"))
        asking = outside.withColumn("y", _part(F.lit(1 << 30))).join(rows, "family").withColumn("y", (F.col("y") % F.col("rows")).cast("int"))
        asking = asking.select("name", "first", "family", F.lit(True).alias("asks"), F.col("family").alias("x"), "y", _numbers(F.col("parts")).alias("z"))
        others = classes.join(rows, "family").withColumn("z", _part(F.col("parts")))
        others = others.select("name", "first", "family", F.lit(False), "family", _numbers(F.col("rows")).alias("y"), "z")
        links = links.union(_links(texts, asking.union(others), elements, least))

    found = checkpointed(components(links).toDF("name", "component"))
    named = found.join(firsts, "name").groupBy("component").agg(F.min("first").alias("class"))
    return found.join(named, "component").select("name", "class")
