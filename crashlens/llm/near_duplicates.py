"""Groups documents that are nearly the same, by weighted MinHash over five-word shingles.

A text is a bag of shingles with their counts, and two texts are as alike as the counts they share are to the counts
they have together (weighted Jaccard). Signatures come from BagMinHash: every shingle owns a Poisson process over
time and weight, the same one in every document, and a document sees the points below its count. Each point falls
into one of the signature's slots, and the earliest point takes the slot. Weight is cut into the levels 0-1, 1-2,
2-4, 4-8..., so a shingle costs one process for each doubling of its count. Two signatures agree in a slot with
just the probability that the texts are alike.

Texts that agree in a band of slots are candidates, which are then compared exactly. Exact copies are one text throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.chunks import slices
from crashlens.llm.linking import linked_classes, text_name, thinned
from crashlens.llm.shingles import mix, shingle_counts
from crashlens.llm.tables import checkpointed, read_table

#: 32 bands of 8 slots miss one pair in 350 at a similarity of 0.8 and one in 20,000 at 0.85.
BANDS, WIDTH = 32, 8
#: Bytes of text that get signatures at a time, and shingles whose points are drawn at a time.
SLICE_BYTES, AT_ONCE = 2 << 20, 1 << 15


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """The earliest time in each slot for each text, infinite for texts without shingles."""
    found, weight = np.full((texts, slots), np.inf), np.bincount(text, count, texts)
    # Enough points to fill all slots, but for one text in 150; those see more of the same processes.
    horizon = slots * (np.log(slots) + 5) / np.maximum(weight, 1)
    while len(text):
        for start in range(0, len(text), AT_ONCE):
            part = slice(start, start + AT_ONCE)
            _draw(found, text[part], shingle[part], count[part], horizon)
        open_slots = np.isinf(found).any(1)[text]
        text, shingle, count, horizon = text[open_slots], shingle[open_slots], count[open_slots], 2 * horizon
    return found


def _draw(found: np.ndarray, text: np.ndarray, shingle: np.ndarray, count: np.ndarray, horizon: np.ndarray) -> None:
    """Enter the points of some shingles up to the horizon of each text."""
    slots = found.shape[1]
    levels = np.where(count > 1, np.ceil(np.log2(np.maximum(count, 2))), 0).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    seed = mix(shingle[owner] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    flat, doc = found.reshape(-1), text[owner]
    first, draws, now = 0, 4, np.zeros(len(owner))
    alive = np.arange(len(owner))
    while len(alive):
        number = np.arange(first, first + draws, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(seed[alive][:, None] + number)
        gaps = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / width[alive][:, None]
        times = np.cumsum(np.column_stack((now[alive], gaps)), axis=1)[:, 1:]
        other = mix(random)
        height = low[alive][:, None] + width[alive][:, None] * ((other >> np.uint64(32)).astype(np.float64) / 2**32)
        slot = (other & np.uint64(0xFFFFFFFF)) % np.uint64(slots)
        seen = (times < horizon[doc[alive]][:, None]) & (height < count[owner[alive]][:, None])
        np.minimum.at(flat, (doc[alive][:, None] * slots + slot.astype(np.int64))[seen], times[seen])
        now[alive] = times[:, -1]
        first, draws = first + draws, min(2 * draws, 64)
        alive = alive[now[alive] < horizon[doc[alive]]]


def band_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of the text and the key, for every band of every signature. Texts without words have none."""
    times = signatures(*shingle_counts(texts), len(texts), BANDS * WIDTH)
    bits = times.view(np.uint64).reshape(len(texts), BANDS, WIDTH)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for k in range(WIDTH):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, k])
    filled = np.flatnonzero(np.isfinite(times[:, 0]))
    return np.repeat(filled, BANDS), keys[filled].reshape(-1).view(np.int64)


def counted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bag of each text as a set: the k-th occurrence of a shingle is an element of its own."""
    text, shingle, count = shingle_counts(texts)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(text, count), mix(np.repeat(shingle, count) + nth.astype(np.uint64))


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest doc_id among all it is linked to.

    Two texts are linked if the similarity of their five-word shingles is `least` or more; links of links count.
    `doc_id` is an integer; rows without one are left out, and texts that share one are texts of their own. Empty and NULL texts are copies of
    each other. Repeated rows give a row each, other columns are ignored, and no rows give no rows. Texts are read whole.
    """

    def make_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE_BYTES)):
            text, keys = band_keys(batch.column("text"))
            keys, names = thinned(keys, batch.column("name").to_numpy()[text])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(names)], ["key", "name"])

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sized = docs.select("doc_id", text_name().alias("name"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    sized = checkpointed(sized)
    keys = docs.select(text_name().alias("name"), "text").mapInArrow(make_keys, "key long, name long")
    classes = linked_classes(docs, sized, keys, counted_shingles, least)
    firsts = sized.groupBy("name").agg(F.min("doc_id").alias("first"))
    labelled = sized.select("doc_id", "name").join(firsts, "name").join(classes, "name", "left")
    return labelled.select("doc_id", F.coalesce("class", "first").alias("class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, of which one each is worth keeping."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
