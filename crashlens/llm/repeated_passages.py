"""Removes passages of 50 bytes or more that an earlier document has too, by distributed prefix doubling.

A suffix array ranks every position of a corpus by what follows it; doubling builds the ranks of strings of 2, 4, 8...
bytes from pairs of ranks half as long. Here a rank is a 64-bit name made from such a pair, equal for equal strings, so
each document makes its own, and Spark only has to sort (name, document) pairs to tell which strings are in several.
What is in one document alone drops out after each round:

1. Strings of 32 bytes. Every string of 50 bytes holds one that is the least of the 19 in it, and equal strings agree
   on which one, so only those least ones are sorted: one position in ten.
2. For those in several documents, all of the text in which they are the least. If an earlier document has it too,
   every string of 50 bytes in it is repeated. If no document has another text there, nothing is left to compare.
3. Elsewhere, which is at the ends of passages, each string of 50 bytes for itself.

Exact copies of a text are set apart first: nothing is left of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.chunks import slices, text_bytes
from crashlens.llm.shingles import mix
from crashlens.llm.tables import checkpointed, read_table, with_row_key, without

LENGTH = 50
SLICE_BYTES = 3 << 20
#: Bytes of text for each bucket, which one task reads whole.
BUCKET_BYTES = 128 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
CLAIMS = "part int, names binary, docs binary, contexts binary, known boolean"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
ANSWERS = "bucket int, names binary, docs binary, later binary"


class Blocks:
    """The strings of 50 bytes of some texts, in blocks that share the same least string of 32 bytes."""

    def __init__(self, texts: pa.Array, docs: np.ndarray) -> None:
        self.data, self.offsets = text_bytes(texts)
        rank, width = self.data.astype(np.uint64) + np.uint64(1), 1
        while width < 32:
            rank, width = mix(rank[:-width] * FACTOR + rank[width:]) if len(rank) > width else rank[:0], 2 * width
        n = max(0, len(self.data) - LENGTH + 1)
        self.names = mix(rank[:n] * FACTOR + rank[LENGTH - 32 :][:n]) if n else rank[:0]
        # The least of neighbouring ranks and where it is, in one number.
        bits = np.uint64(max(1, len(self.data)).bit_length())
        least, reach = (rank >> bits << bits) | np.arange(len(rank), dtype=np.uint64), 1
        while reach < 19:
            step = min(reach, 19 - reach)
            least, reach = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0], reach + step
        sizes = np.diff(self.offsets)
        text = np.repeat(np.arange(len(sizes)), sizes)[:n]
        self.starts = np.flatnonzero(np.arange(n) + LENGTH <= self.offsets[1:][text])
        at = (least[self.starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        new = np.flatnonzero(np.diff(at, prepend=-1))
        self.first, self.last = self.starts[new], self.starts[np.append(new[1:], len(at)) - 1] if len(new) else self.starts[:0]
        self.anchors = rank[at[new]]
        self.docs = docs[text[self.first]]
        self.window_docs = docs[text]
        self.contexts = mix(mix(self.names[self.first] * FACTOR + self.names[self.last]) + (self.last - self.first).astype(np.uint64))

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """Where the strings of 50 bytes of the chosen blocks start."""
        sizes = self.last[chosen] - self.first[chosen] + 1
        return np.repeat(self.first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Known:
    """Pairs of name and document, for looking up many at once."""

    def __init__(self, names: np.ndarray, docs: np.ndarray) -> None:
        self.keys = np.sort(self._key(names, docs))
        self.marks = np.zeros(1 << 22, bool)
        self.marks[self.keys & np.uint64((1 << 22) - 1)] = True

    @staticmethod
    def _key(names: np.ndarray, docs: np.ndarray) -> np.ndarray:
        return mix(names + docs.astype(np.uint64) * FACTOR)

    def has(self, names: np.ndarray, docs: np.ndarray) -> np.ndarray:
        keys = self._key(names, docs)
        found = self.marks[keys & np.uint64((1 << 22) - 1)]
        maybe = np.flatnonzero(found)
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        found[maybe] = self.keys[at] == keys[maybe]
        return found


def _packed(key: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Columns cut by a key from 0 to parts - 1, as bytes."""
    order = np.argsort(key, kind="stable")
    edges = np.searchsorted(key[order], np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(edges)):
        rows = order[edges[part] : edges[part + 1]]
        yield int(part), [c[rows].tobytes() for c in columns]


def short(names: np.ndarray) -> np.ndarray:
    """Half of each name. Enough to tell most strings apart within a part, where the next round compares whole names."""
    return (names >> np.uint64(32)).astype(np.uint32)


def folded(doc: np.ndarray | Column) -> np.ndarray | Column:
    """A number that spreads ids in even steps over buckets, the same in numpy and in Spark."""
    if isinstance(doc, np.ndarray):
        return doc ^ (doc >> 7) ^ (doc >> 16) ^ (doc >> 29)
    return doc.bitwiseXOR(F.shiftright(doc, 7)).bitwiseXOR(F.shiftright(doc, 16)).bitwiseXOR(F.shiftright(doc, 29))


def _claims(names: np.ndarray, docs: np.ndarray, parts: int, contexts: np.ndarray | None = None, known: bool = False, halved: bool = False) -> pa.Table:
    contexts = np.empty((len(names), 0)) if contexts is None else contexts
    rows = [(part, *data, known) for part, data in _packed((names % np.uint64(parts)).astype(np.int64), parts, short(names) if halved else names, docs, contexts)]
    kinds = [("part", pa.int32()), ("names", pa.binary()), ("docs", pa.binary()), ("contexts", pa.binary()), ("known", pa.bool_())]
    return pa.table(list(zip(*rows, strict=True)) or [[]] * 5, schema=pa.schema(kinds))


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _answer(claims: DataFrame, parts: int, keep: str) -> DataFrame:
    """Sort the claims and tell each document, by bucket, which of its names are in an earlier document.

    `keep`: "shared" names (halved ones) that several documents have, "later" ones that an earlier document has, or "contexts": those
    that an earlier document has around the same name, and others if there are several around it.
    """

    def sort(table: pa.Table) -> pa.Table:
        known, new = table.filter(table.column("known")), table.filter(pc.invert(table.column("known")))
        names = _joined(new, "names", np.uint32 if keep == "shared" else np.uint64).astype(np.uint64)
        docs = _joined(new, "docs", np.int64)
        contexts = _joined(new, "contexts", np.uint64) if keep == "contexts" else names
        order = np.lexsort((docs, contexts, names))
        names, docs, contexts = names[order], docs[order], contexts[order]
        starts = np.flatnonzero(np.concatenate(([True], (names[1:] != names[:-1]) | (contexts[1:] != contexts[:-1])))[: len(names)])
        sizes = np.diff(np.append(starts, len(names)))
        least, most = np.repeat(docs[starts], sizes), np.repeat(docs[np.cumsum(sizes) - 1], sizes)
        later = docs > least
        around = names[starts]  # one for each context
        several = np.zeros(len(starts), bool)
        several[1:] = around[1:] == around[:-1]
        several[:-1] |= several[1:]
        kept = {"shared": least < most, "later": later, "contexts": later | np.repeat(several, sizes)}[keep]
        names = contexts
        names, docs, later = names[kept], docs[kept], later[kept]
        names, docs = np.append(names, _joined(known, "names", np.uint64)), np.append(docs, _joined(known, "docs", np.int64))
        later = np.append(later, np.ones(len(names) - len(later), bool))
        rows = [(bucket, *data) for bucket, data in _packed(folded(docs) % parts, parts, names, docs, later)]
        return pa.table(list(zip(*rows, strict=True)) or [[]] * 4, schema=pa.schema([("bucket", pa.int32()), ("names", pa.binary()), ("docs", pa.binary()), ("later", pa.binary())]))

    return claims.groupBy("part").applyInArrow(sort, ANSWERS)


def _with_texts(texts: DataFrame, answers: DataFrame, use: Callable[[Blocks, Known, Known, pa.RecordBatch], pa.Table], schema: str) -> DataFrame:
    """`use` on the texts of each bucket, with the names answered for it: those that came earlier, and the others.

    Texts without an answer share nothing. They come last, and their strings aren't named.
    """

    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        names, docs, later = _joined(found, "names", np.uint64), _joined(found, "docs", np.int64), _joined(found, "later", bool)
        earlier, others = Known(names[later], docs[later]), Known(names[~later], docs[~later])
        sharing, nothing = pc.is_in(rows.column("doc_id"), pa.array(np.unique(docs))), Blocks(pa.array([], pa.string()), np.empty(0, np.int64))
        done = [
            use(Blocks(part.column("text"), part.column("doc_id").to_numpy()), earlier, others, part)
            for batch in rows.filter(sharing).combine_chunks().to_batches()
            for part in slices(batch, "text", SLICE_BYTES)
        ]
        return pa.concat_tables([*done, use(nothing, earlier, others, rows.filter(pc.invert(sharing)))])

    return texts.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(run, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, spans (array of start and end of what is removed) and kept (bytes).

    A byte goes if a string of 50 bytes over it also starts in a document with a smaller doc_id, as the texts came in.
    `doc_id` is an integer that no two rows share; rows without one are left out, and of rows that do share one each is
    compared with other documents alone. NULL is an empty text. Other columns are ignored, and no rows give no rows.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = with_row_key(docs)
    digests = checkpointed(docs.select("doc_id", "_row", F.md5(F.col("text").cast("binary")).alias("digest"), F.octet_length("text").alias("n")).where(F.col("n") >= LENGTH))
    buckets = (digests.agg(F.sum("n")).first()[0] or 0) // BUCKET_BYTES
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), buckets)
    firsts = checkpointed(digests.groupBy("digest").agg(F.min("doc_id").alias("first")))
    copies = checkpointed(digests.join(firsts, "digest").where("doc_id > first").select("doc_id", "_row", "n"))
    texts = without(docs, copies, "_row").withColumn("bucket", F.pmod(folded(F.col("doc_id")), F.lit(parts)).cast("int"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE_BYTES)):
            blocks = Blocks(batch.column("text"), batch.column("doc_id").to_numpy())
            yield from _claims(blocks.anchors, blocks.docs, parts, halved=True).to_batches()

    def contexts(blocks: Blocks, earlier: Known, others: Known, _: pa.RecordBatch | pa.Table) -> pa.Table:
        halves = short(blocks.anchors).astype(np.uint64)
        shared = earlier.has(halves, blocks.docs) | others.has(halves, blocks.docs)
        return _claims(blocks.anchors[shared], blocks.docs[shared], parts, blocks.contexts[shared])

    def windows(blocks: Blocks, earlier: Known, others: Known, _: pa.RecordBatch | pa.Table) -> pa.Table:
        whole = earlier.has(blocks.contexts, blocks.docs)
        single = blocks.windows(np.flatnonzero(others.has(blocks.contexts, blocks.docs) & ~whole))
        return pa.concat_tables([_claims(blocks.contexts[whole], blocks.docs[whole], parts, known=True), _claims(blocks.names[single], blocks.window_docs[single], parts)])

    def cut(blocks: Blocks, earlier: Known, others: Known, rows: pa.RecordBatch | pa.Table) -> pa.Table:
        starts = np.zeros(len(blocks.data) + 1, np.int64)
        whole = blocks.windows(np.flatnonzero(earlier.has(blocks.contexts, blocks.docs)))
        starts[whole] = 1
        starts[blocks.starts[earlier.has(blocks.names[blocks.starts], blocks.window_docs[blocks.starts])]] = 1
        covered = np.cumsum(starts)
        covered[LENGTH:] -= covered[:-LENGTH].copy()
        gone = covered > 0
        found = []
        if not len(blocks.data):
            texts = pc.cast(rows.column("text"), pa.binary())
            none = pa.array([[]] * len(rows), SPANS)
            return pa.table([rows.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()), none, texts], ["doc_id", "n_bytes", "spans", "kept"])
        for doc, a, b in zip(rows.column("doc_id").to_pylist(), blocks.offsets[:-1], blocks.offsets[1:], strict=True):
            edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist()
            found.append({"doc_id": doc, "n_bytes": b - a, "spans": [{"start": x, "end": y} for x, y in edges], "kept": blocks.data[a:b][~gone[a:b]].tobytes()})
        return pa.Table.from_pylist(found, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", SPANS), ("kept", pa.binary())]))

    pairs = texts.select("doc_id", "text").mapInArrow(anchors, CLAIMS)
    pairs = _with_texts(texts, _answer(pairs, parts, "shared"), contexts, CLAIMS)
    pairs = _with_texts(texts, _answer(pairs, parts, "contexts"), windows, CLAIMS)
    left = _with_texts(texts, _answer(pairs, parts, "later"), cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    span = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n").cast("long").alias("end")))
    return left.union(copies.select("doc_id", F.col("n").cast("long"), span, F.lit(b"")))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages that earlier documents have are taken out."""
    done = remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
