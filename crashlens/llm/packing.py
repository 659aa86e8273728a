"""Packs tokenised documents into training sequences of a fixed length with little padding.

Three steps: tokenise every document once and keep only the length and checksum of its pieces; plan which
lengths share a sequence from their histogram (`pack_plan`); number the pieces of each length and look their
places up in the plan. The driver sees no more than a count for each length and the plan made from it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.chunks import distinct_chunks, slices, text_bytes
from crashlens.llm.pack_plan import plan_packing
from crashlens.llm.tables import checkpointed, number_within, read_table
from crashlens.llm.vocabulary import END_OF_TEXT, RANKS_FILE, encoding

#: Chunks whose ids a worker remembers, and the longest of them; beyond that it starts afresh, with equal results.
MOST_CHUNKS, LONGEST_CHUNK = 200_000, 64


@lru_cache(maxsize=1)
def _ids_of_chunk(ranks_file: str) -> Callable[[str], bytes]:
    """The ids of a chunk as unsigned 32-bit numbers. An end-of-text mark in a text is its own token."""
    vocabulary, known = encoding(ranks_file), {}

    def ids(chunk: str) -> bytes:
        if (found := known.get(chunk)) is None:
            if len(known) > MOST_CHUNKS:
                known.clear()
            plain = END_OF_TEXT not in chunk
            found = vocabulary.encode_ordinary(chunk) if plain else vocabulary.encode(chunk, allowed_special="all")
            found = array("I", found).tobytes()
            if len(chunk) <= LONGEST_CHUNK:
                known[chunk] = found
        return found

    return ids


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Blanks right before a visible ASCII character or an accented Latin letter. A byte-level vocabulary splits
    there before it looks for pieces, whatever stands around."""
    marks, after = np.zeros(len(data), bool), data[1:]
    marks[:-1] = (data[:-1] == 0x20) & ((after > 0x20) & (after < 0x7F) | (after == 0xC3))
    return marks


def token_ids(texts: pa.Array, ranks_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in one array, and the n + 1 offsets that part them."""
    chunks, codes, cuts = distinct_chunks(*text_bytes(texts), _word_starts)
    own = list(map(_ids_of_chunk(ranks_file), chunks.to_pylist()))
    sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
    pool = np.frombuffer(b"".join(own), np.uint32)
    starts = np.cumsum(sizes) - sizes
    ends = np.concatenate(([0], np.cumsum(sizes[codes])))
    at = np.repeat(starts[codes] - ends[:-1], sizes[codes]) + np.arange(ends[-1])
    return pool[at], ends[cuts]


def tokenised_pieces(docs: DataFrame, capacity: int = 2048, ranks_file: str | None = None, end_id: int = 0) -> DataFrame:
    """Documents as pieces of at most `capacity` tokens: doc_id, piece, start, length, ids, in document order.

    A document is its token ids and `end_id`. Only longer ones are cut, so that all pieces but the first are full.
    `ids` are little-endian unsigned 32-bit numbers. A NULL or empty text is a piece with `end_id` alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids, cuts = token_ids(batch.column("text"), file)
            rows = []
            for row, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                first = (len(own) - 1) % capacity + 1
                edges = [0, *range(first, len(own) + 1, capacity)]
                rows += [(row, n, x, y - x, own[x:y].tobytes()) for n, (x, y) in enumerate(zip(edges, edges[1:], strict=False))]
            row, piece, start, length, data = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(data, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    rows = docs.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return rows.mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` of 1 to `capacity`, using few sequences.

    Places in a sequence follow each other without gaps. `doc_id` and `piece` tell pieces apart; repeated ones get
    places of their own. The pieces are kept in the shared checkpoint folder, so leave out columns that are not
    needed. No pieces give no rows.
    """
    pieces = checkpointed(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row for each length
    plan = plan_packing(histogram, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        most = plan[:, 1].max() + 1
        at = np.searchsorted(plan[:, 0] * most + plan[:, 1], length * most + np.minimum(number, most - 1), side="right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 3] + number - plan[at, 1], "offset": plan[at, 4]})

    numbered = number_within(pieces, ["length"], ["doc_id", "piece"], "_number")
    return numbered.withColumn("_place", place("length", "_number")).select(*pieces.columns, "_place.*")


def packed_sequences(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The sequences themselves: `sequence_id` and the `ids` of its pieces in place order, for writing out.

    `placed` comes from `pack`, `pieces` from `tokenised_pieces`. A sequence is at most the capacity long, so a
    group stays small.
    """
    both = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return both.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(docs: DataFrame, capacity: int = 2048, ranks_file: str | None = None) -> DataFrame:
    """A place in a training sequence for every piece of every document: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. The checksum lets a later step that tokenises again prove that it has the same ids."""
    pieces = tokenised_pieces(docs, capacity, ranks_file)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens from all documents."""
    return pack_documents(read_table(spark, folder, "documents"))
