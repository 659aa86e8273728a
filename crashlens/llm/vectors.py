"""Embedding vectors as exact integers, packed for passes over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def usual_length(rows: DataFrame, column: str) -> int:
    """The commonest number of entries in an array column, 0 without any."""
    sizes = rows.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("length")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def integer_vectors(rows: DataFrame, id_column: str, column: str, length: int, scale: int, most: int) -> DataFrame:
    """The id and `x`, floor(scale * entry) of every entry as packed 64-bit integers.

    Rows whose vector is NULL, has another length, holds a NULL or non-finite entry, or gives an integer beyond
    `most` either way are left out. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), length), False)
            ids, vectors = batch.column(0).filter(fits), vectors.filter(fits)
            entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
            with np.errstate(over="ignore", invalid="ignore"):
                scaled = np.floor(entries * scale)
                good = (np.abs(scaled) <= most).all(1)
            data = np.ascontiguousarray(scaled[good].astype(np.int64))
            offsets = np.arange(len(data) + 1, dtype=np.int32) * (8 * length)
            packed = pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([ids.filter(pa.array(good)), packed], ["id", "x"])

    chosen = rows.select(F.col(id_column).alias("id"), F.col(column).cast("array<double>").alias("v"))
    return chosen.mapInArrow(run, T.StructType([chosen.schema["id"], T.StructField("x", T.BinaryType())]))


def matrix(packed: pa.Array, length: int) -> np.ndarray:
    """Packed vectors as the rows of one integer matrix."""
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int32)[packed.offset : packed.offset + len(packed) + 1]
    return np.frombuffer(data, np.int64, (offsets[-1] - offsets[0]) // 8, offsets[0]).reshape(-1, length) if len(packed) else np.empty((0, length), np.int64)


def in_few_tasks(rows: DataFrame, count: int, length: int) -> DataFrame:
    """`count` packed vectors in tasks of 16 MB, for tables that are gone over many times."""
    return rows.coalesce(1 + count * length // (2 << 20))


def summed(rows: DataFrame, length: int, shape: tuple[int, ...], each: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of `each(vectors)`, an array of fixed shape, over all packed vectors of the table.

    Every task adds up its own vectors, and Spark adds up the tasks entry by entry, so the caller gets one array
    whatever the number of rows. `kind` is "long" or "double".
    """
    adders = 1 + int(np.prod(shape)) // 100_000
    number = np.int64 if kind == "long" else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, number)
        for batch in batches:
            total += each(matrix(batch.column(0), length))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.reshape(-1)[at])], ["at", "value"])

    found = rows.select("x").mapInArrow(run, f"at long, value {kind}").repartition(adders, "at")
    found = found.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape, number)
    total.reshape(-1)[found.column("at").to_numpy()] = found.column("value").to_numpy()
    return total
