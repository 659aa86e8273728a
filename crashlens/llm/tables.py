"""Reading tables and the few Spark steps that several corpus operators share."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _shared_root(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, else the session's checkpoint folder, else one in the warehouse."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return named or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints"


def shared_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder that all executors see."""
    return f"{_shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, computed now and kept in the shared folder."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(_shared_root(rows.sparkSession))
    return rows.checkpoint()


def number_within(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add `name`: numbers from 0 without gaps within each value of `keys`.

    Rows of a key are dealt by a hash of `order` over as many parts as the session shuffles to, and each part is
    numbered from the sum of the parts before it, so a key that holds most rows is no single task. `order` should
    tell rows apart; equal rows are numbered in any order. `rows` is computed twice and must not change between.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    counts = dealt.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)) - 1
    return dealt.withColumn("_at", within).join(starts, [*keys, "_part"]).withColumn(name, F.col("_start") + F.col("_at")).drop("_part", "_at", "_start")


#: Rows and bytes of a table that is sent to every task. A table with more of either is joined by a shuffle.
MOST_BROADCAST, MOST_BYTES = 200_000, 32 << 20


def _stored_bytes(name: str, kind: T.DataType) -> Column:
    """About how much a value takes: 8 bytes for a number, 8 for each entry of an array, and the length of a text."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(name), F.lit(0)) + 8
    if isinstance(kind, T.ArrayType):
        return 8 * F.coalesce(F.size(name), F.lit(0)) + 8
    return F.lit(8)


def is_small(rows: DataFrame) -> bool:
    """Whether the rows are within `MOST_BROADCAST` and `MOST_BYTES`."""
    width = reduce(add, (_stored_bytes(field.name, field.dataType) for field in rows.schema))
    count, size = rows.agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return count <= MOST_BROADCAST and size <= MOST_BYTES


def small_if_counted(rows: DataFrame) -> DataFrame:
    """The rows, computed and measured; marked for broadcast if they are small."""
    rows = checkpointed(rows)
    return F.broadcast(rows) if is_small(rows) else rows


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add `_row`, a hash of doc_id and text. Rows that are equal in both share it, whatever ids repeat or lack; among a billion others two do with a chance of 3%."""
    return docs.withColumn("_row", F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), F.coalesce("text", F.lit(""))))


def without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose `key` is not among `ids`. Rows without a key stay."""
    return docs.join(small_if_counted(ids.select(key).distinct()), key, "left_anti").select(docs.columns)
