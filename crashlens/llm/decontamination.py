"""Finds benchmark passages in documents by a prefix-filtered join.

An item is looked for in windows of ten words. A document can hold a window only if it holds the window's rarest word,
so only that word is joined: with rare words there is little to check. Each match says where the window would have to
start, which must lie within the document, and the words there are then compared with the whole window.

Everything here is built-in Spark functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table, small_if_counted

#: Every ASCII character but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case. NULL has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Distinct windows of items: window (its words, parted by blanks), n (how many) and the ids of the items with it."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    cut = words.select("item_id", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("w", i, length), " "))).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item_id").alias("items")).withColumn("n", F.size(F.split("window", " ")))


def contaminated_words(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside any occurrence of an item's window) and items.

    A window is `length` consecutive words of an item; an item with fewer, but not none, is one window. `items` are
    the sorted ids, as text, of those with a window in the document. NULL texts have no words and NULL ids are a value.
    Repeated rows give a row each, other columns are ignored, and empty tables give no rows or no hits.
    """
    windows = item_windows(items, length)
    places = windows.select("window", "n", "items", F.posexplode(F.split("window", " ")).alias("at", "word"))
    vocabulary = small_if_counted(places.select("word").distinct())
    words = docs.select("doc_id", words_of(docs["text"]).alias("w"))
    counts = words.select(F.explode("w").alias("word")).join(vocabulary, "word", "left_semi").groupBy("word").count()
    rarest = F.min_by(F.struct("word", "at", "n", "items"), F.struct(F.coalesce("count", F.lit(0)), "word", "at")).alias("rarest")
    prefixes = small_if_counted(places.join(counts, "word", "left").groupBy("window").agg(rarest).select("window", "rarest.*"))
    positions = words.select("doc_id", F.size("w").alias("n_words"), F.posexplode("w").alias("pos", "word"))
    start = F.col("pos") - F.col("at")
    possible = positions.join(prefixes, "word").filter((start >= 0) & (start + F.col("n") <= F.col("n_words")))
    possible = possible.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct(start.alias("start"), "n", "window", "items")).alias("possible"))

    both = words.join(possible, words["doc_id"].eqNullSafe(possible["_id"]), "left")
    found = F.filter(F.coalesce("possible", F.array().cast(possible.schema["possible"].dataType)), lambda x: F.array_join(F.slice("w", x["start"] + 1, x["n"]), " ") == x["window"])
    found = both.select("doc_id", F.size("w").alias("n_words"), F.array_sort(found).alias("found"))
    after = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    hit = F.aggregate(
        "found",
        after,
        lambda a, x: F.struct(
            F.greatest(a["end"], x["start"] + x["n"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), x["start"] + x["n"] - F.greatest(a["end"], x["start"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("found.items"))).alias("items"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents give away benchmark items, and how much of them."""
    hits = contaminated_words(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
