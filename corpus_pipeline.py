"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, folder), where `docs` is what the stage before it kept and `folder` holds the other
tables, and returns a DataFrame. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import contaminated_words
from crashlens.llm.near_duplicates import near_duplicate_classes
from crashlens.llm.packing import pack_documents
from crashlens.llm.quality_rules import good_texts
from crashlens.llm.secret_scan import mask_secrets
from crashlens.llm.tables import checkpointed, read_table, shared_folder, small_if_counted, with_row_key, without
from crashlens.runtime import remove_own_path


def with_length(docs: DataFrame) -> DataFrame:
    """The documents with n_chars as their texts have it now."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines in their texts."""
    return with_length(good_texts(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id. Rows without one come last."""
    keyed = with_row_key(docs)
    classes = checkpointed(near_duplicate_classes(keyed.select(F.col("_row").alias("doc_id"), "text")).toDF("_row", "class"))
    copied = classes.groupBy("class").count().where("count > 1").select("class")
    members = checkpointed(classes.join(copied, "class").groupBy("_row", "class").agg(F.count("*").alias("n")))
    ids = keyed.select("_row", "doc_id").join(small_if_counted(members), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row", "n"))
    firsts = checkpointed(ids.groupBy("class").agg(first.alias("first")).select("first._row", "first.n"))
    repeated = firsts.where("n > 1")
    others = members.join(firsts.where("n = 1"), "_row", "left_anti")
    once = keyed.join(small_if_counted(repeated.select("_row")), "_row", "left_semi").dropDuplicates(["_row"])
    return without(keyed, others, "_row").unionByName(once).select(docs.columns)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    keyed = with_row_key(docs)
    hits = contaminated_words(keyed.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark")).where("n_hit > 0")
    return without(keyed, hits.withColumnRenamed("doc_id", "_row"), "_row").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    return with_length(docs.withColumn("text", mask_secrets(docs["text"])))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", one_of_each),
    ("decontamination", unseen_by_benchmarks),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `documents`. What a stage kept is written to the shared folder, and removed again once the
    next one has been written."""
    docs, before = read_table(spark, folder, "documents"), None
    for name, stage in STAGES[:-1]:
        path = shared_folder(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_own_path(spark, before)
        before = path
    return STAGES[-1][1](spark, docs, folder)
