"""Sorting, top-k, rank bands and most-frequent-per-group.

All rankings break ties explicitly: measure descending (NULL measures last), then label
ascending in code-point order with NULL labels last. Global top-k is planned by Spark as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those meet in one
task, so the final step is bounded by k times the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(measure: str, key: str | Sequence[str]) -> list[Column]:
    """Sort order of a ranking: measure descending with NULLs last, then key(s) ascending."""
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def sort_by_measure(df: DataFrame, measure: str, key: str | Sequence[str]) -> DataFrame:
    """Global descending sort by measure, ties by key; NULL measures last."""
    return df.orderBy(*ranking_order(measure, key))


def _with_rank(top: DataFrame, order: list[Column], name: str) -> DataFrame:
    # ``top`` holds at most k rows (it is the output of a limit), so this window over a
    # single partition is bounded by k.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_by_measure(df: DataFrame, measure: str, key: str, k: int, rank: str = "rank") -> DataFrame:
    """The k largest groups with their rank (1 is largest); columns rank, key, measure."""
    order = ranking_order(measure, key)
    top = df.orderBy(*order).limit(k)
    return _with_rank(top, order, rank).select(rank, key, measure)


def top_k_by_key(df: DataFrame, key: str, k: int, extra: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """The k groups whose labels sort highest (code-point order), with rank 1 for the greatest."""
    order = [F.col(key).desc_nulls_last()]
    top = df.orderBy(*order).limit(k)
    return _with_rank(top, order, rank).select(rank, key, *extra)


def top_one(df: DataFrame, measure: str, key: str) -> DataFrame:
    """The single largest group: one row of key and measure, or no row for empty input."""
    return df.orderBy(*ranking_order(measure, key)).limit(1).select(key, measure)


def rank_slice(df: DataFrame, measure: str, key: str, first: int, last: int, rank: str = "rank") -> DataFrame:
    """Ranks ``first`` to ``last`` (inclusive, 1-based) of a ranking, with their rank."""
    ranked = top_k_by_measure(df, measure, key, last, rank)
    return ranked.where(F.col(rank) >= first)


def number_within_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rn") -> DataFrame:
    """Number the rows of each group 1, 2, ... in the given order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def most_frequent_per_group(df: DataFrame, group: str, value: str, measure: str = "n") -> DataFrame:
    """The value with the largest measure in each group, ties to the smallest value.

    ``df`` is already aggregated to one row per (group, value). Exactly one row per group.
    Spark plans the ``rn = 1`` filter as a per-partition group limit before the window,
    so each group reaches the window already reduced.
    """
    order = [F.col(measure).desc_nulls_last(), F.col(value).asc_nulls_last()]
    return (
        number_within_group(df, [group], order, "_rn")
        .where(F.col("_rn") == 1)
        .select(group, value, measure)
    )


def top_k_per_group(df: DataFrame, group: str, value: str, k: int, measure: str = "n", rank: str = "rank") -> DataFrame:
    """The k values with the largest measure in each group, ranked 1..k, ties by value."""
    order = [F.col(measure).desc_nulls_last(), F.col(value).asc_nulls_last()]
    return (
        number_within_group(df, [group], order, rank)
        .where(F.col(rank) <= k)
        .select(group, F.col(rank).cast("int").alias(rank), value, measure)
    )
