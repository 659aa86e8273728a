"""Grouped counts, sums and value domains.

Spark plans each of these as a partial aggregate before the shuffle and a final one
after it, so a hot group (one make is a quarter of all units) is combined inside every
map task and reaches the reducer as a handful of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Global row count as one row; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per value of ``key``; NULL is a group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_count_multi(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per combination of ``keys``; NULLs are values."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_sum(df: DataFrame, key: str, measure: str, name: str = "n") -> DataFrame:
    """Sum of ``measure`` per ``key``; skips NULLs, NULL when all are NULL."""
    return df.groupBy(key).agg(F.sum(measure).alias(name))


def count_distinct_rows(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), name: str = "n") -> DataFrame:
    """Distinct combinations of ``cols`` per ``by``, NULL counting as an ordinary value.

    ``countDistinct`` skips tuples with a NULL member; this does not, so a unit with a
    NULL unit number is still one unit.
    """
    distinct = df.select(*by, *cols).distinct()
    if by:
        return distinct.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return distinct.agg(F.count(F.lit(1)).alias(name))


def distinct_values(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Value domain of chosen columns: one row per (table, column, value) with its row count.

    Values are compared as stored text (integers as decimal digits); NULL is one row.
    Every table is scanned once for all of its listed columns: the columns are unpivoted
    into (column_name, value) pairs and counted in a single aggregation.
    """
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, column in columns:
        by_table.setdefault(table, []).append(column)
    for table, cols in by_table.items():
        df = tables[table]
        packed = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        part = (
            df.select(F.inline(packed))
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "n")
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
