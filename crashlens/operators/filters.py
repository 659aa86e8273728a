"""Projections and row filters.

Each is a thin, named wrapper over one DataFrame call, kept because the analyses reuse
it and because it fixes a semantic that is easy to get wrong: which rows a NULL keeps or
drops, and whether a comparison is on text or on numbers. Catalyst pushes all of them to
the Parquet scan where the predicate allows it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.scalar import safe_int


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order; duplicate rows stay."""
    return df.select(*cols)


def derive_total(df: DataFrame, name: str, cols: Sequence[str]) -> DataFrame:
    """Add the named counters into a new column; the total is NULL when any part is NULL."""
    return df.withColumn(name, reduce(lambda a, b: a + b, [F.col(c) for c in cols]))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove helper columns."""
    return df.drop(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Exact, case-sensitive match; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def filter_not_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Remove one value; NULLs are removed with it, as in SQL."""
    return df.where(F.col(col) != F.lit(value))


def filter_above(df: DataFrame, col: str, bound) -> DataFrame:
    """Strict numeric threshold; NULL never passes."""
    return df.where(F.col(col) > F.lit(bound))


def filter_label_above(df: DataFrame, col: str, label: str) -> DataFrame:
    """Strict threshold in binary (code-point) string order, on a text scale."""
    return df.where(F.col(col) > F.lit(label))


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Allow-list; NULL never passes."""
    return df.where(F.col(col).isin(list(values)))


def filter_not_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Deny-list for placeholders; NULLs are dropped as well."""
    return df.where(~F.col(col).isin(list(values)))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Literal, case-sensitive substring; NULL never passes."""
    return df.where(F.col(col).contains(text))


def filter_all(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Keep rows where every predicate is true."""
    return df.where(reduce(and_, predicates))


def filter_any_contains(df: DataFrame, cols: Sequence[str], text: str) -> DataFrame:
    """Keep rows where any listed column contains ``text`` (true OR NULL passes)."""
    return df.where(reduce(or_, [F.col(c).contains(text) for c in cols]))


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows with a NULL in any of the given columns."""
    return df.dropna(subset=list(cols))


def filter_non_numeric(df: DataFrame, col: str) -> DataFrame:
    """Keep values that do not read as an integer, NULL and ``'NA'`` included."""
    return df.where(safe_int(col).isNull())
