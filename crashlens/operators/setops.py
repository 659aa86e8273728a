"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """SQL ``EXCEPT``: distinct rows of ``left`` absent from ``right``; NULLs compare equal.

    The result promises no order. Spark plans it as a hash anti join on all columns after
    a distinct, so both sides shuffle once on the full row.
    """
    return left.subtract(right)
