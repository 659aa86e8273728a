"""Joins, including the pair-counting join that never materialises row combinations.

Several questions count *row combinations* of tables that share only ``CRASH_ID``. A
plain join would emit every pair, and one mass-event crash with thousands of persons and
thousands of units would turn into millions of rows in a single task. :func:`count_pairs`
gets the same numbers by reducing each side to a count (or weight) per key first, then
multiplying: the join input is one row per key and group, and the hot key is one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def large(rows: DataFrame) -> DataFrame:
    """Mark a side of a join whose rows grow with the number of crashes, so that both sides are always shuffled.

    Spark guesses sizes from compressed files, before rows are unpacked. It can take millions of rows for a small
    table and send them whole through the driver's memory to every task.
    """
    return rows.hint("merge")


def join_inner(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Many-to-many inner equi-join; the key columns appear once and NULL keys never match."""
    return left.join(right, list(on), "inner")


def join_multiway(frames: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Inner-join several tables on the same key, in the given order."""
    return reduce(lambda a, b: a.join(b, list(on), "inner"), frames)


def filter_by_top_values(df: DataFrame, col: str, top: DataFrame) -> DataFrame:
    """Keep rows of ``df`` whose ``col`` is among the values of ``top`` (one column, ``col``).

    ``top`` comes from a ``limit``, which bounds its size, so it is broadcast and the big side
    is never shuffled. The whole stays one plan: the set is never collected to the driver.
    """
    return df.join(F.broadcast(top.select(col)), col, "left_semi")


def count_pairs(
    sides: Sequence[DataFrame],
    on: Sequence[str],
    by: Sequence[str] = (),
    weights: Mapping[int, Column] | None = None,
    name: str = "n",
    exact: bool = False,
) -> DataFrame:
    """Count row combinations, one row from each side, that agree on ``on``, per ``by``.

    Equal to ``join_multiway(sides, on).groupBy(*by).count()`` but without the fan-out:
    each side is first aggregated to one row per key and its own ``by`` columns, then the
    aggregates are joined and multiplied. Each ``by`` column must belong to exactly one
    side. ``weights`` maps a side's position to a column whose (NULL-skipping) sum replaces
    that side's row count, so the result is the sum of that weight over all combinations;
    it is NULL when every combination's weight is NULL, as a plain ``sum`` would be.
    Repeated rows each count. Returns ``by`` columns plus ``name``, a long, or with ``exact`` a
    ``decimal(38,0)``: combinations of three tables can exceed a long.
    """
    weights = dict(weights or {})
    on = list(on)
    placed: set[str] = set()
    aggregated = []
    for i, side in enumerate(sides):
        own = [c for c in by if c in side.columns and c not in on]
        clash = placed.intersection(own)
        if clash:
            raise ValueError(f"grouping columns {sorted(clash)} appear on more than one side")
        placed.update(own)
        measure = F.sum(weights[i]) if i in weights else F.count(F.lit(1))
        aggregated.append(side.groupBy(*on, *own).agg(measure.cast("long").alias(f"_w{i}")))
    missing = [c for c in by if c not in placed and c not in on]
    if missing:
        raise ValueError(f"grouping columns {missing} are on no side")
    joined = reduce(lambda a, b: a.join(large(b), on, "inner"), aggregated)
    weight_type = "decimal(20,0)" if exact else "long"
    product = reduce(mul, [F.col(f"_w{i}").cast(weight_type) for i in range(len(sides))])
    return joined.groupBy(*by).agg(F.sum(product).alias(name))
