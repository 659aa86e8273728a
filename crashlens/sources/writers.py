"""Sinks: one-file CSV reports, any named format, and parallel headerless CSV.

Replacing a folder has two steps: all rows are computed and written to a staging folder beside
the target, and only then copied over what the target held. A job that fails while it computes
leaves the earlier copy whole. If the copying itself fails, the staging folder stays and the
error names it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from crashlens.runtime import remove_own_path
from crashlens.sources.readers import CSV_OPTIONS, check_format


def _write(df: DataFrame, path: str, fmt: str, mode: str, header: bool) -> None:
    writer = df.write.format(fmt).mode(mode)
    if fmt == "csv":
        # Spark's CSV writer trims blanks around values by default; keep text exactly.
        writer = writer.options(
            header="true" if header else "false",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            **CSV_OPTIONS,
        )
    try:
        writer.save(path)
    except Exception as err:
        raise ValueError(f"cannot write {fmt} output to {path!r}: {err}") from err


def _replace(df: DataFrame, path: str, fmt: str, order: Sequence[Column | str] = (), keep: Sequence[str] | None = None, single_file: bool = False) -> None:
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    try:
        _write(df, staging, "parquet", "errorifexists", header=True)
    except Exception:
        remove_own_path(spark, staging)
        raise
    staged = spark.read.schema(df.schema).parquet(staging)
    try:
        # The staged rows are computed already, so a single task can read them without a shuffle.
        _write(_ordered(staged.coalesce(1), order, keep) if single_file else staged, path, fmt, "overwrite", header=True)
    except Exception as err:
        raise ValueError(f"cannot replace {path!r}; the new rows are in {staging!r}: {err}") from err
    remove_own_path(spark, staging)


def _ordered(one: DataFrame, order: Sequence[Column | str], keep: Sequence[str] | None) -> DataFrame:
    if order:
        one = one.sortWithinPartitions(*order)
    return one.select(*keep) if keep else one


def one_partition(df: DataFrame, order: Sequence[Column | str] = (), keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` in a single partition, sorted by ``order``, then projected to ``keep``.

    ``repartition(1)`` (not ``coalesce``) keeps the work that produces ``df`` parallel; the
    projection after the sort is narrow, so the order survives into the written file.
    """
    return _ordered(df.repartition(1), order, keep)


def sink_single_csv(
    df: DataFrame, path: str, order: Sequence[Column | str] = (), keep: Sequence[str] | None = None
) -> None:
    """Replace the folder ``path`` with exactly one CSV file that starts with a header line.

    For small results only: all rows meet in one task. ``order`` sorts the file's rows and
    ``keep`` names the columns written (default: all).
    """
    _replace(df, path, "csv", order, keep, single_file=True)


def sink_format(df: DataFrame, path: str, fmt: str, single_file: bool = False) -> None:
    """Replace ``path`` with ``df`` in a named format (csv, parquet, json or orc).

    CSV gets a header line. With ``single_file`` the folder holds one data file (all rows
    pass through one task, so keep it for small outputs). An unknown format raises
    ``ValueError`` before anything is written.
    """
    fmt = check_format(fmt)
    _replace(df, path, fmt, single_file=single_file)


def sink_plain_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` in parallel as headerless CSV files into a new folder.

    Raises ``ValueError`` if ``path`` already exists, leaving it unchanged.
    """
    _write(df, path, "csv", "errorifexists", header=False)
