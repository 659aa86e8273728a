"""Column expressions shared by the analyses.

Every function returns a built-in Spark ``Column``, so each stays inside whole-stage
code generation: there is no Python UDF anywhere on these paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer-like text: blanks, an optional sign and digits, optionally a '.' and any digits, blanks.
INTEGER_TEXT_PATTERN = r"^ *([+-]?[0-9]+)([.][0-9]*)? *$"

# A damage-scale label that starts with 'DAMAGED ' followed by its numeric level.
DAMAGE_LEVEL_PATTERN = r"^DAMAGED ([0-9]+)"

# A valid VIN: 17 digits or upper-case letters other than I, O and Q.
VIN_PATTERN = r"^[0-9A-HJ-NPR-Z]{17}$"

# Exactly five ASCII digits.
ZIP5_PATTERN = r"^[0-9]{5}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_int(c: str | Column) -> Column:
    """Text to a 32-bit integer, NULL when the text is not integer-like or does not fit.

    ``'98'`` and ``' 98 '`` give 98, ``'98.5'`` gives 98 (the fraction is dropped), and
    ``'TX'``, ``'NA'``, ``'1e2'``, empty text and out-of-range numbers give NULL. It never
    raises, so it is safe with ANSI mode on.
    """
    digits = F.regexp_extract(_col(c), INTEGER_TEXT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def is_integer_text(c: str | Column) -> Column:
    """True when :func:`safe_int` reads a number from the value; NULL input gives NULL."""
    return F.when(_col(c).isNotNull(), safe_int(c).isNotNull())


def damage_level(c: str | Column) -> Column:
    """The integer right after a leading ``'DAMAGED '``; NULL for any other label."""
    digits = F.regexp_extract(_col(c), DAMAGE_LEVEL_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def is_valid_vin(c: str | Column) -> Column:
    """True for a well-formed 17-character VIN; NULL input gives NULL."""
    return (F.length(_col(c)) == 17) & _col(c).rlike(VIN_PATTERN)


def is_zip5(c: str | Column) -> Column:
    """True for exactly five ASCII digits; NULL input gives NULL."""
    return (F.length(_col(c)) == 5) & _col(c).rlike(ZIP5_PATTERN)


def normalise_text(c: str | Column) -> Column:
    """Collapse runs of white space to one blank, trim, and upper-case free text."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the values of ``columns`` in order; NULL differs from every value and equals NULL."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def as_text(c: str | Column) -> Column:
    """A value as report text; NULL is written ``'None'``."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def label_pair(key: str | Column, value: str | Column) -> Column:
    """``'KEY: VALUE'`` with NULLs written as ``'None'``."""
    return F.concat_ws(": ", as_text(key), as_text(value))


def join_ranked(value: str | Column, order: str | Column, sep: str = ",") -> Column:
    """Aggregate: the values of a group joined by ``sep`` in ascending ``order``.

    An empty group gives the empty string. Used on bounded inputs only (rankings of at
    most a few dozen rows).
    """
    pairs = F.array_sort(F.collect_list(F.struct(_col(order).alias("o"), as_text(value).alias("v"))))
    return F.array_join(F.transform(pairs, lambda x: x["v"]), sep)


def zip5(c: str | Column) -> Column:
    """Read a five-digit ZIP code from stored ZIP text, NULL when none can be read.

    ``'75067'`` stays, ``'4410'`` regains its lost leading zero (``'04410'``), and ZIP+4
    text such as ``'31840-0917'`` keeps its first five digits. All-zero codes and anything
    else give NULL.
    """
    t = F.trim(_col(c))
    five = (
        F.when(t.rlike(r"^[0-9]{5}$"), t)
        .when(t.rlike(r"^[0-9]{3,4}$"), F.lpad(t, 5, "0"))
        .when(t.rlike(r"^[0-9]{5}-[0-9]{4}$"), F.substring(t, 1, 5))
    )
    return F.when(five != "00000", five)


def starts_with_driver(c: str | Column = "PRSN_TYPE_ID") -> Column:
    """True for a person type that starts with ``'DRIVER'`` (drivers of any vehicle type)."""
    return _col(c).startswith("DRIVER")
