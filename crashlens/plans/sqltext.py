"""Pieces of DuckDB SQL shared by the reference queries that check the analyses."""

from __future__ import annotations

from collections.abc import Iterable

# "Reads as a 32-bit integer", as crashlens.functions.safe_int defines it; format with c=<column>.
SQL_SAFE_INT = "TRY_CAST(NULLIF(regexp_extract({c}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1), '') AS INTEGER)"

# The numeric level of a damage-scale label, as crashlens.functions.damage_level defines it.
SQL_DAMAGE_LEVEL = "TRY_CAST(NULLIF(regexp_extract({c}, '^DAMAGED ([0-9]+)', 1), '') AS INTEGER)"


def sql_list(values: Iterable[str]) -> str:
    """Text values as a SQL list body: ``'A', 'B'`` with quotes doubled."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
