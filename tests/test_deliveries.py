"""Deliveries merged, compared and kept; VINs repaired; vehicles shared between states."""

from __future__ import annotations

import pytest

from crashlens.plans import vins

from .builders import table, unit
from .conftest import data_dir, duck, normalise, sql_rows


def test_typing_errors_in_vins(spark):
    """The VINs are made up."""
    good, twin, other = "1HGCM82633A004352", "1HGCM82633A004353", "JH4KA7561PC008269"
    wrong = {other[1:]: 1, other[:5] + other[6:]: 2, other[:3] + "O" + other[4:]: 1, other + "9": 1, good[:16] + "I": 1, "UNKNOWN": 3, other.lower(): 1, other[2:]: 1}
    rows = [unit(1, VIN=v) for v in (good, twin, other, None)] + [unit(2, VIN=v) for v, n in wrong.items() for _ in range(n)]
    found = {r.VIN: (r.suggested_vin, r.n_rows) for r in vins.vin_repair(table(spark, "units", rows)).collect()}
    assert found == {v: (other, wrong[v]) for v in list(wrong)[:4]}


def test_overlap_from_summaries_of_parts(spark, scratch):
    """Estimates are exact at this size, in whatever parts the table comes."""
    con = duck(data_dir("odd"))
    _, expected = sql_rows(con, vins.EXACT_STATE_OVERLAP_SQL)
    units = spark.read.parquet(f"{data_dir('odd')}/units.parquet")
    vins.add_to_summaries(scratch, units.where("CRASH_ID % 2 = 0"), first=True)
    found = vins.state_overlap(vins.add_to_summaries(scratch, units.where("CRASH_ID % 3 != 0 or CRASH_ID % 2 = 1")))
    assert normalise(found.collect()) == normalise(expected)
