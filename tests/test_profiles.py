"""Profiles of the raw extracts on rows worked out by hand."""

from __future__ import annotations

from crashlens.plans import profiling

from .builders import person, table, unit


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def counters(crash, incap, nonincap, poss, total, **more):
    return unit(crash=crash, INCAP_INJRY_CNT=incap, NONINCAP_INJRY_CNT=nonincap, POSS_INJRY_CNT=poss, TOT_INJRY_CNT=total, **more)


def test_total_injury_mismatch(spark):
    """A repeated row counts twice, other parts with the same sum fall together, and NULL can't be checked."""
    units = [counters(1, 1, 0, 0, 5), counters(1, 1, 0, 0, 5), counters(1, 0, 1, 0, 5), counters(2, 1, 1, 1, 3), counters(3, None, 1, 1, 3), counters(4, 0, 0, 0, 1)]
    found = profiling.unit_total_injury_mismatch({"units": table(spark, "units", units)})
    assert found.columns == ["CRASH_ID", "UNIT_NBR", "TOT_INJRY_CNT", "parts_sum", "n"]
    assert rows(found) == [(1, 1, 5, 1, 3), (4, 1, 1, 0, 1)]


def test_deaths_below_persons_killed(spark):
    """A re-reported unit counts with its largest figure, a repeated person once, and a missing figure is shown as NULL."""
    units = [unit(crash=1, DEATH_CNT=0), unit(crash=1, DEATH_CNT=1), unit(crash=2, DEATH_CNT=None), unit(crash=3, DEATH_CNT=1), unit(crash=4, DEATH_CNT=0)]
    killed = [(1, 1), (1, 1), (1, 2), (2, 1), (3, 1), (9, 1)]
    persons = [person(crash=c, prsn=p, PRSN_INJRY_SEV_ID="KILLED") for c, p in killed] + [person(crash=4, PRSN_INJRY_SEV_ID="NOT INJURED")]
    found = profiling.unit_deaths_below_persons_killed({"units": table(spark, "units", units), "persons": table(spark, "persons", persons)})
    assert found.columns == ["CRASH_ID", "UNIT_NBR", "unit_deaths", "killed"]
    assert rows(found) == [(1, 1, 1, 2), (2, 1, None, 1)]


def test_key_duplicates_tell_repeats_from_changes(spark):
    units = [unit(crash=1, VIN=None), unit(crash=1, VIN=None), unit(crash=2, VIN="A"), unit(crash=2, VIN=None), unit(crash=2, VIN="A"), unit(crash=3)]
    assert rows(profiling.unit_key_duplicates({"units": table(spark, "units", units)})) == [(1, 1, 2, 1), (2, 1, 3, 2)]
