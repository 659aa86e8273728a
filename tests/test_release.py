"""Published ranges keep their rules: enough people in each, no overlap, and no further cut."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from crashlens.plans.release import person_release_by_ranges

from .builders import person, table


def _people(seed: int) -> list[dict]:
    """Records with hot ages and ZIP codes, people recorded with several of them, and missing values."""
    rng = random.Random(seed)
    rows = []
    for crash in range(400):
        zips = ["75067"] if rng.random() < 0.4 else [f"{rng.choice([4410, 75001, 75002, 79999, 10]) + rng.randrange(3):05}" for _ in range(rng.choice([1, 1, 1, 2, 4]))]
        rows += [person(crash, rng.choice([1, None]), PRSN_AGE=rng.choice([30, 30, rng.randrange(0, 122), None]), DRVR_ZIP=z) for z in zips]
    rows += [person(c, PRSN_AGE=40, DRVR_ZIP=z) for c, z in enumerate([None, "4410", "31840-0917", "NA", "７５０６７"])]
    # The type tells each record's row in the result.
    rows = [r | {"PRSN_TYPE_ID": str(k)} for k, r in enumerate(rows)]
    return rows + rows[::7]


def _divisible(rows: list[dict], column: str) -> bool:
    who = [(r["CRASH_ID"], r["UNIT_NBR"], r["PRSN_NBR"]) for r in rows]
    return any(
        min(len({w for w, r in zip(who, rows) if r[column] <= cut}), len({w for w, r in zip(who, rows) if r[column] > cut})) >= 5
        for cut in {r[column] for r in rows}
    )


@pytest.mark.parametrize("strip", [1, 60, 20_000])
def test_ranges_keep_their_rules(spark, strip):
    rows = _people(strip)
    given = {r["PRSN_TYPE_ID"]: r for r in rows}
    found = person_release_by_ranges(table(spark, "persons", rows), strip=strip).collect()
    assert sorted(r.PRSN_TYPE_ID for r in found) == sorted(given)
    groups = defaultdict(list)
    for r in found:
        row = given[r.PRSN_TYPE_ID]
        usable = 1 <= (row["PRSN_AGE"] or 0) <= 120 and row["DRVR_ZIP"] is not None and row["DRVR_ZIP"].isascii() and len(row["DRVR_ZIP"]) == 5
        if usable:
            groups[tuple(r[:4])].append(row)
        else:
            assert tuple(r[:4]) == (None,) * 4
    for (age_from, age_to, zip_from, zip_to), members in groups.items():
        ages, zips = [m["PRSN_AGE"] for m in members], [m["DRVR_ZIP"] for m in members]
        assert (age_from, age_to, zip_from, zip_to) == (min(ages), max(ages), min(zips), max(zips))
        assert len({(m["CRASH_ID"], m["UNIT_NBR"], m["PRSN_NBR"]) for m in members}) >= 5
        assert not _divisible(members, "PRSN_AGE") and not _divisible(members, "DRVR_ZIP")
    for a in groups:
        for b in groups:
            assert a == b or a[1] < b[0] or b[1] < a[0] or a[3] < b[2] or b[3] < a[2]
    assert len(groups) > 20


def test_too_few_people(spark):
    four = [person(c % 4, PRSN_AGE=20 + c, DRVR_ZIP="75067") for c in range(12)]
    for rows in ([], four):
        found = person_release_by_ranges(table(spark, "persons", rows)).collect()
        assert [tuple(r[:4]) for r in found] == [(None,) * 4] * len(rows)
