"""Studies without plain SQL on rows worked out by hand."""

from __future__ import annotations

import math

from crashlens.plans import studies

from .builders import person, tables


def test_adjusted_odds_weigh_strata(spark):
    """Two strata with belt odds ratios of 4 and 1; unknown severities and repeated rows don't count."""
    rows = []
    for gender, exposed, dead, n in [("M", 1, 1, 4), ("M", 1, 0, 2), ("M", 0, 1, 2), ("M", 0, 0, 4), ("F", 1, 1, 1), ("F", 1, 0, 1), ("F", 0, 1, 1), ("F", 0, 0, 1)]:
        for _ in range(n):
            rows.append(person(crash=len(rows), PRSN_GNDR_ID=gender, PRSN_AGE=30, PRSN_REST_ID="NONE" if exposed else "SHOULDER & LAP BELT", PRSN_INJRY_SEV_ID="KILLED" if dead else "NOT INJURED"))
    rows += [rows[0], person(crash=99, PRSN_REST_ID="NONE", PRSN_INJRY_SEV_ID="UNKNOWN"), person(crash=98, PRSN_REST_ID="NONE")]
    found = {r.factor: r for r in studies.adjusted_death_odds(tables(spark, persons=rows)).collect()}
    assert set(found) == {"no_belt", "ejected", "no_helmet", "alcohol"}
    belt = found["no_belt"]
    assert (belt.n_exposed, belt.n_unexposed) == (8, 8)
    assert math.isclose(belt.odds_ratio, (16 / 12 + 1 / 4) / (4 / 12 + 1 / 4))
    assert (found["alcohol"].n_exposed, found["alcohol"].odds_ratio) == (0, None)


def test_release_shows_only_shared_traits(spark):
    common = [person(crash=c, PRSN_AGE=31 + c, DRVR_ZIP="75067", PRSN_GNDR_ID="MALE") for c in range(5)]
    rare = [person(crash=9, PRSN_AGE=31, DRVR_ZIP="90001", PRSN_GNDR_ID="MALE")] * 6
    found = studies.person_public_release(tables(spark, persons=common + rare))
    traits = sorted(map(tuple, found.select("age_from", "zip3", "PRSN_GNDR_ID").collect()), key=repr)
    assert traits == [(30, "750", "MALE")] * 5 + [(None, None, None)]
    assert not {"CRASH_ID", "UNIT_NBR", "PRSN_NBR"} & set(found.columns)


def test_case_files_gather_distinct_entries(spark):
    charge = {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 7, "CHARGE": "SPEEDING"}
    label = {"CRASH_ID": 2, "UNIT_NBR": None}
    data = tables(spark, persons=[person(prsn=2), person(prsn=1), person(prsn=2)], charges=[charge, charge, {**charge, "CHARGE": None}],
                  endorsements=[{**label, "DRVR_LIC_ENDORS_ID": x} for x in ("B", "A", None, "B")])
    found = {r.CRASH_ID: r for r in studies.unit_case_files(data).collect()}
    assert [x.PRSN_NBR for x in found[1].people] == [1, 2] and [x.CHARGE for x in found[1].charges] == [None, "SPEEDING"]
    assert (found[1].vehicles, found[1].endorsements, found[2].UNIT_NBR, found[2].endorsements) == ([], [], None, ["A", "B"])


def test_every_factor_has_odds_in_an_empty_table(spark):
    found = studies.adjusted_death_odds(tables(spark)).collect()
    assert sorted(map(tuple, found)) == [(factor, 0, 0, None) for factor in ("alcohol", "ejected", "no_belt", "no_helmet")]
