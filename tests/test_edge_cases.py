"""Hand-worked cases, each separating the crash-level answer from the per-entity one."""

from __future__ import annotations

from crashlens.plans import asked, coded

from .builders import person, tables, unit


def rows(df):
    return [tuple(r) for r in df.collect()]


def labels(df, col):
    return [(r[col], r["n"]) for r in df.orderBy("rank").collect()]


def test_male_deaths(spark):
    t = tables(spark, persons=[person(unit_nbr=u, PRSN_GNDR_ID="MALE", DEATH_CNT=1) for u in (1, 2, 3)])
    assert rows(coded.male_death_records(t)) == [(0,)]
    assert rows(asked.crashes_with_male_deaths(t)) == [(1,)]


def test_male_deaths_counts_repeated_rows_once_when_asked(spark):
    # Two identical rows and one other: as a set the crash has 2 deaths, not 3.
    p = [person(PRSN_GNDR_ID="MALE", DEATH_CNT=1), person(PRSN_GNDR_ID="MALE", DEATH_CNT=1),
         person(unit_nbr=2, PRSN_GNDR_ID="MALE", DEATH_CNT=1)]
    assert rows(asked.crashes_with_male_deaths(tables(spark, persons=p))) == [(0,)]
    assert rows(asked.crashes_with_male_deaths(tables(spark))) == [(0,)]
    assert rows(coded.male_death_records(tables(spark))) == [(0,)]


def test_two_wheelers(spark):
    styles = ["MOTORCYCLE", "POLICE MOTORCYCLE", "motorcycle"]
    t = tables(spark, units=[unit(unit_nbr=i + 1, VEH_BODY_STYL_ID=s) for i, s in enumerate(styles)])
    assert rows(coded.two_wheeler_units(t)) == [(2,)]
    assert rows(asked.two_wheeler_crashes(t)) == [(1,)]


def test_fatal_no_airbag_makes(spark):
    killed = dict(PRSN_INJRY_SEV_ID="KILLED", PRSN_AIRBAG_ID="NOT DEPLOYED")
    t = tables(
        spark,
        units=[unit(unit_nbr=1, VEH_MAKE_ID="X"), unit(unit_nbr=2, VEH_MAKE_ID="NA")],
        persons=[person(unit_nbr=1, **killed), person(unit_nbr=2, **killed)],
    )
    assert labels(coded.fatal_no_airbag_makes(t), "VEH_MAKE_ID") == [("X", 2)]
    assert labels(asked.fatal_no_airbag_makes_by_vehicle(t), "VEH_MAKE_ID") == [("X", 1)]


def test_duplicate_unit_rows_count_twice_as_coded_once_as_asked(spark):
    killed = dict(PRSN_INJRY_SEV_ID="KILLED", PRSN_AIRBAG_ID="NOT DEPLOYED")
    t = tables(spark, units=[unit(VEH_MAKE_ID="X"), unit(VEH_MAKE_ID="X")], persons=[person(**killed)])
    assert labels(coded.fatal_no_airbag_makes(t), "VEH_MAKE_ID") == [("X", 2)]
    assert labels(asked.fatal_no_airbag_makes_by_vehicle(t), "VEH_MAKE_ID") == [("X", 1)]


def test_licensed_hit_and_run(spark):
    t = tables(
        spark,
        units=[unit(unit_nbr=1, VEH_HNR_FL="Y"), unit(unit_nbr=2, VEH_HNR_FL="N"), unit(unit_nbr=3, VEH_HNR_FL="N")],
        persons=[
            person(unit_nbr=1, DRVR_LIC_TYPE_ID="UNLICENSED"),
            person(unit_nbr=2, DRVR_LIC_TYPE_ID="DRIVER LICENSE"),
            person(unit_nbr=3, DRVR_LIC_TYPE_ID="COMMERCIAL DRIVER LIC."),
        ],
    )
    assert rows(coded.licensed_hit_and_run(t)) == [(2,)]
    assert rows(asked.licensed_hit_and_run_vehicles(t)) == [(0,)]
    assert rows(coded.licensed_hit_and_run(tables(spark))) == [(0,)]


def test_state_without_females(spark):
    p = [
        person(unit_nbr=1, PRSN_GNDR_ID="MALE", DRVR_LIC_STATE_ID="P"),
        person(unit_nbr=2, PRSN_GNDR_ID="MALE", DRVR_LIC_STATE_ID="P"),
        person(unit_nbr=3, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="P"),
        person(crash=2, PRSN_GNDR_ID="MALE", DRVR_LIC_STATE_ID="Q"),
    ]
    t = tables(spark, persons=p)
    assert rows(coded.top_state_without_females(t)) == [("P", 2)]
    assert rows(asked.top_state_female_free_crashes(t)) == [("Q", 1)]


def test_state_without_females_null_state_and_empty(spark):
    t = tables(spark, persons=[person(PRSN_GNDR_ID="MALE")])
    assert rows(coded.top_state_without_females(t)) == [(None, 1)]
    assert rows(asked.top_state_female_free_crashes(t)) == []
    assert rows(coded.top_state_without_females(tables(spark))) == []
    assert rows(asked.top_state_female_free_crashes(tables(spark))) == []


def test_injury_makes(spark):
    u = [unit(unit_nbr=i + 1, VEH_MAKE_ID=m, TOT_INJRY_CNT=i + 1, DEATH_CNT=0) for i, m in enumerate("XYZ")]
    p = [person(unit_nbr=i + 1, TOT_INJRY_CNT=i + 1, DEATH_CNT=0) for i in range(3)]
    t = tables(spark, units=u, persons=p)
    assert rows(coded.injury_makes_3rd_to_5th(t)) == [(3, "Z", 6)]
    assert rows(asked.injury_makes_by_own_unit(t)) == [(3, "X", 1)]


def test_ethnicity_by_body_style(spark):
    t = tables(
        spark,
        units=[unit(unit_nbr=1, VEH_BODY_STYL_ID="VAN"), unit(unit_nbr=2, VEH_BODY_STYL_ID="BUS")],
        persons=[person(unit_nbr=1, PRSN_ETHNICITY_ID="G2"), person(unit_nbr=2, PRSN_ETHNICITY_ID="G1")],
    )
    coded_rows = sorted(rows(coded.top_ethnicity_by_body_style(t)))
    asked_rows = sorted(rows(asked.top_ethnicity_by_own_body_style(t)))
    assert coded_rows == [("BUS", "G1", 1), ("VAN", "G1", 1)]
    assert asked_rows == [("BUS", "G1", 1), ("VAN", "G2", 1)]


def test_alcohol_zip_codes(spark):
    t = tables(
        spark,
        units=[unit(unit_nbr=1, CONTRIB_FACTR_2_ID="UNDER INFLUENCE - ALCOHOL"), unit(unit_nbr=2), unit(unit_nbr=3)],
        persons=[person(unit_nbr=1, DRVR_ZIP="07601"), person(unit_nbr=2, DRVR_ZIP="20000"), person(unit_nbr=3)],
    )
    assert labels(coded.alcohol_zip_codes(t), "DRVR_ZIP") == [("07601", 1), ("20000", 1)]
    assert labels(asked.alcohol_zip_codes_by_crash(t), "DRVR_ZIP") == [("07601", 1)]


def test_alcohol_third_factor_only_when_listed(spark):
    t = tables(spark, units=[unit(CONTRIB_FACTR_P1_ID="UNDER INFLUENCE - ALCOHOL")], persons=[person(DRVR_ZIP="07601")])
    assert rows(asked.alcohol_zip_codes_by_crash(t)) == []
    cols = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")
    assert labels(asked.alcohol_zip_codes_by_crash(t, factor_columns=cols), "DRVR_ZIP") == [("07601", 1)]


def _insured(s1, s2):
    return unit(FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE", VEH_DMAG_SCL_1_ID=s1, VEH_DMAG_SCL_2_ID=s2)


def test_insured_severe_two_none_rows(spark):
    t = tables(spark, units=[_insured("DAMAGED 5", "DAMAGED 5")],
               damages=[{"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE"}] * 2)
    assert rows(coded.insured_severe_no_property(t)) == [(1, 2)]
    assert rows(asked.insured_severe_no_property_count(t)) == [(1,)]


def test_insured_severe_without_damages_rows(spark):
    t = tables(spark, units=[_insured("DAMAGED 5", "DAMAGED 5")])
    assert rows(coded.insured_severe_no_property(t)) == []
    assert rows(asked.insured_severe_no_property_count(t)) == [(1,)]


def test_insured_severe_level_ten(spark):
    t = tables(spark, units=[_insured("DAMAGED 10", "DAMAGED 10")], damages=[{"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE"}])
    assert rows(coded.insured_severe_no_property(t)) == []
    assert rows(asked.insured_severe_no_property_count(t)) == [(1,)]


def test_insured_severe_placeholder_scale(spark):
    t = tables(spark, units=[_insured("DAMAGED 5", "NO DAMAGE")], damages=[{"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE"}])
    assert rows(coded.insured_severe_no_property(t)) == []
    assert rows(asked.insured_severe_no_property_count(t)) == [(0,)]


def test_insured_severe_trailing_blank_and_property(spark):
    # 'DAMAGED 4 ' sorts above 'DAMAGED 4' as text but is level 4; a FENCE note spoils the crash.
    t = tables(spark, units=[_insured("DAMAGED 4 ", "DAMAGED 6")], damages=[{"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE"}])
    assert rows(coded.insured_severe_no_property(t)) == [(1, 1)]
    assert rows(asked.insured_severe_no_property_count(t)) == [(0,)]
    t = tables(spark, units=[_insured("DAMAGED 6", "DAMAGED 6")], damages=[{"CRASH_ID": 1, "DAMAGED_PROPERTY": "FENCE"}])
    assert rows(asked.insured_severe_no_property_count(t)) == [(0,)]


def test_speeding_charge_on_other_unit(spark):
    t = tables(
        spark,
        units=[unit(VEH_COLOR_ID="RED", VEH_MAKE_ID="X", VEH_LIC_STATE_ID="TX")],
        persons=[person(DRVR_LIC_TYPE_ID="DRIVER LICENSE")],
        charges=[{"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "CHARGE": "SPEEDING"}],
    )
    assert labels(coded.speeding_makes(t), "VEH_MAKE_ID") == [("X", 1)]
    assert rows(asked.speeding_makes_by_driver(t)) == []


def test_speeding_states_by_name_versus_by_charges(spark):
    others = [unit(crash=100 + i, VEH_LIC_STATE_ID=f"S{10 + i}", VEH_COLOR_ID="BLUE") for i in range(25)]
    t = tables(
        spark,
        units=[unit(VEH_COLOR_ID="RED", VEH_MAKE_ID="X", VEH_LIC_STATE_ID="AA")] + others,
        persons=[person(DRVR_LIC_TYPE_ID="DRIVER LICENSE")],
        charges=[{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"}],
    )
    assert rows(coded.speeding_makes(t)) == []
    assert labels(asked.speeding_makes_by_driver(t), "VEH_MAKE_ID") == [("X", 1)]


def test_numeric_state_codes_are_left_out(spark):
    codes = ["98", " 12 ", "98.5", "+7", "NA", " tx", "1e2", "TX"]
    t = tables(spark, units=[unit(crash=i + 1, VEH_LIC_STATE_ID=c) for i, c in enumerate(codes)])
    got = [r["VEH_LIC_STATE_ID"] for r in coded.top_states_by_name(t).orderBy("rank").collect()]
    assert got == ["TX", "NA", "1e2", " tx"]


def test_ties_break_by_label(spark):
    u = [unit(crash=i, VEH_COLOR_ID=c) for i, c in enumerate(["B", "A", "C", "A", "B", "C", None, "NA"])]
    got = [(r["rank"], r["VEH_COLOR_ID"], r["n"]) for r in coded.top_vehicle_colors(tables(spark, units=u), 2).collect()]
    assert sorted(got) == [(1, "A", 2), (2, "B", 2)]
