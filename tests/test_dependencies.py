"""Rules between columns on small vehicle tables whose rules are known."""

from __future__ import annotations

from crashlens.plans.dependencies import breaking_rows, find_dependencies

from .builders import table, unit


def _found(units):
    return {(r.target, r.column_1, r.column_2): (r.n_rows, r.n_breaking, r.n_guess) for r in find_dependencies(units).collect()}


def test_rules_and_the_rows_that_break_them(spark):
    models = {"FOCUS": "FORD", "F150": "FORD", "CIVIC": "HONDA", "CIVIC ": "HONDA"}
    rows = [unit(crash, VEH_MOD_ID=model, VEH_MAKE_ID=make) for crash in range(12) for model, make in models.items()]
    rows += [unit(99, VEH_MOD_ID="FOCUS", VEH_MAKE_ID="HONDA"), unit(98, VEH_MOD_ID="FOCUS"), unit(97, VEH_MAKE_ID="FORD")]
    rows += [unit(c, VEH_MOD_ID="RARE", VEH_MAKE_ID=f"MAKE {c}") for c in range(9)]
    units = table(spark, "units", rows + rows[:20])
    assert _found(units) == {("VEH_MAKE_ID", "VEH_MOD_ID", None): (49, 1, 24)}
    broken = breaking_rows(units, find_dependencies(units)).collect()
    assert [(r.target, r.column_1, r.column_2, r.usual_value, r.CRASH_ID, r.VEH_MAKE_ID) for r in broken] == [
        ("VEH_MAKE_ID", "VEH_MOD_ID", None, "FORD", 99, "HONDA")
    ]


def test_pairs_only_where_no_single_column_is_enough(spark):
    rows = [unit(c, INCAP_INJRY_CNT=a, POSS_INJRY_CNT=b, TOT_INJRY_CNT=a + b) for c in range(10) for a in range(3) for b in range(3)]
    found = _found(table(spark, "units", [r | {"UNIT_NBR": k} for k, r in enumerate(rows)]))
    assert found[("TOT_INJRY_CNT", "INCAP_INJRY_CNT", "POSS_INJRY_CNT")] == (90, 0, 60)
    assert len(found) == 3 and all(two for _, _, two in found)


def test_tables_without_rules(spark):
    for rows in ([], [unit(1)], [unit(c, VEH_MAKE_ID="FORD", VEH_MOD_ID="FOCUS") for c in range(20)]):
        units = table(spark, "units", rows)
        assert _found(units) == {}
        broken = breaking_rows(units, find_dependencies(units))
        assert broken.columns == ["target", "column_1", "column_2", "usual_value", *units.columns] and broken.collect() == []


def test_whole_records_are_not_shuffled_to_find_their_kinds(spark):
    models = {"FOCUS": "FORD", "CIVIC": "HONDA"}
    rows = [unit(crash, VEH_MOD_ID=model, VEH_MAKE_ID=make) for crash in range(12) for model, make in models.items()]
    units = table(spark, "units", rows + [unit(99, VEH_MOD_ID="FOCUS", VEH_MAKE_ID="HONDA")] * 3)
    broken = breaking_rows(units, spark.createDataFrame([("VEH_MAKE_ID", "VEH_MOD_ID", None)], "target string, column_1 string, column_2 string"))
    assert "hashpartitioning(CRASH_ID" not in broken._jdf.queryExecution().executedPlan().toString()
    assert [(r.CRASH_ID, r.usual_value) for r in broken.collect()] == [(99, "FORD")]
