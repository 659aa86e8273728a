"""Removing repeated vehicle records keeps a task's memory to its share of them."""

from __future__ import annotations

from crashlens.plans.etl import units_deduplicated

from .builders import table, unit


def test_records_are_shuffled_once_and_compared_only_then(spark):
    rows = [unit(1), unit(1), unit(1, VEH_MAKE_ID="X"), unit(2), unit(None), unit(None)]
    found = units_deduplicated({"units": table(spark, "units", rows)})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert sorted((r.CRASH_ID or 0, r.VEH_MAKE_ID or "") for r in found.collect()) == [(0, ""), (1, ""), (1, "X"), (2, "")]
