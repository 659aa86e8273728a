"""Joins whose sides grow with the number of crashes never send one of them whole to every task."""

from __future__ import annotations

import pytest

from crashlens.plans import outcomes, patterns, vins

from .builders import tables


@pytest.mark.parametrize(
    ("study", "joins"),
    [
        (outcomes.killed_by_make_and_body_style, 1),
        (outcomes.unlicensed_driver_share_by_plate_state, 1),
        (lambda t: vins.vin_repair(t["units"]), 2),
        (patterns.risk_factor_sets, 2),
        (patterns.severity_subtotals, 1),
    ],
    ids=["killed", "unlicensed", "vin_repair", "risk_factor_sets", "severity_subtotals"],
)
def test_both_sides_are_shuffled(spark, study, joins):
    plan = study(tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") >= joins
