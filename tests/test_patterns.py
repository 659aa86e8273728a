"""Confidence intervals against drawing crashes one by one, and studies of empty tables."""

from __future__ import annotations

import random

from crashlens.plans import patterns

from .builders import person, tables


def test_intervals_hold_the_middle_of_resampled_rates(spark):
    """At most 5% of resamples lie beyond either end, and at least half a percent reach it."""
    rng = random.Random(2)
    rows, crashes = [], []
    for crash in range(80):
        people, dead = rng.choice([(1, 0), (2, 0), (2, 1), (3, 0), (9, 6)])
        crashes.append((people, dead))
        rows += [person(crash, prsn=k, PRSN_REST_ID="NONE", PRSN_INJRY_SEV_ID="KILLED" if k < dead else "UNKNOWN") for k in range(people)]
    rows += rows[:9] + [person(c, prsn=99, PRSN_REST_ID=None, PRSN_INJRY_SEV_ID="KILLED") for c in range(29)]
    found = {r.PRSN_REST_ID: r for r in patterns.death_rate_intervals(tables(spark, persons=rows)).collect()}
    r = found["NONE"]
    assert (r.n_crashes, r.n_persons, r.n_killed) == (80, sum(p for p, _ in crashes), sum(d for _, d in crashes))
    assert (found[None].killed_rate, found[None].low, found[None].high) == (1.0, None, None)
    draws = [rng.choices(crashes, k=80) for _ in range(20_000)]
    rates = [sum(d for _, d in draw) / sum(p for p, _ in draw) for draw in draws]
    for beyond, reached in ((lambda x: x < r.low, lambda x: x <= r.low), (lambda x: x > r.high, lambda x: x >= r.high)):
        assert sum(map(beyond, rates)) <= 0.05 * len(rates) and sum(map(reached, rates)) >= 0.005 * len(rates)


def test_empty_tables(spark):
    data = tables(spark)
    for study in (patterns.death_rate_intervals, patterns.risk_factor_sets, patterns.make_death_ratio, patterns.matched_belt_effect):
        assert study(data).collect() == []
    assert [(r.all_makes, r.n_persons) for r in patterns.severity_subtotals(data).collect()] in ([], [(True, 0)])
