"""Operators and column functions: semantics, laws, and plan shape."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crashlens.functions import damage_level, is_valid_vin, normalise_text, safe_int, zip5
from crashlens.operators import (
    count_pairs,
    except_distinct,
    join_multiway,
    most_frequent_per_group,
    rank_slice,
    top_k_by_measure,
)
from crashlens import operator_queries, queries
from crashlens.schemas import TABLE_NAMES

from .conftest import data_dir


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


@pytest.mark.parametrize(
    "text,expected",
    [("98", 98), (" 98 ", 98), ("98.5", 98), ("+7", 7), ("-3", -3), ("98.", 98), ("TX", None), ("NA", None),
     ("1e2", None), ("", None), ("99999999999", None), (None, None), (" tx", None), ("2147483647", 2147483647)],
)
def test_safe_int(spark, text, expected):
    assert one_column(spark, [text]).select(safe_int("v")).first()[0] == expected


def test_safe_int_never_fails_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    values = ["x" * 50, "--1", "1-", "١٢", "0x1F", " ", "+", "."]
    assert one_column(spark, values).select(safe_int("v").alias("i")).where("i IS NOT NULL").count() == 0


@pytest.mark.parametrize(
    "label,level",
    [("DAMAGED 7 HIGHEST", 7), ("DAMAGED 10", 10), ("DAMAGED 4 ", 4), ("DAMAGED 1 MINIMUM", 1), ("NO DAMAGE", None),
     ("NA", None), (None, None), ("damaged 5", None)],
)
def test_damage_level(spark, label, level):
    assert one_column(spark, [label]).select(damage_level("v")).first()[0] == level


def test_vin_rule(spark):
    vins = ["1HGCM82633A004352", "1HGCM82633A00435", "1HGCM82633A00435I", "1hgcm82633a004352", "UNKNOWN", "0",
            "1HGCM82633A004352\n"]
    got = [r[0] for r in one_column(spark, vins).select(is_valid_vin("v")).collect()]
    assert got == [True, False, False, False, False, False, False]


def test_normalise_text_folds_case_and_spacing(spark):
    variants = ["speeding", " SPEEDING ", "Speeding", "SPEEDING\t", "  FAILED TO CONTROL  SPEED "]
    got = [r[0] for r in one_column(spark, variants).select(normalise_text("v")).collect()]
    assert got == ["SPEEDING"] * 4 + ["FAILED TO CONTROL SPEED"]


@pytest.mark.parametrize(
    "text,expected",
    [("75067", "75067"), ("4410", "04410"), ("31840-0917", "31840"), ("318400917", None), ("31840 0917", None), ("00000", None),
     ("ABCDE", None), (None, None), (" 75067 ", "75067")],
)
def test_zip5(spark, text, expected):
    assert one_column(spark, [text]).select(zip5("v")).first()[0] == expected


@pytest.mark.parametrize(
    "text,hour",
    [("09:30", 9), ("0930", 9), ("9:05", 9), ("23:59", 23), ("00:00", 0), ("24:00", None), ("12:60", None),
     ("930", 9), ("abc", None), ("", None), (None, None), ("1:2", None)],
)
def test_death_hour(spark, text, hour):
    from crashlens.plans.outcomes import death_hour

    assert one_column(spark, [text]).select(death_hour("v")).first()[0] == hour


@pytest.mark.parametrize(
    "text,band",
    [("0.000", "zero"), (".000", "zero"), ("0.05", "below_0.08"), (".080", "0.08_to_0.15"), ("0.149", "0.08_to_0.15"),
     ("0.15", "0.15_plus"), ("0.3", "0.15_plus"), ("POS", "unreadable"), ("-0.1", "unreadable")],
)
def test_bac_band(spark, text, band):
    from crashlens.plans.outcomes import bac_band

    assert one_column(spark, [text]).select(bac_band("v")).first()[0] == band


def _random_side(spark, rng, n, keys, labels):
    rows = [(rng.choice(keys), rng.choice(labels), rng.choice([None, 0, 1, 2, 5])) for _ in range(n)]
    return spark.createDataFrame(rows, "k long, label string, w int")


def test_count_pairs_equals_plain_join(spark):
    rng = random.Random(7)
    keys = [1, 2, 3, 4, 5, 99]
    a = _random_side(spark, rng, 120, keys, ["x", "y", None])
    b = _random_side(spark, rng, 90, keys, ["p", "q"])
    c = _random_side(spark, rng, 40, keys[:4], ["z"])
    got = count_pairs(
        [a.select("k", "label"), b.select("k", F.col("label").alias("other")), c.select("k")], on=["k"], by=["label", "other"]
    )
    plain = join_multiway(
        [a.select("k", "label"), b.select("k", F.col("label").alias("other")), c.select("k")], ["k"]
    ).groupBy("label", "other").count()
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_count_pairs_weighted_sum_keeps_null_semantics(spark):
    rng = random.Random(11)
    a = _random_side(spark, rng, 60, [1, 2, 3], ["x", "y"])
    b = _random_side(spark, rng, 60, [1, 2, 3, 4], ["p"])
    got = count_pairs([a.select("k", "label"), b.select("k", "w")], on=["k"], by=["label"], weights={1: F.col("w")})
    plain = a.select("k", "label").join(b.select("k", "w"), "k").groupBy("label").agg(F.sum("w").alias("n"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    only_null = spark.createDataFrame([(1, None)], "k long, w int")
    nulls = count_pairs([a.select("k", "label"), only_null], on=["k"], by=["label"], weights={1: F.col("w")})
    assert {r["n"] for r in nulls.collect()} == {None}


def test_count_pairs_on_a_hot_key_never_materialises_pairs(spark):
    # One crash holds most rows of both sides: 3,000 x 2,000 pairs in a single key.
    units = spark.range(3000).selectExpr("CAST(7 AS BIGINT) AS k", "CAST(id % 3 AS STRING) AS make")
    persons = spark.range(2000).selectExpr("CAST(CASE WHEN id < 1990 THEN 7 ELSE id END AS BIGINT) AS k")
    got = {r["make"]: r["n"] for r in count_pairs([units, persons], on=["k"], by=["make"]).collect()}
    assert got == {"0": 1000 * 1990, "1": 1000 * 1990, "2": 1000 * 1990}
    plan = count_pairs([units, persons], on=["k"], by=["make"])._jdf.queryExecution().optimizedPlan().toString()
    # Both sides are aggregated to one row per key before they meet.
    assert plan.count("Aggregate") >= 3


def test_rank_slice_is_top_five_minus_top_two(spark):
    counts = spark.createDataFrame([(m, n) for m, n in zip("ABCDEFG", [9, 9, 7, 7, 5, 3, 1])], "make string, n long")
    band = [r["make"] for r in rank_slice(counts, "n", "make", 3, 5).orderBy("rank").collect()]
    top5 = top_k_by_measure(counts, "n", "make", 5).select("make")
    top2 = top_k_by_measure(counts, "n", "make", 2).select("make")
    assert band == ["C", "D", "E"]
    assert sorted(r[0] for r in except_distinct(top5, top2).collect()) == band


def test_most_frequent_per_group_one_row_on_ties(spark):
    df = spark.createDataFrame([("g", "b", 2), ("g", "a", 2), ("h", "z", 1)], "grp string, v string, n long")
    assert sorted(map(tuple, most_frequent_per_group(df, "grp", "v").collect())) == [("g", "a", 2), ("h", "z", 1)]


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.01")
    base = queries.fatal_no_airbag_makes(spark, root).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert queries.fatal_no_airbag_makes(spark, root).collect() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


# Queries that run jobs while they are built (they write, checkpoint or fit a model).
EAGER = {
    "person_unit_wide", "units_deduplicated", "quarantine_bad_units", "crash_report_coded", "crash_report_asked",
    "vehicle_crash_clusters", "fatality_risk_model",
}
PLAN_QUERIES = sorted(
    [("queries", n) for n, f in vars(queries).items() if callable(f) and not n.startswith("_")
     and getattr(f, "__module__", "") == queries.__name__ and n not in EAGER]
    + [("operator_queries", n) for n, f in vars(operator_queries).items() if callable(f) and not n.startswith("_")
       and getattr(f, "__module__", "") == operator_queries.__name__]
)


@pytest.mark.parametrize("module,name", PLAN_QUERIES, ids=[f"{m}.{n}" for m, n in PLAN_QUERIES])
def test_plans_have_no_python_udf_or_cartesian_product(spark, module, name):
    fn = getattr(queries if module == "queries" else operator_queries, name)
    plan = fn(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_plan_check_covers_the_read_only_queries():
    assert len(PLAN_QUERIES) >= 85


def test_scans_prune_columns_and_push_filters(spark):
    df = queries.two_wheeler_units(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<VEH_BODY_STYL_ID:string>" in plan
    assert "PushedFilters: [IsNotNull(VEH_BODY_STYL_ID), StringContains(VEH_BODY_STYL_ID,MOTORCYCLE)]" in plan


def test_building_an_analysis_runs_no_job(spark):
    tracker = spark.sparkContext.statusTracker()
    from crashlens.plans import asked, coded
    from crashlens.sources import open_tables

    tables = open_tables(spark, data_dir("sf0.001"), "parquet", TABLE_NAMES)
    before = len(tracker.getJobIdsForGroup(None))
    coded.speeding_makes(tables)
    asked.speeding_makes_by_driver(tables)
    coded.injury_makes_3rd_to_5th(tables)
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_pair_counts_beyond_long_stay_exact(spark):
    side = spark.createDataFrame([(1, "x", 3 * 10**9), (1, "y", 2 * 10**9)], "k int, v string, w long")
    found = count_pairs([side, side.drop("v"), side.drop("v")], on=["k"], by=["v"], weights={i: F.col("w") for i in range(3)}, exact=True)
    assert {r.v: int(r.n) for r in found.collect()} == {"x": 3 * 10**9 * (5 * 10**9) ** 2, "y": 2 * 10**9 * (5 * 10**9) ** 2}
