"""Crash clusters against a brute-force union-find; the risk model against held-out AUC."""

from __future__ import annotations

import duckdb

from crashlens import queries
from crashlens.plans.clusters import vehicle_crash_clusters
from crashlens.plans.risk_model import fatality_risk_model
from crashlens.sources import open_tables

from .builders import tables, unit
from .conftest import data_dir

VIN_A, VIN_B, VIN_C = "1HGCM82633A004352", "2FTRX18W1XCA01234", "3VWFE21C04M000001"


def brute_force_clusters(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for vin, crash in edges:
        a, b = find(("v", vin)), find(("c", crash))
        if a != b:
            parent[a] = b
    members = {}
    for _, crash in edges:
        members.setdefault(find(("c", crash)), set()).add(crash)
    return {c: min(m) for m in members.values() for c in m}


def test_chain_of_shared_vins_is_one_cluster(spark):
    u = [unit(crash=5, VIN=VIN_A), unit(crash=3, VIN=VIN_A), unit(crash=3, unit_nbr=2, VIN=VIN_B),
         unit(crash=9, VIN=VIN_B), unit(crash=7, VIN=VIN_C), unit(crash=8, VIN="UNKNOWN"), unit(crash=8, VIN="0")]
    got = {r["CRASH_ID"]: r["cluster_id"] for r in vehicle_crash_clusters(tables(spark, units=u)).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 7: 7}


def test_clusters_match_union_find_on_table(spark):
    root = data_dir("sf0.01")
    edges = duckdb.sql(
        f"SELECT DISTINCT VIN, CRASH_ID FROM '{root}/units.parquet' "
        "WHERE regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}')"
    ).fetchall()
    got = {r["CRASH_ID"]: r["cluster_id"] for r in queries.vehicle_crash_clusters(spark, root).collect()}
    assert got == brute_force_clusters(edges)


def auc(labels, scores):
    ranked = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(lbl for _, lbl in ranked[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_risk_model_ranks_held_out_people(spark):
    t = open_tables(spark, data_dir("sf0.1"), "parquet", ["persons", "units"])
    scored = fatality_risk_model(t).collect()
    assert scored and all(r["CRASH_ID"] % 5 == 0 for r in scored)
    assert all(0.0 <= r["score"] <= 1.0 for r in scored)
    assert auc([r["label"] for r in scored], [r["score"] for r in scored]) >= 0.70


def test_held_out_auc_matches_brute_force(spark):
    from crashlens.plans.risk_model import held_out_auc

    rows = [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.3), (0, 0.2), (1, 0.2)]
    df = spark.createDataFrame(rows, "label int, score double")
    assert abs(held_out_auc(df) - auc([r[0] for r in rows], [r[1] for r in rows])) < 1e-9
