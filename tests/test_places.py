"""Distances and crowded cells on positions worked out by hand."""

from __future__ import annotations

import math

from crashlens.plans import places

from .builders import person, tables, unit


def test_distance_is_the_shortest_to_a_known_place(spark):
    """One degree of a great circle is 111.19 km. Units without a known place or crash position are counted, not measured."""
    rows = [unit(1, VEH_TRANSP_NAME=" best  Towing", VEH_TRANSP_DEST="lot a"), unit(1, VEH_TRANSP_NAME="BEST TOWING", VEH_TRANSP_DEST="LOT B")]
    rows += [unit(1, 2, VEH_TRANSP_NAME="Best Towing", VEH_TRANSP_DEST="NA"), unit(2, VEH_TRANSP_NAME="BEST TOWING", VEH_TRANSP_DEST="LOT A"), unit(3, VEH_TRANSP_NAME="NA")]
    data = tables(spark, units=rows) | {
        "crash_locations": spark.createDataFrame([(1, 0.0, 0.0), (1, 95.0, 0.0), (3, 0.0, 0.0)], "CRASH_ID long, LATITUDE double, LONGITUDE double"),
        "tow_places": spark.createDataFrame([("Lot  A", 0.0, 3.0), ("LOT B", 1.0, 0.0), ("LOT B", None, 0.0)], "PLACE string, LATITUDE double, LONGITUDE double"),
    }
    (found,) = places.transporter_distance(data).collect()
    assert (found.transporter, found.n_units, found.n_measured) == ("BEST TOWING", 3, 1)
    assert math.isclose(found.max_km, 6371 * math.pi / 180) and found.mean_km == found.max_km


def test_cells_without_contrast_have_no_score(spark):
    where = spark.createDataFrame([(1, 30.001, -97.001), (1, 30.001, -97.001), (2, 40.0, -97.0), (3, None, 1.0)], "CRASH_ID long, LATITUDE double, LONGITUDE double")
    quiet = places.crash_hotspots(tables(spark) | {"crash_locations": where}).collect()
    assert sorted(map(tuple, quiet)) == [(3000, -9701, 1, 0, None), (4000, -9700, 1, 0, None)]
    data = tables(spark, persons=[person(2, PRSN_INJRY_SEV_ID="KILLED"), person(2, PRSN_INJRY_SEV_ID="KILLED")]) | {"crash_locations": where}
    assert {(r.n_severe, r.z) for r in places.crash_hotspots(data).collect()} == {(0, -1.0), (1, 1.0)}
