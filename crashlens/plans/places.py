"""Where crashes happen and where their vehicles are taken. Positions are degrees, north and east positive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.scalar import normalise_text
from crashlens.operators.joins import large

Tables = Mapping[str, DataFrame]

EARTH_KM = 6371.0


def _positions(rows: DataFrame, key: str | Column) -> DataFrame:
    """The distinct positions of each key; rows without a position on the globe have none."""
    valid = rows.where("LATITUDE between -90 and 90 and LONGITUDE between -180 and 180")
    return valid.select(key, "LATITUDE", "LONGITUDE").distinct()


def crash_hotspots(tables: Tables) -> DataFrame:
    """Severe crashes by cells of a hundredth of a degree, and how far the 3 x 3 cells around each stand out (Getis-Ord Gi*)."""
    severe = tables["persons"].where("PRSN_INJRY_SEV_ID in ('KILLED', 'INCAPACITATING INJURY')").select("CRASH_ID", F.lit(1).alias("severe")).distinct()
    cell = [F.floor(F.col(c) * 100).cast("int").alias(name) for c, name in (("LATITUDE", "lat_cell"), ("LONGITUDE", "lon_cell"))]
    crashes = _positions(tables["crash_locations"], "CRASH_ID").select("CRASH_ID", *cell).distinct()
    cells = crashes.join(large(severe), "CRASH_ID", "left").groupBy("lat_cell", "lon_cell").agg(F.count("*").alias("n_crashes"), F.count("severe").alias("n_severe"))

    near = F.array(F.lit(-1), F.lit(0), F.lit(1))
    around = cells.select("lat_cell", "lon_cell", "n_severe", F.explode(near).alias("north")).select("*", F.explode(near).alias("east"))
    around = around.groupBy((F.col("lat_cell") + F.col("north")).alias("lat_cell"), (F.col("lon_cell") + F.col("east")).alias("lon_cell"))
    around = around.agg(F.count("*").alias("w"), F.sum("n_severe").alias("s"))
    every = cells.agg(F.struct(F.count("*").alias("n"), F.avg("n_severe").alias("mean"), F.stddev_pop("n_severe").alias("spread"))).scalar()
    w, n = F.col("w"), F.col("every.n")
    spread = F.col("every.spread") * F.sqrt((n * w - w * w) / (n - 1))
    z = F.when((F.col("every.spread") > 0) & (w < n), (F.col("s") - F.col("every.mean") * w) / spread)
    return cells.join(around, ["lat_cell", "lon_cell"]).withColumn("every", every).select("lat_cell", "lon_cell", "n_crashes", "n_severe", z.alias("z"))


CRASH_HOTSPOTS_SQL = """
WITH k AS (SELECT DISTINCT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY')),
c AS (SELECT DISTINCT CRASH_ID, CAST(floor(LATITUDE * 100) AS INTEGER) AS a, CAST(floor(LONGITUDE * 100) AS INTEGER) AS o FROM crash_locations
      WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180),
g AS (SELECT a, o, count(*) AS n, count(*) FILTER (CRASH_ID IN (SELECT CRASH_ID FROM k)) AS s FROM c GROUP BY 1, 2),
t AS (SELECT count(*) AS n, avg(s) AS m, stddev_pop(s) AS d FROM g),
b AS (SELECT x.a, x.o, count(*) AS w, sum(y.s) AS s FROM g x JOIN g y ON abs(x.a - y.a) <= 1 AND abs(x.o - y.o) <= 1 GROUP BY 1, 2)
SELECT g.a AS lat_cell, g.o AS lon_cell, g.n AS n_crashes, g.s AS n_severe,
       CASE WHEN d > 0 AND w < t.n THEN (b.s - m * w) / (d * sqrt((t.n * w - w * w) / (t.n - 1))) END AS z FROM g JOIN b USING (a, o), t
"""


def transporter_distance(tables: Tables) -> DataFrame:
    """How far each transporter takes the vehicles it removes: the shortest way from a position of the crash to one of the destination.

    Names, destinations and places are compared without regard to case and spacing.
    """

    def named(column: str) -> Column:
        text = normalise_text(column)
        return F.when(~text.isin("", "NA"), text)

    rows = tables["units"].select("CRASH_ID", "UNIT_NBR", named("VEH_TRANSP_NAME").alias("transporter"), named("VEH_TRANSP_DEST").alias("place"))
    rows = rows.where("transporter is not null").distinct()
    places = _positions(tables["tow_places"], named("PLACE").alias("place")).toDF("place", "to_lat", "to_lon")
    north, east = F.radians(F.col("to_lat") - F.col("LATITUDE")) / 2, F.radians(F.col("to_lon") - F.col("LONGITUDE")) / 2
    bend = F.pow(F.sin(north), F.lit(2)) + F.cos(F.radians("LATITUDE")) * F.cos(F.radians("to_lat")) * F.pow(F.sin(east), F.lit(2))
    km = 2 * EARTH_KM * F.asin(F.sqrt(F.when(bend > 1, 1.0).otherwise(bend)))
    ways = rows.join(places, "place", "left").join(large(_positions(tables["crash_locations"], "CRASH_ID")), "CRASH_ID", "left")
    units = ways.groupBy("transporter", "CRASH_ID", "UNIT_NBR").agg(F.min(km).alias("km"))
    return units.groupBy("transporter").agg(F.count("*").alias("n_units"), F.count("km").alias("n_measured"), F.avg("km").alias("mean_km"), F.max("km").alias("max_km"))


TRANSPORTER_DISTANCE_SQL = r"""
WITH u AS (SELECT DISTINCT CRASH_ID AS c, UNIT_NBR AS u, upper(trim(regexp_replace(VEH_TRANSP_NAME, '\s+', ' ', 'g'))) AS t, upper(trim(regexp_replace(VEH_TRANSP_DEST, '\s+', ' ', 'g'))) AS p FROM units),
l AS (SELECT CRASH_ID AS c, LATITUDE AS a, LONGITUDE AS o FROM crash_locations WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180),
w AS (SELECT upper(trim(regexp_replace(PLACE, '\s+', ' ', 'g'))) AS p, LATITUDE AS a, LONGITUDE AS o FROM tow_places WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180),
d AS (SELECT t, u.c, u, min(2 * 6371 * asin(sqrt(pow(sin(radians(w.a - l.a) / 2), 2) + cos(radians(l.a)) * cos(radians(w.a)) * pow(sin(radians(w.o - l.o) / 2), 2)))) AS km
      FROM u LEFT JOIN w ON w.p = u.p AND u.p NOT IN ('', 'NA') LEFT JOIN l ON l.c = u.c WHERE t NOT IN ('', 'NA') GROUP BY ALL)
SELECT t AS transporter, count(*) AS n_units, count(km) AS n_measured, avg(km) AS mean_km, max(km) AS max_km FROM d GROUP BY 1
"""
