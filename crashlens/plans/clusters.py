"""Crashes linked through shared vehicles.

Crashes that share a valid VIN, directly or through a chain of other crashes, form one cluster: the
connected components of a graph in which every crash is linked to the first crash of each of its vehicles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.scalar import is_valid_vin
from crashlens.operators.components import connected_components
from crashlens.operators.joins import large

Tables = Mapping[str, DataFrame]


def vehicle_crash_clusters(tables: Tables) -> DataFrame:
    """One row per crash with a valid VIN and its cluster id, the smallest crash id of the cluster.

    A crash that shares no vehicle is its own cluster. Needs a checkpoint folder on the session.
    """
    seen = tables["units"].where(is_valid_vin("VIN")).select("VIN", "CRASH_ID").distinct().checkpoint()
    first = seen.groupBy("VIN").agg(F.min("CRASH_ID").alias("first")).checkpoint()
    links = seen.join(large(first), "VIN").select(F.col("CRASH_ID").alias("a"), F.col("first").alias("b"))
    return connected_components(links).toDF("CRASH_ID", "cluster_id")
