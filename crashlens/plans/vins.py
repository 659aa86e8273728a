"""Vehicles by their identification number (VIN): typing errors, and vehicles that two states share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.scalar import is_valid_vin
from crashlens.operators.joins import large
from crashlens.sources.versions import read_version, replace_version

LENGTH = 17
#: Summaries are exact up to 2^16 vehicles a state and off by a quarter of a percent beyond.
SKETCH_BITS = 16


def _variants(text: Column, length: int) -> Column:
    """The text with each of its characters left out, and the position of that character."""
    at = F.sequence(F.lit(1), F.lit(length))
    return F.transform(at, lambda i: F.struct(i.alias("at"), F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(length))).alias("rest")))


def vin_repair(units: DataFrame) -> DataFrame:
    """For each invalid VIN the one valid VIN on record that a single typing error turns into it.

    VINs are never compared in pairs. Two texts that differ in one character are equal without it, one that lost a character
    equals the other without it, and one that has a character too many is a valid VIN without it. So VINs meet by their
    texts without one character, of which only a hash is shuffled; those that meet are then compared. Invalid VINs that several
    valid ones explain, or none, are left out.
    """
    vins = units.where("VIN is not null").groupBy("VIN").agg(F.count("*").alias("n_rows"))
    valid = vins.where(is_valid_vin("VIN")).select(F.col("VIN").alias("suggested_vin"))
    wrong = vins.where(~is_valid_vin("VIN") & F.length("VIN").between(LENGTH - 1, LENGTH + 1)).select("VIN", F.length("VIN").alias("length"))
    anywhere = F.sequence(F.lit(1), F.lit(LENGTH))
    left_out = F.transform(anywhere, lambda i: F.struct(i.alias("at"), F.col("VIN").alias("rest")))
    too_many = F.transform(_variants(F.col("VIN"), LENGTH + 1), lambda v: F.struct(F.lit(0).alias("at"), v["rest"].alias("rest")))
    forms = F.when(F.col("length") == LENGTH, _variants(F.col("VIN"), LENGTH)).when(F.col("length") < LENGTH, left_out).otherwise(too_many)
    known = F.concat(_variants(F.col("suggested_vin"), LENGTH), F.array(F.struct(F.lit(0).alias("at"), F.col("suggested_vin").alias("rest"))))
    form = F.xxhash64("at", "rest").alias("form")
    known_forms = valid.select("suggested_vin", F.inline(known)).select("suggested_vin", form)
    pairs = wrong.select("VIN", F.inline(forms)).select("VIN", form).join(large(known_forms), "form").where(F.levenshtein("VIN", "suggested_vin") == 1)
    one = pairs.groupBy("VIN").agg(F.min("suggested_vin").alias("suggested_vin"), F.max("suggested_vin").alias("_last")).where("suggested_vin = _last")
    return one.join(large(vins), "VIN").select("VIN", "suggested_vin", "n_rows")


def state_summaries(units: DataFrame) -> DataFrame:
    """For each plate state a summary of fixed size of its valid VINs: state, vins (a theta sketch)."""
    state = F.upper(F.trim("VEH_LIC_STATE_ID"))
    rows = units.where(is_valid_vin("VIN")).select(state.alias("state"), "VIN").where("state rlike '^[A-Z]{2}$' and state != 'NA'")
    return rows.groupBy("state").agg(F.theta_sketch_agg("VIN", SKETCH_BITS).alias("vins"))


def add_to_summaries(folder: str, delivery: DataFrame, first: bool = False) -> DataFrame:
    """Add a delivery to the summaries kept in ``folder`` without reading earlier rows again, and return them."""
    summaries = state_summaries(delivery)
    if not first:
        both = summaries.union(read_version(delivery.sparkSession, folder))
        summaries = both.groupBy("state").agg(F.theta_union_agg("vins", SKETCH_BITS).alias("vins"))
    replace_version(summaries, folder)
    return read_version(delivery.sparkSession, folder)


def state_overlap(summaries: DataFrame) -> DataFrame:
    """Vehicles seen under both states of each pair, from one summary a state. There are 675 states at most."""
    a = summaries.select(F.col("state").alias("state_a"), F.col("vins").alias("_a"))
    b = summaries.select(F.col("state").alias("state_b"), F.col("vins").alias("_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).cast("double")
    return a.join(F.broadcast(b), F.col("state_a") < F.col("state_b")).select("state_a", "state_b", shared.alias("n_vins"))


# Exact counterpart, for checking the estimates.
EXACT_STATE_OVERLAP_SQL = """
WITH v AS (SELECT DISTINCT upper(trim(VEH_LIC_STATE_ID)) AS s, VIN FROM units
           WHERE regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}') AND regexp_full_match(upper(trim(VEH_LIC_STATE_ID)), '[A-Z]{2}') AND upper(trim(VEH_LIC_STATE_ID)) <> 'NA'),
n AS (SELECT a.s AS a, b.s AS b, count(*) AS n FROM v a JOIN v b ON a.VIN = b.VIN AND a.s < b.s GROUP BY 1, 2),
s AS (SELECT DISTINCT s FROM v)
SELECT x.s AS state_a, y.s AS state_b, CAST(coalesce(n, 0) AS DOUBLE) AS n_vins FROM s x JOIN s y ON x.s < y.s LEFT JOIN n ON n.a = x.s AND n.b = y.s
"""
