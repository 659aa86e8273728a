"""The ten road-safety analyses in their crash-level form (the report's ``coded`` variant).

Every join here is on ``CRASH_ID`` alone, so a count after a join counts *row
combinations* within a crash (a unit paired with every person of its crash), repeated
rows count, and placeholder labels are removed only where each analysis says so. Ties are
broken by label in code-point order, NULL last, so every answer is deterministic.

Row combinations are never materialised: :func:`crashlens.operators.count_pairs` reduces
each side to a count per crash and multiplies, which keeps the mass-event crash (thousands
of persons times thousands of units) to one row per side.

Each function takes a mapping of table name to DataFrame and returns a lazy DataFrame.
Each ``*_SQL`` constant states the same answer for DuckDB over views named after the
tables, written with plain joins, as an independent check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.scalar import is_integer_text
from crashlens.plans.sqltext import SQL_SAFE_INT, sql_list
from crashlens.operators import (
    count_pairs,
    count_rows,
    filter_by_top_values,
    group_count,
    most_frequent_per_group,
    rank_slice,
    top_k_by_key,
    top_k_by_measure,
    top_one,
)
from crashlens.schemas import (
    BODY_STYLE_PLACEHOLDERS,
    DAMAGE_SCALE_FLOOR,
    DAMAGE_SCALE_PLACEHOLDERS,
    ETHNICITY_PLACEHOLDERS,
    INSURED,
    LICENSED,
)

Tables = Mapping[str, DataFrame]

def male_death_records(tables: Tables, min_deaths_exclusive: int = 2) -> DataFrame:
    """Number of persons rows of males whose death counter exceeds two."""
    p = tables["persons"]
    return count_rows(p.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > min_deaths_exclusive)))


MALE_DEATH_RECORDS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM persons WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2
"""


def two_wheeler_units(tables: Tables, text: str = "MOTORCYCLE") -> DataFrame:
    """Number of units rows whose body style contains ``MOTORCYCLE`` (police motorcycles too)."""
    return count_rows(tables["units"].where(F.col("VEH_BODY_STYL_ID").contains(text)))


TWO_WHEELER_UNITS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""


def _killed_drivers_without_airbag(persons: DataFrame) -> DataFrame:
    return persons.where(
        (F.col("PRSN_TYPE_ID") == "DRIVER")
        & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
        & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    )


def fatal_no_airbag_makes(tables: Tables, k: int = 5) -> DataFrame:
    """Top makes by (unit, person) pairs of a crash where a driver died and no airbag deployed."""
    units = tables["units"].where(F.col("VEH_MAKE_ID") != "NA").select("CRASH_ID", "VEH_MAKE_ID")
    killed = _killed_drivers_without_airbag(tables["persons"]).select("CRASH_ID")
    pairs = count_pairs([units, killed], on=["CRASH_ID"], by=["VEH_MAKE_ID"])
    return top_k_by_measure(pairs, "n", "VEH_MAKE_ID", k)


FATAL_NO_AIRBAG_MAKES_SQL = """
WITH c AS (
  SELECT u.VEH_MAKE_ID, count(*) AS n
  FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID
  WHERE u.VEH_MAKE_ID <> 'NA' AND p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED'
    AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
  GROUP BY u.VEH_MAKE_ID
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rank,
         VEH_MAKE_ID, CAST(n AS BIGINT) AS n FROM c
)
SELECT * FROM r WHERE rank <= 5 ORDER BY rank
"""


def licensed_hit_and_run(tables: Tables) -> DataFrame:
    """Number of (licensed person, hit-and-run unit) pairs sharing a crash."""
    persons = tables["persons"].where(F.col("DRVR_LIC_TYPE_ID").isin(LICENSED)).select("CRASH_ID")
    units = tables["units"].where(F.col("VEH_HNR_FL") == "Y").select("CRASH_ID")
    pairs = count_pairs([persons, units], on=["CRASH_ID"])
    return pairs.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


LICENSED_HIT_AND_RUN_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID
WHERE p.DRVR_LIC_TYPE_ID IN ({sql_list(LICENSED)}) AND u.VEH_HNR_FL = 'Y'
"""


def top_state_without_females(tables: Tables) -> DataFrame:
    """Licence state with the most persons rows whose gender is known and not ``FEMALE``."""
    p = tables["persons"].where(F.col("PRSN_GNDR_ID") != "FEMALE")
    return top_one(group_count(p, "DRVR_LIC_STATE_ID"), "n", "DRVR_LIC_STATE_ID")


TOP_STATE_WITHOUT_FEMALES_SQL = """
SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS n
FROM persons WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY n DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
"""


def injury_makes_3rd_to_5th(tables: Tables, first: int = 3, last: int = 5) -> DataFrame:
    """Makes ranked 3rd to 5th by person casualties credited to every unit of the crash."""
    persons = tables["persons"].select(
        "CRASH_ID", (F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).alias("casualties")
    )
    units = tables["units"].select("CRASH_ID", "VEH_MAKE_ID")
    sums = count_pairs([units, persons], on=["CRASH_ID"], by=["VEH_MAKE_ID"], weights={1: F.col("casualties")})
    return rank_slice(sums, "n", "VEH_MAKE_ID", first, last)


INJURY_MAKES_3RD_TO_5TH_SQL = """
WITH c AS (
  SELECT u.VEH_MAKE_ID, sum(p.TOT_INJRY_CNT + p.DEATH_CNT) AS n
  FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID
  GROUP BY u.VEH_MAKE_ID
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rank,
         VEH_MAKE_ID, CAST(n AS BIGINT) AS n FROM c
)
SELECT * FROM r WHERE rank BETWEEN 3 AND 5 ORDER BY rank
"""


def top_ethnicity_by_body_style(tables: Tables) -> DataFrame:
    """For each body style, the commonest ethnicity over (unit, person) pairs of a crash."""
    persons = tables["persons"].where(~F.col("PRSN_ETHNICITY_ID").isin(ETHNICITY_PLACEHOLDERS))
    units = tables["units"].where(~F.col("VEH_BODY_STYL_ID").isin(BODY_STYLE_PLACEHOLDERS))
    pairs = count_pairs(
        [units.select("CRASH_ID", "VEH_BODY_STYL_ID"), persons.select("CRASH_ID", "PRSN_ETHNICITY_ID")],
        on=["CRASH_ID"],
        by=["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"],
    )
    return most_frequent_per_group(pairs, "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_BY_BODY_STYLE_SQL = f"""
WITH c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
  FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID
  WHERE p.PRSN_ETHNICITY_ID NOT IN ({sql_list(ETHNICITY_PLACEHOLDERS)})
    AND u.VEH_BODY_STYL_ID NOT IN ({sql_list(BODY_STYLE_PLACEHOLDERS)})
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC, PRSN_ETHNICITY_ID ASC) AS rn FROM c
)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, CAST(n AS BIGINT) AS n FROM r WHERE rn = 1
"""


def _alcohol_flagged(units: DataFrame, factor_columns=("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")) -> DataFrame:
    cond = None
    for c in factor_columns:
        term = F.col(c).contains("ALCOHOL")
        cond = term if cond is None else (cond | term)
    return units.where(cond)


def alcohol_zip_codes(tables: Tables, k: int = 5) -> DataFrame:
    """Top driver ZIP codes by (person, alcohol-flagged unit) pairs sharing a crash."""
    persons = tables["persons"].where(F.col("DRVR_ZIP").isNotNull()).select("CRASH_ID", "DRVR_ZIP")
    units = _alcohol_flagged(tables["units"]).select("CRASH_ID")
    pairs = count_pairs([persons, units], on=["CRASH_ID"], by=["DRVR_ZIP"])
    return top_k_by_measure(pairs, "n", "DRVR_ZIP", k)


ALCOHOL_ZIP_CODES_SQL = """
WITH c AS (
  SELECT p.DRVR_ZIP, count(*) AS n
  FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID
  WHERE p.DRVR_ZIP IS NOT NULL
    AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'))
  GROUP BY p.DRVR_ZIP
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, DRVR_ZIP ASC NULLS LAST) AS INTEGER) AS rank,
         DRVR_ZIP, CAST(n AS BIGINT) AS n FROM c
)
SELECT * FROM r WHERE rank <= 5 ORDER BY rank
"""


def _insured_severe_by_label(units: DataFrame) -> DataFrame:
    cond = F.col("FIN_RESP_TYPE_ID").isin(INSURED)
    for c in ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"):
        cond = cond & (F.col(c) > F.lit(DAMAGE_SCALE_FLOOR)) & ~F.col(c).isin(DAMAGE_SCALE_PLACEHOLDERS)
    return units.where(cond)


def insured_severe_no_property(tables: Tables) -> DataFrame:
    """Crash ids pairing insured units damaged above ``'DAMAGED 4'`` (text order) with ``'NONE'`` notes.

    One row per crash with n, its number of (unit, damages) pairs; the report repeats each
    id n times, once per pair.
    """
    units = _insured_severe_by_label(tables["units"]).select("CRASH_ID")
    damages = tables["damages"].where(F.col("DAMAGED_PROPERTY") == "NONE").select("CRASH_ID")
    return count_pairs([units, damages], on=["CRASH_ID"], by=["CRASH_ID"])


INSURED_SEVERE_NO_PROPERTY_SQL = f"""
SELECT u.CRASH_ID, CAST(count(*) AS BIGINT) AS n
FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
WHERE u.FIN_RESP_TYPE_ID IN ({sql_list(INSURED)})
  AND u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_1_ID NOT IN ({sql_list(DAMAGE_SCALE_PLACEHOLDERS)})
  AND u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_2_ID NOT IN ({sql_list(DAMAGE_SCALE_PLACEHOLDERS)})
  AND d.DAMAGED_PROPERTY = 'NONE'
GROUP BY u.CRASH_ID
"""


def top_vehicle_colors(tables: Tables, k: int = 10) -> DataFrame:
    """The k colours with most units rows, ``'NA'`` and NULL left out, ranked."""
    units = tables["units"].where(F.col("VEH_COLOR_ID") != "NA")
    return top_k_by_measure(group_count(units, "VEH_COLOR_ID"), "n", "VEH_COLOR_ID", k)


TOP_VEHICLE_COLORS_SQL = """
WITH c AS (SELECT VEH_COLOR_ID, count(*) AS n FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, VEH_COLOR_ID ASC NULLS LAST) AS INTEGER) AS rank,
             VEH_COLOR_ID, CAST(n AS BIGINT) AS n FROM c)
SELECT * FROM r WHERE rank <= 10 ORDER BY rank
"""


def top_states_by_name(tables: Tables, k: int = 25) -> DataFrame:
    """The k alphabetically last non-numeric plate state codes, with their units row counts.

    Counts do not affect the choice: states are chosen by name alone.
    """
    units = tables["units"].where(F.col("VEH_LIC_STATE_ID").isNotNull() & ~is_integer_text("VEH_LIC_STATE_ID"))
    return top_k_by_key(group_count(units, "VEH_LIC_STATE_ID"), "VEH_LIC_STATE_ID", k, extra=["n"])


TOP_STATES_BY_NAME_SQL = f"""
WITH c AS (
  SELECT VEH_LIC_STATE_ID, count(*) AS n FROM units
  WHERE VEH_LIC_STATE_ID IS NOT NULL AND {SQL_SAFE_INT.format(c="VEH_LIC_STATE_ID")} IS NULL
  GROUP BY 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY VEH_LIC_STATE_ID DESC) AS INTEGER) AS rank, VEH_LIC_STATE_ID,
         CAST(n AS BIGINT) AS n FROM c
)
SELECT * FROM r WHERE rank <= 25 ORDER BY rank
"""


def speeding_makes(tables: Tables, k: int = 5, n_colors: int = 10, n_states: int = 25) -> DataFrame:
    """Top makes over (unit, charge, person) triples of a crash: speed charge, licensed person,
    unit colour among the commonest, plate state among the alphabetically last codes.

    The colour and state sets are derived from all units in the same plan and broadcast
    (their sizes are bounded by ``n_colors`` and ``n_states``); nothing is collected. Makes are ranked
    by exact counts; ``n`` is NULL where a count exceeds a long.
    """
    units = tables["units"]
    colors = top_vehicle_colors(tables, n_colors)
    states = top_states_by_name(tables, n_states)
    chosen = filter_by_top_values(units, "VEH_COLOR_ID", colors)
    chosen = filter_by_top_values(chosen, "VEH_LIC_STATE_ID", states)
    charges = tables["charges"].where(F.col("CHARGE").contains("SPEED")).select("CRASH_ID")
    persons = tables["persons"].where(F.col("DRVR_LIC_TYPE_ID").isin(LICENSED)).select("CRASH_ID")
    triples = count_pairs(
        [chosen.select("CRASH_ID", "VEH_MAKE_ID"), charges, persons], on=["CRASH_ID"], by=["VEH_MAKE_ID"], exact=True
    )
    return top_k_by_measure(triples, "n", "VEH_MAKE_ID", k).withColumn("n", F.col("n").try_cast("long"))


SPEEDING_MAKES_SQL = f"""
WITH colors AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
), states AS (
  SELECT DISTINCT VEH_LIC_STATE_ID FROM units
  WHERE VEH_LIC_STATE_ID IS NOT NULL AND {SQL_SAFE_INT.format(c="VEH_LIC_STATE_ID")} IS NULL
  ORDER BY VEH_LIC_STATE_ID DESC LIMIT 25
), u AS (
  SELECT CRASH_ID, VEH_MAKE_ID FROM units
  WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colors)
    AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
), c AS (
  SELECT u.VEH_MAKE_ID, count(*) AS n
  FROM u JOIN charges ch ON u.CRASH_ID = ch.CRASH_ID JOIN persons p ON u.CRASH_ID = p.CRASH_ID
  WHERE contains(ch.CHARGE, 'SPEED') AND p.DRVR_LIC_TYPE_ID IN ({sql_list(LICENSED)})
  GROUP BY u.VEH_MAKE_ID
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rank,
         VEH_MAKE_ID, CAST(n AS BIGINT) AS n FROM c
)
SELECT * FROM r WHERE rank <= 5 ORDER BY rank
"""
