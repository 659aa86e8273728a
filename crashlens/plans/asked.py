"""The ten road-safety questions answered as they are stated.

Where the crash-level analyses count row combinations of a crash, these count what each
question names: crashes, vehicles or people. A *unit* is a distinct ``(CRASH_ID, UNIT_NBR)``; its
own persons share both values. A *driver* is a person whose ``PRSN_TYPE_ID`` starts with
``DRIVER`` (drivers of motorcycles included). Repeated rows count once.

Distinct counts are taken as ``select(...).distinct()`` followed by a count, so a NULL
member of a key is an ordinary value (``countDistinct`` would skip it). Membership tests
are semi and anti joins; Spark's adaptive execution broadcasts their build side when the
measured size is small and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.scalar import damage_level, is_integer_text, starts_with_driver
from crashlens.operators import (
    count_distinct_rows,
    count_pairs,
    filter_by_top_values,
    most_frequent_per_group,
    rank_slice,
    top_k_by_measure,
    top_one,
)
from crashlens.operators.joins import large
from crashlens.plans.coded import top_vehicle_colors
from crashlens.plans.sqltext import SQL_DAMAGE_LEVEL, SQL_SAFE_INT, sql_list
from crashlens.schemas import BODY_STYLE_PLACEHOLDERS, ETHNICITY_PLACEHOLDERS, INSURED, LICENSED, UNIT_KEY

Tables = Mapping[str, DataFrame]

UNIT = ["CRASH_ID", "UNIT_NBR"]
PERSON = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def crashes_with_male_deaths(tables: Tables, min_deaths_exclusive: int = 2) -> DataFrame:
    """Number of crashes whose male persons' death counters sum to more than two.

    Persons rows are taken as a set. Rows whose counter is 0 or NULL add nothing to any
    sum, so they are dropped before the de-duplication, which then shuffles only the few
    rows that record a death.
    """
    males = tables["persons"].where(
        (F.col("PRSN_GNDR_ID") == "MALE") & F.col("DEATH_CNT").isNotNull() & (F.col("DEATH_CNT") != 0)
    )
    per_crash = males.distinct().groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").alias("deaths"))
    return per_crash.where(F.col("deaths") > min_deaths_exclusive).agg(F.count(F.lit(1)).alias("n"))


CRASHES_WITH_MALE_DEATHS_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons),
c AS (SELECT CRASH_ID, sum(DEATH_CNT) AS d FROM p WHERE PRSN_GNDR_ID = 'MALE' GROUP BY CRASH_ID)
SELECT CAST(count(*) AS BIGINT) AS n FROM c WHERE d > 2
"""


def two_wheeler_crashes(tables: Tables, text: str = "MOTORCYCLE") -> DataFrame:
    """Number of distinct crashes with a unit whose body style contains ``MOTORCYCLE``."""
    units = tables["units"].where(F.col("VEH_BODY_STYL_ID").contains(text))
    return count_distinct_rows(units, ["CRASH_ID"])


TWO_WHEELER_CRASHES_SQL = """
SELECT CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS n FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""


def fatal_no_airbag_makes_by_vehicle(tables: Tables, k: int = 5) -> DataFrame:
    """Top makes counting each unit once, over crashes where a driver died without airbag."""
    fatal = (
        tables["persons"]
        .where(
            (F.col("PRSN_TYPE_ID") == "DRIVER")
            & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
            & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
        )
        .select("CRASH_ID")
        .distinct()
    )
    units = (
        tables["units"]
        .where(F.col("VEH_MAKE_ID") != "NA")
        .select("VEH_MAKE_ID", *UNIT)
        .distinct()
        .join(large(fatal), "CRASH_ID", "left_semi")
    )
    counts = units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n"))
    return top_k_by_measure(counts, "n", "VEH_MAKE_ID", k)


FATAL_NO_AIRBAG_MAKES_BY_VEHICLE_SQL = """
WITH f AS (
  SELECT DISTINCT CRASH_ID FROM persons
  WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_AIRBAG_ID = 'NOT DEPLOYED'
), u AS (
  SELECT DISTINCT VEH_MAKE_ID, CRASH_ID, UNIT_NBR FROM units
  WHERE VEH_MAKE_ID <> 'NA' AND CRASH_ID IN (SELECT CRASH_ID FROM f)
), c AS (SELECT VEH_MAKE_ID, count(*) AS n FROM u GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rank,
             VEH_MAKE_ID, CAST(n AS BIGINT) AS n FROM c)
SELECT * FROM r WHERE rank <= 5 ORDER BY rank
"""


def _licensed_drivers(persons: DataFrame) -> DataFrame:
    return persons.where(starts_with_driver() & F.col("DRVR_LIC_TYPE_ID").isin(LICENSED))


def licensed_hit_and_run_vehicles(tables: Tables) -> DataFrame:
    """Number of hit-and-run units whose own driver holds a valid licence."""
    hnr = tables["units"].where(F.col("VEH_HNR_FL") == "Y").select(*UNIT).distinct()
    drivers = _licensed_drivers(tables["persons"]).select(*UNIT).distinct()
    return hnr.join(large(drivers), UNIT, "left_semi").agg(F.count(F.lit(1)).alias("n"))


LICENSED_HIT_AND_RUN_VEHICLES_SQL = f"""
WITH h AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE VEH_HNR_FL = 'Y'),
d AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM persons
      WHERE starts_with(PRSN_TYPE_ID, 'DRIVER') AND DRVR_LIC_TYPE_ID IN ({sql_list(LICENSED)}))
SELECT CAST(count(*) AS BIGINT) AS n FROM h JOIN d USING (CRASH_ID, UNIT_NBR)
"""


def top_state_female_free_crashes(tables: Tables) -> DataFrame:
    """Licence state (not NULL, not ``'NA'``) with most distinct crashes that have no female."""
    persons = tables["persons"]
    with_female = persons.where(F.col("PRSN_GNDR_ID") == "FEMALE").select("CRASH_ID").distinct()
    # Reduce to distinct (state, crash) before the anti join, so a crash with thousands of
    # persons reaches the join as a handful of rows.
    pairs = persons.where(F.col("DRVR_LIC_STATE_ID") != "NA").select("DRVR_LIC_STATE_ID", "CRASH_ID").distinct()
    free = pairs.join(large(with_female), "CRASH_ID", "left_anti")
    counts = free.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("n"))
    return top_one(counts, "n", "DRVR_LIC_STATE_ID")


TOP_STATE_FEMALE_FREE_CRASHES_SQL = """
WITH f AS (SELECT DISTINCT CRASH_ID FROM persons WHERE PRSN_GNDR_ID = 'FEMALE'),
c AS (
  SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS n FROM persons
  WHERE DRVR_LIC_STATE_ID <> 'NA' AND CRASH_ID NOT IN (SELECT CRASH_ID FROM f)
  GROUP BY 1
)
SELECT DRVR_LIC_STATE_ID, CAST(n AS BIGINT) AS n FROM c ORDER BY n DESC, DRVR_LIC_STATE_ID ASC LIMIT 1
"""


def injury_makes_by_own_unit(tables: Tables, first: int = 3, last: int = 5) -> DataFrame:
    """Makes ranked 3rd to 5th by injuries plus deaths recorded on their own units."""
    units = (
        tables["units"]
        .where(F.col("VEH_MAKE_ID") != "NA")
        .select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT")
        .distinct()
    )
    weight = F.coalesce(F.col("TOT_INJRY_CNT"), F.lit(0)) + F.coalesce(F.col("DEATH_CNT"), F.lit(0))
    sums = units.groupBy("VEH_MAKE_ID").agg(F.sum(weight).cast("long").alias("n"))
    return rank_slice(sums, "n", "VEH_MAKE_ID", first, last)


INJURY_MAKES_BY_OWN_UNIT_SQL = """
WITH u AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, TOT_INJRY_CNT, DEATH_CNT FROM units WHERE VEH_MAKE_ID <> 'NA'
), c AS (SELECT VEH_MAKE_ID, sum(coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0)) AS n FROM u GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rank,
             VEH_MAKE_ID, CAST(n AS BIGINT) AS n FROM c)
SELECT * FROM r WHERE rank BETWEEN 3 AND 5 ORDER BY rank
"""


def top_ethnicity_by_own_body_style(tables: Tables) -> DataFrame:
    """For each body style, the commonest ethnicity among the people of its own vehicles."""
    persons = (
        tables["persons"]
        .where(~F.col("PRSN_ETHNICITY_ID").isin(ETHNICITY_PLACEHOLDERS))
        .select(*PERSON, "PRSN_ETHNICITY_ID")
        .distinct()
    )
    units = (
        tables["units"]
        .where(~F.col("VEH_BODY_STYL_ID").isin(BODY_STYLE_PLACEHOLDERS))
        .select(*UNIT, "VEH_BODY_STYL_ID")
        .distinct()
    )
    # Both sides are distinct on (key, label), so each joined row is a distinct
    # (person, ethnicity, body style): counting rows counts distinct persons.
    matched = persons.join(large(units), UNIT, "inner")
    counts = matched.groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID").agg(F.count(F.lit(1)).alias("n"))
    return most_frequent_per_group(counts, "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_BY_OWN_BODY_STYLE_SQL = f"""
WITH m AS (
  SELECT DISTINCT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR
  FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE p.PRSN_ETHNICITY_ID NOT IN ({sql_list(ETHNICITY_PLACEHOLDERS)})
    AND u.VEH_BODY_STYL_ID NOT IN ({sql_list(BODY_STYLE_PLACEHOLDERS)})
), c AS (SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS n FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC, PRSN_ETHNICITY_ID ASC) AS rn FROM c)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, CAST(n AS BIGINT) AS n FROM r WHERE rn = 1
"""


def alcohol_zip_codes_by_crash(
    tables: Tables,
    k: int = 5,
    factor_columns: Sequence[str] = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"),
) -> DataFrame:
    """Top driver ZIP codes by distinct crashes where that driver's own unit cites alcohol.

    ``factor_columns`` lists the contributing-factor columns searched for ``ALCOHOL``;
    add ``CONTRIB_FACTR_P1_ID`` to include the third factor.
    """
    cond = None
    for c in factor_columns:
        term = F.col(c).contains("ALCOHOL")
        cond = term if cond is None else (cond | term)
    flagged = tables["units"].where(cond).select(*UNIT).distinct()
    drivers = (
        tables["persons"]
        .where(starts_with_driver() & F.col("DRVR_ZIP").isNotNull())
        .select(*UNIT, "DRVR_ZIP")
        .distinct()
        .join(large(flagged), UNIT, "left_semi")
    )
    counts = count_distinct_rows(drivers, ["CRASH_ID"], by=["DRVR_ZIP"])
    return top_k_by_measure(counts, "n", "DRVR_ZIP", k)


ALCOHOL_ZIP_CODES_BY_CRASH_SQL = """
WITH f AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units
  WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
), c AS (
  SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID) AS n
  FROM persons p JOIN f ON p.CRASH_ID = f.CRASH_ID AND p.UNIT_NBR = f.UNIT_NBR
  WHERE starts_with(p.PRSN_TYPE_ID, 'DRIVER') AND p.DRVR_ZIP IS NOT NULL
  GROUP BY 1
), r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, DRVR_ZIP ASC NULLS LAST) AS INTEGER) AS rank,
                DRVR_ZIP, CAST(n AS BIGINT) AS n FROM c)
SELECT * FROM r WHERE rank <= 5 ORDER BY rank
"""


def insured_severe_no_property_count(tables: Tables, min_level_exclusive: int = 4) -> DataFrame:
    """Distinct property-free crashes with an insured unit damaged above level 4 on both scales.

    Damage levels are read as numbers (``'DAMAGED 10'`` is 10). A crash is property-free
    when none of its damages notes is other than NULL or exactly ``'NONE'``; a crash with
    no notes at all is property-free too.
    """
    units = tables["units"].where(
        F.col("FIN_RESP_TYPE_ID").isin(INSURED)
        & (damage_level("VEH_DMAG_SCL_1_ID") > min_level_exclusive)
        & (damage_level("VEH_DMAG_SCL_2_ID") > min_level_exclusive)
    )
    damaged = tables["damages"].where(F.col("DAMAGED_PROPERTY") != "NONE").select("CRASH_ID")
    crashes = units.select("CRASH_ID").distinct().join(large(damaged.distinct()), "CRASH_ID", "left_anti")
    return crashes.agg(F.count(F.lit(1)).alias("n"))


INSURED_SEVERE_NO_PROPERTY_COUNT_SQL = f"""
WITH u AS (
  SELECT DISTINCT CRASH_ID FROM units
  WHERE FIN_RESP_TYPE_ID IN ({sql_list(INSURED)})
    AND {SQL_DAMAGE_LEVEL.format(c="VEH_DMAG_SCL_1_ID")} > 4
    AND {SQL_DAMAGE_LEVEL.format(c="VEH_DMAG_SCL_2_ID")} > 4
), d AS (SELECT DISTINCT CRASH_ID FROM damages WHERE DAMAGED_PROPERTY <> 'NONE')
SELECT CAST(count(*) AS BIGINT) AS n FROM u WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM d)
"""


def top_offence_states(tables: Tables, k: int = 25) -> DataFrame:
    """The k plate states (not NULL, ``'NA'`` or numeric) with most charges on their units.

    A charge counts for a state when its unit has a units row carrying that state. Charges
    are first counted per unit, so the join sees one row per unit key.
    """
    states = (
        tables["units"]
        .where((F.col("VEH_LIC_STATE_ID") != "NA") & ~is_integer_text("VEH_LIC_STATE_ID"))
        .select(*UNIT_KEY, "VEH_LIC_STATE_ID")
        .distinct()
    )
    charges = tables["charges"].select(*UNIT_KEY)
    counts = count_pairs([charges, states], on=UNIT_KEY, by=["VEH_LIC_STATE_ID"])
    return top_k_by_measure(counts, "n", "VEH_LIC_STATE_ID", k)


TOP_OFFENCE_STATES_SQL = f"""
WITH us AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units
  WHERE VEH_LIC_STATE_ID <> 'NA' AND {SQL_SAFE_INT.format(c="VEH_LIC_STATE_ID")} IS NULL
), c AS (
  SELECT us.VEH_LIC_STATE_ID, count(*) AS n
  FROM charges ch JOIN us ON ch.CRASH_ID = us.CRASH_ID AND ch.UNIT_NBR = us.UNIT_NBR
  GROUP BY 1
), r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, VEH_LIC_STATE_ID ASC NULLS LAST) AS INTEGER) AS rank,
                VEH_LIC_STATE_ID, CAST(n AS BIGINT) AS n FROM c)
SELECT * FROM r WHERE rank <= 25 ORDER BY rank
"""


def speeding_makes_by_driver(tables: Tables, k: int = 5, n_colors: int = 10, n_states: int = 25) -> DataFrame:
    """Top makes by units whose own licensed driver has a speed charge.

    The unit's row must carry a colour among the ``n_colors`` commonest and a plate state
    among the ``n_states`` states with most charges; both sets are broadcast (bounded by
    their limits) and derived in the same plan.
    """
    units = tables["units"]
    colors = top_vehicle_colors(tables, n_colors)
    states = top_offence_states(tables, n_states)
    chosen = filter_by_top_values(units, "VEH_COLOR_ID", colors)
    chosen = filter_by_top_values(chosen, "VEH_LIC_STATE_ID", states)
    # Every join input is first reduced to distinct keys, so repeated rows never pile up
    # in one task.
    speed = tables["charges"].where(F.col("CHARGE").contains("SPEED")).select(*PERSON).distinct()
    drivers = (
        _licensed_drivers(tables["persons"]).select(*PERSON).distinct()
        .join(large(speed), PERSON, "left_semi")
        .select(*UNIT)
        .distinct()
    )
    counted = chosen.select(*UNIT, "VEH_MAKE_ID").distinct().join(large(drivers), UNIT, "left_semi")
    counts = counted.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n"))
    return top_k_by_measure(counts, "n", "VEH_MAKE_ID", k)


SPEEDING_MAKES_BY_DRIVER_SQL = f"""
WITH colors AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
), us AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units
  WHERE VEH_LIC_STATE_ID <> 'NA' AND {SQL_SAFE_INT.format(c="VEH_LIC_STATE_ID")} IS NULL
), states AS (
  SELECT us.VEH_LIC_STATE_ID FROM charges ch JOIN us ON ch.CRASH_ID = us.CRASH_ID AND ch.UNIT_NBR = us.UNIT_NBR
  GROUP BY 1 ORDER BY count(*) DESC, us.VEH_LIC_STATE_ID ASC LIMIT 25
), d AS (
  SELECT DISTINCT p.CRASH_ID, p.UNIT_NBR FROM persons p
  JOIN charges ch ON p.CRASH_ID = ch.CRASH_ID AND p.UNIT_NBR = ch.UNIT_NBR AND p.PRSN_NBR = ch.PRSN_NBR
  WHERE starts_with(p.PRSN_TYPE_ID, 'DRIVER') AND p.DRVR_LIC_TYPE_ID IN ({sql_list(LICENSED)})
    AND contains(ch.CHARGE, 'SPEED')
), u AS (
  SELECT DISTINCT u.VEH_MAKE_ID, u.CRASH_ID, u.UNIT_NBR FROM units u
  JOIN d ON u.CRASH_ID = d.CRASH_ID AND u.UNIT_NBR = d.UNIT_NBR
  WHERE u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colors)
    AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
), c AS (SELECT VEH_MAKE_ID, count(*) AS n FROM u GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rank,
             VEH_MAKE_ID, CAST(n AS BIGINT) AS n FROM c)
SELECT * FROM r WHERE rank <= 5 ORDER BY rank
"""
