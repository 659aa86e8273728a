"""Rates and breakdowns of crash outcomes by person, vehicle and licence attributes.

A *unit* is a distinct ``(CRASH_ID, UNIT_NBR)`` and a *person* a distinct
``(CRASH_ID, UNIT_NBR, PRSN_NBR)``; repeated rows count once, and a NULL inside a key is
an ordinary value. Per-entity flags ("was killed", "was insured") are first reduced to
one row per entity and group with ``max``, so every rate is a two-level aggregation with
partial aggregation on both levels: no join fans out and no hot group reaches one task
unreduced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.scalar import starts_with_driver
from crashlens.operators import top_k_per_group
from crashlens.operators.joins import large
from crashlens.plans.sqltext import sql_list
from crashlens.schemas import INSURED, PERSON_KEY, UNIT_KEY

Tables = Mapping[str, DataFrame]


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def _entity_rates(
    rows: DataFrame,
    group: str | Sequence[str],
    key: Sequence[str],
    flags: Mapping[str, Column],
    count_name: str,
) -> DataFrame:
    """Per group: distinct entities, and how many of them have a row where each flag holds."""
    groups = [group] if isinstance(group, str) else list(group)
    per_entity = rows.groupBy(*groups, *key).agg(*[F.max(_flag(c)).alias(n) for n, c in flags.items()])
    return per_entity.groupBy(*groups).agg(
        F.count(F.lit(1)).alias(count_name), *[F.sum(n).cast("long").alias(n) for n in flags]
    )


def _share(num: str, den: str) -> Column:
    return (F.col(num) / F.col(den)).cast("double")


def endorsement_mix_by_licence_class(tables: Tables) -> DataFrame:
    """Distinct units per (driver licence class, endorsement) of the unit's own drivers."""
    endorsements = tables["endorsements"].select(*UNIT_KEY, "DRVR_LIC_ENDORS_ID").distinct()
    drivers = tables["persons"].where(starts_with_driver()).select(*UNIT_KEY, "DRVR_LIC_CLS_ID").distinct()
    # Both sides are distinct on (unit key, label), so each joined row is a distinct
    # (unit, class, endorsement).
    matched = endorsements.join(large(drivers), UNIT_KEY, "inner")
    return matched.groupBy("DRVR_LIC_CLS_ID", "DRVR_LIC_ENDORS_ID").agg(F.count(F.lit(1)).alias("n_units"))


ENDORSEMENT_MIX_BY_LICENCE_CLASS_SQL = """
WITH m AS (
  SELECT DISTINCT p.DRVR_LIC_CLS_ID, e.DRVR_LIC_ENDORS_ID, e.CRASH_ID, e.UNIT_NBR
  FROM endorsements e JOIN persons p ON e.CRASH_ID = p.CRASH_ID AND e.UNIT_NBR = p.UNIT_NBR
  WHERE starts_with(p.PRSN_TYPE_ID, 'DRIVER')
)
SELECT DRVR_LIC_CLS_ID, DRVR_LIC_ENDORS_ID, CAST(count(*) AS BIGINT) AS n_units FROM m GROUP BY 1, 2
"""

# Severities that count as a severe outcome.
SEVERE = ["KILLED", "INCAPACITATING INJURY"]


def restriction_injury_outcomes(tables: Tables) -> DataFrame:
    """Per licence restriction: units carrying it, and those with a killed or incapacitated person."""
    restrictions = tables["restrictions"].select("DRVR_LIC_RESTRIC_ID", *UNIT_KEY).distinct()
    severe = tables["persons"].where(F.col("PRSN_INJRY_SEV_ID").isin(SEVERE)).select(*UNIT_KEY).distinct()
    flagged = restrictions.join(
        large(severe.withColumn("_severe", F.lit(1))), UNIT_KEY, "left"
    )
    return flagged.groupBy("DRVR_LIC_RESTRIC_ID").agg(
        F.count(F.lit(1)).alias("n_units"), F.count("_severe").alias("n_severe")
    )


RESTRICTION_INJURY_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT DRVR_LIC_RESTRIC_ID, CRASH_ID, UNIT_NBR FROM restrictions),
s AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM persons WHERE PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY'))
SELECT r.DRVR_LIC_RESTRIC_ID, CAST(count(*) AS BIGINT) AS n_units, CAST(count(s.CRASH_ID) AS BIGINT) AS n_severe
FROM r LEFT JOIN s ON r.CRASH_ID = s.CRASH_ID AND r.UNIT_NBR = s.UNIT_NBR
GROUP BY r.DRVR_LIC_RESTRIC_ID
"""


def ethnicity_body_style_counts(tables: Tables) -> DataFrame:
    """Distinct persons per (own vehicle body style, ethnicity), placeholders and NULLs included."""
    persons = tables["persons"].select(*PERSON_KEY, "PRSN_ETHNICITY_ID").distinct()
    units = tables["units"].select(*UNIT_KEY, "VEH_BODY_STYL_ID").distinct()
    # Both sides are distinct on (key, label), so each joined row is a distinct
    # (person, body style, ethnicity).
    matched = persons.join(large(units), UNIT_KEY, "inner")
    return matched.groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID").agg(F.count(F.lit(1)).alias("n"))


ETHNICITY_BODY_STYLE_COUNTS_SQL = """
WITH m AS (
  SELECT DISTINCT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR
  FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, CAST(count(*) AS BIGINT) AS n FROM m GROUP BY 1, 2
"""


def fatal_crashes_by_first_harm(tables: Tables) -> DataFrame:
    """Per first harmful event: distinct crashes, fatal crashes, and the fatal share."""
    events = tables["units"].select("FIRST_HARM_EVT_INV_ID", "CRASH_ID").distinct()
    fatal = tables["persons"].where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select("CRASH_ID").distinct()
    flagged = events.join(large(fatal.withColumn("_fatal", F.lit(1))), "CRASH_ID", "left")
    counts = flagged.groupBy("FIRST_HARM_EVT_INV_ID").agg(
        F.count(F.lit(1)).alias("n_crashes"), F.count("_fatal").alias("n_fatal")
    )
    return counts.withColumn("fatal_share", _share("n_fatal", "n_crashes"))


FATAL_CRASHES_BY_FIRST_HARM_SQL = """
WITH e AS (SELECT DISTINCT FIRST_HARM_EVT_INV_ID, CRASH_ID FROM units),
f AS (SELECT DISTINCT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')
SELECT e.FIRST_HARM_EVT_INV_ID, CAST(count(*) AS BIGINT) AS n_crashes, CAST(count(f.CRASH_ID) AS BIGINT) AS n_fatal,
       CAST(count(f.CRASH_ID) AS DOUBLE) / count(*) AS fatal_share
FROM e LEFT JOIN f ON e.CRASH_ID = f.CRASH_ID GROUP BY e.FIRST_HARM_EVT_INV_ID
"""


def _unit_attribute_share(units: DataFrame, attribute: str, cond: Column, count_name: str, flag_name: str) -> DataFrame:
    # One row per unit with its flag and its distinct values, NULL among them, so units are read and grouped once.
    per_unit = units.groupBy(*UNIT_KEY).agg(
        F.max(_flag(cond)).alias(flag_name), F.collect_set(F.struct(attribute)).alias("_values")
    )
    return (
        per_unit.select(flag_name, F.inline("_values"))
        .groupBy(attribute)
        .agg(F.count(F.lit(1)).alias(count_name), F.sum(flag_name).cast("long").alias(flag_name))
    )


def hit_and_run_by_state(tables: Tables) -> DataFrame:
    """Per plate state: units, hit-and-run units (any of their rows flagged) and the share."""
    counts = _unit_attribute_share(
        tables["units"], "VEH_LIC_STATE_ID", F.col("VEH_HNR_FL") == "Y", "n_units", "n_hit_and_run"
    )
    return counts.withColumn("share", _share("n_hit_and_run", "n_units"))


HIT_AND_RUN_BY_STATE_SQL = """
WITH f AS (SELECT CRASH_ID, UNIT_NBR, max(CASE WHEN VEH_HNR_FL = 'Y' THEN 1 ELSE 0 END) AS h FROM units GROUP BY 1, 2),
s AS (SELECT DISTINCT VEH_LIC_STATE_ID, CRASH_ID, UNIT_NBR FROM units)
SELECT s.VEH_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS n_units, CAST(sum(f.h) AS BIGINT) AS n_hit_and_run,
       CAST(sum(f.h) AS DOUBLE) / count(*) AS share
FROM s JOIN f ON s.CRASH_ID = f.CRASH_ID AND s.UNIT_NBR IS NOT DISTINCT FROM f.UNIT_NBR
GROUP BY s.VEH_LIC_STATE_ID
"""


def insured_share_by_make(tables: Tables) -> DataFrame:
    """Per make: units, insured units (any of their rows insured) and the share."""
    counts = _unit_attribute_share(
        tables["units"], "VEH_MAKE_ID", F.col("FIN_RESP_TYPE_ID").isin(INSURED), "n_units", "n_insured"
    )
    return counts.withColumn("share", _share("n_insured", "n_units"))


INSURED_SHARE_BY_MAKE_SQL = f"""
WITH f AS (SELECT CRASH_ID, UNIT_NBR, max(CASE WHEN FIN_RESP_TYPE_ID IN ({sql_list(INSURED)})
             THEN 1 ELSE 0 END) AS h FROM units GROUP BY 1, 2),
s AS (SELECT DISTINCT VEH_MAKE_ID, CRASH_ID, UNIT_NBR FROM units)
SELECT s.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS n_units, CAST(sum(f.h) AS BIGINT) AS n_insured,
       CAST(sum(f.h) AS DOUBLE) / count(*) AS share
FROM s JOIN f ON s.CRASH_ID = f.CRASH_ID AND s.UNIT_NBR IS NOT DISTINCT FROM f.UNIT_NBR
GROUP BY s.VEH_MAKE_ID
"""


def killed_by_make_and_body_style(tables: Tables) -> DataFrame:
    """Per (make, body style) of the person's own vehicle: distinct persons and killed persons."""
    persons = tables["persons"].groupBy(*PERSON_KEY).agg(
        F.max(_flag(F.col("PRSN_INJRY_SEV_ID") == "KILLED")).alias("_killed")
    )
    units = tables["units"].select(*UNIT_KEY, "VEH_MAKE_ID", "VEH_BODY_STYL_ID").distinct()
    matched = persons.join(large(units), UNIT_KEY, "inner")
    return matched.groupBy("VEH_MAKE_ID", "VEH_BODY_STYL_ID").agg(
        F.count(F.lit(1)).alias("n_persons"), F.sum("_killed").cast("long").alias("n_killed")
    )


KILLED_BY_MAKE_AND_BODY_STYLE_SQL = """
WITH p AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, max(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END) AS k
           FROM persons GROUP BY 1, 2, 3),
u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_BODY_STYL_ID FROM units)
SELECT u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID, CAST(count(*) AS BIGINT) AS n_persons, CAST(sum(p.k) AS BIGINT) AS n_killed
FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
GROUP BY 1, 2
"""


def top_makes_per_state(tables: Tables, k: int = 3) -> DataFrame:
    """The k makes with most units within each plate state, ranked 1..k, ties by make."""
    units = tables["units"].where((F.col("VEH_MAKE_ID") != "NA") & F.col("VEH_LIC_STATE_ID").isNotNull())
    counts = (
        units.select("VEH_LIC_STATE_ID", "VEH_MAKE_ID", *UNIT_KEY)
        .distinct()
        .groupBy("VEH_LIC_STATE_ID", "VEH_MAKE_ID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k_per_group(counts, "VEH_LIC_STATE_ID", "VEH_MAKE_ID", k)


TOP_MAKES_PER_STATE_SQL = """
WITH c AS (
  SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, count(*) AS n FROM
    (SELECT DISTINCT VEH_LIC_STATE_ID, VEH_MAKE_ID, CRASH_ID, UNIT_NBR FROM units
     WHERE VEH_MAKE_ID <> 'NA' AND VEH_LIC_STATE_ID IS NOT NULL)
  GROUP BY 1, 2
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY n DESC, VEH_MAKE_ID ASC) AS INTEGER)
         AS rank FROM c)
SELECT VEH_LIC_STATE_ID, rank, VEH_MAKE_ID, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 3
"""


def restraint_outcomes(tables: Tables) -> DataFrame:
    """Per restraint use: distinct persons, killed and incapacitated persons, and the death rate."""
    p = tables["persons"]
    sev = F.col("PRSN_INJRY_SEV_ID")
    counts = _entity_rates(
        p,
        "PRSN_REST_ID",
        PERSON_KEY,
        {"n_killed": sev == "KILLED", "n_incapacitated": sev == "INCAPACITATING INJURY"},
        "n_persons",
    )
    return counts.select(
        "PRSN_REST_ID", "n_persons", "n_killed", "n_incapacitated", _share("n_killed", "n_persons").alias("killed_rate")
    )


RESTRAINT_OUTCOMES_SQL = """
WITH p AS (
  SELECT PRSN_REST_ID, CRASH_ID, UNIT_NBR, PRSN_NBR,
         max(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END) AS k,
         max(CASE WHEN PRSN_INJRY_SEV_ID = 'INCAPACITATING INJURY' THEN 1 ELSE 0 END) AS i
  FROM persons GROUP BY 1, 2, 3, 4
)
SELECT PRSN_REST_ID, CAST(count(*) AS BIGINT) AS n_persons, CAST(sum(k) AS BIGINT) AS n_killed,
       CAST(sum(i) AS BIGINT) AS n_incapacitated, CAST(sum(k) AS DOUBLE) / count(*) AS killed_rate
FROM p GROUP BY PRSN_REST_ID
"""


def helmet_outcomes_motorcycles(tables: Tables) -> DataFrame:
    """Per helmet use of people on motorcycles: distinct persons, killed persons and the rate."""
    motorcycles = tables["units"].where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE")).select(*UNIT_KEY).distinct()
    riders = (
        tables["persons"]
        .select(*PERSON_KEY, "PRSN_HELMET_ID", "PRSN_INJRY_SEV_ID")
        .distinct()
        .join(large(motorcycles), UNIT_KEY, "left_semi")
    )
    counts = _entity_rates(
        riders, "PRSN_HELMET_ID", PERSON_KEY, {"n_killed": F.col("PRSN_INJRY_SEV_ID") == "KILLED"}, "n_persons"
    )
    return counts.withColumn("killed_rate", _share("n_killed", "n_persons"))


HELMET_OUTCOMES_MOTORCYCLES_SQL = """
WITH m AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')),
p AS (
  SELECT p.PRSN_HELMET_ID, p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR,
         max(CASE WHEN p.PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END) AS k
  FROM persons p JOIN m ON p.CRASH_ID = m.CRASH_ID AND p.UNIT_NBR = m.UNIT_NBR
  GROUP BY 1, 2, 3, 4
)
SELECT PRSN_HELMET_ID, CAST(count(*) AS BIGINT) AS n_persons, CAST(sum(k) AS BIGINT) AS n_killed,
       CAST(sum(k) AS DOUBLE) / count(*) AS killed_rate
FROM p GROUP BY PRSN_HELMET_ID
"""

# Age bands as (label, first age, last age); other ages, 0 and NULL are 'unknown'.
AGE_BANDS = [
    ("0-15", 1, 15),
    ("16-24", 16, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65-74", 65, 74),
    ("75+", 75, 120),
]


def age_band(c: str | Column = "PRSN_AGE") -> Column:
    """The age band label of an age, ``'unknown'`` for NULL, 0, negative or above 120."""
    age = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def age_band_severity(tables: Tables) -> DataFrame:
    """Persons rows per (age band, injury severity), repeats included."""
    p = tables["persons"].select(age_band().alias("age_band"), "PRSN_INJRY_SEV_ID")
    return p.groupBy("age_band", "PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("n"))


AGE_BAND_SEVERITY_SQL = (
    "SELECT CASE "
    + " ".join(f"WHEN PRSN_AGE BETWEEN {lo} AND {hi} THEN '{label}'" for label, lo, hi in AGE_BANDS)
    + " ELSE 'unknown' END AS age_band, PRSN_INJRY_SEV_ID, CAST(count(*) AS BIGINT) AS n FROM persons GROUP BY 1, 2"
)


def alcohol_positive_drivers_by_state(tables: Tables) -> DataFrame:
    """Per driver licence state: distinct drivers, those with a positive alcohol result, the share."""
    drivers = tables["persons"].where(starts_with_driver())
    counts = _entity_rates(
        drivers,
        "DRVR_LIC_STATE_ID",
        PERSON_KEY,
        {"n_positive": F.col("PRSN_ALC_RSLT_ID") == "POSITIVE"},
        "n_drivers",
    )
    return counts.withColumn("share", _share("n_positive", "n_drivers"))


ALCOHOL_POSITIVE_DRIVERS_BY_STATE_SQL = """
WITH d AS (
  SELECT DRVR_LIC_STATE_ID, CRASH_ID, UNIT_NBR, PRSN_NBR,
         max(CASE WHEN PRSN_ALC_RSLT_ID = 'POSITIVE' THEN 1 ELSE 0 END) AS a
  FROM persons WHERE starts_with(PRSN_TYPE_ID, 'DRIVER') GROUP BY 1, 2, 3, 4
)
SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS n_drivers, CAST(sum(a) AS BIGINT) AS n_positive,
       CAST(sum(a) AS DOUBLE) / count(*) AS share
FROM d GROUP BY DRVR_LIC_STATE_ID
"""


def unlicensed_driver_share_by_plate_state(tables: Tables) -> DataFrame:
    """Per plate state: units with a driver, those driven by an unlicensed driver, the share.

    A unit counts under every plate state its rows carry; it is driven unlicensed when one
    of its own drivers has licence type ``'UNLICENSED'``.
    """
    drivers = tables["persons"].where(starts_with_driver()).groupBy(*UNIT_KEY).agg(
        F.max(_flag(F.col("DRVR_LIC_TYPE_ID") == "UNLICENSED")).alias("n_unlicensed")
    )
    states = tables["units"].select("VEH_LIC_STATE_ID", *UNIT_KEY).distinct()
    counts = states.join(large(drivers), UNIT_KEY, "inner").groupBy("VEH_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("n_units"), F.sum("n_unlicensed").cast("long").alias("n_unlicensed")
    )
    return counts.withColumn("share", _share("n_unlicensed", "n_units"))


UNLICENSED_DRIVER_SHARE_BY_PLATE_STATE_SQL = """
WITH d AS (SELECT CRASH_ID, UNIT_NBR, max(CASE WHEN DRVR_LIC_TYPE_ID = 'UNLICENSED' THEN 1 ELSE 0 END) AS x
           FROM persons WHERE starts_with(PRSN_TYPE_ID, 'DRIVER') GROUP BY 1, 2),
s AS (SELECT DISTINCT VEH_LIC_STATE_ID, CRASH_ID, UNIT_NBR FROM units)
SELECT s.VEH_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS n_units, CAST(sum(d.x) AS BIGINT) AS n_unlicensed,
       CAST(sum(d.x) AS DOUBLE) / count(*) AS share
FROM s JOIN d ON s.CRASH_ID = d.CRASH_ID AND s.UNIT_NBR = d.UNIT_NBR
GROUP BY s.VEH_LIC_STATE_ID
"""


# A death time is 'HH:MM' or 'HHMM' (one- or two-digit hour).
DEATH_TIME_PATTERN = r"^([0-9]{1,2}):?([0-9]{2})$"


def death_hour(c: str | Column = "PRSN_DEATH_TIME") -> Column:
    """Hour of day (0-23) of a death time text, NULL when missing or not a valid time."""
    t = F.col(c) if isinstance(c, str) else c
    hour = F.regexp_extract(t, DEATH_TIME_PATTERN, 1)
    minute = F.regexp_extract(t, DEATH_TIME_PATTERN, 2)
    h, m = hour.try_cast("int"), minute.try_cast("int")
    return F.when((hour != "") & h.between(0, 23) & m.between(0, 59), h)


def deaths_by_hour_of_day(tables: Tables) -> DataFrame:
    """Killed persons per hour of day of death; hour NULL when the time is missing or invalid."""
    killed = tables["persons"].where(F.col("PRSN_INJRY_SEV_ID") == "KILLED")
    per_person = killed.select(death_hour().alias("hour"), *PERSON_KEY).distinct()
    return per_person.groupBy("hour").agg(F.count(F.lit(1)).alias("n_killed"))


DEATHS_BY_HOUR_OF_DAY_SQL = """
WITH t AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(PRSN_DEATH_TIME, '^([0-9]{1,2}):?([0-9]{2})$', 1), '') AS INTEGER) AS h,
         TRY_CAST(NULLIF(regexp_extract(PRSN_DEATH_TIME, '^([0-9]{1,2}):?([0-9]{2})$', 2), '') AS INTEGER) AS m,
         CRASH_ID, UNIT_NBR, PRSN_NBR
  FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED'
), k AS (
  SELECT DISTINCT CASE WHEN h BETWEEN 0 AND 23 AND m BETWEEN 0 AND 59 THEN h END AS hour, CRASH_ID, UNIT_NBR, PRSN_NBR
  FROM t
)
SELECT hour, CAST(count(*) AS BIGINT) AS n_killed FROM k GROUP BY hour
"""

# Blood-alcohol bands as (label, lower bound inclusive, upper bound exclusive); 0.08 is the
# usual legal driving limit.
BAC_BANDS = [("zero", 0.0, 1e-12), ("below_0.08", 1e-12, 0.08), ("0.08_to_0.15", 0.08, 0.15), ("0.15_plus", 0.15, None)]


def bac_band(c: str | Column = "PRSN_BAC_TEST_RSLT") -> Column:
    """Band of a blood-alcohol test result text such as '0.134' or '.134'; 'unreadable' otherwise."""
    t = F.col(c) if isinstance(c, str) else c
    x = t.try_cast("double")
    expr = None
    for label, lo, hi in BAC_BANDS:
        cond = (x >= lo) if hi is None else ((x >= lo) & (x < hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unreadable"))


def bac_level_outcomes(tables: Tables) -> DataFrame:
    """Per blood-alcohol band of tested persons: distinct persons, those killed, and the rate."""
    tested = tables["persons"].where(F.col("PRSN_BAC_TEST_RSLT").isNotNull())
    rows = tested.select(bac_band().alias("bac_band"), *PERSON_KEY, "PRSN_INJRY_SEV_ID")
    counts = _entity_rates(rows, "bac_band", PERSON_KEY, {"n_killed": F.col("PRSN_INJRY_SEV_ID") == "KILLED"}, "n_persons")
    return counts.withColumn("killed_rate", _share("n_killed", "n_persons"))


BAC_LEVEL_OUTCOMES_SQL = """
WITH b AS (
  SELECT CASE WHEN TRY_CAST(PRSN_BAC_TEST_RSLT AS DOUBLE) >= 0 AND TRY_CAST(PRSN_BAC_TEST_RSLT AS DOUBLE) < 1e-12 THEN 'zero'
              WHEN TRY_CAST(PRSN_BAC_TEST_RSLT AS DOUBLE) >= 1e-12 AND TRY_CAST(PRSN_BAC_TEST_RSLT AS DOUBLE) < 0.08
                THEN 'below_0.08'
              WHEN TRY_CAST(PRSN_BAC_TEST_RSLT AS DOUBLE) >= 0.08 AND TRY_CAST(PRSN_BAC_TEST_RSLT AS DOUBLE) < 0.15
                THEN '0.08_to_0.15'
              WHEN TRY_CAST(PRSN_BAC_TEST_RSLT AS DOUBLE) >= 0.15 THEN '0.15_plus'
              ELSE 'unreadable' END AS bac_band,
         CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID
  FROM persons WHERE PRSN_BAC_TEST_RSLT IS NOT NULL
), p AS (
  SELECT bac_band, CRASH_ID, UNIT_NBR, PRSN_NBR, max(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END) AS k
  FROM b GROUP BY 1, 2, 3, 4
)
SELECT bac_band, CAST(count(*) AS BIGINT) AS n_persons, CAST(sum(k) AS BIGINT) AS n_killed,
       CAST(sum(k) AS DOUBLE) / count(*) AS killed_rate
FROM p GROUP BY bac_band
"""
