"""Safety studies that relate people, vehicles and offences, and tables prepared for other readers.

As in :mod:`crashlens.plans.outcomes`, a unit and a person are distinct keys, repeated rows count once and a NULL in a
key is a value, unless a study says otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.scalar import is_zip5, normalise_text, starts_with_driver
from crashlens.operators.joins import large
from crashlens.plans.outcomes import _entity_rates
from crashlens.schemas import PERSON_KEY, UNIT_KEY

Tables = Mapping[str, DataFrame]

NO_STYLE = ["NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)"]
NO_OFFENCE = ["", "NA", "NONE"]


def ejection_outcomes(tables: Tables) -> DataFrame:
    """How often people were thrown from the vehicle under each restraint use, and how often they then died."""
    p = tables["persons"]
    severity = F.col("PRSN_INJRY_SEV_ID")
    flags = {"n_killed": severity == "KILLED", "n_incapacitated": severity == "INCAPACITATING INJURY"}
    both = _entity_rates(p, ["PRSN_REST_ID", "PRSN_EJCT_ID"], PERSON_KEY, flags, "n_persons")
    restraint = _entity_rates(p, "PRSN_REST_ID", PERSON_KEY, {"_": F.lit(True)}, "_all").select(F.col("PRSN_REST_ID").alias("_rest"), "_all")
    return both.join(restraint, F.col("PRSN_REST_ID").eqNullSafe(F.col("_rest"))).select(
        "PRSN_REST_ID", "PRSN_EJCT_ID", "n_persons", (F.col("n_persons") / F.col("_all")).alias("share_of_restraint"),
        "n_killed", "n_incapacitated", (F.col("n_killed") / F.col("n_persons")).alias("killed_rate"),
    )


EJECTION_OUTCOMES_SQL = """
WITH b AS (SELECT PRSN_REST_ID, PRSN_EJCT_ID, CRASH_ID, UNIT_NBR, PRSN_NBR,
                  max(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END) AS k,
                  max(CASE WHEN PRSN_INJRY_SEV_ID = 'INCAPACITATING INJURY' THEN 1 ELSE 0 END) AS i
           FROM persons GROUP BY ALL),
r AS (SELECT PRSN_REST_ID, count(*) AS a FROM (SELECT DISTINCT PRSN_REST_ID, CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons) GROUP BY 1)
SELECT b.PRSN_REST_ID, PRSN_EJCT_ID, count(*) AS n_persons, count(*) / any_value(a) AS share_of_restraint,
       CAST(sum(k) AS BIGINT) AS n_killed, CAST(sum(i) AS BIGINT) AS n_incapacitated, sum(k) / count(*) AS killed_rate
FROM b JOIN r ON b.PRSN_REST_ID IS NOT DISTINCT FROM r.PRSN_REST_ID GROUP BY b.PRSN_REST_ID, PRSN_EJCT_ID
"""


def driver_drug_results(tables: Tables) -> DataFrame:
    """Drug test results of drivers by drug category, with how many also tested positive for alcohol and how many died."""
    flags = {"n_alcohol_positive": F.col("PRSN_ALC_RSLT_ID") == "POSITIVE", "n_killed": F.col("PRSN_INJRY_SEV_ID") == "KILLED"}
    return _entity_rates(tables["persons"].where(starts_with_driver()), ["DRVR_DRG_CAT_1_ID", "PRSN_DRG_RSLT_ID"], PERSON_KEY, flags, "n_drivers")


DRIVER_DRUG_RESULTS_SQL = """
SELECT DRVR_DRG_CAT_1_ID, PRSN_DRG_RSLT_ID, count(*) AS n_drivers, CAST(sum(a) AS BIGINT) AS n_alcohol_positive, CAST(sum(k) AS BIGINT) AS n_killed
FROM (SELECT DRVR_DRG_CAT_1_ID, PRSN_DRG_RSLT_ID, CRASH_ID, UNIT_NBR, PRSN_NBR,
             max(CASE WHEN PRSN_ALC_RSLT_ID = 'POSITIVE' THEN 1 ELSE 0 END) AS a, max(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END) AS k
      FROM persons WHERE PRSN_TYPE_ID LIKE 'DRIVER%' GROUP BY ALL)
GROUP BY 1, 2
"""


def transporter_workload(tables: Tables) -> DataFrame:
    """Vehicles and crashes handled by each transporter, with the place it takes most of them to.

    Names and destinations are compared without regard to case and spacing. Ties go to the first destination by text.
    """

    def named(column: str) -> Column:
        text = normalise_text(column)
        return F.when(~text.isin("", "NA"), text)

    rows = tables["units"].select(*UNIT_KEY, named("VEH_TRANSP_NAME").alias("transporter"), named("VEH_TRANSP_DEST").alias("to"))
    rows = rows.where("transporter is not null").distinct()
    crashes = rows.groupBy("transporter", *UNIT_KEY).agg(F.lit(1).alias("_")).groupBy("transporter", "CRASH_ID").agg(F.count("*").alias("n"))
    totals = crashes.groupBy("transporter").agg(F.sum("n").alias("n_units"), F.count("*").alias("n_crashes"))
    places = rows.where("to is not null").groupBy("transporter", "to").agg(F.count("*").alias("n"))
    main = places.groupBy("transporter").agg(F.min(F.struct((-F.col("n")).alias("n"), "to")).alias("m"))
    return totals.join(main, "transporter", "left").select(
        "transporter", "n_units", "n_crashes", F.col("m.to").alias("main_destination"), F.coalesce(-F.col("m.n"), F.lit(0)).alias("n_to_main")
    )


TRANSPORTER_WORKLOAD_SQL = r"""
WITH t AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, upper(trim(regexp_replace(VEH_TRANSP_NAME, '\s+', ' ', 'g'))) AS transporter,
                  upper(trim(regexp_replace(VEH_TRANSP_DEST, '\s+', ' ', 'g'))) AS d FROM units),
r AS (SELECT CRASH_ID, UNIT_NBR, transporter, CASE WHEN d NOT IN ('', 'NA') THEN d END AS d FROM t WHERE transporter NOT IN ('', 'NA')),
n AS (SELECT transporter, count(DISTINCT (CRASH_ID, UNIT_NBR)) AS n_units, count(DISTINCT CRASH_ID) AS n_crashes FROM r GROUP BY 1),
m AS (SELECT transporter, d, count(*) AS k, row_number() OVER (PARTITION BY transporter ORDER BY count(*) DESC, d) AS place FROM r WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT n.*, m.d AS main_destination, coalesce(m.k, 0) AS n_to_main FROM n LEFT JOIN m ON n.transporter = m.transporter AND m.place = 1
"""


def offences_charged_together(tables: Tables) -> DataFrame:
    """Pairs of offences charged to the same person, and how much more often than chance (``lift``).

    Pairs are made within one person's distinct offences, which are few. Rows with a NULL in the person key are left out.
    """
    offence = normalise_text("CHARGE").alias("offence")
    charged = tables["charges"].dropna(subset=PERSON_KEY).select(*PERSON_KEY, offence).where(~F.col("offence").isin(NO_OFFENCE))
    people = charged.groupBy(*PERSON_KEY).agg(F.array_sort(F.collect_set("offence")).alias("all"))
    after = F.transform("all", lambda a: F.transform(F.filter("all", lambda b: b > a), lambda b: F.struct(a.alias("offence_a"), b.alias("offence_b"))))
    pairs = people.select(F.inline(F.flatten(after))).groupBy("offence_a", "offence_b").agg(F.count("*").alias("n_persons"))
    single = people.select(F.explode("all").alias("offence")).groupBy("offence").agg(F.count("*").alias("n"))
    total = people.agg(F.count("*")).scalar()
    a, b = single.toDF("offence_a", "n_a"), single.toDF("offence_b", "n_b")
    found = pairs.join(a, "offence_a").join(b, "offence_b")
    lift = F.col("n_persons").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return found.select("offence_a", "offence_b", "n_persons", "n_a", "n_b", lift.alias("lift"))


OFFENCES_CHARGED_TOGETHER_SQL = r"""
WITH c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, upper(trim(regexp_replace(CHARGE, '\s+', ' ', 'g'))) AS o FROM charges
           WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL),
p AS (SELECT * FROM c WHERE o NOT IN ('', 'NA', 'NONE')), s AS (SELECT o, count(*) AS n FROM p GROUP BY 1),
j AS (SELECT a.o AS offence_a, b.o AS offence_b, count(*) AS n_persons FROM p a JOIN p b USING (CRASH_ID, UNIT_NBR, PRSN_NBR) WHERE a.o < b.o GROUP BY 1, 2)
SELECT j.*, a.n AS n_a, b.n AS n_b,
       n_persons::DOUBLE * (SELECT count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) FROM p) / (a.n::DOUBLE * b.n) AS lift
FROM j JOIN s a ON a.o = offence_a JOIN s b ON b.o = offence_b
"""


def collision_partner_deaths(tables: Tables) -> DataFrame:
    """In two-vehicle crashes, the people killed in each body style by the body style it collided with.

    A unit's style is the first by text among its rows, placeholders left out. Crashes in which a unit has none are left out.
    """
    style = F.when(~F.col("VEH_BODY_STYL_ID").isin(NO_STYLE), F.col("VEH_BODY_STYL_ID"))
    units = tables["units"].where("UNIT_NBR is not null").groupBy(*UNIT_KEY).agg(F.min(style).alias("style"))
    ends = units.groupBy("CRASH_ID").agg(
        F.count("*").alias("n"), F.count("style").alias("known"), F.min(F.struct("UNIT_NBR", "style")).alias("a"), F.max(F.struct("UNIT_NBR", "style")).alias("b")
    )
    ends = ends.where("n = 2 and known = 2")

    def side(own: str, other: str) -> Column:
        return F.struct(F.col(f"{own}.UNIT_NBR").alias("UNIT_NBR"), F.col(f"{own}.style").alias("body_style"), F.col(f"{other}.style").alias("partner_style"))

    sides = ends.select("CRASH_ID", F.inline(F.array(side("a", "b"), side("b", "a"))))
    killed = tables["persons"].where("PRSN_INJRY_SEV_ID = 'KILLED'").select(*PERSON_KEY).distinct().groupBy(*UNIT_KEY).agg(F.count("*").alias("k"))
    found = sides.join(large(killed), UNIT_KEY, "left").groupBy("body_style", "partner_style")
    counts = found.agg(F.count("*").alias("n_units"), F.coalesce(F.sum("k"), F.lit(0)).alias("n_killed"))
    return counts.withColumn("killed_per_unit", F.col("n_killed") / F.col("n_units"))


COLLISION_PARTNER_DEATHS_SQL = """
WITH u AS (SELECT CRASH_ID, UNIT_NBR, min(VEH_BODY_STYL_ID) FILTER (WHERE VEH_BODY_STYL_ID NOT IN
                  ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')) AS s FROM units WHERE UNIT_NBR IS NOT NULL GROUP BY 1, 2),
c AS (SELECT CRASH_ID FROM u GROUP BY 1 HAVING count(*) = 2 AND count(s) = 2),
k AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS k FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') GROUP BY 1, 2)
SELECT a.s AS body_style, b.s AS partner_style, count(*) AS n_units, CAST(coalesce(sum(k), 0) AS BIGINT) AS n_killed, coalesce(sum(k), 0) / count(*) AS killed_per_unit
FROM c JOIN u a USING (CRASH_ID) JOIN u b ON b.CRASH_ID = a.CRASH_ID AND b.UNIT_NBR <> a.UNIT_NBR
LEFT JOIN k ON k.CRASH_ID = a.CRASH_ID AND k.UNIT_NBR = a.UNIT_NBR GROUP BY 1, 2
"""


def adjusted_death_odds(tables: Tables) -> DataFrame:
    """How much a missing belt, ejection, a missing helmet and alcohol raise the odds of death.

    Mantel-Haenszel odds ratios over strata of person type, gender and age group, from distinct persons rows with a
    known severity. One pass counts all four factors; the strata are few.
    """
    p = tables["persons"].where("PRSN_INJRY_SEV_ID != 'UNKNOWN'").distinct()
    age = F.col("PRSN_AGE")
    group = F.when(age.between(1, 24), 1).when(age.between(25, 64), 2).when(age.between(65, 120), 3).otherwise(4)

    def exposed(column: str, yes: str, no: list[str]) -> Column:
        return F.when(F.col(column) == yes, 1).when(F.col(column).isin(no), 0)

    factors = {
        "no_belt": exposed("PRSN_REST_ID", "NONE", ["SHOULDER & LAP BELT"]),
        "ejected": exposed("PRSN_EJCT_ID", "YES", ["NO"]),
        "no_helmet": exposed("PRSN_HELMET_ID", "NOT WORN", ["WORN, DAMAGED", "WORN, NOT DAMAGED"]),
        "alcohol": exposed("PRSN_ALC_RSLT_ID", "POSITIVE", ["NEGATIVE"]),
    }
    each = F.inline(F.array(*(F.struct(F.lit(name).alias("factor"), c.alias("exposed")) for name, c in factors.items())))
    rows = p.select("PRSN_TYPE_ID", "PRSN_GNDR_ID", group.alias("age"), (F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("dead"), each)

    def cell(exposed: int, dead: bool) -> Column:
        return F.count_if((F.col("exposed") == exposed) & (F.col("dead") == dead))

    strata = rows.groupBy("factor", "PRSN_TYPE_ID", "PRSN_GNDR_ID", "age").agg(
        cell(1, True).alias("a"), cell(1, False).alias("b"), cell(0, True).alias("c"), cell(0, False).alias("d")
    )
    n = F.expr("nullif(a + b + c + d, 0)")
    found = strata.groupBy("factor").agg(
        F.sum(F.expr("a + b")).alias("n_exposed"), F.sum(F.expr("c + d")).alias("n_unexposed"),
        F.sum(F.col("a").cast("double") * F.col("d") / n).alias("up"), F.sum(F.col("b").cast("double") * F.col("c") / n).alias("down"),
    )
    # Every factor has a row, also without people to judge it by.
    names = p.sparkSession.createDataFrame([(name,) for name in factors], "factor string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_exposed", "n_unexposed")]
    return names.join(found, "factor", "left").select("factor", *counts, F.expr("up / nullif(down, 0)").alias("odds_ratio"))


def person_public_release(tables: Tables, least: int = 5) -> DataFrame:
    """Person records fit for publication: no identifying numbers, ages by decade, ZIP codes by area, and traits blanked
    where fewer than ``least`` people share them."""
    traits = ["age_from", "zip3", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID"]
    age = F.when(F.col("PRSN_AGE").between(1, 120), (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int"))
    rows = tables["persons"].distinct().withColumns({"age_from": age, "zip3": F.when(is_zip5("DRVR_ZIP"), F.substring("DRVR_ZIP", 1, 3))})
    people = rows.select(*traits, *PERSON_KEY).distinct().groupBy(*traits).agg(F.count("*").alias("_n")).where(F.col("_n") >= least)
    common = people.select(*(F.col(t).alias(f"_{t}") for t in traits), F.lit(True).alias("_common"))
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in traits]
    joined = rows.join(common, same, "left")
    shown = [F.when(F.col("_common"), F.col(t)).alias(t) for t in traits]
    return joined.select(*shown, "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_REST_ID", "PRSN_EJCT_ID")


def unit_case_files(tables: Tables) -> DataFrame:
    """One nested case file per vehicle: its descriptions, people, charges, and its driver's endorsements and restrictions.

    Every table is brought to distinct entries before the files are put together. Keys found in one table alone have
    empty lists for the others.
    """
    parts = {
        "vehicles": ("units", ["VIN", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_HNR_FL"]),
        "people": ("persons", ["PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID"]),
        "charges": ("charges", ["PRSN_NBR", "CHARGE", "CITATION_NBR"]),
        "endorsements": ("endorsements", ["DRVR_LIC_ENDORS_ID"]),
        "restrictions": ("restrictions", ["DRVR_LIC_RESTRIC_ID"]),
    }
    rows = None
    for name, (table, fields) in parts.items():
        entry = F.struct(*fields) if len(fields) > 1 else F.col(fields[0])
        part = tables[table].select(*UNIT_KEY, entry.alias(name)).distinct()
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy(*UNIT_KEY).agg(*(F.sort_array(F.collect_list(name)).alias(name) for name in parts))
