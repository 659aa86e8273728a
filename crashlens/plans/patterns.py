"""Who dies, under which circumstances: subtotals, combinations of factors, matched comparisons and intervals.

Persons are distinct keys and repeated rows count once, as in :mod:`crashlens.plans.outcomes`.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import large
from crashlens.schemas import PERSON_KEY, UNIT_KEY

Tables = Mapping[str, DataFrame]


def _killed() -> Column:
    return F.coalesce(F.col("PRSN_INJRY_SEV_ID") == "KILLED", F.lit(False))


def severity_subtotals(tables: Tables) -> DataFrame:
    """People and deaths by plate state, make and body style, with every subtotal and the grand total.

    A person whose unit was re-reported counts under each report, but once in every subtotal that covers both: people are
    told apart within each set of columns before they are counted.
    """
    columns = {"VEH_LIC_STATE_ID": "all_states", "VEH_MAKE_ID": "all_makes", "VEH_BODY_STYL_ID": "all_styles"}
    people = tables["persons"].groupBy(*PERSON_KEY).agg(F.max(_killed()).alias("killed"))
    rows = people.join(large(tables["units"].select(*UNIT_KEY, *columns).distinct()), UNIT_KEY)
    sets = [[c for k, c in enumerate(columns) if n >> k & 1] + PERSON_KEY for n in range(8)]
    totals = [F.grouping(c).cast("boolean").alias(name) for c, name in columns.items()]
    single = rows.groupingSets([[F.col(c) for c in s] for s in sets], *columns, *PERSON_KEY).agg(F.max("killed").alias("killed"), *totals)
    counts = [F.count("*").alias("n_persons"), F.count_if("killed").alias("n_killed")]
    return single.groupBy(*columns, *columns.values()).agg(*counts)


SEVERITY_SUBTOTALS_SQL = """
WITH p AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, coalesce(bool_or(PRSN_INJRY_SEV_ID = 'KILLED'), false) AS k FROM persons GROUP BY ALL),
m AS (SELECT DISTINCT {'c': p.CRASH_ID, 'u': p.UNIT_NBR, 'p': PRSN_NBR} AS who, k, VEH_LIC_STATE_ID, VEH_MAKE_ID, VEH_BODY_STYL_ID
      FROM p JOIN units u ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, VEH_BODY_STYL_ID, grouping(VEH_LIC_STATE_ID) = 1 AS all_states, grouping(VEH_MAKE_ID) = 1 AS all_makes,
       grouping(VEH_BODY_STYL_ID) = 1 AS all_styles, count(DISTINCT who) AS n_persons, count(DISTINCT who) FILTER (k) AS n_killed
FROM m GROUP BY CUBE (VEH_LIC_STATE_ID, VEH_MAKE_ID, VEH_BODY_STYL_ID)
"""


def matched_belt_effect(tables: Tables) -> DataFrame:
    """How many unbelted people died, and how many would have if they had fared like belted people of nearest age.

    Partners have the same type, gender and seat. People are first counted by these and age, so each group is at most 120
    rows long, in which the nearest belted ages lie just before and after.
    """
    alike = ["PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_OCCPNT_POS_ID"]
    known = tables["persons"].distinct().where("PRSN_AGE between 1 and 120 and PRSN_INJRY_SEV_ID != 'UNKNOWN'")
    belted, unbelted, dead = F.col("PRSN_REST_ID") == "SHOULDER & LAP BELT", F.col("PRSN_REST_ID") == "NONE", F.col("PRSN_INJRY_SEV_ID") == "KILLED"
    counts = {"partners": belted, "dead_partners": belted & dead, "people": unbelted, "dead": unbelted & dead}
    ages = known.where(belted | unbelted).groupBy(*alike, "PRSN_AGE").agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    partner = F.when(F.col("partners") > 0, F.struct("PRSN_AGE", "partners", "dead_partners"))
    by_age = Window.partitionBy(*alike).orderBy("PRSN_AGE")
    younger = F.last(partner, ignorenulls=True).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    older = F.first(partner, ignorenulls=True).over(by_age.rowsBetween(0, Window.unboundedFollowing))
    near = ages.withColumns({"younger": younger, "older": older}).where("people > 0")
    gap = F.coalesce(F.col("PRSN_AGE") - F.col("younger.PRSN_AGE"), F.lit(999)) - F.coalesce(F.col("older.PRSN_AGE") - F.col("PRSN_AGE"), F.lit(999))
    same = F.col("younger.PRSN_AGE") == F.col("older.PRSN_AGE")

    def share(side: Column) -> Column:
        return side["dead_partners"] / side["partners"]

    young, old = F.col("younger"), F.col("older")
    both = (young["dead_partners"] + old["dead_partners"]) / (young["partners"] + old["partners"])
    expected = F.when(same | (gap < 0), share(young)).when(gap > 0, share(old)).otherwise(both)
    found = near.withColumn("expected", expected)
    matched = F.col("expected").isNotNull()
    return found.groupBy("PRSN_TYPE_ID").agg(
        F.sum("people").alias("n_unbelted"),
        F.coalesce(F.sum(F.when(matched, F.col("people"))), F.lit(0)).alias("n_matched"),
        F.coalesce(F.sum(F.when(matched, F.col("dead"))), F.lit(0)).alias("n_killed"),
        F.coalesce(F.sum(F.col("expected") * F.col("people")), F.lit(0.0)).alias("expected_killed"),
    )


MATCHED_BELT_EFFECT_SQL = """
WITH p AS (SELECT *, row_number() OVER () AS r FROM (SELECT DISTINCT * FROM persons) WHERE PRSN_AGE BETWEEN 1 AND 120 AND PRSN_INJRY_SEV_ID <> 'UNKNOWN'),
u AS (SELECT * FROM p WHERE PRSN_REST_ID = 'NONE'), b AS (SELECT * FROM p WHERE PRSN_REST_ID = 'SHOULDER & LAP BELT'),
m AS (SELECT u.r, abs(u.PRSN_AGE - b.PRSN_AGE) AS d, CASE WHEN b.PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END AS k FROM u JOIN b
      ON u.PRSN_TYPE_ID IS NOT DISTINCT FROM b.PRSN_TYPE_ID AND u.PRSN_GNDR_ID IS NOT DISTINCT FROM b.PRSN_GNDR_ID AND u.PRSN_OCCPNT_POS_ID IS NOT DISTINCT FROM b.PRSN_OCCPNT_POS_ID),
e AS (SELECT r, avg(k) AS e FROM (SELECT *, min(d) OVER (PARTITION BY r) AS least FROM m) WHERE d = least GROUP BY 1)
SELECT PRSN_TYPE_ID, count(*) AS n_unbelted, count(e) AS n_matched, count(*) FILTER (e IS NOT NULL AND PRSN_INJRY_SEV_ID = 'KILLED') AS n_killed, coalesce(sum(e), 0) AS expected_killed
FROM u LEFT JOIN e USING (r) GROUP BY 1
"""

#: Resamples for each interval.
RESAMPLES = 10_000


def death_rate_intervals(tables: Tables) -> DataFrame:
    """Death rates by person type and restraint use, with the range that the middle 95% of resampled rates lie in.

    People of one crash share its fate, so crashes are resampled, not people. What a crash adds to a rate is its number of
    people and of deaths, and few such pairs exist. Spark counts the crashes for each pair, and a resample draws how often each
    pair comes up (a multinomial draw), so its cost doesn't grow with the number of crashes. Groups of fewer than 30 crashes get no range.
    """
    group = ["PRSN_TYPE_ID", "PRSN_REST_ID"]
    people = tables["persons"].groupBy(*group, *PERSON_KEY).agg(F.max(_killed()).cast("long").alias("killed"))
    crashes = people.groupBy(*group, "CRASH_ID").agg(F.count("*").alias("people"), F.sum("killed").alias("dead"))
    kinds = crashes.groupBy(*group, "people", "dead").agg(F.count("*").alias("crashes"))

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = [], []
            for pairs, n in zip(batch.column("kinds").to_pylist(), batch.column("n_crashes").to_pylist(), strict=True):
                people, dead, crashes = np.array([[p["people"], p["dead"], p["crashes"]] for p in pairs]).T
                random = np.random.default_rng(n)
                rates = [(draw @ dead) / (draw @ people) for draw in (random.multinomial(n, crashes / n, 1000) for _ in range(RESAMPLES // 1000 if n >= 30 else 0))]
                ends = np.quantile(np.concatenate(rates), [0.025, 0.975], method="inverted_cdf").tolist() if rates else [None, None]
                low.append(ends[0])
                high.append(ends[1])
            kept = batch.drop_columns(["kinds"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(low, pa.float64()), pa.array(high, pa.float64())], [*kept.schema.names, "low", "high"])

    counts = [F.sum("crashes").alias("n_crashes"), F.sum(F.col("people") * F.col("crashes")).alias("n_persons"), F.sum(F.col("dead") * F.col("crashes")).alias("n_killed")]
    found = kinds.groupBy(*group).agg(*counts, F.sort_array(F.collect_list(F.struct("people", "dead", "crashes"))).alias("kinds"))
    found = found.select(*group, "n_crashes", "n_persons", "n_killed", (F.col("n_killed") / F.col("n_persons")).alias("killed_rate"), "kinds")
    schema = "PRSN_TYPE_ID string, PRSN_REST_ID string, n_crashes long, n_persons long, n_killed long, killed_rate double, low double, high double"
    return found.mapInArrow(resample, schema)


def risk_factor_sets(tables: Tables, share: float = 0.01, least: int = 10) -> DataFrame:
    """Combinations of three or more circumstances that are frequent among people killed, and how deadly each one is.

    People with the same circumstances are counted together first. A combination can only be frequent if each of its
    circumstances is, so the others are dropped before combinations are formed, and those of equal people are formed once.
    """
    labels = {"persons": ["PRSN_REST_ID", "PRSN_EJCT_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID"], "units": ["VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"]}

    def circumstances(rows: DataFrame, table: str, key: list[str]) -> DataFrame:
        def text(column: str) -> Column:
            none = ["NA", "UNKNOWN", "NOT APPLICABLE"] + ["NONE"] * column.startswith("CONTRIB")
            return F.when(~F.col(column).isin(none), F.concat(F.lit(f"{column}="), F.col(column)))

        return rows.select(*key, F.explode(F.array(*map(text, labels[table]))).alias("factor")).where("factor is not null").distinct()

    rows = tables["persons"].dropna(subset=PERSON_KEY)
    people = rows.groupBy(*PERSON_KEY).agg(F.max(_killed()).cast("long").alias("killed"))
    own = circumstances(rows, "persons", PERSON_KEY)
    shared = people.join(large(circumstances(tables["units"], "units", UNIT_KEY)), UNIT_KEY).select(*PERSON_KEY, "factor")
    factors = own.union(shared).join(large(people), PERSON_KEY)
    needed = F.greatest(F.lit(least), F.ceil(F.lit(share) * people.agg(F.sum("killed")).scalar()))
    frequent = factors.groupBy("factor").agg(F.sum("killed").alias("n")).where(F.col("n") >= needed).select("factor")
    baskets = factors.join(frequent, "factor").groupBy(*PERSON_KEY).agg(F.max("killed").alias("killed"), F.sort_array(F.collect_set("factor")).alias("all"))
    baskets = baskets.where(F.size("all") > 2).groupBy("all").agg(F.sum("killed").alias("killed"), F.count("*").alias("n"))
    start = F.array(F.array().cast("array<string>"))
    subsets = F.aggregate("all", start, lambda found, x: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(x)))))
    sets = baskets.select("killed", "n", F.explode(F.filter(subsets, lambda s: F.size(s) > 2)).alias("set"))
    counts = sets.groupBy(F.array_join("set", "; ").alias("factors")).agg(F.sum("killed").alias("n_killed"), F.sum("n").alias("n_persons"))
    return counts.where(F.col("n_killed") >= needed).withColumn("killed_rate", F.col("n_killed") / F.col("n_persons"))


RISK_FACTOR_SETS_SQL = """
WITH r AS (SELECT * FROM persons WHERE UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL),
p AS (SELECT CRASH_ID AS c, UNIT_NBR AS u, PRSN_NBR AS p, max(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END) AS k FROM r GROUP BY ALL),
f AS (SELECT CRASH_ID AS c, UNIT_NBR AS u, PRSN_NBR AS p, unnest(['PRSN_REST_ID', 'PRSN_EJCT_ID', 'PRSN_HELMET_ID', 'PRSN_ALC_RSLT_ID']) AS n,
             unnest([PRSN_REST_ID, PRSN_EJCT_ID, PRSN_HELMET_ID, PRSN_ALC_RSLT_ID]) AS v FROM r
      UNION ALL SELECT c, u, p, unnest(['VEH_BODY_STYL_ID', 'CONTRIB_FACTR_1_ID', 'CONTRIB_FACTR_2_ID']), unnest([VEH_BODY_STYL_ID, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID])
      FROM p JOIN units ON CRASH_ID = c AND UNIT_NBR = u),
b AS (SELECT any_value(k) AS k, list_sort(list(DISTINCT n || '=' || v)) AS b FROM f JOIN p USING (c, u, p)
      WHERE v NOT IN ('NA', 'UNKNOWN', 'NOT APPLICABLE') AND NOT (v = 'NONE' AND n LIKE 'CONTRIB%') GROUP BY c, u, p),
s AS (SELECT k, unnest(list_transform(range(1 << len(b)), lambda m: list_filter(b, lambda x, i: (m >> (i - 1)) & 1 = 1))) AS s FROM b)
SELECT array_to_string(s, '; ') AS factors, CAST(sum(k) AS BIGINT) AS n_killed, count(*) AS n_persons, sum(k) / count(*) AS killed_rate FROM s WHERE len(s) > 2 GROUP BY 1
HAVING sum(k) >= 10 AND sum(k) >= 0.01 * (SELECT sum(k) FROM p)
"""


def make_death_ratio(tables: Tables) -> DataFrame:
    """Deaths in the vehicles of each make, against those to expect from who was in them, how, and in which body style.

    The expected share of dead is that among all people alike in type, restraint, age group and body style, whatever the
    make. Both totals agree.
    """
    alike = ["PRSN_TYPE_ID", "PRSN_REST_ID", "VEH_BODY_STYL_ID", "age_group"]
    age, make = F.col("PRSN_AGE"), F.upper(F.trim("VEH_MAKE_ID"))
    group = F.when(age.between(1, 24), 1).when(age.between(25, 64), 2).when(age.between(65, 120), 3).otherwise(4)
    people = tables["persons"].where("PRSN_INJRY_SEV_ID != 'UNKNOWN'").select(*PERSON_KEY, "PRSN_INJRY_SEV_ID", "PRSN_TYPE_ID", "PRSN_REST_ID", group.alias("age_group")).distinct()
    vehicles = tables["units"].select(*UNIT_KEY, make.alias("make"), "VEH_BODY_STYL_ID").where("make not in ('', 'NA', 'UNKNOWN')").distinct()
    cases = people.join(large(vehicles), UNIT_KEY).groupBy("make", *alike).agg(F.count("*").alias("n"), F.count_if(_killed()).alias("dead"))
    every = Window.partitionBy(*alike)
    cases = cases.withColumn("expected", F.col("n") * F.sum("dead").over(every) / F.sum("n").over(every))
    found = cases.groupBy("make").agg(F.sum("n").alias("n_cases"), F.sum("dead").alias("n_killed"), F.sum("expected").alias("expected"))
    return found.withColumn("ratio", F.col("n_killed") / F.nullif("expected", F.lit(0.0)))


MAKE_DEATH_RATIO_SQL = """
WITH c AS (SELECT DISTINCT p.CRASH_ID, p.UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID, upper(trim(VEH_MAKE_ID)) AS make, PRSN_TYPE_ID AS a, PRSN_REST_ID AS b, VEH_BODY_STYL_ID AS s,
                  CASE WHEN PRSN_AGE BETWEEN 1 AND 24 THEN 1 WHEN PRSN_AGE BETWEEN 25 AND 64 THEN 2 WHEN PRSN_AGE BETWEEN 65 AND 120 THEN 3 ELSE 4 END AS g
           FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
           WHERE PRSN_INJRY_SEV_ID <> 'UNKNOWN' AND upper(trim(VEH_MAKE_ID)) NOT IN ('', 'NA', 'UNKNOWN')),
e AS (SELECT make, CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END AS k, avg(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END) OVER (PARTITION BY a, b, s, g) AS e FROM c)
SELECT make, count(*) AS n_cases, CAST(sum(k) AS BIGINT) AS n_killed, sum(e) AS expected, sum(k) / nullif(sum(e), 0) AS ratio FROM e GROUP BY 1
"""
