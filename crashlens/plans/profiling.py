"""Profiles and referential checks of the raw crash extracts.

These answer "what is in the data" before any analysis filters on it: value domains and
NULL counts, how the text damage scale reads as numbers, which keys are reported twice,
which rows point at nothing, and which values are implausible. Each table is scanned once
per query; wide profiles unpivot columns inside that one scan instead of running one job
per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.scalar import damage_level, is_valid_vin, is_zip5, normalise_text, row_digest, safe_int
from crashlens.operators import distinct_values
from crashlens.operators.joins import large
from crashlens.plans.sqltext import SQL_DAMAGE_LEVEL, SQL_SAFE_INT
from crashlens.schemas import FACTOR_COLUMNS, PERSON_KEY, TABLE_COLUMNS, UNIT_KEY

Tables = Mapping[str, DataFrame]

# Label columns profiled by default: the ones the analyses filter on.
DEFAULT_DOMAIN_COLUMNS: list[tuple[str, str]] = [
    ("persons", "PRSN_GNDR_ID"),
    ("persons", "PRSN_TYPE_ID"),
    ("persons", "PRSN_INJRY_SEV_ID"),
    ("persons", "PRSN_AIRBAG_ID"),
    ("persons", "DRVR_LIC_TYPE_ID"),
    ("persons", "PRSN_ETHNICITY_ID"),
    ("units", "UNIT_DESC_ID"),
    ("units", "VEH_BODY_STYL_ID"),
    ("units", "VEH_MAKE_ID"),
    ("units", "VEH_HNR_FL"),
    ("units", "CONTRIB_FACTR_1_ID"),
    ("units", "CONTRIB_FACTR_2_ID"),
    ("units", "FIN_RESP_PROOF_ID"),
    ("units", "FIN_RESP_TYPE_ID"),
    ("units", "VEH_DMAG_SCL_1_ID"),
]


def column_value_domains(tables: Tables, columns: Sequence[tuple[str, str]] = DEFAULT_DOMAIN_COLUMNS) -> DataFrame:
    """Distinct stored values of chosen columns with their row counts, NULL included."""
    return distinct_values(tables, columns)


COLUMN_VALUE_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n "
    f"FROM {t} GROUP BY {c}"
    for t, c in DEFAULT_DOMAIN_COLUMNS
)


def null_profile(tables: Tables, names: Sequence[str] | None = None) -> DataFrame:
    """Row count and NULL count of every column of every table, one scan per table."""
    parts = []
    for name in names or [n for n in TABLE_COLUMNS if n in tables]:
        df = tables[name]
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[(F.count(F.lit(1)) - F.count(c)).alias(f"_null_{i}") for i, c in enumerate(cols)],
        )
        packed = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_null")) for i, c in enumerate(cols)]
        )
        parts.append(
            counts.select(F.col("_rows").alias("n_rows"), F.inline(packed)).select(
                F.lit(name).alias("table_name"), "column_name", "n_rows", "n_null"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS n_null FROM {t}"
    for t, cols in TABLE_COLUMNS.items()
    for c in cols
)


def damage_scale_levels(tables: Tables) -> DataFrame:
    """Each damage-scale label of either scale, its numeric level and its row count per scale."""
    units = tables["units"]
    labels = units.select(
        F.inline(
            F.array(
                F.struct(F.col("VEH_DMAG_SCL_1_ID").alias("label"), F.lit(1).alias("scale")),
                F.struct(F.col("VEH_DMAG_SCL_2_ID").alias("label"), F.lit(2).alias("scale")),
            )
        )
    )
    counts = labels.groupBy("label").agg(
        F.count_if(F.col("scale") == 1).alias("n_scale_1"),
        F.count_if(F.col("scale") == 2).alias("n_scale_2"),
    )
    return counts.select("label", damage_level("label").alias("level"), "n_scale_1", "n_scale_2")


DAMAGE_SCALE_LEVELS_SQL = f"""
WITH l AS (
  SELECT VEH_DMAG_SCL_1_ID AS label, 1 AS scale FROM units
  UNION ALL SELECT VEH_DMAG_SCL_2_ID, 2 FROM units
)
SELECT label,
       {SQL_DAMAGE_LEVEL.format(c="label")} AS level,
       CAST(count(*) FILTER (WHERE scale = 1) AS BIGINT) AS n_scale_1,
       CAST(count(*) FILTER (WHERE scale = 2) AS BIGINT) AS n_scale_2
FROM l GROUP BY label
"""


def state_code_integer_values(tables: Tables) -> DataFrame:
    """Each distinct plate state code with its row count and its integer reading, if any."""
    units = tables["units"].where(F.col("VEH_LIC_STATE_ID").isNotNull())
    return units.groupBy("VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("n")).select(
        "VEH_LIC_STATE_ID", safe_int("VEH_LIC_STATE_ID").alias("as_int"), "n"
    )


STATE_CODE_INTEGER_VALUES_SQL = f"""
SELECT VEH_LIC_STATE_ID, {SQL_SAFE_INT.format(c="VEH_LIC_STATE_ID")} AS as_int, CAST(count(*) AS BIGINT) AS n
FROM units WHERE VEH_LIC_STATE_ID IS NOT NULL GROUP BY VEH_LIC_STATE_ID
"""


def _key_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    # Versions of a row are told apart by a digest, so full rows are not shuffled.
    versions = df.select(*key, row_digest(df.columns).alias("_row")).groupBy(*key, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(*key).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_key.where(F.col("n_rows") >= 2)


def person_key_duplicates(tables: Tables) -> DataFrame:
    """Person keys held by two or more rows: how many rows and how many distinct versions."""
    return _key_duplicates(tables["persons"], PERSON_KEY)


PERSON_KEY_DUPLICATES_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM persons GROUP BY ALL)
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM v GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR HAVING sum(copies) >= 2
"""


def unit_key_duplicates(tables: Tables) -> DataFrame:
    """Unit keys held by two or more rows: how many rows and how many distinct versions.

    A key with two rows and one version is an exact repeat; more versions than one means
    the unit was re-reported with changed values.
    """
    return _key_duplicates(tables["units"], UNIT_KEY)


UNIT_KEY_DUPLICATES_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM units GROUP BY ALL)
SELECT CRASH_ID, UNIT_NBR, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM v GROUP BY CRASH_ID, UNIT_NBR HAVING sum(copies) >= 2
"""


def orphan_persons(tables: Tables) -> DataFrame:
    """Persons whose (CRASH_ID, UNIT_NBR) matches no units row, counted per person key."""
    # Count per person key first, so repeated rows reach the anti join as one row.
    per_key = tables["persons"].groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.join(large(tables["units"].select(*UNIT_KEY).distinct()), UNIT_KEY, "left_anti")


ORPHAN_PERSONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CAST(count(*) AS BIGINT) AS n FROM persons p
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
"""


def orphan_charges(tables: Tables) -> DataFrame:
    """Charges whose person key matches no persons row, counted per person key."""
    per_key = tables["charges"].groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.join(large(tables["persons"].select(*PERSON_KEY).distinct()), PERSON_KEY, "left_anti")


ORPHAN_CHARGES_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CAST(count(*) AS BIGINT) AS n FROM charges c
WHERE NOT EXISTS (SELECT 1 FROM persons p WHERE p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR
                  AND p.PRSN_NBR = c.PRSN_NBR)
GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
"""

# Plausibility rules on persons rows, in report order.
PERSON_RULES = ["age_range", "death_count", "death_severity", "zip_format"]


def invalid_person_values(tables: Tables) -> DataFrame:
    """Persons rows breaking each plausibility rule; all rules appear, 0 when none break it."""
    p = tables["persons"]
    age, deaths, sev, zip_ = F.col("PRSN_AGE"), F.col("DEATH_CNT"), F.col("PRSN_INJRY_SEV_ID"), F.col("DRVR_ZIP")
    rules = {
        "age_range": age.isNotNull() & ((age < 1) | (age > 120)),
        "death_count": deaths > 1,
        "death_severity": (deaths >= 1) & ~F.coalesce(sev == "KILLED", F.lit(False)),
        "zip_format": zip_.isNotNull() & ~is_zip5(zip_),
    }
    counts = p.agg(*[F.count_if(F.coalesce(rules[r], F.lit(False))).alias(r) for r in PERSON_RULES])
    packed = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("n")) for r in PERSON_RULES])
    return counts.select(F.inline(packed))


INVALID_PERSON_VALUES_SQL = """
SELECT 'age_range' AS rule, CAST(count(*) FILTER (WHERE PRSN_AGE < 1 OR PRSN_AGE > 120) AS BIGINT) AS n FROM persons
UNION ALL SELECT 'death_count', CAST(count(*) FILTER (WHERE DEATH_CNT > 1) AS BIGINT) FROM persons
UNION ALL SELECT 'death_severity', CAST(count(*) FILTER (WHERE DEATH_CNT >= 1
        AND (PRSN_INJRY_SEV_ID IS NULL OR PRSN_INJRY_SEV_ID <> 'KILLED')) AS BIGINT) FROM persons
UNION ALL SELECT 'zip_format', CAST(count(*) FILTER (WHERE DRVR_ZIP IS NOT NULL
        AND NOT regexp_full_match(DRVR_ZIP, '[0-9]{5}')) AS BIGINT) FROM persons
"""


def unit_total_injury_mismatch(tables: Tables) -> DataFrame:
    """Units rows whose total-injury counter differs from its three injury-class counters.

    ``parts_sum`` is incapacitating + non-incapacitating + possible injuries. Rows with any of
    the four counters NULL cannot be checked and are left out. One row per distinct (unit key,
    total, parts_sum) with n, its number of rows.
    """
    parts = F.col("INCAP_INJRY_CNT") + F.col("NONINCAP_INJRY_CNT") + F.col("POSS_INJRY_CNT")
    units = tables["units"].select(*UNIT_KEY, "TOT_INJRY_CNT", parts.alias("parts_sum"))
    bad = units.where(F.col("TOT_INJRY_CNT") != F.col("parts_sum"))
    return bad.groupBy(*bad.columns).agg(F.count(F.lit(1)).alias("n"))


UNIT_TOTAL_INJURY_MISMATCH_SQL = """
SELECT CRASH_ID, UNIT_NBR, TOT_INJRY_CNT, INCAP_INJRY_CNT + NONINCAP_INJRY_CNT + POSS_INJRY_CNT AS parts_sum,
       CAST(count(*) AS BIGINT) AS n
FROM units WHERE TOT_INJRY_CNT <> INCAP_INJRY_CNT + NONINCAP_INJRY_CNT + POSS_INJRY_CNT
GROUP BY ALL
"""


def unit_deaths_below_persons_killed(tables: Tables) -> DataFrame:
    """Units whose recorded death count is missing or below the number of their own persons killed.

    A unit's recorded deaths are the largest ``DEATH_CNT`` over its rows, NULL if none has one;
    its killed persons are the distinct person numbers with a ``KILLED`` row under the unit.
    """
    units = tables["units"].groupBy(*UNIT_KEY).agg(F.max("DEATH_CNT").alias("unit_deaths"))
    persons = tables["persons"].where((F.col("PRSN_INJRY_SEV_ID") == "KILLED") & F.col("PRSN_NBR").isNotNull())
    killed = persons.select(*PERSON_KEY).distinct().groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("killed"))
    return units.join(large(killed), UNIT_KEY).where(F.col("unit_deaths").isNull() | (F.col("unit_deaths") < F.col("killed")))


UNIT_DEATHS_BELOW_PERSONS_KILLED_SQL = """
WITH u AS (SELECT CRASH_ID, UNIT_NBR, max(DEATH_CNT) AS unit_deaths FROM units GROUP BY 1, 2),
k AS (SELECT CRASH_ID, UNIT_NBR, count(DISTINCT PRSN_NBR) AS killed FROM persons
      WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY 1, 2)
SELECT u.CRASH_ID, u.UNIT_NBR, u.unit_deaths, CAST(k.killed AS BIGINT) AS killed
FROM u JOIN k ON u.CRASH_ID = k.CRASH_ID AND u.UNIT_NBR = k.UNIT_NBR
WHERE k.killed >= 1 AND (u.unit_deaths IS NULL OR u.unit_deaths < k.killed)
"""


def charge_category_counts(tables: Tables) -> DataFrame:
    """Charges per offence text after folding case and spacing, with distinct persons charged."""
    c = tables["charges"].select(normalise_text("CHARGE").alias("charge_text"), *PERSON_KEY)
    return _rows_and_distinct(c, "charge_text", PERSON_KEY, "n_rows", "n_persons")


def _rows_and_distinct(df: DataFrame, label: str, key: Sequence[str], rows_name: str, distinct_name: str) -> DataFrame:
    # Rows per label and distinct keys per label in two aggregation levels, no self-join:
    # first per (label, key) with its row count, then per label.
    per_key = df.groupBy(label, *key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.groupBy(label).agg(
        F.sum("_rows").cast("long").alias(rows_name), F.count(F.lit(1)).alias(distinct_name)
    )


CHARGE_CATEGORY_COUNTS_SQL = """
WITH c AS (SELECT upper(trim(regexp_replace(CHARGE, '\\s+', ' ', 'g'))) AS charge_text, CRASH_ID, UNIT_NBR, PRSN_NBR
           FROM charges)
SELECT charge_text, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS BIGINT) AS n_persons
FROM c GROUP BY charge_text
"""


def damage_property_categories(tables: Tables) -> DataFrame:
    """Damaged-property notes per normalised text, with distinct crashes."""
    d = tables["damages"].select(normalise_text("DAMAGED_PROPERTY").alias("property"), "CRASH_ID")
    return _rows_and_distinct(d, "property", ["CRASH_ID"], "n_rows", "n_crashes")


DAMAGE_PROPERTY_CATEGORIES_SQL = """
WITH d AS (SELECT upper(trim(regexp_replace(DAMAGED_PROPERTY, '\\s+', ' ', 'g'))) AS property, CRASH_ID FROM damages)
SELECT property, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS n_crashes
FROM d GROUP BY property
"""

# Factor labels that mean "no factor recorded".
FACTOR_PLACEHOLDERS = ["NA", "NONE"]


def contributing_factor_crashes(tables: Tables) -> DataFrame:
    """Distinct units and crashes citing each contributing factor in any of the three columns."""
    u = tables["units"]
    factors = u.select(*UNIT_KEY, F.explode(F.array(*[F.col(c) for c in FACTOR_COLUMNS])).alias("factor"))
    factors = factors.where(F.col("factor").isNotNull() & ~F.col("factor").isin(FACTOR_PLACEHOLDERS))
    per_unit = factors.distinct()
    return per_unit.groupBy("factor").agg(
        F.count(F.lit(1)).alias("n_units"), F.count_distinct("CRASH_ID").alias("n_crashes")
    )


CONTRIBUTING_FACTOR_CRASHES_SQL = """
WITH f AS (
  SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID AS factor FROM units
  UNION ALL SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_2_ID FROM units
  UNION ALL SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_P1_ID FROM units
), d AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, factor FROM f WHERE factor IS NOT NULL AND factor NOT IN ('NA', 'NONE'))
SELECT factor, CAST(count(*) AS BIGINT) AS n_units, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS n_crashes
FROM d GROUP BY factor
"""


def repeat_vehicles_by_vin(tables: Tables) -> DataFrame:
    """Valid VINs found in two or more distinct crashes, with the first and last crash id."""
    u = tables["units"].where(is_valid_vin("VIN")).select("VIN", "CRASH_ID").distinct()
    per_vin = u.groupBy("VIN").agg(
        F.count(F.lit(1)).alias("n_crashes"),
        F.min("CRASH_ID").alias("first_crash_id"),
        F.max("CRASH_ID").alias("last_crash_id"),
    )
    return per_vin.where(F.col("n_crashes") >= 2)


REPEAT_VEHICLES_BY_VIN_SQL = """
SELECT VIN, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS n_crashes, min(CRASH_ID) AS first_crash_id,
       max(CRASH_ID) AS last_crash_id
FROM units WHERE regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}')
GROUP BY VIN HAVING count(DISTINCT CRASH_ID) >= 2
"""


def model_year_by_make(tables: Tables, first_year: int = 1900, last_year: int = 2028) -> DataFrame:
    """Model-year count, range and mean per make over plausible years."""
    u = tables["units"].where(F.col("VEH_MOD_YEAR").between(first_year, last_year))
    return u.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("VEH_MOD_YEAR").alias("min_year"),
        F.max("VEH_MOD_YEAR").alias("max_year"),
        F.avg("VEH_MOD_YEAR").alias("mean_year"),
    )


MODEL_YEAR_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS n, min(VEH_MOD_YEAR) AS min_year, max(VEH_MOD_YEAR) AS max_year,
       avg(VEH_MOD_YEAR) AS mean_year
FROM units WHERE VEH_MOD_YEAR BETWEEN 1900 AND 2028 GROUP BY VEH_MAKE_ID
"""


def person_casualty_totals(tables: Tables) -> DataFrame:
    """Each persons row's injuries plus deaths; NULL when either counter is NULL."""
    p = tables["persons"]
    return p.select(*PERSON_KEY, (F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).alias("casualties"))


PERSON_CASUALTY_TOTALS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, TOT_INJRY_CNT + DEATH_CNT AS casualties FROM persons
"""
