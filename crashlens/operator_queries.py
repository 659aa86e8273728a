"""Each reusable operator applied to the crash tables the way the analyses use it.

These are runnable examples of the building blocks in :mod:`crashlens.operators` and
:mod:`crashlens.functions`, each a function of ``(spark, folder)`` over the Parquet tables
in ``folder``, with reference SQL for DuckDB beside it. Joins of whole tables on
``CRASH_ID`` alone would emit every unit-person pair of a crash (millions for one mass
event), so the join examples join on the unit and person keys, and crash-level pair
counting goes through :func:`crashlens.operators.count_pairs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import as_text, join_ranked, label_pair
from crashlens.operators import (
    count_pairs,
    count_rows,
    derive_total,
    drop_columns,
    drop_null_rows,
    except_distinct,
    filter_above,
    filter_all,
    filter_any_contains,
    filter_by_top_values,
    filter_contains,
    filter_equals,
    filter_in,
    filter_label_above,
    filter_non_numeric,
    filter_not_equals,
    filter_not_in,
    group_count,
    group_count_multi,
    group_sum,
    join_inner,
    join_multiway,
    number_within_group,
    project_columns,
    sort_by_measure,
    top_k_by_measure,
)
from crashlens.plans import coded
from crashlens.plans.sqltext import SQL_SAFE_INT, sql_list
from crashlens.schemas import ETHNICITY_PLACEHOLDERS, LICENSED, PERSON_KEY, UNIT_KEY
from crashlens.sources.readers import open_tables


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return open_tables(spark, root, "parquet", [name])[name]


def project_columns_query(spark: SparkSession, root: str) -> DataFrame:
    """Persons projected to crash and licence type; duplicate rows stay."""
    return project_columns(_t(spark, root, "persons"), ["CRASH_ID", "DRVR_LIC_TYPE_ID"])


PROJECT_COLUMNS_SQL = "SELECT CRASH_ID, DRVR_LIC_TYPE_ID FROM persons"


def derive_total_query(spark: SparkSession, root: str) -> DataFrame:
    """Persons with injuries plus deaths as one total (NULL when either is NULL)."""
    p = _t(spark, root, "persons").select(*PERSON_KEY, "TOT_INJRY_CNT", "DEATH_CNT")
    return derive_total(p, "TOT_INJRY_INCLUDING_DEATH", ["TOT_INJRY_CNT", "DEATH_CNT"])


DERIVE_TOTAL_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, TOT_INJRY_CNT, DEATH_CNT, TOT_INJRY_CNT + DEATH_CNT AS TOT_INJRY_INCLUDING_DEATH
FROM persons
"""


def drop_columns_query(spark: SparkSession, root: str) -> DataFrame:
    """Units with a helper column added for a later step and dropped again."""
    u = _t(spark, root, "units").select(*UNIT_KEY, "VEH_MAKE_ID").withColumn("_helper", F.lit(1))
    return drop_columns(u, ["_helper"])


DROP_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units"


def filter_equals_query(spark: SparkSession, root: str) -> DataFrame:
    """Persons rows whose gender is exactly ``MALE``."""
    return filter_equals(_t(spark, root, "persons"), "PRSN_GNDR_ID", "MALE").select(*PERSON_KEY, "PRSN_GNDR_ID")


FILTER_EQUALS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_GNDR_ID FROM persons WHERE PRSN_GNDR_ID = 'MALE'"


def filter_not_equals_query(spark: SparkSession, root: str) -> DataFrame:
    """Units rows whose make is not ``NA`` (NULL makes go too)."""
    return filter_not_equals(_t(spark, root, "units"), "VEH_MAKE_ID", "NA").select(*UNIT_KEY, "VEH_MAKE_ID")


FILTER_NOT_EQUALS_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units WHERE VEH_MAKE_ID <> 'NA'"


def filter_above_query(spark: SparkSession, root: str) -> DataFrame:
    """Persons rows with a death counter above two."""
    return filter_above(_t(spark, root, "persons"), "DEATH_CNT", 2).select(*PERSON_KEY, "DEATH_CNT")


FILTER_ABOVE_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DEATH_CNT FROM persons WHERE DEATH_CNT > 2"


def filter_label_above_query(spark: SparkSession, root: str) -> DataFrame:
    """Units rows whose first damage scale sorts above ``'DAMAGED 4'`` as text."""
    u = filter_label_above(_t(spark, root, "units"), "VEH_DMAG_SCL_1_ID", "DAMAGED 4")
    return u.select(*UNIT_KEY, "VEH_DMAG_SCL_1_ID")


FILTER_LABEL_ABOVE_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID FROM units WHERE VEH_DMAG_SCL_1_ID > 'DAMAGED 4'"


def filter_in_query(spark: SparkSession, root: str) -> DataFrame:
    """Persons rows holding a valid licence type."""
    return filter_in(_t(spark, root, "persons"), "DRVR_LIC_TYPE_ID", LICENSED).select(*PERSON_KEY, "DRVR_LIC_TYPE_ID")


FILTER_IN_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_TYPE_ID FROM persons WHERE DRVR_LIC_TYPE_ID IN ({sql_list(LICENSED)})
"""


def filter_not_in_query(spark: SparkSession, root: str) -> DataFrame:
    """Persons rows whose ethnicity is known (not NULL, ``NA`` or ``UNKNOWN``)."""
    p = filter_not_in(_t(spark, root, "persons"), "PRSN_ETHNICITY_ID", ETHNICITY_PLACEHOLDERS)
    return p.select(*PERSON_KEY, "PRSN_ETHNICITY_ID")


FILTER_NOT_IN_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_ETHNICITY_ID FROM persons
WHERE PRSN_ETHNICITY_ID NOT IN ({sql_list(ETHNICITY_PLACEHOLDERS)})
"""


def filter_contains_query(spark: SparkSession, root: str) -> DataFrame:
    """Units rows whose body style contains ``MOTORCYCLE``."""
    return filter_contains(_t(spark, root, "units"), "VEH_BODY_STYL_ID", "MOTORCYCLE").select(*UNIT_KEY, "VEH_BODY_STYL_ID")


FILTER_CONTAINS_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""


def filter_all_query(spark: SparkSession, root: str) -> DataFrame:
    """Drivers killed with no airbag deployed: three predicates together."""
    p = filter_all(
        _t(spark, root, "persons"),
        [
            F.col("PRSN_TYPE_ID") == "DRIVER",
            F.col("PRSN_INJRY_SEV_ID") == "KILLED",
            F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED",
        ],
    )
    return p.select(*PERSON_KEY)


FILTER_ALL_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons
WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_AIRBAG_ID = 'NOT DEPLOYED'
"""


def filter_any_contains_query(spark: SparkSession, root: str) -> DataFrame:
    """Units rows with ``ALCOHOL`` in either of the first two contributing factors."""
    u = filter_any_contains(_t(spark, root, "units"), ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], "ALCOHOL")
    return u.select(*UNIT_KEY, "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")


FILTER_ANY_CONTAINS_SQL = """
SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID FROM units
WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
"""


def drop_null_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Persons rows that have a driver ZIP."""
    return drop_null_rows(_t(spark, root, "persons"), ["DRVR_ZIP"]).select(*PERSON_KEY, "DRVR_ZIP")


DROP_NULL_ROWS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_ZIP FROM persons WHERE DRVR_ZIP IS NOT NULL"


def filter_non_numeric_query(spark: SparkSession, root: str) -> DataFrame:
    """Units rows whose plate state does not read as an integer (NULL and ``NA`` kept)."""
    return filter_non_numeric(_t(spark, root, "units"), "VEH_LIC_STATE_ID").select(*UNIT_KEY, "VEH_LIC_STATE_ID")


FILTER_NON_NUMERIC_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units WHERE {SQL_SAFE_INT.format(c="VEH_LIC_STATE_ID")} IS NULL
"""


def join_inner_query(spark: SparkSession, root: str) -> DataFrame:
    """Persons joined to their own units' rows on the unit key (many-to-many, NULL keys never match)."""
    p = _t(spark, root, "persons").select(*PERSON_KEY, "PRSN_TYPE_ID")
    u = _t(spark, root, "units").select(*UNIT_KEY, "VEH_MAKE_ID")
    return join_inner(p, u, UNIT_KEY)


JOIN_INNER_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_TYPE_ID, u.VEH_MAKE_ID
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""


def join_multiway_query(spark: SparkSession, root: str) -> DataFrame:
    """Charges joined to the charged person and to that person's unit: three tables."""
    c = _t(spark, root, "charges").select(*PERSON_KEY, "CHARGE")
    p = _t(spark, root, "persons").select(*PERSON_KEY, "DRVR_LIC_TYPE_ID")
    u = _t(spark, root, "units").select(*UNIT_KEY, "VEH_MAKE_ID")
    cp = join_multiway([c, p], PERSON_KEY)
    return join_multiway([cp, u], UNIT_KEY).select(*PERSON_KEY, "CHARGE", "DRVR_LIC_TYPE_ID", "VEH_MAKE_ID")


JOIN_MULTIWAY_SQL = """
SELECT c.CRASH_ID, c.UNIT_NBR, c.PRSN_NBR, c.CHARGE, p.DRVR_LIC_TYPE_ID, u.VEH_MAKE_ID
FROM charges c
JOIN persons p ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
JOIN units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
"""


def crash_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Units x persons row combinations per crash, counted without emitting them."""
    u = _t(spark, root, "units").select("CRASH_ID")
    p = _t(spark, root, "persons").select("CRASH_ID")
    return count_pairs([u, p], on=["CRASH_ID"], by=["CRASH_ID"])


CRASH_PAIR_COUNTS_SQL = """
WITH u AS (SELECT CRASH_ID, count(*) AS a FROM units GROUP BY 1), p AS (SELECT CRASH_ID, count(*) AS b FROM persons GROUP BY 1)
SELECT u.CRASH_ID, CAST(a * b AS BIGINT) AS n FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID
"""


def filter_by_top_values_query(spark: SparkSession, root: str) -> DataFrame:
    """Units rows whose colour is among the ten commonest."""
    units = _t(spark, root, "units")
    top = coded.top_vehicle_colors({"units": units}, 10)
    return filter_by_top_values(units, "VEH_COLOR_ID", top).select(*UNIT_KEY, "VEH_COLOR_ID")


FILTER_BY_TOP_VALUES_SQL = """
WITH t AS (SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1 ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10)
SELECT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM t)
"""


def count_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the units table."""
    return count_rows(_t(spark, root, "units"))


COUNT_ROWS_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM units"


def group_count_query(spark: SparkSession, root: str) -> DataFrame:
    """Units rows per make, NULL as a group."""
    return group_count(_t(spark, root, "units"), "VEH_MAKE_ID")


GROUP_COUNT_SQL = "SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS n FROM units GROUP BY VEH_MAKE_ID"


def group_count_multi_query(spark: SparkSession, root: str) -> DataFrame:
    """Persons rows per (ethnicity, gender), NULLs as values."""
    return group_count_multi(_t(spark, root, "persons"), ["PRSN_ETHNICITY_ID", "PRSN_GNDR_ID"])


GROUP_COUNT_MULTI_SQL = """
SELECT PRSN_ETHNICITY_ID, PRSN_GNDR_ID, CAST(count(*) AS BIGINT) AS n FROM persons GROUP BY 1, 2
"""


def group_sum_query(spark: SparkSession, root: str) -> DataFrame:
    """Total injuries recorded on units, per make (NULL when all are NULL)."""
    return group_sum(_t(spark, root, "units"), "VEH_MAKE_ID", "TOT_INJRY_CNT")


GROUP_SUM_SQL = "SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS n FROM units GROUP BY VEH_MAKE_ID"


def number_within_group_query(spark: SparkSession, root: str) -> DataFrame:
    """Makes numbered within each body style by units rows, most first, ties by make."""
    counts = group_count_multi(_t(spark, root, "units"), ["VEH_BODY_STYL_ID", "VEH_MAKE_ID"])
    order = [F.col("n").desc(), F.col("VEH_MAKE_ID").asc_nulls_last()]
    return number_within_group(counts, ["VEH_BODY_STYL_ID"], order).withColumn("rn", F.col("rn").cast("long"))


NUMBER_WITHIN_GROUP_SQL = """
WITH c AS (SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, count(*) AS n FROM units GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST) AS BIGINT) AS rn
FROM c
"""


def sort_by_measure_query(spark: SparkSession, root: str) -> DataFrame:
    """Licence states by non-female persons rows, largest first (the full ranking)."""
    p = filter_not_equals(_t(spark, root, "persons"), "PRSN_GNDR_ID", "FEMALE")
    return sort_by_measure(group_count(p, "DRVR_LIC_STATE_ID"), "n", "DRVR_LIC_STATE_ID")


SORT_BY_MEASURE_SQL = """
SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS n FROM persons WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY 1 ORDER BY n DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
"""


def except_distinct_query(spark: SparkSession, root: str) -> DataFrame:
    """Top five makes by units rows minus the top two: the set difference of two rankings."""
    counts = group_count(_t(spark, root, "units"), "VEH_MAKE_ID")
    top5 = top_k_by_measure(counts, "n", "VEH_MAKE_ID", 5).select("VEH_MAKE_ID")
    top2 = top_k_by_measure(counts, "n", "VEH_MAKE_ID", 2).select("VEH_MAKE_ID")
    return except_distinct(top5, top2)


EXCEPT_DISTINCT_SQL = """
WITH c AS (SELECT VEH_MAKE_ID, count(*) AS n FROM units GROUP BY 1),
r AS (SELECT VEH_MAKE_ID, row_number() OVER (ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST) AS rk FROM c)
SELECT VEH_MAKE_ID FROM r WHERE rk <= 5 EXCEPT SELECT VEH_MAKE_ID FROM r WHERE rk <= 2
"""


def as_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plate states as report text, NULL written ``'None'``."""
    u = _t(spark, root, "units").select("VEH_LIC_STATE_ID").distinct()
    return u.select("VEH_LIC_STATE_ID", as_text("VEH_LIC_STATE_ID").alias("text"))


AS_TEXT_SQL = "SELECT DISTINCT VEH_LIC_STATE_ID, coalesce(VEH_LIC_STATE_ID, 'None') AS text FROM units"


def label_pair_query(spark: SparkSession, root: str) -> DataFrame:
    """``'BODY STYLE: ETHNICITY'`` labels of the commonest ethnicity per body style."""
    t = open_tables(spark, root, "parquet", ["units", "persons"])
    top = coded.top_ethnicity_by_body_style(t)
    return top.select("VEH_BODY_STYL_ID", label_pair("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID").alias("label"))


def join_ranked_query(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest colours joined into one text cell in rank order."""
    colors = coded.top_vehicle_colors({"units": _t(spark, root, "units")}, 10)
    return colors.agg(join_ranked("VEH_COLOR_ID", "rank").alias("result"))


JOIN_RANKED_SQL = """
WITH c AS (SELECT VEH_COLOR_ID, count(*) AS n FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY 1),
r AS (SELECT VEH_COLOR_ID, row_number() OVER (ORDER BY n DESC, VEH_COLOR_ID ASC) AS rk FROM c)
SELECT coalesce(string_agg(VEH_COLOR_ID, ',' ORDER BY rk), '') AS result FROM r WHERE rk <= 10
"""
