"""Cleaning and shaping jobs that turn the raw extracts into tables later analyses reuse.

The extracts lack a crash table, repeat rows, and mix good and bad rows; these jobs build
the missing crash table, a person-with-vehicle wide table, a de-duplicated units table, a
quarantine split and typed Parquet copies. Writers replace their target with Spark's
``overwrite`` commit, so a rerun after a failure leaves exactly one copy.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.scalar import is_valid_vin, zip5
from crashlens.operators.joins import large
from crashlens.schemas import PERSON_KEY, TABLE_COLUMNS, UNIT_KEY
from crashlens.sources.readers import scan_csv, scan_format
from crashlens.sources.writers import sink_format

Tables = Mapping[str, DataFrame]


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per opened table: its name and how many rows it holds, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crash_summary(tables: Tables) -> DataFrame:
    """One row per crash in units or persons: units, persons, killed persons, hit-and-run flag."""
    # Two plain aggregation levels (per unit, then per crash) instead of a distinct count
    # mixed with other aggregates, which would make Spark expand every row.
    units = (
        tables["units"]
        .groupBy("CRASH_ID", "UNIT_NBR")
        .agg(F.max(F.coalesce(F.col("VEH_HNR_FL") == "Y", F.lit(False))).alias("_h"))
        .groupBy("CRASH_ID")
        .agg(F.count("UNIT_NBR").alias("n_units"), F.max("_h").alias("hit_and_run"))
    )
    killed = F.coalesce(F.col("PRSN_INJRY_SEV_ID") == "KILLED", F.lit(False)).cast("int")
    persons = (
        tables["persons"]
        .groupBy(*PERSON_KEY)
        .agg(F.max(killed).alias("_k"))
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("n_persons"), F.sum("_k").cast("long").alias("n_killed"))
    )
    joined = units.join(large(persons), "CRASH_ID", "full_outer")
    return joined.select(
        "CRASH_ID",
        F.coalesce("n_units", F.lit(0)).cast("long").alias("n_units"),
        F.coalesce("n_persons", F.lit(0)).cast("long").alias("n_persons"),
        F.coalesce("n_killed", F.lit(0)).cast("long").alias("n_killed"),
        F.coalesce("hit_and_run", F.lit(False)).alias("hit_and_run"),
    )


CRASH_SUMMARY_SQL = """
WITH u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS n_units, bool_or(coalesce(VEH_HNR_FL = 'Y', false)) AS h
           FROM units GROUP BY 1),
k AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, max(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END) AS k
      FROM persons GROUP BY 1, 2, 3),
p AS (SELECT CRASH_ID, count(*) AS n_persons, sum(k) AS n_killed FROM k GROUP BY 1)
SELECT coalesce(u.CRASH_ID, p.CRASH_ID) AS CRASH_ID, CAST(coalesce(u.n_units, 0) AS BIGINT) AS n_units,
       CAST(coalesce(p.n_persons, 0) AS BIGINT) AS n_persons, CAST(coalesce(p.n_killed, 0) AS BIGINT) AS n_killed,
       coalesce(u.h, false) AS hit_and_run
FROM u FULL OUTER JOIN p ON u.CRASH_ID = p.CRASH_ID
"""

# Vehicle attributes attached to each person by the wide table.
WIDE_UNIT_COLUMNS = ["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_HNR_FL", "FIN_RESP_TYPE_ID"]


def person_unit_wide(tables: Tables) -> DataFrame:
    """Every persons row with its own vehicle's attributes; NULLs where no unit matches.

    The unit side is de-duplicated on its projection first, so an exact repeat of a units
    row does not double its persons; a re-reported unit with different values gives one
    row per version. The join is on the unit key, which spreads the mass-event crash over
    its many units.
    """
    persons = tables["persons"]
    units = tables["units"].select(*UNIT_KEY, *WIDE_UNIT_COLUMNS).distinct()
    joined = persons.join(large(units), UNIT_KEY, "left")
    return joined.select(*TABLE_COLUMNS["persons"], *WIDE_UNIT_COLUMNS)


PERSON_UNIT_WIDE_SQL = f"""
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, {", ".join(WIDE_UNIT_COLUMNS)} FROM units)
SELECT {", ".join("p." + c for c in TABLE_COLUMNS["persons"])}, {", ".join("u." + c for c in WIDE_UNIT_COLUMNS)}
FROM persons p LEFT JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""


def units_deduplicated(tables: Tables) -> DataFrame:
    """Units without exact repeated rows (all columns, NULL equal to NULL); re-reports stay.

    Rows are shuffled before they are compared. Few repeat, so comparing them first would hold a whole part of the file
    in a task's memory for nothing.
    """
    units = tables["units"]
    return units.repartition(*units.columns).distinct()


UNITS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM units"


def zip_code_normalized(tables: Tables) -> DataFrame:
    """Each stored driver ZIP text with the five-digit ZIP code read from it and its row count."""
    p = tables["persons"].where(F.col("DRVR_ZIP").isNotNull())
    counts = p.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("DRVR_ZIP", zip5("DRVR_ZIP").alias("zip5"), "n")


# Reasons a units row is quarantined, in the order they are tested.
QUARANTINE_REASONS = ["null_unit", "model_year", "vin"]


def quarantine_reason(first_year: int = 1900, last_year: int = 2028) -> Column:
    """The first reason that applies to a units row, or ``'clean'``."""
    year, vin = F.col("VEH_MOD_YEAR"), F.col("VIN")
    return (
        F.when(F.col("UNIT_NBR").isNull(), F.lit("null_unit"))
        .when(year.isNotNull() & ~year.between(first_year, last_year), F.lit("model_year"))
        .when(vin.isNotNull() & ~F.coalesce(is_valid_vin(vin), F.lit(False)), F.lit("vin"))
        .otherwise(F.lit("clean"))
    )


def split_units(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean units rows, and bad rows with a ``reason`` column; every row lands in exactly one."""
    tagged = units.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason") == "clean").drop("reason")
    bad = tagged.where(F.col("reason") != "clean")
    return clean, bad


def quarantine_units(units: DataFrame, clean_path: str, quarantine_path: str, fmt: str = "parquet") -> None:
    """Write clean units rows to ``clean_path`` and bad ones with their reason to ``quarantine_path``."""
    clean, bad = split_units(units)
    sink_format(clean, clean_path, fmt)
    sink_format(bad, quarantine_path, fmt)


def reason_counts(clean: DataFrame, bad: DataFrame) -> DataFrame:
    """Rows per reason over a clean table and a quarantine table; absent reasons give no row."""
    clean_n = clean.agg(F.count(F.lit(1)).alias("n")).select(F.lit("clean").alias("reason"), "n").where("n > 0")
    bad_n = bad.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return clean_n.unionByName(bad_n)


QUARANTINE_BAD_UNITS_SQL = """
SELECT CASE WHEN UNIT_NBR IS NULL THEN 'null_unit'
            WHEN VEH_MOD_YEAR IS NOT NULL AND NOT (VEH_MOD_YEAR BETWEEN 1900 AND 2028) THEN 'model_year'
            WHEN VIN IS NOT NULL AND NOT regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}') THEN 'vin'
            ELSE 'clean' END AS reason,
       CAST(count(*) AS BIGINT) AS n
FROM units GROUP BY 1
"""


def convert_to_parquet(
    spark: SparkSession, csv_paths: Mapping[str, str], parquet_paths: Mapping[str, str]
) -> DataFrame:
    """Convert raw CSV extracts (header line, any column order) to typed Parquet tables.

    Each table is read by header name into its declared schema and written with
    ``overwrite``: Spark commits a table's files only when its job finishes, so a stop part
    way leaves the previous copy or none, and a rerun leaves exactly one. Returns
    ``(table_name, n)`` counted from the Parquet tables as written.
    """
    for name, src in csv_paths.items():
        sink_format(scan_csv(spark, src, name), parquet_paths[name], "parquet")
    written = {name: scan_format(spark, parquet_paths[name], "parquet", name) for name in csv_paths}
    return table_row_counts(written)


LOAD_CRASH_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n FROM {t}" for t in TABLE_COLUMNS
)
