"""The ten-row crash report and the whole job that writes it.

Each analysis is folded into one text cell by a one-row aggregate over its (small,
bounded) result, and the ten cells are unioned: the report is a single Spark plan and no
answer passes through the Python driver. Counts are written as digits, rankings as their
labels in rank order joined by ``','``, the body-style answer as ``'STYLE: ETHNICITY'``
items ordered by style; a NULL label is ``'None'`` and an answer with no rows is empty.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crashlens.functions.scalar import join_ranked, label_pair
from crashlens.plans import asked, coded
from crashlens.schemas import TABLE_NAMES
from crashlens.sources.readers import check_format, load_tables, scan_csv, scan_format
from crashlens.sources.writers import one_partition, sink_format, sink_single_csv

Tables = Mapping[str, DataFrame]

# Crash ids listed in the as-coded answer 9 before the list is cut with ',...'.
ID_LIST_LIMIT = 10_000
# The whole list is written as a Parquet table in a folder named like the report's, with this at its end.
ID_TABLE_SUFFIX = "-analysis-9-crashes"


def _count_cell(df: DataFrame) -> Column:
    return F.coalesce(F.max(F.col("n")).cast("string"), F.lit("0"))


def _cell(df: DataFrame, kind: str) -> DataFrame:
    if kind == "count":
        return df.agg(_count_cell(df).alias("result"))
    if kind == "ranking":
        label = [c for c in df.columns if c not in ("rank", "n")][0]
        return df.agg(join_ranked(label, "rank").alias("result"))
    if kind == "top_one":
        label = [c for c in df.columns if c != "n"][0]
        return df.agg(join_ranked(label, F.lit(1)).alias("result"))
    if kind == "pairs":
        return df.agg(join_ranked(label_pair("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"), "VEH_BODY_STYL_ID").alias("result"))
    raise ValueError(f"unknown answer kind {kind!r}")


def crash_id_list(ids: DataFrame, limit: int = ID_LIST_LIMIT) -> DataFrame:
    """One cell listing crash ids ascending, each repeated ``n`` times, cut after ``limit`` ids.

    ``ids`` has one row per crash with ``n >= 1``, so the first ``limit`` ids come from the
    ``limit`` smallest crashes, and the list was cut exactly when the ``limit + 1``
    smallest crashes hold more than ``limit`` ids. Only those rows (a bounded top-k) are
    ever brought together.
    """
    first = ids.select("CRASH_ID", "n").orderBy("CRASH_ID").limit(limit + 1)
    before = F.coalesce(F.sum("n").over(Window.orderBy("CRASH_ID").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = first.withColumn("_take", F.greatest(F.least(F.col("n"), F.lit(limit) - before), F.lit(0)).cast("int"))
    entries = F.array_sort(F.collect_list(F.struct("CRASH_ID", "_take")))
    repeated = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["CRASH_ID"].cast("string"), e["_take"])))
    return first.agg(
        F.concat(
            F.array_join(repeated, ","),
            F.when(F.sum("n") > limit, F.lit(",...")).otherwise(F.lit("")),
        ).alias("result")
    )


def _coded_answers(tables: Tables, id_limit: int) -> list[DataFrame]:
    return [
        _cell(coded.male_death_records(tables), "count"),
        _cell(coded.two_wheeler_units(tables), "count"),
        _cell(coded.fatal_no_airbag_makes(tables), "ranking"),
        _cell(coded.licensed_hit_and_run(tables), "count"),
        _cell(coded.top_state_without_females(tables), "top_one"),
        _cell(coded.injury_makes_3rd_to_5th(tables), "ranking"),
        _cell(coded.top_ethnicity_by_body_style(tables), "pairs"),
        _cell(coded.alcohol_zip_codes(tables), "ranking"),
        crash_id_list(coded.insured_severe_no_property(tables), id_limit),
        _cell(coded.speeding_makes(tables), "ranking"),
    ]


def _asked_answers(tables: Tables) -> list[DataFrame]:
    return [
        _cell(asked.crashes_with_male_deaths(tables), "count"),
        _cell(asked.two_wheeler_crashes(tables), "count"),
        _cell(asked.fatal_no_airbag_makes_by_vehicle(tables), "ranking"),
        _cell(asked.licensed_hit_and_run_vehicles(tables), "count"),
        _cell(asked.top_state_female_free_crashes(tables), "top_one"),
        _cell(asked.injury_makes_by_own_unit(tables), "ranking"),
        _cell(asked.top_ethnicity_by_own_body_style(tables), "pairs"),
        _cell(asked.alcohol_zip_codes_by_crash(tables), "ranking"),
        _cell(asked.insured_severe_no_property_count(tables), "count"),
        _cell(asked.speeding_makes_by_driver(tables), "ranking"),
    ]


def report_table(tables: Tables, variant: str = "coded", id_limit: int = ID_LIST_LIMIT) -> DataFrame:
    """Ten rows ``(analysis_no, result)``, ``'Analysis 1'`` to ``'Analysis 10'``.

    ``variant`` is ``'coded'`` (crash-level definitions, :mod:`crashlens.plans.coded`) or
    ``'asked'`` (per-entity definitions, :mod:`crashlens.plans.asked`). The frame also carries ``analysis_order`` (1 to 10) for ordering output.
    """
    if variant == "coded":
        cells = _coded_answers(tables, id_limit)
    elif variant == "asked":
        cells = _asked_answers(tables)
    else:
        raise ValueError(f"unknown report variant {variant!r}; expected 'coded' or 'asked'")
    rows = [
        cell.select(
            F.lit(f"Analysis {i}").alias("analysis_no"),
            F.coalesce(F.col("result"), F.lit("")).alias("result"),
            F.lit(i).alias("analysis_order"),
        )
        for i, cell in enumerate(cells, start=1)
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _missing_paths(spark: SparkSession, paths) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if not hp.getFileSystem(conf).exists(hp):
            missing.append(p)
    return missing


def run_report(spark: SparkSession, settings: Mapping) -> DataFrame:
    """The whole job: read the six tables, answer the ten questions, write the report.

    ``settings`` holds ``inputs`` (table name to path), ``output`` (a folder),
    ``input_format`` and ``output_format`` (csv by default), and optionally ``variant``
    (``'coded'`` or ``'asked'``) and ``id_limit``. A missing input raises ``ValueError``
    naming every missing path before any work starts. All ten answers are computed before the
    output folder is touched, so if any analysis fails an earlier report stays; the report then
    replaces it as one CSV file with a header line. Variant ``'coded'`` also writes every crash id
    of answer 9, whose cell in the report may be cut, beside the report. Returns the report as read
    back from the output folder.
    """
    inputs = dict(settings["inputs"])
    absent = [t for t in TABLE_NAMES if t not in inputs]
    if absent:
        raise ValueError(f"job settings name no input path for {absent}")
    in_fmt = check_format(settings.get("input_format", "csv"))
    out_fmt = check_format(settings.get("output_format", "csv"))
    missing = _missing_paths(spark, [inputs[t] for t in TABLE_NAMES])
    if missing:
        raise ValueError(f"missing input paths: {', '.join(missing)}")
    output = str(settings["output"]).rstrip("/")
    tables = load_tables(spark, {t: inputs[t] for t in TABLE_NAMES}, in_fmt)
    variant = settings.get("variant", "coded")
    report = report_table(tables, variant, int(settings.get("id_limit", ID_LIST_LIMIT)))

    keep = ["analysis_no", "result"]
    if out_fmt == "csv":
        sink_single_csv(report, output, order=["analysis_order"], keep=keep)
    else:
        sink_format(one_partition(report, ["analysis_order"], keep), output, out_fmt)
    if variant == "coded":
        sink_format(coded.insured_severe_no_property(tables), f"{output}{ID_TABLE_SUFFIX}", "parquet")
    return read_report(spark, output, out_fmt)


def read_report(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a written report back as ``(analysis_no, result)`` text; empty answers are ``''``."""
    schema = StructType([StructField("analysis_no", StringType(), True), StructField("result", StringType(), True)])
    df = scan_csv(spark, path, schema=schema) if fmt == "csv" else scan_format(spark, path, fmt)
    return df.select("analysis_no", F.coalesce(F.col("result"), F.lit("")).alias("result"))
