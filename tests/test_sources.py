"""Readers and writers: CSV fidelity, every format, overwrite and refuse-existing semantics."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens.runtime import list_data_files
from crashlens.schemas import TABLE_NAMES, schema_of
from crashlens.sources import (
    load_tables,
    open_tables,
    scan_csv,
    scan_csv_inferred,
    scan_format,
    sink_format,
    sink_plain_csv,
    sink_single_csv,
)
from crashlens.sources.readers import CSV_OPTIONS

from .builders import person, table, unit
from .conftest import data_dir

# Awkward text made up for the test: commas, quotes, blanks, placeholders, non-ASCII.
ODD_TEXT = ['ONE, TWO', 'SAID "STOP"', "  LEADING", "TRAILING  ", "NA", "Müller–Łódź", "a\\b", "'single'"]


def odd_persons(spark):
    rows = [
        person(crash=10 + i, PRSN_ETHNICITY_ID=t, DRVR_ZIP="07601", PRSN_DEATH_TIME="0930", PRSN_AGE=30 + i)
        for i, t in enumerate(ODD_TEXT)
    ]
    rows.append(person(crash=99, DRVR_ZIP=None, PRSN_TYPE_ID=None))
    rows.append(rows[0])
    return table(spark, "persons", rows)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write_csv(df, path, reverse=False, files=2):
    cols = list(reversed(df.columns)) if reverse else df.columns
    (df.select(*cols).repartition(files).write.options(header="true", ignoreLeadingWhiteSpace="false",
                                                       ignoreTrailingWhiteSpace="false", **CSV_OPTIONS).csv(path))


def test_csv_scan_binds_by_header_and_keeps_text(spark, scratch):
    src = odd_persons(spark)
    path = os.path.join(scratch, "persons_csv")
    write_csv(src, path, reverse=True, files=3)
    got = scan_csv(spark, path, "persons")
    assert got.schema == schema_of("persons")
    assert multiset(got) == multiset(src)


def test_csv_scan_keeps_zip_zero_and_makes_bad_numbers_null(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("DRVR_ZIP,CRASH_ID,UNIT_NBR,PRSN_NBR,PRSN_AGE\n07601,1,1,1,abc\n,2,x,1,40\n")
    got = scan_csv(spark, path, schema=schema_of("persons").__class__(
        [schema_of("persons")[c] for c in ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_AGE", "DRVR_ZIP"]]))
    assert sorted(map(tuple, got.collect()), key=repr) == [(1, 1, 1, None, "07601"), (2, None, 1, 40, None)]


def test_inferred_csv_scan_loses_leading_zeros(spark, scratch):
    path = os.path.join(scratch, "z.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("CRASH_ID,DRVR_ZIP\n1,07601\n2,75067\n")
    got = scan_csv_inferred(spark, path)
    assert dict(got.dtypes)["DRVR_ZIP"] == "int"


@pytest.mark.parametrize("fmt", ["csv", "parquet", "json", "orc"])
def test_every_format_round_trips_units(spark, scratch, fmt):
    src = table(spark, "units", [unit(crash=i, VEH_MAKE_ID=t, VEH_MOD_YEAR=2000 + i) for i, t in enumerate(ODD_TEXT)]
                + [unit(crash=50, unit_nbr=None)] * 2)
    path = os.path.join(scratch, fmt)
    sink_format(table(spark, "damages", [{"CRASH_ID": 1, "DAMAGED_PROPERTY": "FENCE"}]), path, fmt)
    sink_format(src, path, fmt, single_file=True)
    assert len(list_data_files(spark, path)) == 1
    got = scan_format(spark, path, fmt, "units")
    assert got.schema == schema_of("units")
    assert multiset(got) == multiset(src)


def test_unknown_format_and_missing_path_fail_with_value_error(spark, scratch):
    with pytest.raises(ValueError, match="unknown file format"):
        scan_format(spark, scratch, "xml", "units")
    with pytest.raises(ValueError, match="unknown file format"):
        sink_format(table(spark, "units", []), os.path.join(scratch, "x"), "avro2")
    missing = os.path.join(scratch, "no_such_folder")
    for fmt in ["csv", "parquet", "json", "orc"]:
        with pytest.raises(ValueError, match="no_such_folder"):
            scan_format(spark, missing, fmt, "units")


def test_single_csv_sink_overwrites_with_one_file_and_header(spark, scratch):
    path = os.path.join(scratch, "report")
    charges = table(spark, "charges", [{"CRASH_ID": i, "CHARGE": t} for i, t in enumerate(ODD_TEXT)])
    sink_single_csv(charges, path)
    first_two = table(spark, "charges", [{"CRASH_ID": i, "CHARGE": t} for i, t in enumerate(ODD_TEXT[:2])])
    sink_single_csv(first_two, path)
    files = list_data_files(spark, path)
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as f:
        assert f.readline().strip() == ",".join(schema_of("charges").fieldNames())
    assert scan_csv(spark, path, "charges").count() == 2


def test_plain_csv_sink_refuses_existing_folder(spark, scratch):
    path = os.path.join(scratch, "plain")
    damages = table(spark, "damages", [{"CRASH_ID": i, "DAMAGED_PROPERTY": t} for i, t in enumerate(ODD_TEXT)])
    sink_plain_csv(damages, path)
    before = sorted(os.listdir(path))
    with pytest.raises(ValueError):
        sink_plain_csv(damages, path)
    assert sorted(os.listdir(path)) == before
    back = spark.read.schema(schema_of("damages")).options(header="false", **CSV_OPTIONS).csv(path)
    assert multiset(back) == multiset(damages)


def test_load_tables_reads_all_six_and_names_missing_path(spark, scratch):
    tables = open_tables(spark, data_dir("sf0.001"), "parquet")
    assert set(tables) == set(TABLE_NAMES)
    paths = {t: os.path.join(data_dir("sf0.001"), f"{t}.parquet") for t in TABLE_NAMES}
    paths["damages"] = os.path.join(scratch, "gone.csv")
    with pytest.raises(ValueError, match="gone.csv"):
        load_tables(spark, paths, "parquet")
    with pytest.raises(ValueError, match="unknown file format"):
        load_tables(spark, paths, "xlsx")


def test_failed_replacement_leaves_the_earlier_copy(spark, scratch):
    path = f"{scratch}/table"
    for fmt in ("parquet", "csv"):
        sink_format(spark.range(50), path, fmt)
        broken = spark.range(50).select(F.when(F.col("id") < 40, F.col("id")).otherwise(F.raise_error(F.lit("broken row")).cast("long")).alias("id"))
        with pytest.raises(ValueError, match="broken row"):
            sink_format(broken, path, fmt)
        assert spark.read.format(fmt).option("header", "true").load(path).count() == 50
        assert os.listdir(scratch) == ["table"]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "csv", "json"])
def test_values_of_another_type_become_null_in_every_format(spark, scratch, fmt):
    rows = spark.createDataFrame([("1", 7, "2", "SPEEDING", "A"), ("2", 8, "x", None, None)], "CRASH_ID string, UNIT_NBR long, PRSN_NBR string, CHARGE string, CITATION_NBR string")
    sink_format(rows, f"{scratch}/charges", fmt)
    got = scan_format(spark, f"{scratch}/charges", fmt, "charges")
    assert sorted(map(tuple, got.collect())) == [(1, 7, 2, "SPEEDING", "A"), (2, 8, None, None, None)]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "csv"])
def test_missing_column_is_named(spark, scratch, fmt):
    sink_format(spark.range(3).select(F.col("id").alias("CRASH_ID")), f"{scratch}/damages", fmt)
    with pytest.raises(ValueError, match="DAMAGED_PROPERTY"):
        scan_format(spark, f"{scratch}/damages", fmt, "damages")


def test_text_with_line_breaks_and_quotes_survives_csv(spark, scratch):
    texts = ["line one\nline two", "a\r\nb", "c\rd", 'say "no", then', '"', "\n", " blank ", None, "plain"] * 3
    rows = table(spark, "damages", [{"CRASH_ID": i, "DAMAGED_PROPERTY": t} for i, t in enumerate(texts)])
    sink_format(rows.repartition(3), f"{scratch}/many", "csv")
    sink_single_csv(rows, f"{scratch}/one")
    for folder in ("many", "one"):
        found = scan_csv(spark, f"{scratch}/{folder}", "damages").collect()
        assert {r.CRASH_ID: r.DAMAGED_PROPERTY for r in found} == dict(enumerate(texts)) and len(found) == len(texts)


def test_files_may_order_their_columns_differently(spark, scratch):
    rows = table(spark, "charges", [{"CRASH_ID": i, "UNIT_NBR": 1, "CHARGE": f"c{i}"} for i in range(9)])
    for number, columns in enumerate((rows.columns, rows.columns[::-1], rows.columns)):
        part = rows.where(f"CRASH_ID % 3 = {number}").select(*columns)
        part.write.mode("append").options(header="true", compression="gzip" if number == 1 else "none").csv(scratch)
    found = scan_csv(spark, scratch, "charges")
    assert found.columns == rows.columns
    assert sorted((r.CRASH_ID, r.CHARGE) for r in found.collect()) == [(i, f"c{i}") for i in range(9)]
