"""The ten-row report: cell formatting, the cut id list, and the whole job's file."""

from __future__ import annotations

import os

import pytest

from crashlens.plans import asked, coded
from crashlens.plans.report import crash_id_list, report_table, run_report
from crashlens.runtime import list_data_files
from crashlens.schemas import TABLE_NAMES
from crashlens.sources import open_tables

from .conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return open_tables(spark, data_dir("sf0.01"), "parquet")


def joined(df, label):
    return ",".join("None" if r[label] is None else r[label] for r in df.orderBy("rank").collect())


def test_coded_report_cells_equal_the_analyses(spark, tables):
    cells = {r["analysis_no"]: r["result"] for r in report_table(tables, "coded").collect()}
    assert list(cells) == [f"Analysis {i}" for i in range(1, 11)]
    assert cells["Analysis 1"] == str(coded.male_death_records(tables).first()["n"])
    assert cells["Analysis 3"] == joined(coded.fatal_no_airbag_makes(tables), "VEH_MAKE_ID")
    assert cells["Analysis 6"] == joined(coded.injury_makes_3rd_to_5th(tables), "VEH_MAKE_ID")
    pairs = sorted(coded.top_ethnicity_by_body_style(tables).collect(), key=lambda r: r[0])
    assert cells["Analysis 7"] == ",".join(f"{r[0]}: {r[1]}" for r in pairs)
    ids = sorted(coded.insured_severe_no_property(tables).collect())
    listed = [str(r["CRASH_ID"]) for r in ids for _ in range(r["n"])]
    expected9 = ",".join(listed[:10_000]) + (",..." if len(listed) > 10_000 else "")
    assert cells["Analysis 9"] == expected9
    assert cells["Analysis 10"] == joined(coded.speeding_makes(tables), "VEH_MAKE_ID")


def test_asked_report_cells_equal_the_analyses(spark, tables):
    cells = {r["analysis_no"]: r["result"] for r in report_table(tables, "asked").collect()}
    assert cells["Analysis 2"] == str(asked.two_wheeler_crashes(tables).first()["n"])
    assert cells["Analysis 5"] == asked.top_state_female_free_crashes(tables).first()["DRVR_LIC_STATE_ID"]
    assert cells["Analysis 8"] == joined(asked.alcohol_zip_codes_by_crash(tables), "DRVR_ZIP")
    assert cells["Analysis 9"] == str(asked.insured_severe_no_property_count(tables).first()["n"])


def test_id_list_is_cut_after_the_limit(spark):
    ids = spark.createDataFrame([(3, 2), (1, 1), (2, 3), (4, 1)], "CRASH_ID long, n long")
    assert crash_id_list(ids, 10).first()[0] == "1,2,2,2,3,3,4"
    assert crash_id_list(ids, 5).first()[0] == "1,2,2,2,3,..."
    assert crash_id_list(ids, 7).first()[0] == "1,2,2,2,3,3,4"
    assert crash_id_list(ids.where("n < 0"), 5).first()[0] == ""


def test_run_report_writes_one_ordered_csv_and_overwrites(spark, scratch):
    root = data_dir("sf0.001")
    settings = {
        "inputs": {t: f"{root}/{t}.parquet" for t in TABLE_NAMES},
        "input_format": "parquet",
        "output": os.path.join(scratch, "out"),
        "output_format": "csv",
    }
    first = run_report(spark, settings).collect()
    again = run_report(spark, settings).collect()
    assert first == again
    files = list_data_files(spark, settings["output"])
    assert len(files) == 1
    with open(os.path.join(settings["output"], files[0]), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "analysis_no,result"
    assert [ln.split(",")[0] for ln in lines[1:]] == [f"Analysis {i}" for i in range(1, 11)]
    assert not [p for p in os.listdir(scratch) if "staging" in p]


def test_run_report_names_missing_inputs_and_writes_nothing(spark, scratch):
    root = data_dir("sf0.001")
    inputs = {t: f"{root}/{t}.parquet" for t in TABLE_NAMES}
    inputs["charges"] = os.path.join(scratch, "missing_charges")
    out = os.path.join(scratch, "out")
    with pytest.raises(ValueError, match="missing_charges"):
        run_report(spark, {"inputs": inputs, "input_format": "parquet", "output": out})
    assert not os.path.exists(out)


def test_failed_analysis_leaves_previous_report(spark, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from crashlens.plans import report as report_module

    root = data_dir("sf0.001")
    settings = {"inputs": {t: f"{root}/{t}.parquet" for t in TABLE_NAMES}, "input_format": "parquet",
                "output": os.path.join(scratch, "out")}
    before = run_report(spark, settings).collect()
    real = report_module.report_table

    def failing(tables, variant="coded", id_limit=10_000):
        good = real(tables, variant, id_limit)
        return good.withColumn("result", F.when(F.col("analysis_order") == 7, F.raise_error("analysis failed"))
                               .otherwise(F.col("result")))

    monkeypatch.setattr(report_module, "report_table", failing)
    with pytest.raises(Exception):
        run_report(spark, settings)
    monkeypatch.setattr(report_module, "report_table", real)
    assert report_module.read_report(spark, settings["output"]).collect() == before
    assert not [p for p in os.listdir(scratch) if "staging" in p]
