"""Streams over files landing in rounds: results equal the batch answer across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens.sources.readers import CSV_OPTIONS
from crashlens.streaming import jobs

from .builders import person, table, unit

CSV_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **CSV_OPTIONS}


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land(df, landing, fmt):
    w = df.coalesce(1).write.mode("append").format(fmt)
    (w.options(**CSV_WRITE) if fmt == "csv" else w).save(landing)


def charges_rows():
    rows = [{"CRASH_ID": c, "UNIT_NBR": u, "PRSN_NBR": 1, "CHARGE": ch, "CITATION_NBR": f"C{c}{u}"}
            for c in range(1, 7) for u, ch in [(1, "SPEEDING"), (2, "unsafe speed"), (3, "NO INSURANCE")]]
    return rows + [rows[0], {"CRASH_ID": 9, "UNIT_NBR": None, "PRSN_NBR": None, "CHARGE": None}]


def test_charge_ingest_exactly_once_across_restarts(spark, scratch):
    src = table(spark, "charges", charges_rows())
    landing, target, ckpt = (os.path.join(scratch, d) for d in ("landing", "target", "ckpt"))
    parts = [src.where(F.col("CRASH_ID") <= 3), src.where(F.col("CRASH_ID") > 3)]
    land(parts[0], landing, "csv")
    jobs.run_charge_ingest(spark, landing, target, ckpt)
    jobs.run_charge_ingest(spark, landing, target, ckpt)  # a restart with nothing new
    land(parts[1], landing, "csv")
    got = jobs.run_charge_ingest(spark, landing, target, ckpt)
    assert multiset(got) == multiset(src)


def test_units_dedup_drops_repeats_across_files(spark, scratch):
    base = [unit(crash=c, unit_nbr=u, VEH_MAKE_ID=m) for c in (1, 2) for u, m in [(1, "X"), (2, None)]]
    rereport = unit(crash=1, unit_nbr=1, VEH_MAKE_ID="Y")
    first = table(spark, "units", base + [base[0]])
    second = table(spark, "units", [base[1], base[3], rereport])
    landing, target, ckpt = (os.path.join(scratch, d) for d in ("landing", "target", "ckpt"))
    land(first, landing, "parquet")
    jobs.run_units_dedup_ingest(spark, landing, target, ckpt)
    land(second, landing, "parquet")
    got = jobs.run_units_dedup_ingest(spark, landing, target, ckpt)
    assert multiset(got) == multiset(first.unionByName(second).distinct())


def test_running_deaths_by_state_equal_batch(spark, scratch):
    rows = [person(crash=c, PRSN_INJRY_SEV_ID=s, DRVR_LIC_STATE_ID=st)
            for c, s, st in [(1, "KILLED", "Texas"), (2, "KILLED", None), (3, "NOT INJURED", "Texas"),
                             (4, "KILLED", "Texas"), (5, "KILLED", "Oklahoma")]]
    src = table(spark, "persons", rows + [rows[0]])
    landing, target, ckpt = (os.path.join(scratch, d) for d in ("landing", "target", "ckpt"))
    land(src.where("CRASH_ID <= 2"), landing, "parquet")
    jobs.run_deaths_by_state(spark, landing, target, ckpt)
    land(src.where("CRASH_ID > 2"), landing, "parquet")
    got = jobs.run_deaths_by_state(spark, landing, target, ckpt)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([("Texas", 3), (None, 1), ("Oklahoma", 1)], key=repr)


def test_running_speeding_charges_by_make(spark, scratch):
    units = table(spark, "units", [unit(crash=c, unit_nbr=u, VEH_MAKE_ID=m)
                                   for c in range(1, 7) for u, m in [(1, "X"), (2, None)]] + [unit(crash=1, VEH_MAKE_ID="X")])
    src = table(spark, "charges", charges_rows())
    landing, target, ckpt = (os.path.join(scratch, d) for d in ("landing", "target", "ckpt"))
    land(src.where("CRASH_ID <= 3"), landing, "csv")
    jobs.run_speeding_charges_by_make(spark, landing, units, target, ckpt)
    land(src.where("CRASH_ID > 3"), landing, "csv")
    got = jobs.run_speeding_charges_by_make(spark, landing, units, target, ckpt)
    # Seven unit-1 speed charges (one repeated) on make X; six unit-2 ones on a NULL make.
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([("X", 7), (None, 6)], key=repr)


def test_continuous_charge_ingest_picks_up_new_files(spark, scratch):
    src = table(spark, "charges", charges_rows())
    landing, target, ckpt = (os.path.join(scratch, d) for d in ("landing", "target", "ckpt"))
    land(src.where(F.col("CRASH_ID") <= 3), landing, "csv")
    query = jobs.start_charge_ingest(spark, landing, target, ckpt, available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        land(src.where(F.col("CRASH_ID") > 3), landing, "csv")
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.schema(src.schema).parquet(target)
    assert multiset(got) == multiset(src)


def test_late_files_reach_every_stream(spark, scratch):
    """A file dated a month before the newest one seen is read like any other."""
    charges = table(spark, "charges", charges_rows())
    units = table(spark, "units", [unit(crash=c, unit_nbr=u, VEH_MAKE_ID="X") for c in range(1, 7) for u in (1, 2, 3)])
    persons = table(spark, "persons", [person(crash=c, PRSN_INJRY_SEV_ID="KILLED", DRVR_LIC_STATE_ID="Texas") for c in range(1, 7)])
    streams = {
        "charges": (charges, "csv", lambda *to: jobs.run_charge_ingest(spark, *to).count(), charges.count()),
        "units": (units, "parquet", lambda *to: jobs.run_units_dedup_ingest(spark, *to).count(), units.count()),
        "deaths": (persons, "parquet", lambda *to: jobs.run_deaths_by_state(spark, *to).first()["n_killed"], 6),
        "speeding": (charges, "csv", lambda land, *to: jobs.run_speeding_charges_by_make(spark, land, units, *to).first()["n"], 13),
    }
    for name, (src, fmt, run, expected) in streams.items():
        folders = [os.path.join(scratch, name, x) for x in ("landing", "target", "ckpt")]
        land(src.where("CRASH_ID <= 3"), folders[0], fmt)
        run(*folders)
        before = set(os.listdir(folders[0]))
        land(src.where("CRASH_ID > 3"), folders[0], fmt)
        month_ago = os.path.getmtime(folders[0]) - 30 * 86400
        for file in set(os.listdir(folders[0])) - before:
            os.utime(os.path.join(folders[0], file), (month_ago, month_ago))
        assert run(*folders) == expected, name


def charges_and_persons(spark):
    """Charges and persons in two deliveries each: some meet at once, some later, and persons are reported again."""
    keys = [(c, 1, p) for c in range(1, 7) for p in (1, 2)]
    charges = [{"CRASH_ID": c, "UNIT_NBR": u, "PRSN_NBR": p, "CHARGE": "SPEEDING"} for c, u, p in keys]
    charges += [charges[0], {"CRASH_ID": 1, "UNIT_NBR": None, "PRSN_NBR": 1, "CHARGE": "SPEEDING"}]
    early = [person(crash=c, prsn=p) for c, _, p in keys[::2]] + [person(crash=1, prsn=None), person(crash=1, unit_nbr=None)]
    late = [early[0], person(crash=1, PRSN_TYPE_ID="PEDESTRIAN"), *(person(crash=c, prsn=p) for c, _, p in keys[1:8:2])]
    return [table(spark, "charges", charges[::2]), table(spark, "charges", charges[1::2])], [table(spark, "persons", early), table(spark, "persons", late)]


def matched(charges, persons):
    key = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    known = persons.select(*key, "PRSN_TYPE_ID", "DRVR_LIC_TYPE_ID").distinct()
    return charges.join(known, key).select(*charges.columns, "PRSN_TYPE_ID", "DRVR_LIC_TYPE_ID")


def test_charges_meet_their_persons_once_whichever_comes_first(spark, scratch):
    charges, persons = charges_and_persons(spark)
    expected = multiset(matched(charges[0].unionByName(charges[1]), persons[0].unionByName(persons[1])))
    for name, rounds in {"together": [(0, 0), (1, 1)], "crossed": [(0, 1), (1, 0)], "apart": [(0, None), (1, None), (None, 1), (None, 0)]}.items():
        folders = [os.path.join(scratch, name, x) for x in ("charges", "persons", "target", "ckpt")]
        for folder in folders[:2]:
            os.makedirs(folder)
        assert jobs.run_charges_with_persons(spark, *folders).count() == 0  # nothing has landed yet
        for c, p in rounds:
            if c is not None:
                land(charges[c], folders[0], "parquet")
            if p is not None:
                land(persons[p], folders[1], "parquet")
            got = jobs.run_charges_with_persons(spark, *folders)
        assert multiset(got) == expected, name


def test_a_repeated_batch_appends_no_match_twice(spark, scratch):
    charges, persons = charges_and_persons(spark)
    folders = [os.path.join(scratch, x) for x in ("charges", "persons", "target", "ckpt")]
    for part in range(2):
        land(charges[part], folders[0], "parquet")
        land(persons[part], folders[1], "parquet")
        before = multiset(jobs.run_charges_with_persons(spark, *folders))
    for name in ("1", ".1.crc"):  # as if the job had stopped just before the last batch was marked as done
        os.remove(os.path.join(folders[3], "commits", name))
    assert multiset(jobs.run_charges_with_persons(spark, *folders)) == before


def test_what_the_join_of_streams_keeps_grows_with_its_rows_only(spark, scratch):
    """A few rows need a few files, however many partitions a shuffle has."""
    charges, persons = charges_and_persons(spark)
    folders = [os.path.join(scratch, x) for x in ("charges", "persons", "target", "ckpt")]
    land(charges[0], folders[0], "parquet")
    land(persons[0], folders[1], "parquet")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        jobs.run_charges_with_persons(spark, *folders)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sum(len(files) for _, _, files in os.walk(folders[3])) < 40
