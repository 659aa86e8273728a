"""Person records for publication, with ages and ZIP codes as ranges that enough people share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.scalar import is_zip5
from crashlens.schemas import PERSON_KEY

#: People that every published range must cover.
LEAST = 5
#: People after which a strip of neighbouring ZIP codes is closed; each strip is divided by a task of its own.
STRIP = 5_000
RANGES = "age int, zip int, age_from int, age_to int, zip_from int, zip_to int"


def _best_cut(values: np.ndarray, who: np.ndarray, weight: np.ndarray, least: int) -> tuple[int, int] | None:
    """The value after which the people part most evenly, and the smaller part's size; None if a part would be too small.

    ``who`` is ascending. People with several values stand on both sides of a cut between them.
    """
    first = np.flatnonzero(np.r_[True, who[1:] != who[:-1]])
    people = weight[first]
    cuts, at = np.unique(values, return_inverse=True)
    left = np.bincount(np.minimum.reduceat(at, first), people, len(cuts)).cumsum()[:-1]
    right = people.sum() - np.bincount(np.maximum.reduceat(at, first), people, len(cuts)).cumsum()[:-1]
    smaller = np.minimum(left, right)
    if not len(smaller) or smaller.max() < least:
        return None
    return int(cuts[smaller.argmax()]), int(smaller.max())


def divide(cells: pd.DataFrame, least: int = LEAST) -> Iterator[pd.DataFrame]:
    """Cut people into ranges of age and ZIP code until no cut leaves ``least`` people on both sides.

    ``cells`` holds who (a number for people with the same ages and ZIP codes), n (how many they are), age and zip. The
    longer side is cut first, measured against all ages and ZIP codes given, at the value that parts people most evenly.
    """
    cells = cells.sort_values("who", kind="stable")
    who, weight = cells["who"].to_numpy(), cells["n"].to_numpy()
    sides = [cells["age"].to_numpy(), cells["zip"].to_numpy()]
    spans = [max(int(np.ptp(side)), 1) for side in sides]
    open_parts = [np.arange(len(cells))]
    while open_parts:
        part = open_parts.pop()
        lengths = [np.ptp(side[part]) / span for side, span in zip(sides, spans)]
        for k in sorted((0, 1), key=lambda k: -lengths[k]):
            cut = _best_cut(sides[k][part], who[part], weight[part], least)
            if cut:
                below = sides[k][part] <= cut[0]
                open_parts += [part[below], part[~below]]
                break
        else:
            ages, zips = (side[part] for side in sides)
            found = pd.DataFrame({"age": ages, "zip": zips}).drop_duplicates()
            yield found.assign(age_from=ages.min(), age_to=ages.max(), zip_from=zips.min(), zip_to=zips.max())


def _strips(people_by_zip: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Each ZIP code with the first one of its strip. A strip is closed once it has ``size`` people; a short last one joins the one before."""
    starts, people = [], 0
    for code, n in people_by_zip:
        if not starts or people >= size:
            starts.append(code)
            people = 0
        people += n
    if len(starts) > 1 and people < size:
        starts.pop()
    at = np.searchsorted(starts, [code for code, _ in people_by_zip], side="right") - 1
    return [(code, starts[k]) for (code, _), k in zip(people_by_zip, at)]


def person_release_by_ranges(persons: DataFrame, least: int = LEAST, strip: int = STRIP) -> DataFrame:
    """Person records without identifying numbers, with ages and ZIP codes as ranges that at least ``least`` people share.

    Ranges don't overlap in both age and ZIP code, and none could be cut further. Records without a usable age (1 to 120) or
    ZIP code (five digits) have NULL ranges, as have all if too few people have both. Repeated records count once.

    Neighbouring ZIP codes are first joined into strips of at least ``strip`` people, which are divided side by side. A task gets people
    counted by the ages and ZIP codes they are recorded with, so a ZIP code with a third of all people is a few rows. Only
    the people counted for each ZIP code, of which there are 100,000 at most, pass through the driver.
    """
    strip = max(strip, least)
    rows = persons.distinct()
    age = F.when(F.col("PRSN_AGE").between(1, 120), F.col("PRSN_AGE"))
    rows = rows.withColumns({"age": age, "zip": F.when(is_zip5("DRVR_ZIP"), F.col("DRVR_ZIP")).try_cast("int")})
    seen = rows.where("age is not null and zip is not null").select(*PERSON_KEY, "age", "zip").distinct()
    # People with several ZIP codes count at the lowest one, so that a strip has at least as many people as counted.
    by_zip = seen.groupBy(*PERSON_KEY).agg(F.collect_set("zip").alias("zips")).select(F.array_min("zips").alias("first"), F.explode("zips").alias("zip"))
    counted = by_zip.groupBy("zip").agg(F.count_if(F.col("zip") == F.col("first")).alias("n")).orderBy("zip").collect()
    public = ["PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_REST_ID", "PRSN_EJCT_ID"]
    if sum(r.n for r in counted) < least:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in [("age_from", "int"), ("age_to", "int"), ("zip_from", "string"), ("zip_to", "string")]]
        return rows.select(*nothing, *public)
    strips = persons.sparkSession.createDataFrame(_strips([(r.zip, r.n) for r in counted], strip), "zip int, strip int")
    cells = seen.join(F.broadcast(strips), "zip").groupBy("strip", *PERSON_KEY).agg(F.sort_array(F.collect_set(F.struct("age", "zip"))).alias("cells"))
    alike = cells.groupBy("strip", "cells").agg(F.count("*").alias("n")).withColumn("who", F.monotonically_increasing_id())
    alike = alike.select("strip", "n", "who", F.inline("cells"))

    def divided(part: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(divide(part, least))

    # Dividing takes long for few bytes, so the number of tasks is set here instead of being derived from bytes.
    tasks = int(persons.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = alike.repartition(tasks, "strip").groupBy("strip").applyInPandas(divided, RANGES)
    shown = [F.col("age_from"), F.col("age_to"), *[F.lpad(F.col(c).cast("string"), 5, "0").alias(c) for c in ("zip_from", "zip_to")]]
    return rows.select("age", "zip", *public).join(ranges, ["age", "zip"], "left").select(*shown, *public)
