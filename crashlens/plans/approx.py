"""Approximate aggregates, cheap enough to run over the full history.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna summaries;
both are mergeable partial aggregates, so each map task builds a fixed-size sketch and the
shuffle moves sketches, not rows. Group counts need no sketch at all: a grouped count is
already combined map-side and its state is bounded by the number of groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.scalar import is_valid_vin
from crashlens.operators import top_k_by_measure

Tables = Mapping[str, DataFrame]

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_distinct_crashes_by_state(tables: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct crashes per driver licence state (NULL as a group)."""
    p = tables["persons"]
    return p.groupBy("DRVR_LIC_STATE_ID").agg(
        F.approx_count_distinct("CRASH_ID", rsd).cast("double").alias("n_crashes")
    )


# Exact counterpart, for checking the estimates' error.
EXACT_DISTINCT_CRASHES_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, CAST(count(DISTINCT CRASH_ID) AS DOUBLE) AS n_crashes FROM persons GROUP BY 1
"""


def approx_make_distinct_vins(tables: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct valid VINs per make (NULL as a group)."""
    u = tables["units"].where(is_valid_vin("VIN"))
    return u.groupBy("VEH_MAKE_ID").agg(F.approx_count_distinct("VIN", rsd).cast("double").alias("n_vins"))


# Exact counterpart, for checking the estimates' error.
EXACT_MAKE_DISTINCT_VINS_SQL = """
SELECT VEH_MAKE_ID, CAST(count(DISTINCT VIN) AS DOUBLE) AS n_vins FROM units
WHERE regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}') GROUP BY 1
"""


def approx_age_quantiles(
    tables: Tables, quantiles: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000
) -> DataFrame:
    """Approximate age quartiles per injury severity over ages 1 to 120.

    ``accuracy`` bounds the rank error to ``N / accuracy`` per group.
    """
    p = tables["persons"].where(F.col("PRSN_AGE").between(1, 120))
    qs = p.groupBy("PRSN_INJRY_SEV_ID").agg(F.percentile_approx("PRSN_AGE", list(quantiles), accuracy).alias("_q"))
    names = ["p25", "p50", "p75"] if list(quantiles) == [0.25, 0.5, 0.75] else [f"q{i}" for i in range(len(quantiles))]
    return qs.select("PRSN_INJRY_SEV_ID", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_top_driver_zips(tables: Tables, k: int = 10) -> DataFrame:
    """The k most frequent stored driver ZIP texts with their counts.

    The grouped count is combined inside each map task, and its state is bounded by the
    number of distinct ZIP texts, so the counts are exact at no extra cost; the top-k step
    keeps only k rows per task.
    """
    p = tables["persons"].where(F.col("DRVR_ZIP").isNotNull())
    counts = p.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).cast("double").alias("n"))
    return top_k_by_measure(counts, "n", "DRVR_ZIP", k).select("DRVR_ZIP", "n")
