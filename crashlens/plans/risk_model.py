"""Chance that a person in a crash is killed, learned from person and own-vehicle attributes.

A Spark ML pipeline: categorical attributes are indexed (unseen labels get their own
index) and one-hot encoded, a few numeric and keyword features are added, and a
logistic regression is fitted on the training crashes. Fitting and scoring are
distributed; the model itself is a few hundred coefficients.

Held-out people are those whose ``CRASH_ID`` is divisible by 5 (a split on the crash, so
everyone of a crash lands on the same side); the model never sees them. Casualty
counters, death time and severity itself are never features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import large
from crashlens.schemas import UNIT_KEY

Tables = Mapping[str, DataFrame]

PERSON_CATEGORIES = [
    "PRSN_TYPE_ID",
    "PRSN_OCCPNT_POS_ID",
    "PRSN_GNDR_ID",
    "PRSN_EJCT_ID",
    "PRSN_REST_ID",
    "PRSN_AIRBAG_ID",
    "PRSN_HELMET_ID",
    "PRSN_SOL_FL",
    "PRSN_ALC_RSLT_ID",
    "PRSN_DRG_RSLT_ID",
    "DRVR_LIC_TYPE_ID",
]
UNIT_CATEGORIES = [
    "UNIT_DESC_ID",
    "VEH_BODY_STYL_ID",
    "CONTRIB_FACTR_1_ID",
    "CONTRIB_FACTR_2_ID",
    "CONTRIB_FACTR_P1_ID",
    "FIRST_HARM_EVT_INV_ID",
]

# Crashes whose id is divisible by this number are held out for scoring.
HOLDOUT_MODULUS = 5


def _unit_features(units: DataFrame) -> DataFrame:
    # One row per unit key; a re-reported unit contributes its smallest label per column.
    factors = F.concat_ws(" ", *[F.col(c) for c in ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")])
    return units.groupBy(*UNIT_KEY).agg(
        *[F.min(c).alias(c) for c in UNIT_CATEGORIES],
        F.max(F.coalesce(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE"), F.lit(False)).cast("double")).alias("f_motorcycle"),
        F.max(F.coalesce(factors.contains("ALCOHOL") | factors.contains("DRINKING"), F.lit(False)).cast("double")).alias("f_alcohol"),
        F.max(F.coalesce(factors.contains("SPEED"), F.lit(False)).cast("double")).alias("f_speed"),
        F.max("VEH_MOD_YEAR").alias("_year"),
    )


def person_features(tables: Tables) -> DataFrame:
    """Distinct persons rows with a label and the feature columns the model uses."""
    persons = tables["persons"].distinct().where(F.col("PRSN_INJRY_SEV_ID").isNotNull())
    units = _unit_features(tables["units"])
    rows = persons.join(large(units), UNIT_KEY, "left")
    age = F.col("PRSN_AGE")
    year = F.col("_year")
    return rows.select(
        "CRASH_ID",
        "UNIT_NBR",
        "PRSN_NBR",
        (F.col("PRSN_INJRY_SEV_ID") == "KILLED").cast("int").alias("label"),
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in PERSON_CATEGORIES + UNIT_CATEGORIES],
        F.when(age.between(1, 120), age / 100.0).otherwise(0.0).alias("f_age"),
        F.when(age.between(1, 120), (age / 100.0) * (age / 100.0)).otherwise(0.0).alias("f_age2"),
        F.when(age.between(1, 120), 0.0).otherwise(1.0).alias("f_age_missing"),
        F.when(year.between(1900, 2028), (year - 2000) / 20.0).otherwise(0.0).alias("f_year"),
        F.coalesce("f_motorcycle", F.lit(0.0)).alias("f_motorcycle"),
        F.coalesce("f_alcohol", F.lit(0.0)).alias("f_alcohol"),
        F.coalesce("f_speed", F.lit(0.0)).alias("f_speed"),
    )


def _pipeline(categories: Sequence[str], numeric: Sequence[str]) -> Pipeline:
    # Labels are hashed, so no dictionary of them has to be gathered.
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=list(categories), outputCol="labels", numFeatures=1 << 14),
            VectorAssembler(inputCols=["labels", *numeric], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=40),
        ]
    )


def fatality_risk_model(tables: Tables) -> DataFrame:
    """Scores of held-out persons: ``CRASH_ID, UNIT_NBR, PRSN_NBR, label, score``. Needs a checkpoint folder."""
    # The feature rows are built once (a distinct over persons and a join with per-unit features) and
    # read by every optimiser pass and the scoring.
    rows = person_features(tables).checkpoint()
    held_out = (F.col("CRASH_ID") % HOLDOUT_MODULUS) == 0
    numeric = ["f_age", "f_age2", "f_age_missing", "f_year", "f_motorcycle", "f_alcohol", "f_speed"]
    model = _pipeline(PERSON_CATEGORIES + UNIT_CATEGORIES, numeric).fit(rows.where(~held_out))
    scored = model.transform(rows.where(held_out))
    return scored.select(
        "CRASH_ID",
        "UNIT_NBR",
        "PRSN_NBR",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].cast("double").alias("score"),
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``label`` over scored rows (distributed)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return float(evaluator.evaluate(scored.select(F.col("score"), F.col("label").cast("double").alias("label"))))
