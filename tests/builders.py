"""Small crash tables built row by row for unit tests; unspecified columns are NULL.

Every row built here is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.schemas import TABLE_NAMES, schema_of


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schema_of(name)
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, f"unknown columns {unknown} for {name}"
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> dict[str, DataFrame]:
    """All six tables; those not given are empty."""
    return {name: table(spark, name, rows.get(name, [])) for name in TABLE_NAMES}


def unit(crash: int = 1, unit_nbr: int = 1, **cols) -> dict:
    return {"CRASH_ID": crash, "UNIT_NBR": unit_nbr, **cols}


def person(crash: int = 1, unit_nbr: int = 1, prsn: int = 1, **cols) -> dict:
    return {"CRASH_ID": crash, "UNIT_NBR": unit_nbr, "PRSN_NBR": prsn, "PRSN_TYPE_ID": "DRIVER", **cols}
