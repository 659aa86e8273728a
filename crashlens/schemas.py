"""Declared schemas of the six crash tables and the label sets the analyses filter on.

A crash has no table of its own: it exists only as ``CRASH_ID``, shared by all six
extracts. A unit (vehicle or other party) is ``(CRASH_ID, UNIT_NBR)``; a person is
``(CRASH_ID, UNIT_NBR, PRSN_NBR)``. No table has a unique key: the same key can come
twice with equal or with different values, and every column but ``CRASH_ID`` may be NULL.
"""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Columns that are not text. Everything else is a case-sensitive text label.
_LONG_COLUMNS = {"CRASH_ID"}
_INT_COLUMNS = {
    "UNIT_NBR",
    "PRSN_NBR",
    "PRSN_AGE",
    "VEH_MOD_YEAR",
    "INCAP_INJRY_CNT",
    "NONINCAP_INJRY_CNT",
    "POSS_INJRY_CNT",
    "NON_INJRY_CNT",
    "UNKN_INJRY_CNT",
    "TOT_INJRY_CNT",
    "DEATH_CNT",
}

# Column order of each table, as the extracts deliver them.
TABLE_COLUMNS: dict[str, list[str]] = {
    "units": [
        "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL", "VEH_LIC_STATE_ID",
        "VIN", "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_BODY_STYL_ID",
        "EMER_RESPNDR_FL", "OWNR_ZIP", "FIN_RESP_PROOF_ID", "FIN_RESP_TYPE_ID", "VEH_DMAG_AREA_1_ID",
        "VEH_DMAG_SCL_1_ID", "FORCE_DIR_1_ID", "VEH_DMAG_AREA_2_ID", "VEH_DMAG_SCL_2_ID",
        "FORCE_DIR_2_ID", "VEH_INVENTORIED_FL", "VEH_TRANSP_NAME", "VEH_TRANSP_DEST",
        "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID", "VEH_TRVL_DIR_ID",
        "FIRST_HARM_EVT_INV_ID", "INCAP_INJRY_CNT", "NONINCAP_INJRY_CNT", "POSS_INJRY_CNT",
        "NON_INJRY_CNT", "UNKN_INJRY_CNT", "TOT_INJRY_CNT", "DEATH_CNT",
    ],
    "persons": [
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID", "PRSN_INJRY_SEV_ID",
        "PRSN_AGE", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_EJCT_ID", "PRSN_REST_ID",
        "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_SOL_FL", "PRSN_ALC_SPEC_TYPE_ID", "PRSN_ALC_RSLT_ID",
        "PRSN_BAC_TEST_RSLT", "PRSN_DRG_SPEC_TYPE_ID", "PRSN_DRG_RSLT_ID", "DRVR_DRG_CAT_1_ID",
        "PRSN_DEATH_TIME", "INCAP_INJRY_CNT", "NONINCAP_INJRY_CNT", "POSS_INJRY_CNT", "NON_INJRY_CNT",
        "UNKN_INJRY_CNT", "TOT_INJRY_CNT", "DEATH_CNT", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID",
        "DRVR_LIC_CLS_ID", "DRVR_ZIP",
    ],
    "charges": ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR"],
    "damages": ["CRASH_ID", "DAMAGED_PROPERTY"],
    "endorsements": ["CRASH_ID", "UNIT_NBR", "DRVR_LIC_ENDORS_ID"],
    "restrictions": ["CRASH_ID", "UNIT_NBR", "DRVR_LIC_RESTRIC_ID"],
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_COLUMNS)


def _field(name: str) -> StructField:
    if name in _LONG_COLUMNS:
        return StructField(name, LongType(), True)
    if name in _INT_COLUMNS:
        return StructField(name, IntegerType(), True)
    return StructField(name, StringType(), True)


SCHEMAS: dict[str, StructType] = {
    table: StructType([_field(c) for c in cols]) for table, cols in TABLE_COLUMNS.items()
}


def schema_of(table: str) -> StructType:
    """Declared schema of one crash table; raises ``ValueError`` for an unknown name."""
    try:
        return SCHEMAS[table]
    except KeyError:
        raise ValueError(f"unknown crash table {table!r}; expected one of {', '.join(TABLE_NAMES)}") from None


def text_schema_of(table: str) -> StructType:
    """The same columns as :func:`schema_of`, all typed as text (for lossless raw reads)."""
    return StructType([StructField(f.name, StringType(), True) for f in schema_of(table).fields])


# Unit keys and person keys.
UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]

# Licence types that count as a valid licence.
LICENSED = ["DRIVER LICENSE", "COMMERCIAL DRIVER LIC."]

# Financial-responsibility types that count as insured.
INSURED = [
    "INSURANCE BINDER",
    "LIABILITY INSURANCE POLICY",
    "CERTIFICATE OF SELF-INSURANCE",
    "CERTIFICATE OF DEPOSIT WITH COUNTY JUDGE",
    "CERTIFICATE OF DEPOSIT WITH COMPTROLLER",
    "SURETY BOND",
    "PROOF OF LIABILITY INSURANCE",
]

# Placeholder labels removed before ranking ethnicities and body styles.
ETHNICITY_PLACEHOLDERS = ["NA", "UNKNOWN"]
BODY_STYLE_PLACEHOLDERS = ["NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)"]

# Placeholder labels of the two damage-scale columns.
DAMAGE_SCALE_PLACEHOLDERS = ["NA", "NO DAMAGE", "INVALID VALUE"]

# Label the text damage scale is compared with (string order) in the as-coded damage filter.
DAMAGE_SCALE_FLOOR = "DAMAGED 4"

# The three contributing-factor columns of a unit.
FACTOR_COLUMNS = ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"]
