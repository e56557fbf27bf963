"""Fixed column schemas of the crash tables.

Columns bind by position when the tables arrive as CSV, so the order below is
part of the file format and must not change.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()

UNITS = _struct(
    [("CRASH_ID", _L), ("UNIT_NBR", _I)]
    + [
        (name, _S)
        for name in (
            "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL", "VEH_LIC_STATE_ID", "VIN",
            "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_BODY_STYL_ID",
            "EMER_RESPNDR_FL", "OWNR_ZIP", "FIN_RESP_PROOF_ID", "FIN_RESP_TYPE_ID",
            "VEH_DMAG_AREA_1_ID", "VEH_DMAG_SCL_1_ID", "FORCE_DIR_1_ID", "VEH_DMAG_AREA_2_ID",
            "VEH_DMAG_SCL_2_ID", "FORCE_DIR_2_ID", "VEH_INVENTORIED_FL", "VEH_TRANSP_NAME",
            "VEH_TRANSP_DEST", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID",
            "VEH_TRVL_DIR_ID", "FIRST_HARM_EVT_INV_ID",
        )
    ]
    + [
        (name, _I)
        for name in (
            "INCAP_INJRY_CNT", "NONINCAP_INJRY_CNT", "POSS_INJRY_CNT", "NON_INJRY_CNT",
            "UNKN_INJRY_CNT", "TOT_INJRY_CNT", "DEATH_CNT",
        )
    ]
)

PERSONS = _struct(
    [("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I)]
    + [
        (name, _S)
        for name in (
            "PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID", "PRSN_INJRY_SEV_ID", "PRSN_AGE",
            "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_EJCT_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID",
            "PRSN_HELMET_ID", "PRSN_SOL_FL", "PRSN_ALC_SPEC_TYPE_ID", "PRSN_ALC_RSLT_ID",
            "PRSN_BAC_TEST_RSLT", "PRSN_DRG_SPEC_TYPE_ID", "PRSN_DRG_RSLT_ID", "DRVR_DRG_CAT_1_ID",
            "PRSN_DEATH_TIME",
        )
    ]
    + [
        (name, _I)
        for name in (
            "INCAP_INJRY_CNT", "NONINCAP_INJRY_CNT", "POSS_INJRY_CNT", "NON_INJRY_CNT",
            "UNKN_INJRY_CNT", "TOT_INJRY_CNT", "DEATH_CNT",
        )
    ]
    + [(name, _S) for name in ("DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP")]
)

DAMAGES = _struct([("CRASH_ID", _L), ("DAMAGED_PROPERTY", _S)])

CHARGES = _struct(
    [("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("CHARGE", _S), ("CITATION_NBR", _S)]
)

CRASHES = _struct(
    [
        ("CRASH_ID", _L),
        ("CRASH_DATE", T.TimestampType()),
        ("RPT_RECEIVED_TS", T.TimestampType()),
        ("CRASH_SEV_ID", _S),
        ("CNTY_NAME", _S),
        ("CITY_NAME", _S),
        ("RPT_AGENCY_NAME", _S),
        ("CRASH_SPEED_LIMIT", _I),
        ("LATITUDE", T.DoubleType()),
        ("LONGITUDE", T.DoubleType()),
    ]
)

# Table name -> schema. The four child tables are the inputs of the batch report.
SCHEMAS: dict[str, T.StructType] = {
    "crashes": CRASHES,
    "crash_units": UNITS,
    "crash_persons": PERSONS,
    "crash_damages": DAMAGES,
    "crash_charges": CHARGES,
}

CHILD_TABLES = ("crash_units", "crash_persons", "crash_damages", "crash_charges")
ALL_TABLES = ("crashes",) + CHILD_TABLES
