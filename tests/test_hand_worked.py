"""Twenty invented rows aimed at the corner cases of the report analyses.

The rows are made up for the test; expected answers are worked out by hand, not from SQL.
"""

import pytest
from pyspark.sql import functions as F

from roadlens.functions.columns import lenient_int, valid_vin
from roadlens.plans import batch_report, report
from roadlens.schemas import SCHEMAS

UNITS = [
    # CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID, VEH_COLOR_ID, VEH_MAKE_ID, VEH_BODY_STYL_ID, FIN_RESP_TYPE_ID,
    # VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID,
    # TOT_INJRY_CNT, DEATH_CNT
    (1, 1, "TX", "RED", "FORD", "PASSENGER CAR, 4-DOOR", "LIABILITY INSURANCE", "DAMAGED 5", "NA", "ALCOHOL", "NA", "NA", 2, 2),
    (1, 2, "TX", "BLU", "KIA", "PASSENGER CAR, 4-DOOR", "LIABILITY INSURANCE", "DAMAGED 7 HIGHEST", "NA", None, "ALCOHOL", "NA", 3, 0),
    (2, 1, "OK", "GRN", "HONDA", "MOTORCYCLE", "LIABILITY INSURANCE", "DAMAGED 4", "DAMAGED 6", "NA", "NA", "ALCOHOL", 2, 1),
    (3, 1, "TX", "RED", "NA", "POLICE MOTORCYCLE", "LIABILITY INSURANCE", "DAMAGED 6", "NA", "alcohol", None, None, 9, 0),
    (4, 1, "OK", "BLU", "FORD", "POLICE CAR/TRUCK", "LIABILITY INSURANCE", "NO DAMAGE", "NA", "NA", "NA", "NA", 7, None),
    (5, 1, "NA", "RED", "JEEP", "UNKNOWN", "NA", "DAMAGED 6", "NA", "NA", "NA", "NA", 1, 0),
    (None, 1, None, None, None, None, "LIABILITY INSURANCE", "DAMAGED 6", "NA", None, None, None, 5, 0),
]
UNIT_COLS = [
    "CRASH_ID", "UNIT_NBR", "VEH_LIC_STATE_ID", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID",
    "FIN_RESP_TYPE_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID",
    "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID", "TOT_INJRY_CNT", "DEATH_CNT",
]
PERSONS = [
    (1, 1, "KILLED", "WHITE", "MALE", "DRIVER LICENSE", "Texas", "75001"),
    (1, 2, "KILLED", "HISPANIC", "MALE", "UNLICENSED", "Texas", "07001"),
    (2, 1, "KILLED", "WHITE", "FEMALE", "UNLICENSED", "Ohio", None),
    (3, 1, "NOT INJURED", None, "FEMALE", "DRIVER LICENSE", "Texas", "75001"),
    (4, 1, "NOT INJURED", "NA", "FEMALE", "COMMERCIAL DRIVER LIC.", "Texas", "73001"),
    (None, 1, "KILLED", "WHITE", "MALE", "DRIVER LICENSE", "Texas", "75002"),
]
PERSON_COLS = [
    "CRASH_ID", "UNIT_NBR", "PRSN_INJRY_SEV_ID", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID",
    "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP",
]
DAMAGES = [(3, "NONE")]
CHARGES = [
    (1, 2, 1, "SPEEDING", "T1"),
    (1, 2, 1, "UNSAFE SPEED", "T2"),
    (2, 1, 1, "SPEEDING", "T3"),
    (3, 1, 1, "SPEEDING", "T4"),
    (4, 1, 1, "SPEEDING", "T5"),
    (5, 1, 1, "RAN RED LIGHT", "T6"),
]


def _full(spark, table, cols, rows):
    """Pad the given columns to the table's full schema with NULLs."""
    schema = SCHEMAS[table]
    index = {c: i for i, c in enumerate(cols)}
    padded = [tuple(r[index[f.name]] if f.name in index else None for f in schema.fields) for r in rows]
    return spark.createDataFrame(padded, schema)


@pytest.fixture(scope="module")
def t(spark):
    return {
        "units": _full(spark, "crash_units", UNIT_COLS, UNITS),
        "persons": _full(spark, "crash_persons", PERSON_COLS, PERSONS),
        "damages": spark.createDataFrame(DAMAGES, SCHEMAS["crash_damages"]),
        "charges": spark.createDataFrame(CHARGES, SCHEMAS["crash_charges"]),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_male_fatalities_count_null_crash_once(t):
    assert rows(report.fatal_crash_count(t["persons"])) == [(2,)]


def test_two_wheelers_include_police_motorcycles(t):
    assert rows(report.body_style_unit_count(t["units"])) == [(2,)]


def test_top_female_state(t):
    assert rows(report.top_license_states(t["persons"])) == [("Texas", 2)]


def test_injury_band(t):
    assert rows(report.make_injury_band(t["units"])) == []
    assert sorted(rows(report.make_injury_band(t["units"], 1, 2))) == [
        ("FORD", 4, 1), ("HONDA", 3, 2), ("KIA", 3, 2)
    ]
    assert sorted(rows(report.make_injury_band(t["units"], 1, 2, ranking="row_number"))) == [
        ("FORD", 4, 1), ("HONDA", 3, 2)
    ]


def test_top_ethnicity_pairs_whole_crash(t):
    got = sorted(rows(report.top_ethnicity_by_body_style(t["units"], t["persons"])), key=repr)
    assert got == sorted(
        [
            ("MOTORCYCLE", "WHITE", 1),
            ("PASSENGER CAR, 4-DOOR", "HISPANIC", 2),
            ("POLICE CAR/TRUCK", "NA", 1),
            ("POLICE MOTORCYCLE", None, 1),
        ],
        key=repr,
    )


def test_alcohol_zips(t):
    assert sorted(rows(report.top_zips_by_factor(t["units"], t["persons"]))) == [
        ("07001", 2, 1), ("75001", 2, 1)
    ]


def test_insured_severe_without_property(t):
    assert rows(report.insured_severe_crash_count(t["units"], t["damages"])) == [(1,)]


def test_top_colors_null_takes_a_slot(t):
    assert rows(report.top_colors(t["units"])) == [("RED", 3), ("BLU", 2), ("GRN", 1), (None, 1)]


def test_offence_states_credit_every_car(t):
    assert rows(report.top_offence_states(t["units"], t["charges"])) == [("TX", 4), ("OK", 1)]


def test_speeding_makes(t):
    u, p, c = t["units"], t["persons"], t["charges"]
    assert rows(report.top_speeding_makes(u, p, c)) == [("FORD", 2), ("KIA", 1), ("NA", 1)]
    assert rows(report.top_speeding_makes(u, p, c, n_colors=1)) == [("FORD", 1), ("NA", 1)]
    assert rows(report.top_speeding_makes(u, p, c, n_colors=1, apply_top_filters=False)) == [
        ("FORD", 2), ("KIA", 1), ("NA", 1)
    ]


def test_damage_level_never_raises_under_ansi(spark, t):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert rows(report.insured_severe_crash_count(t["units"], t["damages"])) == [(1,)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_answers_do_not_depend_on_partitioning(t):
    u = t["units"].repartition(7)
    p = t["persons"].repartition(3)
    assert sorted(rows(report.top_zips_by_factor(u, p))) == [("07001", 2, 1), ("75001", 2, 1)]
    assert rows(report.top_speeding_makes(u, p, t["charges"].repartition(5))) == [
        ("FORD", 2), ("KIA", 1), ("NA", 1)
    ]


def test_unknown_state_and_make_have_their_lines_in_the_report(spark, scratch_dir):
    # Made-up rows in which the state with most women and a speeding make are NULL.
    persons = [(i, 1, "KILLED", "WHITE", "FEMALE", "DRIVER LICENSE", None, "75001") for i in (1, 2)]
    units = [(1, 1, "TX", "RED", None, *["x"] * 7, 1, 0), (2, 1, "TX", "RED", "KIA", *["x"] * 7, 1, 0)]
    tables = {
        "crash_persons": _full(spark, "crash_persons", PERSON_COLS, persons),
        "crash_units": _full(spark, "crash_units", UNIT_COLS, units),
        "crash_damages": _full(spark, "crash_damages", ["CRASH_ID", "DAMAGED_PROPERTY"], DAMAGES),
        "crash_charges": _full(
            spark, "crash_charges", ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR"],
            [(1, 1, 1, "SPEEDING", "T1"), (2, 1, 1, "SPEEDING", "T2")],
        ),
    }
    tables["crash_units"] = tables["crash_units"].withColumn("VEH_BODY_STYL_ID", F.lit("PASSENGER CAR, FOUR DOOR"))
    batch_report.write_report(tables, scratch_dir)
    lines = {}
    for r in batch_report.read_report(spark, scratch_dir).collect():
        lines.setdefault(r.result, []).append(r.field_1)
    assert lines["State_With_Highest_Female_Accidents.csv"] == [None]
    assert sorted(lines["TopFiveVehicleMakes.csv"], key=str) == ["KIA", None]


def test_a_final_line_break_is_not_part_of_a_number(spark):
    rows = [("1HGCM82633A004352", "42"), ("1HGCM82633A004352\n", "42\n")]
    df = spark.createDataFrame(rows, "vin string, age string")
    found = df.select(valid_vin("vin"), lenient_int("age", "{1,3}", 0, 120)).collect()
    assert [tuple(r) for r in found] == [(True, 42), (False, None)]
