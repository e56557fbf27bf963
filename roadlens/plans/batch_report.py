"""The batch report: read the four crash tables, answer the eight analyses, write eight folders.

Each result goes to its own folder of headerless CSV parts under the output directory, named as
below, and replaces any earlier folder of that name whole. Files outside the eight folders are
never touched. Re-running the report over an output directory left by a stopped or finished run
therefore leaves it exactly as one clean run would.

Each input table is read and parsed once: the columns that the analyses use are copied to the shared
checkpoint folder, and all analyses read that copy. So they see one state of the tables, even if new rows
arrive during the run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.plans import report
from roadlens.schemas import CHILD_TABLES
from roadlens.session import job_dir
from roadlens.sources import read_csv_table, read_result_lines, read_table, write_result
from roadlens.sources.sinks import RESULT_READ_OPTIONS

Tables = Mapping[str, DataFrame]

# File names under which the crash extract delivers the four tables as CSV.
DELIVERED_CSV_NAMES = {
    "crash_units": "Units_use.csv",
    "crash_persons": "Primary_Person_use.csv",
    "crash_damages": "Damages_use.csv",
    "crash_charges": "Charges_use.csv",
}

#: The columns that the analyses use.
REPORT_COLUMNS = {
    "crash_units": (
        "CRASH_ID", "VEH_LIC_STATE_ID", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "FIN_RESP_TYPE_ID",
        "VEH_DMAG_SCL_1_ID", *report.FACTOR_COLUMNS, "TOT_INJRY_CNT", "DEATH_CNT",
    ),
    "crash_persons": (
        "CRASH_ID", "PRSN_INJRY_SEV_ID", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID",
        "DRVR_ZIP",
    ),
    "crash_damages": ("CRASH_ID",),
    "crash_charges": ("CRASH_ID", "CHARGE"),
}


def _desc(col: str) -> tuple[str, bool]:
    return (col, False)


def _asc(col: str) -> tuple[str, bool]:
    return (col, True)


# Result folder -> (analysis over the four tables, line order as (column, ascending), the
# columns written). NULL sorts last either way.
RESULTS: dict[str, tuple[Callable[[Tables], DataFrame], tuple[tuple[str, bool], ...], tuple[str, ...]]] = {
    "Number_Of_Crashes_With_Males_Killed.csv": (
        lambda t: report.fatal_crash_count(t["crash_persons"]),
        (),
        ("n_crashes",),
    ),
    "Number_Of_TwoWheeler_Crashes.csv": (
        lambda t: report.body_style_unit_count(t["crash_units"]),
        (),
        ("n_units",),
    ),
    "State_With_Highest_Female_Accidents.csv": (
        lambda t: report.top_license_states(t["crash_persons"]),
        (_desc("n_persons"), _asc("DRVR_LIC_STATE_ID")),
        ("DRVR_LIC_STATE_ID",),
    ),
    "Vehicle_Make_ID.csv": (
        lambda t: report.make_injury_band(t["crash_units"]),
        (_asc("rnk"), _asc("VEH_MAKE_ID")),
        ("VEH_MAKE_ID",),
    ),
    "Top_EthnicGroup_Per_BodyStyle.csv": (
        lambda t: report.top_ethnicity_by_body_style(t["crash_units"], t["crash_persons"]),
        (_asc("VEH_BODY_STYL_ID"),),
        ("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"),
    ),
    "Top5ZipCodes_With_Alcohol_Based_Crashes.csv": (
        lambda t: report.top_zips_by_factor(t["crash_units"], t["crash_persons"]),
        (_asc("rnk"), _asc("DRVR_ZIP")),
        ("DRVR_ZIP", "n_pairs"),
    ),
    "Count_Of_Distinct_CrashID.csv": (
        lambda t: report.insured_severe_crash_count(t["crash_units"], t["crash_damages"]),
        (),
        ("n_crashes",),
    ),
    "TopFiveVehicleMakes.csv": (
        lambda t: report.top_speeding_makes(t["crash_units"], t["crash_persons"], t["crash_charges"]),
        (_desc("n_units"), _asc("VEH_MAKE_ID")),
        ("VEH_MAKE_ID",),
    ),
}


def read_report_tables(
    spark: SparkSession, in_dir: str, input_format: str = "parquet", multi_line: bool = False
) -> dict[str, DataFrame]:
    """The four report tables from ``in_dir`` with their fixed schemas.

    ``parquet`` reads ``<table>.parquet``; ``csv`` reads ``<table>.csv`` positionally, or the
    file name the extract is delivered under (``Units_use.csv`` and so on) when that is the one
    present.
    """
    if input_format == "parquet":
        return {name: read_table(spark, in_dir, name) for name in CHILD_TABLES}
    if input_format == "csv":
        return {
            name: read_csv_table(spark, _csv_path(spark, in_dir, name), name, multi_line)
            for name in CHILD_TABLES
        }
    raise ValueError(f"unknown input format {input_format!r}")


def _csv_path(spark: SparkSession, in_dir: str, name: str) -> str:
    base = in_dir.rstrip("/")
    own = f"{base}/{name}.csv"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(own)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if fs.exists(path):
        return own
    return f"{base}/{DELIVERED_CSV_NAMES[name]}"


def report_results(tables: Tables) -> dict[str, DataFrame]:
    """The eight results in line order, projected to the columns each folder holds.

    Every result is small by construction (a count, a top-k list or one row per body style),
    so ordering it is a sort of a handful of rows.
    """
    out = {}
    for folder, (fn, order, cols) in RESULTS.items():
        df = fn(tables)
        if order:
            df = df.orderBy(*[F.asc_nulls_last(c) if up else F.desc_nulls_last(c) for c, up in order])
        out[folder] = df.select(*cols)
    return out


def write_report(tables: Tables, out_dir: str, concurrency: int = 8) -> list[str]:
    """Write the eight result folders under ``out_dir``; returns their paths.

    The eight writes are independent Spark jobs; up to ``concurrency`` of them are submitted at
    once from a thread pool, so the cluster stays busy while one job is in a narrow final stage.
    """
    jobs = [(f"{out_dir.rstrip('/')}/{folder}", df) for folder, df in report_results(tables).items()]
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        for future in [pool.submit(write_result, df, path) for path, df in jobs]:
            future.result()
    return [path for path, _ in jobs]


def snapshot(spark: SparkSession, tables: Tables, concurrency: int = 8) -> dict[str, DataFrame]:
    """Copy the columns that the report uses, reading each table once."""
    work = job_dir(spark, "report_input")

    def copy(name: str) -> DataFrame:
        columns = tables[name].select(*REPORT_COLUMNS[name])
        columns.write.parquet(f"{work}/{name}")
        return spark.read.schema(columns.schema).parquet(f"{work}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        return dict(zip(tables, pool.map(copy, tables)))


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written report as rows (result, field_1, field_2), NULL for an empty or absent field."""
    frames = []
    for folder in RESULTS:
        lines = read_result_lines(spark, f"{out_dir.rstrip('/')}/{folder}")
        parsed = F.from_csv(F.col("line"), "field_1 STRING, field_2 STRING", RESULT_READ_OPTIONS)
        frames.append(
            lines.select(parsed.alias("f")).select(
                F.lit(folder).alias("result"), F.col("f.field_1"), F.col("f.field_2")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def run_report(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    input_format: str = "parquet",
    concurrency: int = 8,
    multi_line: bool = False,
) -> DataFrame:
    """The whole batch job: read the tables in ``in_dir``, write the report to ``out_dir``.

    Returns the written lines as (result, field_1, field_2). On a cluster, ``spark.checkpoint.dir`` must name a
    shared folder.
    """
    tables = read_report_tables(spark, in_dir, input_format, multi_line)
    write_report(snapshot(spark, tables, concurrency), out_dir, concurrency)
    return read_report(spark, out_dir)


def crash_report_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the batch report over the Parquet tables of ``data_dir``.

    Without ``out_dir`` the report goes to a fresh folder under the session's checkpoint folder.
    """
    return run_report(spark, data_dir, out_dir or job_dir(spark, "crash_report"))


def _as_lines(folder: str, sql: str, first: str, second: str | None) -> str:
    second_sql = f"NULLIF(CAST({second} AS VARCHAR), '')" if second else "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT '{folder}' AS result, NULLIF(CAST({first} AS VARCHAR), '') AS field_1, "
        f"{second_sql} AS field_2 FROM ({sql}) r"
    )


# DuckDB SQL of the written report, as (result, field_1, field_2) text rows.
CRASH_REPORT_BATCH_SQL = " UNION ALL ".join(
    [
        _as_lines("Number_Of_Crashes_With_Males_Killed.csv", report.MALE_FATALITY_CRASHES_SQL, "n_crashes", None),
        _as_lines("Number_Of_TwoWheeler_Crashes.csv", report.TWO_WHEELER_UNITS_SQL, "n_units", None),
        _as_lines(
            "State_With_Highest_Female_Accidents.csv", report.TOP_FEMALE_LICENSE_STATE_SQL, "DRVR_LIC_STATE_ID", None
        ),
        _as_lines("Vehicle_Make_ID.csv", report.MAKE_INJURY_BAND_SQL, "VEH_MAKE_ID", None),
        _as_lines(
            "Top_EthnicGroup_Per_BodyStyle.csv",
            report.TOP_ETHNICITY_PER_BODY_STYLE_SQL,
            "VEH_BODY_STYL_ID",
            "PRSN_ETHNICITY_ID",
        ),
        _as_lines(
            "Top5ZipCodes_With_Alcohol_Based_Crashes.csv", report.TOP_ALCOHOL_ZIPS_SQL, "DRVR_ZIP", "n_pairs"
        ),
        _as_lines("Count_Of_Distinct_CrashID.csv", report.INSURED_SEVERE_NO_PROPERTY_SQL, "n_crashes", None),
        _as_lines("TopFiveVehicleMakes.csv", report.TOP_SPEEDING_MAKES_SQL, "VEH_MAKE_ID", None),
    ]
)
