"""Positional CSV scans of the crash tables, and the matching CSV writer.

A crash table file has one header line whose names are ignored: fields bind by position to the
table's fixed schema, which is passed to the reader and never inferred. Parsing is permissive:
an empty field (quoted or not) is NULL, a non-integer in an integer column is NULL with the row
kept, a short line is padded with NULLs and surplus fields are dropped. Text keeps its case and
spaces, and doubled quotes inside a quoted field read as one quote (RFC 4180).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.schemas import SCHEMAS

# Reader options shared by every crash table file.
CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Read one crash table from CSV at ``path`` (a file or a folder of files).

    Each line is one row, so a large file is read by many tasks. With ``multi_line`` a quoted
    field may span lines; a single task then reads each file.
    """
    options = dict(CSV_READ_OPTIONS, multiLine="true" if multi_line else "false")
    return spark.read.options(**options).schema(SCHEMAS[name]).csv(path)


def write_csv_table(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a table as CSV that ``read_csv_table`` reads back: NULL empty, quotes doubled."""
    (
        df.write.mode("errorifexists")
        .option("header", "true" if header else "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
