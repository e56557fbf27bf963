"""Scans of the crash tables and the CSV result sink."""

from roadlens.sources.tables import read_table, read_tables
from roadlens.sources.csv import read_csv_table, write_csv_table
from roadlens.sources.sinks import write_result, read_result_lines
from roadlens.sources.layout import read_bucketed_tables, write_bucketed_tables

__all__ = [
    "read_table",
    "read_tables",
    "read_csv_table",
    "write_csv_table",
    "write_result",
    "read_result_lines",
    "read_bucketed_tables",
    "write_bucketed_tables",
]
