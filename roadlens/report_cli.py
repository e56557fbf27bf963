"""Command-line batch report.

    spark-submit --py-files roadlens.zip roadlens/report_cli.py --input IN_DIR --output OUT_DIR [--format csv]
    spark-submit --py-files roadlens.zip roadlens/report_cli.py --database DB --output OUT_DIR

Reads the four crash tables from IN_DIR (Parquet, or CSV by table name or delivered file name)
or from the bucketed catalog tables of DB (see ``roadlens.sources.layout``), writes the eight
result folders under OUT_DIR (replacing earlier folders of the same names) and prints each
written line. The session comes from spark-submit; nothing here sets a master.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from roadlens.plans.batch_report import read_report, run_report, write_report
from roadlens.sources.layout import read_bucketed_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the crash batch report.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder holding the four crash tables")
    source.add_argument("--database", help="catalog database holding the bucketed crash tables")
    parser.add_argument("--output", required=True, help="folder receiving the eight result folders")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="input format")
    parser.add_argument(
        "--multi-line-csv", action="store_true", help="CSV fields may span lines (each file is then read by one task)"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("crash-report").getOrCreate()
    if args.database:
        write_report(read_bucketed_tables(spark, args.database), args.output)
        rows = read_report(spark, args.output)
    else:
        rows = run_report(
            spark, args.input, args.output, input_format=args.format, multi_line=args.multi_line_csv
        )
    for r in rows.toLocalIterator():
        print(",".join("" if v is None else v for v in (r.result, r.field_1, r.field_2)))


if __name__ == "__main__":
    main()
