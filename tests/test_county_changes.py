"""The log of county figures against SQL, in whatever order and batches reports arrive."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadlens.sources import read_table
from roadlens.streaming import county_changes
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_log_of_the_tables(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(county_changes.live_report_changes(spark, data_dir), data_dir, county_changes.LIVE_REPORT_CHANGES_SQL)


def test_batches_out_of_order_with_restarts_and_repeats(spark, sf0001, scratch_dir):
    crashes = read_table(spark, sf0001, "crashes")
    log, checkpoint = f"{scratch_dir}/log", f"{scratch_dir}/checkpoint"
    # The newest third comes first, and every part is delivered again with the next one.
    part = F.pmod(F.xxhash64("CRASH_ID", "RPT_RECEIVED_TS"), F.lit(3))
    for wanted in ([2], [2, 0], [0, 1]):
        rows = crashes.where(part.isin(wanted)).orderBy(F.desc("RPT_RECEIVED_TS"))
        rows.repartition(2).write.mode("append").parquet(f"{scratch_dir}/in")
        county_changes.run_county_changes(spark, f"{scratch_dir}/in", log, checkpoint, max_files_per_trigger=1)
    found = county_changes.read_county_changes(spark, log)
    assert_same(found, sf0001, county_changes.LIVE_REPORT_CHANGES_SQL)


def test_a_crash_moves_between_counties_and_back(spark):
    at = lambda hour: datetime(2020, 1, 1, hour)
    rows = [(1, 10, at(3), "B", True), (1, 10, at(5), "A", False), (1, 12, at(7), None, True)]
    changes = county_changes.changes_of(spark.createDataFrame(rows, county_changes.REPORTS))
    assert {tuple(r) for r in changes.collect()} == {("A", 10, 1, 0), ("A", 12, -1, 0), (None, 12, 1, 1)}
