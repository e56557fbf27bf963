import os

from roadlens import tuning


def test_partitions_follow_input_volume():
    small = tuning.scale_settings(10 * tuning.MIB)
    big = tuning.scale_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    mid = tuning.scale_settings(1024**4)
    assert int(mid["spark.sql.shuffle.partitions"]) == 4096


def test_input_bytes_matches_files(spark, sf001):
    path = os.path.join(sf001, "crash_units.parquet")
    assert tuning.input_bytes(spark, path) == os.path.getsize(path)
