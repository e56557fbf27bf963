import os
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadlens.plans import crash_feed
from roadlens.schemas import CHILD_TABLES, SCHEMAS
from roadlens.streaming import current_table, jobs
from roadlens.streaming.sources import read_batch_table
from tests.compare import assert_same, normalized


def split_table(data_dir: str, name: str, out_dir: str, parts: int) -> list[str]:
    """Write ``name`` as ``parts`` files of consecutive rows, in stored order."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged(data_dir, name, root, parts, first):
    """Split a table into ``parts`` files; only the first ``first`` are visible to the stream."""
    all_dir = os.path.join(root, f"{name}_all")
    live = os.path.join(root, name)
    os.makedirs(live, exist_ok=True)
    files = split_table(data_dir, name, all_dir, parts)

    def release(upto):
        for p in files[:upto]:
            target = os.path.join(live, os.path.basename(p))
            if not os.path.exists(target):
                os.link(p, target)

    release(first)
    return live, release


def test_unit_dedup_across_batches_and_restart(spark, odd_dir, scratch_dir):
    live, release = staged(odd_dir, "crash_units", scratch_dir, 6, 3)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    jobs.run_unit_dedup(spark, live, out, ck, max_files_per_trigger=1)
    release(6)
    jobs.run_unit_dedup(spark, live, out, ck, max_files_per_trigger=2)
    assert_same(jobs.read_distinct_units(spark, out), odd_dir, jobs.STREAM_UNIT_DEDUP_SQL)


def test_fatal_alerts_once_across_restart(spark, sf001, scratch_dir):
    live, release = staged(sf001, "crashes", scratch_dir, 5, 2)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    jobs.run_fatal_alerts(spark, live, out, ck, max_files_per_trigger=1)
    release(5)
    jobs.run_fatal_alerts(spark, live, out, ck, max_files_per_trigger=1)
    jobs.run_fatal_alerts(spark, live, out, ck)
    assert_same(jobs.read_alerts(spark, out), sf001, jobs.STREAM_FATAL_CRASH_ALERTS_SQL)


def test_daily_counts_do_not_depend_on_batching(spark, sf001, scratch_dir):
    results = []
    for parts, per_trigger in ((1, None), (7, 1), (7, 3)):
        root = os.path.join(scratch_dir, f"run{parts}_{per_trigger}")
        live, _ = staged(sf001, "crashes", root, parts, parts)
        out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
        jobs.run_daily_ledger(spark, live, out, ck, max_files_per_trigger=per_trigger)
        df = jobs.daily_counts(spark.read.schema(jobs.LEDGER_SCHEMA).parquet(out))
        assert_same(df, sf001, jobs.STREAM_DAILY_CRASHES_WATERMARK_SQL)
        results.append(normalized(df.collect()))
    assert results[0] == results[1] == results[2]


def test_report_stream_final_state(spark, odd_dir, scratch_dir):
    sources, releases = {}, []
    for name in CHILD_TABLES:
        live, release = staged(odd_dir, name, scratch_dir, 3, 1)
        sources[name] = live
        releases.append(release)
    work, out = os.path.join(scratch_dir, "work"), os.path.join(scratch_dir, "report")
    jobs.run_report_stream(spark, sources, work, out, max_files_per_trigger=1)
    for release in releases:
        release(3)
    final = jobs.run_report_stream(spark, sources, work, out, max_files_per_trigger=1)
    assert_same(final, odd_dir, jobs.STREAM_CRASH_REPORT_SQL)


def test_current_table_upserts_and_replays(spark, sf001, scratch_dir):
    live, release = staged(sf001, "crashes", scratch_dir, 4, 2)
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    current_table.run_current_table(spark, live, table, ck, max_files_per_trigger=1)
    release(4)
    current_table.run_current_table(spark, live, table, ck, max_files_per_trigger=1)
    assert_same(current_table.read_current(spark, table), sf001, crash_feed.LATEST_CRASH_VERSIONS_SQL)
    # A stream that starts anew on the same table, here over all files again, changes nothing.
    current_table.run_current_table(spark, live, table, f"{ck}_new", max_files_per_trigger=3)
    assert_same(current_table.read_current(spark, table), sf001, crash_feed.LATEST_CRASH_VERSIONS_SQL)


def test_new_checkpoint_on_an_existing_table_loses_nothing(spark, scratch_dir):
    schema = SCHEMAS["crashes"]
    table = os.path.join(scratch_dir, "table")
    for part in range(2):
        rows = [(i, None, datetime(2020, 1, 1 + part), "KILLED", *[None] * 6) for i in range(part, part + 3)]
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"in{part}"))
        source, ck = os.path.join(scratch_dir, f"in{part}"), os.path.join(scratch_dir, f"ck{part}")
        current_table.run_current_table(spark, source, table, ck)
    found = {r.CRASH_ID: r.RPT_RECEIVED_TS.day for r in current_table.read_current(spark, table).collect()}
    assert found == {0: 1, 1: 2, 2: 2, 3: 2}


def test_shuffled_feed_gives_the_same_in_one_batch_and_in_five(spark, odd_dir, scratch_dir):
    feed = pq.read_table(os.path.join(odd_dir, "crashes.parquet"))
    shuffled = feed.take(np.random.default_rng(3).permutation(feed.num_rows))
    os.makedirs(os.path.join(scratch_dir, "shuffled"))
    pq.write_table(shuffled, os.path.join(scratch_dir, "shuffled", "crashes.parquet"))
    for parts in (1, 5):
        root = os.path.join(scratch_dir, str(parts))
        live, _ = staged(os.path.join(scratch_dir, "shuffled"), "crashes", root, parts, parts)
        jobs.run_daily_ledger(spark, live, f"{root}/days", f"{root}/ck_days", max_files_per_trigger=1)
        days = jobs.daily_counts(spark.read.schema(jobs.LEDGER_SCHEMA).parquet(f"{root}/days"))
        assert_same(days, odd_dir, jobs.STREAM_DAILY_CRASHES_WATERMARK_SQL)
        jobs.run_fatal_alerts(spark, live, f"{root}/alerts", f"{root}/ck_alerts", max_files_per_trigger=1)
        assert_same(jobs.read_alerts(spark, f"{root}/alerts"), odd_dir, jobs.STREAM_FATAL_CRASH_ALERTS_SQL)
        written = read_batch_table(spark, f"{root}/alerts", jobs.ALERT_SCHEMA).where("not correction")
        assert written.count() == written.select("CRASH_ID").distinct().count()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (current_table.latest_crash_versions, crash_feed.LATEST_CRASH_VERSIONS_SQL),
        (jobs.stream_unit_dedup, jobs.STREAM_UNIT_DEDUP_SQL),
        (jobs.stream_fatal_crash_alerts, jobs.STREAM_FATAL_CRASH_ALERTS_SQL),
        (jobs.stream_daily_crashes_watermark, jobs.STREAM_DAILY_CRASHES_WATERMARK_SQL),
        (jobs.stream_crash_report, jobs.STREAM_CRASH_REPORT_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_tables_stored_as_folders_of_part_files(spark, odd_dir, scratch_dir, query, sql):
    for name in SCHEMAS:
        if os.path.exists(os.path.join(odd_dir, f"{name}.parquet")):
            split_table(odd_dir, name, os.path.join(scratch_dir, f"{name}.parquet"), 3)
    assert_same(query(spark, scratch_dir), odd_dir, sql)


def test_report_stream_raises_the_error_of_a_failed_input(spark, odd_dir, scratch_dir):
    sources = {name: os.path.dirname(split_table(odd_dir, name, f"{scratch_dir}/{name}", 1)[0]) for name in CHILD_TABLES}
    with open(f"{sources['crash_damages']}/part-001.parquet", "w") as broken:
        broken.write("not a Parquet file")
    with pytest.raises(Exception, match="part-001"):
        jobs.run_report_stream(
            spark, sources, f"{scratch_dir}/work", f"{scratch_dir}/report",
            available_now=False, refresh_seconds=0.5, trigger_seconds=1,
        )
    for query in spark.streams.active:
        query.stop()


def test_report_folders_follow_arriving_rows(spark, odd_dir, scratch_dir):
    import threading
    import time

    sources, releases = {}, []
    for name in CHILD_TABLES:
        live, release = staged(odd_dir, name, scratch_dir, 2, 1)
        sources[name] = live
        releases.append(release)
    work, out = os.path.join(scratch_dir, "work"), os.path.join(scratch_dir, "report")
    runner = threading.Thread(
        target=jobs.run_report_stream,
        args=(spark, sources, work, out),
        kwargs={"available_now": False, "refresh_seconds": 1.0, "trigger_seconds": 1},
    )
    runner.start()

    def written() -> list:
        from roadlens.plans import batch_report

        try:
            return normalized(batch_report.read_report(spark, out).collect())
        except Exception:
            return []

    def wait_for(expected, seconds=120):
        deadline = time.time() + seconds
        while time.time() < deadline:
            if written() == expected:
                return True
            time.sleep(1)
        return False

    try:
        from roadlens.plans import batch_report
        from roadlens.sources import read_table

        half = {
            name: spark.read.schema(read_table(spark, odd_dir, name).schema).parquet(sources[name])
            for name in CHILD_TABLES
        }
        def expected(tables, folder):
            batch_report.write_report(tables, os.path.join(scratch_dir, folder))
            return normalized(batch_report.read_report(spark, os.path.join(scratch_dir, folder)).collect())

        assert wait_for(expected(half, "expected_half"))
        for release in releases:
            release(2)
        full = {name: read_table(spark, odd_dir, name) for name in CHILD_TABLES}
        assert wait_for(expected(full, "expected_full"))
    finally:
        for q in spark.streams.active:
            q.stop()
        runner.join(timeout=120)


def test_alerts_and_daily_counts_under_a_daylight_saving_time_zone(spark, sf001, scratch_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        live, _ = staged(sf001, "crashes", scratch_dir, 3, 3)
        out, ck = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ck_alerts")
        jobs.run_fatal_alerts(spark, live, out, ck, max_files_per_trigger=1)
        assert_same(jobs.read_alerts(spark, out), sf001, jobs.STREAM_FATAL_CRASH_ALERTS_SQL)
        out2, ck2 = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ck_daily")
        jobs.run_daily_ledger(spark, live, out2, ck2, max_files_per_trigger=1)
        daily = jobs.daily_counts(spark.read.schema(jobs.LEDGER_SCHEMA).parquet(out2))
        assert_same(daily, sf001, jobs.STREAM_DAILY_CRASHES_WATERMARK_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
