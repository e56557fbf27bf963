import pytest

from roadlens.plans import crash_feed
from tests.compare import assert_same

CASES = [
    (crash_feed.latest_crash_versions, crash_feed.LATEST_CRASH_VERSIONS_SQL),
    (crash_feed.crashes_by_month, crash_feed.CRASHES_BY_MONTH_SQL),
    (crash_feed.crashes_by_county_severity, crash_feed.CRASHES_BY_COUNTY_SEVERITY_SQL),
    (crash_feed.late_reported_crashes, crash_feed.LATE_REPORTED_CRASHES_SQL),
    (crash_feed.report_delay_percentiles, crash_feed.REPORT_DELAY_PERCENTILES_SQL),
    (crash_feed.agency_late_share, crash_feed.AGENCY_LATE_SHARE_SQL),
    (crash_feed.fatal_crash_grid, crash_feed.FATAL_CRASH_GRID_SQL),
    (crash_feed.crash_day_hour_profile, crash_feed.CRASH_DAY_HOUR_PROFILE_SQL),
    (crash_feed.crash_severity_by_speed_limit, crash_feed.CRASH_SEVERITY_BY_SPEED_LIMIT_SQL),
    (crash_feed.county_fatality_rate, crash_feed.COUNTY_FATALITY_RATE_SQL),
    (crash_feed.body_style_fatal_crashes, crash_feed.BODY_STYLE_FATAL_CRASHES_SQL),
    (crash_feed.fatal_units_by_vehicle_age, crash_feed.FATAL_UNITS_BY_VEHICLE_AGE_SQL),
    (crash_feed.fatal_crashes_by_city, crash_feed.FATAL_CRASHES_BY_CITY_SQL),
    (crash_feed.fatal_share_by_hour_and_speed_limit, crash_feed.FATAL_SHARE_BY_HOUR_AND_SPEED_LIMIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale, sf001, odd_dir):
    data_dir = sf001 if scale == "sf0.01" else odd_dir
    assert_same(job(spark, data_dir), data_dir, sql)


def test_calendar_fields_independent_of_session_time_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        shifted = sorted(crash_feed.crash_day_hour_profile(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == sorted(crash_feed.crash_day_hour_profile(spark, sf001).collect())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_under_another_session_time_zone(spark, job, sql, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert_same(job(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
