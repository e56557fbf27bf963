import pytest

from roadlens.plans import report
from tests.compare import assert_same

CASES = [
    (report.male_fatality_crashes, report.MALE_FATALITY_CRASHES_SQL),
    (report.two_wheeler_units, report.TWO_WHEELER_UNITS_SQL),
    (report.top_female_license_state, report.TOP_FEMALE_LICENSE_STATE_SQL),
    (report.make_injury_band_job, report.MAKE_INJURY_BAND_SQL),
    (report.make_injury_band_rownum_job, report.MAKE_INJURY_BAND_ROWNUM_SQL),
    (report.top_ethnicity_per_body_style, report.TOP_ETHNICITY_PER_BODY_STYLE_SQL),
    (report.top_alcohol_zips, report.TOP_ALCOHOL_ZIPS_SQL),
    (report.insured_severe_no_property, report.INSURED_SEVERE_NO_PROPERTY_SQL),
    (report.top_unit_colors, report.TOP_UNIT_COLORS_SQL),
    (report.top_offence_states_job, report.TOP_OFFENCE_STATES_SQL),
    (report.top_speeding_makes_job, report.TOP_SPEEDING_MAKES_SQL),
    (report.top_speeding_makes_unfiltered, report.TOP_SPEEDING_MAKES_UNFILTERED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale, sf001, odd_dir):
    data_dir = sf001 if scale == "sf0.01" else odd_dir
    assert_same(job(spark, data_dir), data_dir, sql)
