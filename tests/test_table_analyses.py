import pytest

from roadlens.plans import charges, persons, quality, report, units
from tests.compare import assert_same

CASES = [
    (units.body_style_unit_counts, units.BODY_STYLE_UNIT_COUNTS_SQL),
    (units.make_casualty_ranking, units.MAKE_CASUALTY_RANKING_SQL),
    (units.ethnicity_pairs_per_body_style, report.ETHNICITY_PAIRS_PER_BODY_STYLE_SQL),
    (units.factor_zip_ranking, units.FACTOR_ZIP_RANKING_SQL),
    (units.factor_keyword_unit_counts, units.FACTOR_KEYWORD_UNIT_COUNTS_SQL),
    (units.crashes_without_damage, units.CRASHES_WITHOUT_DAMAGE_SQL),
    (units.units_in_charged_crashes, units.UNITS_IN_CHARGED_CRASHES_SQL),
    (units.unit_person_pair_counts, units.UNIT_PERSON_PAIR_COUNTS_SQL),
    (units.charges_credited_per_body_style, units.CHARGES_CREDITED_PER_BODY_STYLE_SQL),
    (units.top_factor_per_body_style, units.TOP_FACTOR_PER_BODY_STYLE_SQL),
    (units.damage_level_distribution, units.DAMAGE_LEVEL_DISTRIBUTION_SQL),
    (units.casualty_sum_per_crash, units.CASUALTY_SUM_PER_CRASH_SQL),
    (units.units_per_crash, units.UNITS_PER_CRASH_SQL),
    (units.model_year_deaths, units.MODEL_YEAR_DEATHS_SQL),
    (units.insured_share_by_body_style, units.INSURED_SHARE_BY_BODY_STYLE_SQL),
    (units.hit_and_run_by_make, units.HIT_AND_RUN_BY_MAKE_SQL),
    (units.helmet_use_motorcyclists, units.HELMET_USE_MOTORCYCLISTS_SQL),
    (persons.fatal_crashes_by_gender, persons.FATAL_CRASHES_BY_GENDER_SQL),
    (persons.license_state_counts_by_gender, persons.LICENSE_STATE_COUNTS_BY_GENDER_SQL),
    (persons.crash_person_summary, persons.CRASH_PERSON_SUMMARY_SQL),
    (persons.killed_by_restraint, persons.KILLED_BY_RESTRAINT_SQL),
    (persons.airbag_by_severity, persons.AIRBAG_BY_SEVERITY_SQL),
    (persons.age_band_severity, persons.AGE_BAND_SEVERITY_SQL),
    (persons.alcohol_positive_by_license_state, persons.ALCOHOL_POSITIVE_BY_LICENSE_STATE_SQL),
    (persons.drug_positive_drivers, persons.DRUG_POSITIVE_DRIVERS_SQL),
    (persons.unlicensed_driver_crashes, persons.UNLICENSED_DRIVER_CRASHES_SQL),
    (persons.killed_by_restraint_and_airbag, persons.KILLED_BY_RESTRAINT_AND_AIRBAG_SQL),
    (persons.charges_per_person_by_age_band, persons.CHARGES_PER_PERSON_BY_AGE_BAND_SQL),
    (charges.charges_per_crash, charges.CHARGES_PER_CRASH_SQL),
    (charges.top_charges, charges.TOP_CHARGES_SQL),
    (charges.repeated_citations, charges.REPEATED_CITATIONS_SQL),
    (charges.repeat_vehicles, charges.REPEAT_VEHICLES_SQL),
    (quality.distinct_crash_counts, quality.DISTINCT_CRASH_COUNTS_SQL),
    (quality.complete_rows_by_table, quality.COMPLETE_ROWS_BY_TABLE_SQL),
    (quality.duplicate_row_report, quality.DUPLICATE_ROW_REPORT_SQL),
    (quality.placeholder_value_profile, quality.PLACEHOLDER_VALUE_PROFILE_SQL),
    (quality.null_profile, quality.NULL_PROFILE_SQL),
    (quality.conflicting_unit_keys, quality.CONFLICTING_UNIT_KEYS_SQL),
    (quality.orphan_child_rows, quality.ORPHAN_CHILD_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale, sf001, odd_dir):
    data_dir = sf001 if scale == "sf0.01" else odd_dir
    assert_same(job(spark, data_dir), data_dir, sql)
