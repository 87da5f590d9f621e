"""Notification jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from vigia.plans import notifications as N
from vigia.plans import notifications_sql as Q

CASES = [
    (N.load_notification_extracts, Q.BRONZE_KEYS_SQL),
    (N.clean_notifications, Q.SILVER_ROWS_SQL),
    (N.dedupe_notifications, Q.DEDUPED_WITH_COPIES_SQL),
    (N.quarantine_invalid_notifications, Q.REJECTED_ROWS_SQL),
    (N.mart_outcomes, Q.WEEKLY_OUTCOMES_SQL),
    (N.mart_symptoms, Q.WEEKLY_SYMPTOMS_SQL),
    (N.mart_comorbidities, Q.WEEKLY_COMORBIDITIES_SQL),
    (N.mart_hospital_care, Q.WEEKLY_HOSPITAL_CARE_SQL),
    (N.mart_lab_tests, Q.WEEKLY_LAB_TESTS_SQL),
    (N.mart_vaccination_severity, Q.WEEKLY_VACCINATION_SQL),
    (N.publish_gold_marts, Q.GOLD_MARTS_LONG_SQL),
    (N.export_mart_csv, Q.WEEKLY_OUTCOMES_SQL),
    (N.publish_silver_partitioned, Q.SILVER_ROWS_PER_YEAR_SQL),
    (N.outcomes_by_year_week, Q.YEARLY_WEEKLY_OUTCOMES_SQL),
    (N.weekly_state_totals, Q.WEEK_STATE_TOTALS_SQL),
    (N.national_weekly_series, Q.NATIONAL_SERIES_SQL),
    (N.symptom_frequency_by_band, Q.SYMPTOM_SHARES_SQL),
    (N.comorbidity_frequency_deaths, Q.COMORBIDITY_DEATH_SHARES_SQL),
    (N.symptom_count_histogram, Q.SYMPTOM_COUNT_HISTOGRAM_SQL),
    (N.vaccination_status_by_year, Q.VACCINATION_BY_YEAR_SQL),
    (N.lab_confirmation_overlap, Q.LAB_OVERLAP_SQL),
    (N.outcome_revisions, Q.OUTCOME_REVISIONS_SQL),
    (N.weekly_case_growth, Q.CASE_GROWTH_SQL),
    (N.top_death_weeks_per_state, Q.TOP_DEATH_WEEKS_SQL),
    (N.outcomes_pivot_age_band, Q.OUTCOMES_BY_BAND_COLUMNS_SQL),
    (N.ids_across_weeks, Q.NUMBERS_IN_SEVERAL_WEEKS_SQL),
    (N.icu_without_admission, Q.CARE_CONSISTENCY_SQL),
    (N.reporting_delay_profile, Q.DELAY_PROFILE_SQL),
    (N.most_repeated_numbers, Q.MOST_REPEATED_NUMBERS_SQL),
    (N.state_code_anomalies, Q.STATE_ANOMALIES_SQL),
    (N.date_layout_profile, Q.DATE_LAYOUTS_SQL),
    (N.duplicate_notification_audit, Q.DUPLICATE_AUDIT_SQL),
    (N.null_profile_by_extract, Q.NULL_PROFILE_SQL),
    (N.invalid_code_profile, Q.INVALID_CODES_SQL),
    (N.week_date_mismatch, Q.WEEK_MISMATCH_SQL),
    (N.cleaning_funnel, Q.CLEANING_FUNNEL_SQL),
    (N.late_rows_by_release, Q.LATE_ROWS_SQL),
    (N.case_fatality_by_vaccination, Q.CASE_FATALITY_SQL),
    (N.weekly_outcomes_normalised_state, Q.NORMALISED_STATE_OUTCOMES_SQL),
    (N.severity_by_comorbidity_count, Q.SEVERITY_BY_COMORBIDITY_COUNT_SQL),
    (N.age_distribution_by_outcome, Q.AGE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
