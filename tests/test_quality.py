import pytest

from donorcast.plans import quality as jobs
from helpers import compare_sql

CASES = [
    ("input_validation", jobs.INPUT_VALIDATION_SQL, ["table_name", "rule"]),
    ("null_profile", jobs.NULL_PROFILE_SQL, ["table_name", "column_name"]),
    ("act_code_profile", jobs.ACT_CODE_PROFILE_SQL, ["raw_code"]),
    ("orphan_references", jobs.ORPHAN_REFERENCES_SQL, ["table_name"]),
    ("future_dated_history", jobs.FUTURE_DATED_HISTORY_SQL, ["table_name"]),
    ("cohort_summary", jobs.COHORT_SUMMARY_SQL, ["calibration"]),
    ("campaign_activity", jobs.CAMPAIGN_ACTIVITY_SQL, ["campaign_id"]),
    ("monthly_contact_giving", jobs.MONTHLY_CONTACT_GIVING_SQL, ["contact_id", "year", "month"]),
    ("feature_drift_summary", jobs.FEATURE_DRIFT_SUMMARY_SQL, ["feature", "calibration"]),
    ("acts_version_merge", jobs.ACTS_VERSION_MERGE_SQL, ["id"]),
    ("actions_dedup_merge", jobs.ACTIONS_DEDUP_MERGE_SQL, ["id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_quality_job_matches_sql(spark, odd_dir, name, sql, key):
    df = getattr(jobs, name)(spark, odd_dir)
    compare_sql(df, odd_dir, sql, key, rel=1e-9, abs_tol=1e-12)
