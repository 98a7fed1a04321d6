import pytest

from donorcast.plans import features as jobs
from helpers import compare_sql

FAMILIES = [
    ("recency_features", jobs.RECENCY_FEATURES_SQL),
    ("gift_frequency_value", jobs.GIFT_FREQUENCY_VALUE_SQL),
    ("solicitation_conversion", jobs.SOLICITATION_CONVERSION_SQL),
    ("gift_cadence", jobs.GIFT_CADENCE_SQL),
    ("overall_amounts", jobs.OVERALL_AMOUNTS_SQL),
    ("summer_giving", jobs.SUMMER_GIVING_SQL),
    ("recurring_donor_flag", jobs.RECURRING_DONOR_FLAG_SQL),
    ("may_june_conversion", jobs.MAY_JUNE_CONVERSION_SQL),
    ("title_gender_flags", jobs.TITLE_GENDER_FLAGS_SQL),
    ("june_anniversary_flags", jobs.JUNE_ANNIVERSARY_FLAGS_SQL),
]


@pytest.mark.parametrize("name,sql", FAMILIES)
def test_family_matches_sql(spark, odd_dir, name, sql):
    df = getattr(jobs, name)(spark, odd_dir)
    compare_sql(df, odd_dir, sql, ["contact_id"])


def test_calibration_table_matches_sql(spark, mid_dir):
    df = jobs.calibration_feature_table(spark, mid_dir)
    compare_sql(df, mid_dir, jobs.CALIBRATION_FEATURE_TABLE_SQL, ["contact_id"])


def test_calibration_table_is_ordered(spark, small_dir):
    rows = jobs.calibration_feature_table(spark, small_dir).select("final_amount", "contact_id").collect()
    assert rows == sorted(rows, key=lambda r: (r[0], r[1]))


def test_scoring_table_matches_sql(spark, odd_dir):
    df = jobs.scoring_feature_table(spark, odd_dir)
    compare_sql(df, odd_dir, jobs.SCORING_FEATURE_TABLE_SQL, ["contact_id"])


def test_snapshot_matches_sql(spark, odd_dir):
    df = jobs.feature_snapshot(spark, odd_dir)
    compare_sql(df, odd_dir, jobs.FEATURE_SNAPSHOT_SQL, ["contact_id"])
