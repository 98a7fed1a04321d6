import pytest
from pyspark.sql import functions as F

from donorcast.operators import scoring as ops
from donorcast.plans import scoring as jobs
from helpers import compare_sql

CASES = [
    ("decisions_fixed_coefficients", jobs.DECISIONS_FIXED_COEFFICIENTS_SQL, ["contact_id"]),
    ("solicit_count_fixed", jobs.SOLICIT_COUNT_FIXED_SQL, ["scored"]),
    ("submission_list_fixed", jobs.SUBMISSION_LIST_FIXED_SQL, ["contact_id"]),
    ("predictions_export_fixed", jobs.DECISIONS_FIXED_COEFFICIENTS_SQL, ["contact_id"]),
    ("response_brier_fixed", jobs.RESPONSE_BRIER_FIXED_SQL, ["rows"]),
    ("amount_error_fixed", jobs.AMOUNT_ERROR_FIXED_SQL, ["rows"]),
    ("campaign_profit_backtest", jobs.CAMPAIGN_PROFIT_BACKTEST_SQL, ["solicited"]),
    ("profit_by_cost", jobs.PROFIT_BY_COST_SQL, ["cost"]),
    ("score_decile_gains", jobs.SCORE_DECILE_GAINS_SQL, ["decile"]),
    ("expected_campaign_profit_fixed", jobs.EXPECTED_CAMPAIGN_PROFIT_FIXED_SQL, ["solicited"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_fixed_job_matches_sql(spark, odd_dir, name, sql, key):
    df = getattr(jobs, name)(spark, odd_dir)
    compare_sql(df, odd_dir, sql, key)


def test_submission_is_in_key_order(spark, small_dir):
    ids = [r[0] for r in jobs.submission_list_fixed(spark, small_dir).collect()]
    assert ids == sorted(ids)


def test_decision_threshold(spark):
    df = spark.createDataFrame([(1.99,), (2.0,), (2.01,), (None,), (float("nan"),)], "score double")
    got = [r[0] for r in df.select(ops.decision(F.col("score"), 2.0)).collect()]
    assert got == [0, 1, 1, None, None]


def test_brier_small_case(spark):
    df = spark.createDataFrame([(1, 0.8), (0, 0.4)], "will_donate int, prob double")
    assert ops.brier(df).first()["brier"] == pytest.approx(0.1)


def test_amount_errors_small_case(spark):
    import math

    df = spark.createDataFrame([(10.0, math.log(10.0))], "a double, p double")
    r = ops.amount_errors(df, "a", "p").first()
    assert r["mse_log"] == pytest.approx(0.0)
    assert r["mse_amount"] == pytest.approx(0.0, abs=1e-20)
    assert r["mse_mixed"] == pytest.approx(59.2502, abs=1e-4)


def test_backtest_small_case(spark):
    df = spark.createDataFrame([(1, 50.0), (1, 0.0), (0, 30.0)], "solicit int, gift double")
    r = ops.profit_backtest(df, "gift", 2.0).first()
    assert r["profit"] == pytest.approx(46.0)
    assert r["solicited"] == 2


def test_segment_backtest_matches_sql(spark, odd_dir):
    compare_sql(jobs.segment_profit_backtest(spark, odd_dir), odd_dir, jobs.SEGMENT_PROFIT_BACKTEST_SQL,
                ["title_group", "recency_band"])
